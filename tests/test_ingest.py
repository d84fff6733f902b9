"""Tests for request resolution, fetching and loading. All documents are synthetic."""

from __future__ import annotations

import io
import urllib.error
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hoopline.jobs import fetch
from hoopline.operators.ingest_runs import summarize_requests, resolve_request_events
from hoopline.plans import feed, health, loading
from hoopline.plans.definitions import build_reference_sql
from hoopline.schemas import (
    INGEST_REQUESTS,
    PLAYS,
    SCOREBOARDS,
    SUMMARIES,
    TRAINING_RUNS,
)
from hoopline.session import create_local_df
from hoopline.sources.feed import make_replay_feed, make_url_feed
from hoopline.sources.landing import Landing
from hoopline.sources.ledger import IngestEntries, record_training_run
from hoopline.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    june_timestamp,
    collect_by_key,
    connect_duckdb,
    make_game_document,
    make_play,
    collect_dicts,
    make_scoreboard,
    stop,
    make_summary,
    table,
)


def june_date(day):
    return june_timestamp(day).date()


def test_requests_resolve_to_events_and_source(spark):
    request_params = [
        {
            "start_date": june_date(1),
            "end_date": june_date(2),
            "event_ids": ["9", "x", None],
        },
        {"start_date": june_date(2)},
        {"start_date": june_date(2), "end_date": june_date(1), "event_ids": [None]},
        {"end_date": june_date(1), "event_ids": ["x", "x"]},
        {"start_date": june_date(9), "requested_at": june_timestamp(9)},
    ]
    rows = [
        {"request_id": n, "requested_at": june_timestamp(3, 23), **row}
        for n, row in enumerate(request_params)
    ]
    requests_df = table(spark, INGEST_REQUESTS, rows)
    scoreboards = [
        make_scoreboard(1, 1, "9"),
        make_scoreboard(2, 2, "10", "9"),
        make_scoreboard(3, 3, "t"),
    ]
    events_df = resolve_request_events(
        requests_df, table(spark, SCOREBOARDS, scoreboards)
    )
    assert sorted(map(tuple, events_df.collect())) == [
        (0, "10", "range"),
        (0, "9", "listed"),
        (0, "x", "listed"),
        (1, "10", "range"),
        (1, "9", "range"),
        (2, "t", "today"),
        (3, "x", "listed"),
    ]
    assert sorted(map(tuple, summarize_requests(requests_df, events_df).collect())) == [
        (0, "2025-06-01,2025-06-02", 3),
        (1, "2025-06-02", 2),
        (2, "2025-06-03", 1),
        (3, "event_ids", 1),
        (4, "2025-06-09,2025-06-09", 0),
    ]


@pytest.fixture
def landing(spark, tmp_path):
    landing_zone = Landing(spark, str(tmp_path / "landing"))
    scoreboards = [
        make_scoreboard(1, 1, "10", "9", "broken"),
        make_scoreboard(2, 5, "later"),
    ]
    landing_zone.deliver(SCOREBOARDS, table(spark, SCOREBOARDS, scoreboards))
    summaries = [
        make_summary(
            1,
            "9",
            make_game_document(
                "FINAL", ("b", 1, 0), ("c", 2, 0), ("b", 3, 0), game_id="g"
            ),
        ),
        make_summary(2, "9", "<html>", day=2),
        make_summary(
            3,
            "10",
            make_game_document("LIVE", ("b", 9, 9), ("d", 9, 9), game_id="g"),
            day=3,
        ),
        make_summary(4, "broken", "{}", status=500),
        make_summary(5, "later", make_game_document("FINAL")),
    ]
    landing_zone.deliver(SUMMARIES, table(spark, SUMMARIES, summaries))
    return landing_zone


@pytest.fixture
def warehouse(spark, tmp_path):
    target = Warehouse(spark, str(tmp_path / "warehouse"))
    plays = [make_play("g", 1, 0, 0, play_id="a"), make_play("g", 2, 0, 0, play_id="b")]
    target.plays.prepare(table(spark, PLAYS, plays))
    return target


def read_stored_plays(warehouse):
    rows = collect_by_key(warehouse.plays.read(), "play_id")
    return {
        play_id: (row["sequence_number"], row["home_score"])
        for play_id, row in rows.items()
    }


def test_landing_zone_preserves_microseconds_and_bodies(spark, tmp_path):
    landing_zone = Landing(spark, str(tmp_path))
    assert landing_zone.read(SUMMARIES).isEmpty()
    rows = [
        {
            **make_summary(1, "1", '{\n"é": "\\"🏀"}'),
            "fetched_at": june_timestamp(1, microsecond=7),
        }
    ]
    rows += [make_summary(2, "", ""), make_summary(3, "3", None, status=None)]
    landing_zone.deliver(SUMMARIES, table(spark, SUMMARIES, rows))
    assert collect_dicts(landing_zone.read(SUMMARIES).orderBy("fetch_id")) == rows


def test_exception_marks_ingest_run_as_failed(spark, warehouse):
    run_df = create_local_df(
        spark, [("x", 2**40)], {"source": "string", "requested_events": "bigint"}
    )
    with pytest.raises(OSError), IngestEntries(warehouse.ingest_runs, run_df):
        raise OSError("disk full")
    (entry,) = warehouse.ingest_runs.read().collect()
    assert (entry.status, entry.error) == ("failed", "OSError: disk full")
    assert entry.requested_events == 2**40


def test_imported_run_tables_support_64_bit_counts(spark, small_data_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path)).import_tables(
        small_data_dir, TRAINING_RUNS
    )
    metrics_df = (
        warehouse.training_runs.read()
        .limit(1)
        .drop("run_id", "created_at", "metrics_json")
    )
    record_training_run(
        warehouse.training_runs, metrics_df.withColumn("train_rows", F.lit(2**40))
    )
    latest_run = health.recent_training_runs(spark, str(tmp_path), count=1).first()
    assert latest_run.train_rows == 2**40
    assert ("train_rows", "int") in health.recent_training_runs(
        spark, small_data_dir
    ).dtypes
    assert ("total_plays", "int") in health.recent_ingest_runs(
        spark, small_data_dir
    ).dtypes


def test_ingest_runs_reconcile_with_sample_requests(spark, data_dir):
    def run_reference_query(name):
        return (
            connect_duckdb(data_dir)
            .sql(build_reference_sql(name))
            .to_arrow_table()
            .to_pylist()
        )

    play_counts = {
        row["event_id"]: row["plays_read"]
        for row in run_reference_query("current_summaries")
    }
    events_by_request = defaultdict(list)
    for row in run_reference_query("resolve_ingest_requests"):
        events_by_request[row["request_id"]].append(row["event_id"])

    runs_by_request = collect_by_key(
        loading.ingest_run_ledger(spark, data_dir), "request_id"
    )
    run_ids = {uuid.UUID(entry["run_id"]) for entry in runs_by_request.values()}
    assert len(run_ids) == len(runs_by_request) > len(events_by_request)
    for request_id, entry in runs_by_request.items():
        loaded_counts = [
            play_counts[event]
            for event in events_by_request[request_id]
            if event in play_counts
        ]
        failed_events = set(events_by_request[request_id]) - set(play_counts)
        assert entry["requested_events"] == len(events_by_request[request_id])
        assert (entry["successful_events"], entry["total_plays"]) == (
            len(loaded_counts),
            sum(loaded_counts),
        )
        assert entry["status"] == ("failed" if failed_events else "success")
        assert (
            min(failed_events) in entry["error"]
            if failed_events
            else entry["error"] is None
        )


def test_fetch_stops_on_success_and_resumes_without_duplicate_calls(
    spark, tmp_path, monkeypatch
):
    responses = [
        make_summary(1, "quick", "{ }"),
        make_summary(2, "quick", "{}", day=2),
        *[make_summary(3, "slow", None, status=None)] * 2,
        make_summary(5, "slow", '{"é": 1}', day=2),
        make_summary(4, "slow", "[]", day=2),
        *[
            make_summary(fetch_id, "too late", "{}", status=500)
            for fetch_id in range(10, 14)
        ],
        make_summary(14, "too late", "{}"),
    ]
    replay_feed = make_replay_feed(
        table(spark, SUMMARIES, responses), "event_id", fetch.MAX_ATTEMPTS
    )
    keys_df = create_local_df(
        spark, zip(["quick", "slow", "too late", "unheard"]), {"key": "string"}
    )
    landing_zone = Landing(spark, str(tmp_path))
    retry_delays = []

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(fetch, "sleep", stop)
        fetch.fetch(keys_df, replay_feed, landing_zone)
    monkeypatch.setattr(fetch, "sleep", retry_delays.append)
    report = collect_by_key(fetch.fetch(keys_df, replay_feed, landing_zone), "key")

    checked_columns = ["ok", "attempts", "fetch_id", "body_bytes"]
    assert {
        key: [row[name] for name in checked_columns] for key, row in report.items()
    } == {
        "quick": [True, 1, 1, 3],
        "slow": [True, 3, 5, 9],
        "too late": [False, 4, None, None],
        "unheard": [False, 4, None, None],
    }
    assert report["too late"]["error"] == "http_error: status 500"
    assert report["quick"]["error"] is None
    assert retry_delays == [fetch.RETRY_DELAY_SECONDS] * 2
    calls = collect_by_key(landing_zone.read(fetch.CALL_LOG), "key", "attempt")
    assert (len(calls), calls["quick", 1]["body"]) == (12, "{ }")


def test_url_feed_converts_errors_and_timeouts_to_responses(spark):
    def open_url(url, timeout):
        if url.endswith("slow"):
            raise TimeoutError(f"{url} after {timeout} s")
        raise urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO(url.encode()))

    calls_df = create_local_df(
        spark, [("a/b", 1), ("slow", 2)], {"key": "string", "attempt": "int"}
    )
    responses_df = make_url_feed("feed:{key}", connections=1, open_url=open_url)(
        calls_df, 3
    )
    assert sorted(
        map(tuple, responses_df.drop("fetch_id", "fetched_at").collect())
    ) == [
        ("a/b", 1, 503, "feed:a%2Fb", None),
        ("slow", 2, None, None, "TimeoutError: feed:slow after 3 s"),
    ]


def test_sample_fetches_match_reference_implementation(spark, data_dir):
    validated_rows = (
        connect_duckdb(data_dir)
        .sql(build_reference_sql("validate_summaries"))
        .to_arrow_table()
        .to_pylist()
    )
    responses_by_event = defaultdict(list)
    for row in sorted(
        validated_rows, key=lambda row: (row["fetched_at"], row["fetch_id"])
    ):
        responses_by_event[row["event_id"]].append(row)

    def simulate_retries(responses):
        for attempt, response in enumerate(responses[: fetch.MAX_ATTEMPTS], start=1):
            if response["verdict"] == "ok":
                return True, attempt, response["fetch_id"]
        return False, fetch.MAX_ATTEMPTS, None

    report = collect_by_key(feed.fetch_with_retries(spark, data_dir), "event_id")
    actual = {
        event: (row["ok"], row["attempts"], row["fetch_id"])
        for event, row in report.items()
    }
    assert actual == {
        event: simulate_retries(responses)
        for event, responses in responses_by_event.items()
    }


def test_summaries_round_trip_through_multiple_compressed_files(spark, tmp_path):
    document = make_game_document("FINAL", *((f"p{n}", n, 0) for n in range(20)))
    rows = [make_summary(fetch_id, "7", document) for fetch_id in range(2_500)]
    landing_zone = Landing(spark, str(tmp_path))
    landing_zone.deliver(SUMMARIES, table(spark, SUMMARIES, rows).coalesce(1))
    file_sizes = [path.stat().st_size for path in tmp_path.rglob("part-*")]
    assert len(file_sizes) == 2 and 10 * sum(file_sizes) < sum(
        len(row["body"]) for row in rows
    )
    assert collect_by_key(landing_zone.read(SUMMARIES), "fetch_id") == dict(
        enumerate(rows)
    )
