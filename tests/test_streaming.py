"""Tests for streaming queries across restarts, with late, duplicate and replayed input."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from hoopline.operators.features import build_training_frame
from hoopline.schemas import (
    PLAYS,
    PREDICTION_REQUESTS,
    PREDICTIONS,
)
from hoopline.sources.keyed_table import KeyedTable
from hoopline.sources.landing import Landing
from hoopline.sources.tables import read_table
from hoopline.sources.warehouse import Warehouse
from hoopline.streaming import monitoring, serving
from hoopline.streaming.copies import deduplicate_within_batches
from hoopline.streaming.runner import StreamOptions
from tests.support import (
    june_timestamp,
    make_play,
    collect_dicts,
    table,
)


class StreamHarness:
    """Provide a landing zone and checkpoint directory shared across restarts of one query."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.landing = Landing(spark, str(base_dir / "landing"))
        self.options = StreamOptions(str(base_dir / "progress"))
        self.output = str(base_dir / "output")

    def deliver(self, spec, *rows):
        self.landing.deliver(spec, table(self.spark, spec, rows).coalesce(1))
        return self.landing.stream(spec)

    def keyed(self, spec):
        return KeyedTable(self.spark, spec, str(self.folder / spec.name))


@pytest.fixture
def rig(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return StreamHarness(session, tmp_path)


def make_prediction_request(request_id, received_at, period=4):
    return dict(
        zip(
            PREDICTION_REQUESTS.columns,
            (request_id, received_at, period, 60, 9, 1, None),
        )
    )


def test_pre_shuffle_deduplication_preserves_all_keys(spark):
    df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    key_counts = Counter(
        row.key for row in deduplicate_within_batches(df, "key").collect()
    )
    assert (len(key_counts), key_counts[-1]) == (2001, 2)


@pytest.mark.parametrize("max_delay", [None, "10 days"])
def test_late_requests_are_counted_once_in_their_event_time_window(rig, max_delay):
    traffic_table = rig.keyed(monitoring.HOURLY_TRAFFIC)
    batches = [
        [
            make_prediction_request(1, june_timestamp(1, 5)),
            make_prediction_request(2, june_timestamp(9)),
        ],
        [
            make_prediction_request(1, june_timestamp(1, 5)),
            make_prediction_request(
                3, june_timestamp(1, 6) - dt.timedelta(microseconds=1), period=0
            ),
        ],
    ]
    for rows in batches:
        requests_df = rig.deliver(PREDICTION_REQUESTS, *rows)
        monitoring.track_hourly_traffic(
            requests_df, traffic_table, rig.options, max_delay
        ).awaitTermination()
    assert sorted(
        tuple(row.values()) for row in collect_dicts(traffic_table.read())
    ) == [
        (june_timestamp(1, 5), 2, 1, 1, 0.5),
        (june_timestamp(9), 1, 0, 1, 0.0),
    ]


def test_plays_and_predictions_join_regardless_of_arrival_order(rig):
    def make_prediction(play_id, model_path, scored_at):
        return dict(
            zip(PREDICTIONS.columns, ("g", play_id, model_path, 0.5, scored_at))
        )

    batches = [
        (1, [make_prediction("p2", "at once", june_timestamp(1))]),
        (
            2,
            [
                make_prediction("p1", "a day on", june_timestamp(2)),
                make_prediction("p1", "too late", june_timestamp(2, microsecond=1)),
            ],
        ),
    ]
    specs = (monitoring.SEEN_LOADS, monitoring.SEEN_SCORES, monitoring.SCORING_LAGS)
    tables = list(map(rig.keyed, specs))
    for sequence_number, prediction_rows in [*batches, batches[0]]:
        plays_df = rig.deliver(
            PLAYS, make_play("g", sequence_number, 0, 0, updated_at=june_timestamp(1))
        )
        predictions_df = rig.deliver(PREDICTIONS, *prediction_rows)
        query = monitoring.measure_scoring_lag(
            plays_df, predictions_df, *tables, rig.options
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    lags_df = tables[-1].read().select("model_path", "lag_seconds")
    assert sorted(map(tuple, lags_df.collect())) == [
        ("a day on", 86400.0),
        ("at once", 0.0),
    ]


def test_daily_accuracy_is_idempotent_on_batch_replay(rig, monkeypatch):
    labels_table = rig.keyed(monitoring.PLAY_LABELS)
    accuracy_table = rig.keyed(monitoring.DAILY_ACCURACY)
    plays_df = table(
        rig.spark, PLAYS, [make_play("won", 1, 9, 1), make_play("lost", 1, 1, 9)]
    )

    def process_prediction(game_id, probability):
        prediction = dict(
            zip(
                PREDICTIONS.columns,
                (game_id, "p1", "m", probability, june_timestamp(1)),
            )
        )
        predictions_df = rig.deliver(PREDICTIONS, prediction)
        monitoring.track_accuracy(
            predictions_df, plays_df, labels_table, accuracy_table, rig.options
        ).awaitTermination()

    def upsert_then_fail(df):
        KeyedTable.upsert(accuracy_table, df)
        raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(accuracy_table, "upsert", upsert_then_fail)
        process_prediction("won", 1.0)
    process_prediction("lost", 0.5)
    (daily_row,) = accuracy_table.read().drop("last_batch").collect()
    assert tuple(daily_row) == ("m", june_timestamp(1).date(), 2, 0.75, 0.5, 0.125)


def test_serving_does_not_start_without_a_model(rig):
    warehouse = Warehouse(rig.spark, str(rig.folder / "warehouse"))
    warehouse.training_runs.prepare()
    retrainer = serving.ModelRetrainer(warehouse, str(rig.folder / "models"))
    requests_df = rig.landing.stream(PREDICTION_REQUESTS)
    with pytest.raises(FileNotFoundError):
        serving.serve_requests(requests_df, retrainer.current, rig.output, rig.options)
    assert not rig.spark.streams.active
