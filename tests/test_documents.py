"""Tests for validating and flattening feed documents. All bodies, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import random

from hoopline.functions.json_values import MAX_STRING_LENGTH
from hoopline.operators import audits, documents
from hoopline.plans import feed
from hoopline.plans.definitions import build_reference_sql
from hoopline.schemas import PLAYS, SCOREBOARDS, SUMMARIES
from hoopline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    june_timestamp,
    collect_by_key,
    connect_duckdb,
    make_play,
    make_scoreboard,
    make_summary,
    table,
)


def test_with_verdict_classifies_responses(spark):
    cases = [
        (None, "{}", "no_response"),
        (503, '{"error": "busy"}', "http_error"),
        (200, None, "bad_json"),
        (200, "", "bad_json"),
        (200, "<html></html>", "bad_json"),
        (200, '{"plays": [', "bad_json"),
        (200, "{} {}", "bad_json"),
        (200, "{}, {}", "bad_json"),
        (200, "{}] rest", "bad_json"),
        (200, '{},"end"', "bad_json"),
        (200, f'{{"text": "{"x" * (MAX_STRING_LENGTH + 1)}"}}', "too_large"),
        (200, "{'plays': []}", "bad_json"),
        (200, "[]", "not_object"),
        (200, "null", "not_object"),
        (200, '"{}"', "not_object"),
        (200, "{}", "ok"),
        (200, '\n {\n "plays" : 3 }\r\n', "ok"),
    ]
    rows = [
        make_summary(n, "1", body, status=status)
        for n, (status, body, _) in enumerate(cases)
    ]
    actual = collect_by_key(
        documents.with_verdict(table(spark, SUMMARIES, rows)), "fetch_id"
    )
    assert [actual[n]["verdict"] for n in range(len(cases))] == [
        case[2] for case in cases
    ]


def test_scoreboard_events_count_string_and_integer_ids_once_per_document(spark):
    mixed_ids = make_scoreboard(1, 1, "7", 7, 0, "", None, 1.5, True, {"id": 8}, 10**20)
    non_array_events = {**make_scoreboard(3, 1), "body": '{"events": {"id": "9"}}'}
    scoreboards_df = table(
        spark,
        SCOREBOARDS,
        [mixed_ids, mixed_ids, make_scoreboard(2, 1, "7"), non_array_events],
    )
    events = collect_by_key(
        documents.aggregate_scoreboard_events(scoreboards_df), "event_id"
    )
    assert {event_id: row["documents"] for event_id, row in events.items()} == {
        "7": 2,
        "0": 1,
        str(10**20): 1,
    }


def generate_random_json(rng, field_names, depth):
    """Generate a random JSON value that uses the feed's field names in arbitrary positions."""
    scalars = [
        None,
        True,
        0,
        -3,
        2**70,
        1.5,
        1e-30,
        "",
        "0",
        "7",
        "4:05",
        "home",
        'é"\n🏀',
    ]
    type_selector = rng.random()
    if depth == 0 or type_selector < 0.3:
        return rng.choice(scalars)
    if type_selector < 0.5:
        return [
            generate_random_json(rng, field_names, depth - 1)
            for _ in range(rng.randrange(3))
        ]
    return {
        name: generate_random_json(rng, field_names, depth - 1)
        for name in rng.sample(field_names, 4)
    }


def test_normalized_plays_match_reference_sql_and_preserve_raw_json(spark, data_dir):
    plays = feed.normalize_plays(spark, data_dir).toArrow()
    expected = (
        connect_duckdb(data_dir).sql(build_reference_sql("flat_plays")).to_arrow_table()
    )
    assert_same_rows(plays.drop_columns("raw_json"), expected)

    fetch_ids = set(plays["fetch_id"].to_pylist())
    responses = read_table(spark, data_dir, SUMMARIES).collect()
    bodies = {
        row.fetch_id: json.loads(row.body)
        for row in responses
        if row.fetch_id in fetch_ids
    }
    for row in plays.to_pylist():
        source_play = bodies[row["fetch_id"]]["plays"][row["sequence_number"] - 1]
        assert json.loads(row["raw_json"]) == source_play


def test_document_without_plays_marks_stored_plays_withdrawn(spark):
    stored_plays_df = table(
        spark, PLAYS, [make_play("1", 1, 0, 0), make_play("2", 1, 0, 0)]
    )
    summaries = [
        make_summary(1, "1", {"plays": [{"id": "p1"}]}),
        make_summary(2, "1", {}, day=2),
    ]
    summaries.append(make_summary(3, "unknown", {"plays": [{"id": "p1"}]}))
    corrections_df = audits.feed_corrections(
        table(spark, SUMMARIES, summaries), stored_plays_df
    )
    assert [tuple(row) for row in corrections_df.collect()] == [
        ("1", "p1", 2, "withdrawn", [])
    ]


def test_field_profile_counts_explicit_nulls_and_skips_non_objects(spark):
    texts = ['{"a": null, "b": "1"}', '{"b": 1e3}', "[1]", '{"b": 1} x']
    plays = [make_play("1", i, 0, 0, raw_json=text) for i, text in enumerate(texts)]
    profile = collect_by_key(
        audits.profile_raw_fields(table(spark, PLAYS, plays)), "field", "json_type"
    )
    assert {key: row["share"] for key, row in profile.items()} == dict.fromkeys(
        [("a", "null"), ("b", "string"), ("b", "number")], 0.25
    )
