"""Tests for importing an archived season and repairing plays. Invalid records are synthetic."""

from __future__ import annotations

import json

from hoopline.jobs.archive import import_season
from hoopline.jobs.repair import repair_plays
from hoopline.plans import loading
from hoopline.schemas import PLAYS
from hoopline.session import create_local_df
from hoopline.sources.snapshot import GAME_RECORDS, PLAY_RECORDS, parse_archive_lines
from hoopline.sources.tables import read_table
from hoopline.sources.warehouse import Warehouse
from tests.support import (
    june_timestamp,
    collect_by_key,
    list_data_files,
    make_play,
    table,
)


def test_import_keeps_last_record_per_key_and_is_idempotent(spark, tmp_path):
    def parse_lines(spec, *csv_lines):
        schema = {"line_id": "bigint", "file_name": "string", "csv_text": "string"}
        rows = [(line_id, spec.name, text) for line_id, text in enumerate(csv_lines)]
        return parse_archive_lines(create_local_df(spark, rows, schema), spec)

    games_df = parse_lines(GAME_RECORDS, "g,,,LIVE", ",,nameless", "g,,,FINAL")
    valid_lines = ["g,1,,,,,,,0.5", "g,1,4,1:00,60,5,3,2,1.5,Shot", "g,2.0,,,,,,,1"]
    plays_df = parse_lines(PLAY_RECORDS, *valid_lines, "g,x", "G,1", ",1")
    warehouse = Warehouse(spark, str(tmp_path))
    import_season(warehouse, games_df, plays_df)
    result = import_season(warehouse, games_df, plays_df)

    assert [(row.game_id, row.status) for row in warehouse.games.read().collect()] == [
        ("g", "FINAL")
    ]
    stored_plays = collect_by_key(warehouse.plays.read(), "play_id")
    assert {key: row["home_score"] for key, row in stored_plays.items()} == {
        "g-1": 5,
        "g-2": None,
    }
    assert [row[:4] for row in warehouse.predictions.read().collect()] == [
        ("g", "g-2", "snapshot", 1)
    ]
    rejection_reasons = dict(
        result.rejected_plays.select("line_id", "reason").collect()
    )
    assert rejection_reasons == {3: "no_sequence_number", 4: "no_game", 5: "no_game"}
    assert repair_plays(warehouse.plays).isEmpty()


def test_repair_updates_only_plays_that_differ_from_valid_raw_json(spark, tmp_path):
    def make_stored_play(sequence_number, raw_json, **overrides):
        defaults = {
            "period": None,
            "seconds_remaining": None,
            "updated_at": june_timestamp(1),
        }
        return make_play(
            "g", sequence_number, None, None, raw_json=raw_json, **defaults | overrides
        )

    rows = [
        make_stored_play(1, '{"id": "other", "text": "x"}', text="x"),
        make_stored_play(
            2, '{"period": 4, "clock": "0:07", "text": "x "}', text="x", team_id="9"
        ),
        make_stored_play(3, '{"text": "cut', text="x"),
        make_stored_play(4, "[]", text="x"),
    ]
    plays_table = Warehouse(spark, str(tmp_path)).plays
    plays_table.prepare(table(spark, PLAYS, rows))
    before = collect_by_key(plays_table.read(), "play_id")
    assert sorted(row[1:] for row in repair_plays(plays_table).collect()) == [
        (
            "p2",
            "repaired",
            ["clock_display", "period", "seconds_remaining", "team_id", "text"],
        ),
        ("p3", "unreadable", []),
        ("p4", "unreadable", []),
    ]
    after = collect_by_key(plays_table.read(), "play_id")
    data_files = list_data_files(plays_table.path)
    assert [key for key in before if before[key] != after[key]] == ["p2"]
    assert (after["p2"]["seconds_remaining"], after["p2"]["team_id"]) == (7, None)
    assert after["p2"]["updated_at"] > june_timestamp(1)
    assert (
        repair_plays(plays_table).count() == 2
        and list_data_files(plays_table.path) == data_files
    )


def test_sample_plays_match_raw_json_after_repair(spark, data_dir):
    before = collect_by_key(read_table(spark, data_dir, PLAYS), *PLAYS.key)
    after = collect_by_key(loading.repair_plays_from_raw(spark, data_dir), *PLAYS.key)
    assert before.keys() == after.keys()
    assert {row["outcome"] for row in after.values()} >= {"repaired", "unchanged"}
    for key, row in after.items():
        changed_columns = sorted(
            name
            for name in PLAYS.columns
            if row.get(name, before[key][name]) != before[key][name]
        )
        assert (row["changed_columns"], row["outcome"] == "repaired") == (
            changed_columns,
            bool(changed_columns),
        )
        if row["outcome"] != "unreadable" and row["score_margin"] is not None:
            raw_play = json.loads(before[key]["raw_json"])
            assert row["score_margin"] == int(raw_play["homeScore"]) - int(
                raw_play["awayScore"]
            )
