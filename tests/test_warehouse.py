"""Tests for keyed tables: upserts, deletes, constraints and crash recovery."""

from __future__ import annotations

import re
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hoopline.jobs.cleanup import delete_games
from hoopline.operators.audits import count_rows_per_game
from hoopline.schemas import GAMES, PLAYS, PREDICTIONS
from hoopline.sources.keyed_table import (
    ConstraintError,
    KeyedTable,
    IncompleteCommitError,
)
from hoopline.sources.warehouse import TABLES, Warehouse
from hoopline.storage import Folder
from tests.support import (
    SimulatedCrash,
    june_timestamp,
    collect_by_key,
    list_data_files,
    make_play,
    stop,
    table,
)


def games(spark, **statuses):
    rows = [
        {"game_id": game_id, "status": status} for game_id, status in statuses.items()
    ]
    return table(spark, GAMES, rows)


def read_game_statuses(games_table):
    return {
        game_id: row["status"]
        for game_id, row in collect_by_key(games_table.read(), "game_id").items()
    }


INITIAL_STATUSES = dict.fromkeys("abcdefgh", "old")


@pytest.fixture
def stored(spark, tmp_path):
    games_table = KeyedTable(spark, GAMES, str(tmp_path / "games"), rows_per_file=3)
    games_table.prepare(games(spark, **INITIAL_STATUSES).repartition(4, "game_id"))
    return games_table


def test_upsert_of_new_keys_only_appends_files(spark, stored):
    files_before = list_data_files(stored.path)
    assert stored.upsert(games(spark, x="new", y="new")) == 2
    assert files_before < list_data_files(stored.path)
    assert read_game_statuses(stored) == {**INITIAL_STATUSES, "x": "new", "y": "new"}


def test_upsert_of_existing_key_replaces_row_and_archives_old_file(spark, stored):
    files_before = list_data_files(stored.path)
    reopened_table = KeyedTable(spark, GAMES, stored.path, rows_per_file=1)
    reopened_table.upsert(games(spark, a=None))
    assert read_game_statuses(stored) == {**INITIAL_STATUSES, "a": None}
    (replaced_file,) = files_before - list_data_files(stored.path)
    assert len(list_data_files(stored.path)) == len(files_before)
    assert [file.name for file in Path(stored.path).glob("_replaced/*/part-*")] == [
        replaced_file.name
    ]
    assert [row.game_id for row in reopened_table.read("b").collect()] == ["b"]


def test_upsert_and_delete_rewrite_only_files_with_matching_keys(spark, tmp_path):
    def read_keys(file):
        return set(
            zip(*pq.read_table(file, columns=list(PLAYS.key)).to_pydict().values())
        )

    rows = [make_play("hot", number, 0, 0) for number in range(400)]
    rows += [
        make_play(f"{game:02}", number, 0, 0)
        for game in range(60)
        for number in range(10)
    ]
    plays_table = KeyedTable(spark, PLAYS, str(tmp_path), rows_per_file=50)
    plays_table.prepare(table(spark, PLAYS, rows).repartition(5))

    single_play_batch = [make_play("hot", 7, 2, 0)]
    multi_game_batch = [
        make_play(game, number, 2, 0)
        for game in ("03", "41", "new")
        for number in range(70)
    ]
    for batch, is_upsert in (
        (single_play_batch, True),
        (multi_game_batch, True),
        (single_play_batch, False),
    ):
        batch_keys = {(row["game_id"], row["play_id"]) for row in batch}
        keys_by_file = {
            file: read_keys(file) for file in list_data_files(plays_table.path)
        }
        batch_df = table(spark, PLAYS, batch)
        if is_upsert:
            plays_table.upsert(batch_df)
        else:
            plays_table.delete(batch_df.select(*PLAYS.key))
        replaced_files = keys_by_file.keys() - list_data_files(plays_table.path)
        assert (
            replaced_files
            == {file for file in keys_by_file if keys_by_file[file] & batch_keys}
            and len(replaced_files) <= 4
        )
        assert (
            max(len(read_keys(file)) for file in list_data_files(plays_table.path))
            <= 50
        )
    assert dict(plays_table.read().groupBy("home_score").count().collect()) == {
        0: 979,
        2: 210,
    }


def make_numbered_games_df(spark, id_range, status="old"):
    """Return one game per ID in ``id_range``, in range order across four partitions."""
    ids_df = spark.range(id_range.start, id_range.stop, id_range.step, 4)
    games_df = ids_df.selectExpr(
        "format_string('%06d', id) AS game_id", f"'{status}' AS status"
    )
    return games_df.withColumns(
        {name: F.lit(None) for name in GAMES.columns.keys() - games_df.columns}
    )


def get_ids_per_file(games_table):
    ids_per_file = (
        pq.read_table(file)["game_id"].to_pylist()
        for file in list_data_files(games_table.path)
    )
    return sorted(filter(None, ids_per_file))


def test_bulk_change_preserves_file_grouping_of_unchanged_rows(spark, tmp_path):
    games_table = KeyedTable(spark, GAMES, str(tmp_path), rows_per_file=200)
    games_table.prepare(make_numbered_games_df(spark, range(800)))
    unchanged_ids = [
        [game_id for game_id in file_ids if int(game_id) % 3]
        for file_ids in get_ids_per_file(games_table)
    ]
    games_table.upsert(make_numbered_games_df(spark, range(0, 900, 3), "new"))
    ids_after_upsert = get_ids_per_file(games_table)
    assert all(file_ids in ids_after_upsert for file_ids in unchanged_ids)

    games_table.delete(
        make_numbered_games_df(spark, range(0, 900, 5)).select("game_id")
    )
    assert read_game_statuses(games_table) == {
        f"{n:06}": "old" if n % 3 else "new"
        for n in range(900)
        if n % 5 and (n < 800 or not n % 3)
    }


def test_initial_load_shuffles_only_if_input_is_not_range_partitioned(spark, tmp_path):
    games_df = make_numbered_games_df(spark, range(399, -1, -1))
    range_input_table, hash_input_table = (
        KeyedTable(spark, GAMES, str(tmp_path / name), 100) for name in "ab"
    )
    range_input_table.prepare(games_df)
    hash_input_table.prepare(games_df.repartition(4, "game_id"))
    expected_ids = [f"{number:06}" for number in range(400)]
    assert [
        game_id
        for file_ids in get_ids_per_file(range_input_table)
        for game_id in reversed(file_ids)
    ] == expected_ids
    assert [
        game_id
        for file_ids in get_ids_per_file(hash_input_table)
        for game_id in file_ids
    ] == expected_ids


def test_read_near_prunes_most_unmatched_games_for_large_key_set(spark, tmp_path):
    games_table = KeyedTable(spark, GAMES, str(tmp_path))
    games_table.prepare(make_numbered_games_df(spark, range(1000)))
    even_games_df = make_numbered_games_df(spark, range(0, 200_000, 2), "new")
    candidate_ids = {
        int(row.game_id) for row in games_table.read_near(even_games_df).collect()
    }
    assert set(range(0, 1000, 2)) <= candidate_ids and len(candidate_ids) < 600
    games_table.upsert(even_games_df)
    assert dict(games_table.read().groupBy("status").count().collect()) == {
        "old": 500,
        "new": 100_000,
    }


def test_empty_or_invalid_input_leaves_table_unchanged(spark, stored):
    files_before = list_data_files(stored.path)
    assert stored.upsert(games(spark)) == 0
    with pytest.raises(ConstraintError, match="repeat"):
        stored.upsert(games(spark, a="x").union(games(spark, a="y")))
    with pytest.raises(ConstraintError, match="lack"):
        stored.upsert(table(spark, GAMES, [{"game_id": "z"}, {"status": "no key"}]))
    stored.prepare()
    assert list_data_files(stored.path) == files_before


def test_upsert_latest_keeps_latest_record_regardless_of_arrival_order(spark, stored):
    def upsert_and_read_status(status, day, fetch_id):
        row = {"game_id": "a", "status": status, "updated_at": june_timestamp(day)}
        updates_df = table(spark, GAMES, [row]).withColumn("fetch_id", F.lit(fetch_id))
        stored.upsert_latest(updates_df, "updated_at", "fetch_id")
        return read_game_statuses(stored)["a"]

    stored.upsert(
        table(spark, GAMES, [{"game_id": "a", "updated_at": june_timestamp(30)}])
    )
    assert upsert_and_read_status("first", day=2, fetch_id=5) == "first"
    files_before = list_data_files(stored.path)
    assert upsert_and_read_status("older", day=1, fetch_id=9) == "first"
    assert list_data_files(stored.path) == files_before
    assert (
        upsert_and_read_status("tied, later id", day=2, fetch_id=6) == "tied, later id"
    )


def test_crash_during_commit_loses_no_rows(spark, stored, monkeypatch):
    original_move = Folder.move

    def move_then_crash(*args):
        original_move(*args)
        stop()

    updates = {**dict.fromkeys("abcdefg", "new"), "x": "new"}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", move_then_crash)
        stored.upsert(games(spark, **updates))
    with pytest.raises(IncompleteCommitError):
        stored.read()

    stored.upsert(games(spark, a="newer"))
    stored.prepare()
    assert read_game_statuses(stored) == {**updates, "a": "newer", "h": "old"}


def test_commit_recovery_completes_despite_crash_after_every_file_move(
    spark, stored, monkeypatch
):
    original_move = Folder.move

    def move_one_then_crash(folder, names, target):
        for name in names:
            original_move(folder, [name], target)
            stop()

    updates = dict.fromkeys("auvwxyz", "new")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "_publish", stop)
        stored.upsert(games(spark, **updates))
    monkeypatch.setattr(Folder, "move", move_one_then_crash)
    recovery_attempts = 0
    while any(Path(stored.path).glob("_staging/*/_READY")):
        with suppress(SimulatedCrash):
            stored.prepare()
        recovery_attempts += 1
    assert recovery_attempts > 3
    assert read_game_statuses(stored) == {**INITIAL_STATUSES, **updates}


def test_compaction_merges_small_files_and_preserves_rows(spark, tmp_path):
    games_table = KeyedTable(spark, GAMES, str(tmp_path), rows_per_file=10)
    games_table.prepare(games(spark, **INITIAL_STATUSES))
    (large_file,) = list_data_files(games_table.path)
    for game_id in "xyz":
        games_table.upsert(games(spark, **{game_id: "old"}))
    assert (games_table.compact(), games_table.compact(max_small_files=1)) == (0, 3)
    assert len(list_data_files(games_table.path)) == 2 and large_file.exists()
    assert read_game_statuses(games_table) == dict.fromkeys("abcdefghxyz", "old")


def test_upsert_rejects_directory_with_unmanaged_data(spark, tmp_path):
    games(spark, a="old").write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="other data"):
        KeyedTable(spark, GAMES, str(tmp_path / "plain")).upsert(games(spark, a="new"))


def test_prepare_archives_plays_table_with_legacy_schema_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    legacy_df = table(
        spark, PLAYS, [make_play("1", 1, 0, 0), make_play("1", 2, 2, 0)]
    ).drop("sequence_number")
    legacy_df.write.parquet(warehouse.plays.path)
    warehouse.prepare()
    files_before = set(tmp_path.rglob("*"))
    warehouse.prepare()
    assert set(tmp_path.rglob("*")) == files_before

    inventory = collect_by_key(warehouse.inventory(), "table_kind")
    legacy_entry = inventory.pop("play_by_play_legacy")
    assert re.fullmatch(r"play_by_play_legacy_\d{14}", legacy_entry["table_name"])
    assert (legacy_entry["row_count"], legacy_entry["column_names"]) == (
        2,
        sorted(legacy_df.columns),
    )
    assert {
        kind: (row["row_count"], row["column_names"]) for kind, row in inventory.items()
    } == {spec.name: (0, sorted(spec.columns)) for spec in TABLES}


def test_cascading_delete_keeps_orphans_and_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    def make_prediction(game_id, play_id):
        values = {
            "model_path": "m",
            "home_win_probability": 0.5,
            "scored_at": june_timestamp(1),
        }
        return {"game_id": game_id, "play_id": play_id, **values}

    warehouse = Warehouse(spark, str(tmp_path), rows_per_file=1)
    warehouse.games.prepare(games(spark, gone="CANCELED", kept=None))
    plays = [make_play(game_id, 1, 0, 0) for game_id in ("gone", "kept", "orphan")]
    warehouse.plays.prepare(table(spark, PLAYS, plays))
    predictions = [
        make_prediction("gone", "p1"),
        make_prediction("gone", "no such play"),
        make_prediction("kept", "p1"),
    ]
    warehouse.predictions.prepare(table(spark, PREDICTIONS, predictions))

    is_canceled = F.col("status") == "CANCELED"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse.plays, "delete", stop)
        delete_games(warehouse, is_canceled)
    delete_games(warehouse, is_canceled)

    row_counts_df = count_rows_per_game(
        *(keyed_table.read() for keyed_table in warehouse.tables[:3])
    )
    assert sorted(map(tuple, row_counts_df.collect())) == [
        ("gone", 0, 0, 1),
        ("kept", 1, 1, 1),
        ("orphan", 0, 1, 0),
    ]


@pytest.mark.parametrize("rows_per_file", [2, 100])
def test_model_scoped_upsert_validates_against_same_model_rows_only(
    spark, tmp_path, monkeypatch, rows_per_file
):
    def make_predictions_df(model_paths, game_ids, probability):
        values = {
            "play_id": "p1",
            "home_win_probability": probability,
            "scored_at": june_timestamp(1),
        }
        rows = [
            {"game_id": g, "model_path": m, **values}
            for g in game_ids
            for m in model_paths
        ]
        return table(spark, PREDICTIONS, rows)

    def check_spy(keyed_table, incoming_df, existing_df, key_columns):
        check_calls.append((existing_df.count(), key_columns))
        return original_check(keyed_table, incoming_df, existing_df, key_columns)

    original_check = KeyedTable._check
    check_calls = []
    monkeypatch.setattr(KeyedTable, "_check", check_spy)
    predictions_table = KeyedTable(spark, PREDICTIONS, str(tmp_path), rows_per_file)
    predictions_table.prepare(make_predictions_df("xy", "abc", 0.1))
    assert (
        predictions_table.upsert(make_predictions_df("z", "ab", 0.2), model_path="z")
        == 2
    )
    assert (
        predictions_table.upsert(make_predictions_df("y", "bcd", 0.3), model_path="y")
        == 3
    )
    assert check_calls == [(0, ["game_id", "play_id"]), (2, ["game_id", "play_id"])]
    with pytest.raises(ConstraintError, match="repeat"):
        predictions_table.upsert(make_predictions_df("w", "aa", 0.4), model_path="w")
    rows_by_key = collect_by_key(predictions_table.read(), "model_path", "game_id")
    assert {
        "".join(key): row["home_win_probability"] for key, row in rows_by_key.items()
    } == {
        **dict.fromkeys(["xa", "xb", "xc", "ya"], 0.1),
        **dict.fromkeys(["za", "zb"], 0.2),
        **dict.fromkeys(["yb", "yc", "yd"], 0.3),
    }
