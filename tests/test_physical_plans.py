"""Tests for the physical plan properties that determine how the queries scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from hoopline import storage
from hoopline.operators import skew
from hoopline.operators.features import trainable_games
from hoopline.operators.predictions import find_scoring_backlog
from hoopline.operators.skew import SLICE_COLUMN, SLICE_ROWS_SETTING
from hoopline.operators.splits import split_games
from hoopline.plans import games, health, learning
from hoopline.schemas import PLAYS, PREDICTIONS, SCOREBOARDS, SUMMARIES
from hoopline.sources.feed import make_replay_feed
from hoopline.sources.keyed_table import KeyedTable
from hoopline.sources.landing import Landing
from hoopline.sources.tables import read_table
from hoopline.sources.warehouse import Warehouse
from tests.support import (
    june_timestamp,
    make_play,
    make_scoreboard,
    make_summary,
    table,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables: small slices and no automatic broadcasts."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "query", [games.game_stats, games.play_log, health.play_quality_audit]
)
def test_play_windows_are_partitioned_by_slice(large, data_dir, plan_of, query):
    plan = plan_of(query(large, data_dir))
    window_specs = re.findall(r"windowspecdefinition\(([^(]*sequence_number)", plan)
    assert window_specs and all(
        SLICE_COLUMN in window_spec for window_spec in window_specs
    )
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition|raw_json", plan)


def test_play_features_avoid_shuffle_and_push_down_filters(large, data_dir, plan_of):
    plan = plan_of(learning.play_features(large, data_dir, game_id="7"))
    assert "Exchange" not in plan
    assert "EqualTo(game_id,7)" in plan and "IsNotNull(seconds_remaining)" in plan
    assert "text" not in re.search("ReadSchema: .*", plan).group()


@pytest.mark.parametrize(
    "query",
    [
        games.game_stats,
        games.game_timelines,
        games.turning_points,
        games.play_type_impact,
        games.lead_change_plays,
    ],
)
def test_sliced_windows_do_not_recompute_their_input(large, data_dir, plan_of, query):
    assert not re.search(
        "play_by_play|model_predictions", plan_of(query(large, data_dir))
    )


def test_read_near_pushes_down_key_ranges_of_changed_games(
    spark, small_data_dir, tmp_path, plan_of
):
    warehouse = Warehouse(spark, str(tmp_path)).import_tables(small_data_dir, PLAYS)
    changed_games_df = spark.range(7, 10, 2).selectExpr("CAST(id AS STRING) AS game_id")
    pushed_filters = re.search(
        "PushedFilters: .*", plan_of(warehouse.plays.read_near(changed_games_df))
    ).group()
    for game_id in (7, 9):
        assert (
            f"GreaterThanOrEqual(game_id,{game_id}),LessThanOrEqual(game_id,{game_id})"
            in pushed_filters
        )


def test_landing_read_prunes_partitions_by_date_or_event(spark, tmp_path, plan_of):
    landing_zone = Landing(spark, str(tmp_path))
    event_ids = ["400001", "400002", "x"]
    cases = {
        (SCOREBOARDS, "board_date", 20250601): [
            make_scoreboard(1, 1),
            make_scoreboard(2, 2),
        ],
        (SUMMARIES, "event_id", 40): [
            make_summary(n, event_id, {}) for n, event_id in enumerate(event_ids, 1)
        ],
    }
    for (spec, key, partition_value), rows in cases.items():
        landing_zone.deliver(spec, table(spark, spec, rows))
        result_df = landing_zone.read_for(
            spec, table(spark, spec, rows[:1]).select(key)
        )
        assert re.search(
            rf"PartitionFilters: .*section#\w+ IN \(null,{partition_value}\)",
            plan_of(result_df),
        )
        assert [row.fetch_id for row in result_df.collect()] == [1]


def test_top_n_limit_is_applied_before_shuffle(large, data_dir, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(games.turning_points(large, data_dir))
    )
    assert "TakeOrderedAndProject" in plan_of(
        health.recent_ingest_runs(large, data_dir)
    )


def test_work_folder_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_SETTING)
    assert storage.new_work_folder(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_work_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.new_work_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_split_labels_plays_without_shuffle(large, plan_of):
    plays_df = large.range(6_000).selectExpr(
        "CAST(least(id DIV 100, 20) AS STRING) AS game_id",
        "CAST(id AS STRING) AS play_id",
        "CAST(id AS INT) AS sequence_number",
        "4 AS period",
        "60 AS seconds_remaining",
        "CAST(id DIV 100 % 2 * 2 AS INT) AS home_score",
        "1 AS away_score",
        "home_score - away_score AS score_margin",
        "true AS scoring_play",
    )
    split = split_games(trainable_games(plays_df))
    split_dfs = [split.frame(plays_df, subset) for subset in ("train", "test")]
    assert not any("hashpartitioning" in plan_of(df) for df in split_dfs)
    assert [df.count() for df in split_dfs] == [split.train_rows, split.test_rows]


def test_upsert_scans_only_incoming_key_ranges_for_replaced_rows(
    large, tmp_path, plan_of, monkeypatch
):
    original_stage, plans = KeyedTable._stage, {}

    def spy_stage(keyed_table, change, df, name="incoming"):
        plans[name] = plan_of(df)
        return original_stage(keyed_table, change, df, name)

    plays_table = KeyedTable(large, PLAYS, str(tmp_path / "plays"), rows_per_file=4)
    plays_table.prepare(
        table(
            large, PLAYS, [make_play(game, n, 0, 0) for game in "abc" for n in range(6)]
        )
    )
    monkeypatch.setattr(KeyedTable, "_stage", spy_stage)
    plays_table.upsert(table(large, PLAYS, [make_play("b", n, 1, 0) for n in range(6)]))
    assert "GreaterThanOrEqual(game_id,b)" in plans["marks"]
    avg_scores_df = plays_table.read().groupBy("game_id").agg({"home_score": "avg"})
    assert (
        dict(avg_scores_df.collect()) == {"a": 0, "b": 1, "c": 0}
        and plays_table.read().count() == 18
    )


def test_replay_feed_filters_out_other_attempts_with_broadcast_semi_join(
    large, plan_of
):
    # The responses are synthetic.
    recorded_df = table(
        large, SUMMARIES, [make_summary(n, "e", f"body {n}", day=n) for n in (1, 2, 3)]
    )
    calls_df = large.range(2, 3).selectExpr("'e' AS key", "CAST(id AS INT) AS attempt")
    responses_df = make_replay_feed(recorded_df, "event_id", 4)(calls_df, 0)
    assert "BroadcastHashJoin LeftSemi" in plan_of(responses_df)
    assert [row.body for row in responses_df.collect()] == ["body 2"]


def test_scoring_backlog_joins_plays_only_for_possibly_stale_games(
    spark, either_slicing, monkeypatch
):
    # Day on which each play was scored, by game. The plays are updated on days 1, 2 and 3.
    scored_days = {
        "current": {"p1": 3, "p2": 3, "p3": 4},
        "live": {"p1": 1, "p2": 2, "p3": 3},
        "stale": {"p1": 2, "p2": 2, "p3": 2},
        "short": {"p1": 4},
        "swapped": {"p1": 4, "p2": 4, "vanished": 4},
        "unnamed": {"p1": 4, "p2": 4, "p3": 4, None: 4},
        "new": {},
    }
    rows = [
        make_play(game, n, 1, 0, updated_at=june_timestamp(n))
        for game in scored_days
        for n in (1, 2, 3)
    ]
    plays_df = table(spark, PLAYS, [*rows, make_play("unnamed", 4, 1, 0, play_id=None)])
    predictions = [
        (game, key, "m", 0.5, june_timestamp(day))
        for game in scored_days
        for key, day in scored_days[game].items()
    ]
    predictions.append(("short", "p2", "older", 0.5, june_timestamp(3)))
    predictions_df = table(
        spark, PREDICTIONS, [dict(zip(PREDICTIONS.columns, row)) for row in predictions]
    )
    original_join = type(plays_df).join
    joined_game_ids = set()

    def spy_join(left, right, on=None, how=None):
        if "play_id" in left.columns and "play_id" in right.columns:
            joined_game_ids.update(
                row.game_id for df in (left, right) for row in df.collect()
            )
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(plays_df), "join", spy_join)
    monkeypatch.setattr(
        skew, "_BROADCAST_GROUPS", skew.get_max_slice_rows(spark), raising=False
    )
    assert sorted(
        map(tuple, find_scoring_backlog(plays_df, predictions_df).collect())
    ) == [
        ("new", None, 3, 3, 0),
        ("short", "m", 3, 2, 0),
        ("stale", "m", 3, 0, 1),
        ("swapped", "m", 3, 1, 0),
        ("unnamed", "m", 4, 1, 0),
    ]
    assert joined_game_ids == scored_days.keys() - {"current", "new"}
