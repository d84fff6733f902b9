"""Tests for reports against hand-computed results for a small season with ties and nulls."""

from __future__ import annotations

import pytest

from hoopline.operators.season import GameFilter
from hoopline.plans import evaluation, games, health, learning, teams
from hoopline.schemas import GAMES, INGEST_RUNS, PLAYS, PREDICTIONS
from hoopline.sources.tables import get_table_path
from tests.support import june_timestamp, make_play, collect_dicts, table

END_OF_MAY = june_timestamp(1).replace(month=5, day=31, hour=23)


def make_game(game_id, home_team, away_team, game_date):
    return {
        "game_id": game_id,
        "home_team_abbrev": home_team,
        "away_team_abbrev": away_team,
        "game_date": game_date,
    }


def make_timed_play(
    game_id,
    sequence_number,
    home_score,
    away_score,
    seconds_remaining,
    clock_display,
    **overrides,
):
    return make_play(
        game_id,
        sequence_number,
        home_score,
        away_score,
        seconds_remaining=seconds_remaining,
        clock_display=clock_display,
        **overrides,
    )


def make_predictions(game_id, model_path, day, **probabilities):
    return [
        dict(
            zip(
                PREDICTIONS.columns,
                (game_id, play_id, model_path, probability, june_timestamp(day)),
            )
        )
        for play_id, probability in probabilities.items()
    ]


def make_run(run_id, day, source, status):
    return {
        "run_id": run_id,
        "started_at": june_timestamp(day),
        "source": source,
        "status": status,
    }


# Team A comes back from two equal deficits in game 1, ties game 2, and wins game 3 away.
SEASON_TABLES = {
    GAMES: [
        make_game("1", "A", "B", june_timestamp(1)),
        make_game("2", "A", "B", june_timestamp(1)),
        make_game("3", "B", "A", END_OF_MAY),
        make_game("4", "A", None, None),
    ],
    PLAYS: [
        make_timed_play(
            "1", 1, 0, 4, 600, "10:00", play_type_text="Shot", scoring_play=True
        ),
        make_timed_play(
            "1", 2, None, None, None, "5.1", play_type_text="Shot", scoring_play=True
        ),
        make_timed_play("1", 3, 2, 6, 301, "5:01", period=None),
        make_timed_play(
            "1",
            3,
            8,
            6,
            300,
            "5:09",
            play_id="p4",
            play_type_text="Shot",
            scoring_play=True,
        ),
        make_timed_play("1", 5, 8, 6, 10, "9.9"),
        make_timed_play("2", 1, 0, 4, 659, "10:59"),
        make_timed_play("2", 2, 4, 4, 0, "0:00"),
        make_timed_play("3", 1, 3, 0, None, None),
        make_timed_play("3", 2, 3, 9, None, None, score_margin=None),
    ],
    PREDICTIONS: [
        *make_predictions("1", "new", 2, p1=0.25, p2=0.5, p3=0.25, p4=0.75, p5=1.0),
        *make_predictions("1", "old", 1, p1=0.75, p2=0.0, p4=0.5),
        *make_predictions("2", "old", 1, p2=0.5),
    ],
    INGEST_RUNS: [
        make_run("b", 2, "2025-06-01,2025-06-01,2025-06-02", "success"),
        make_run("a", 2, "2025-06-01,2025-02-30, 2025-06-03", "running"),
        make_run("c", 1, "2025-06-02", "failed"),
        make_run("d", 3, "event_ids", "failed"),
    ],
}

EXPECTED_ROWS = {
    games.comeback_wins: [("1", "Home", 4, "p1", 0.25), ("3", "Away", 3, "p1", None)],
    games.turning_points: [
        ("1", 1, "p4", 3, "Shot", 0.25, 0.75, 0.5),
        ("1", 2, "p2", 2, "Shot", 0.25, 0.5, 0.25),
        ("1", 3, "p3", 3, None, 0.5, 0.25, -0.25),
    ],
    games.play_type_impact: [
        ("Shot", "early", 1, 1, 0, None, None),
        ("Shot", "late", 1, 1, 1, 0.5, 0.5),
        ("Shot", "unknown", 1, 1, 1, 0.25, 0.25),
        ("unknown", "early", 2, 0, 1, 0.25, 0.25),
        ("unknown", "late", 2, 0, 1, 0.25, 0.25),
        ("unknown", "unknown", 2, 0, 0, None, None),
    ],
    games.most_dramatic_games: [
        ("2025-05", 1, "3", None, 0, None, 6),
        ("2025-06", 1, "1", None, 1, 0.75, 2),
        ("2025-06", 2, "2", None, 0, 0.0, 0),
    ],
    teams.head_to_head: [("A", "B", 3, 2, 0, 1, 8 / 3, june_timestamp(1))],
    learning.empirical_win_rates: [
        (10, -4, 2, 2, 1, 0.5),
        (5, -4, 1, 1, 1, 1.0),
        (5, 2, 1, 1, 1, 1.0),
        (0, 2, 1, 1, 1, 1.0),
        (0, 0, 1, 1, 0, 0.0),
    ],
    learning.state_win_table: [
        (0, 2, 1, 1.0),
        (0, 0, 1, 0.0),
        (1, 2, 1, 1.0),
        (1, -4, 1, 0.0),
        (2, -4, 2, 0.5),
        *((step, 0, 2, 0.5) for step in range(3, 13)),
    ],
    evaluation.compare_models: [("new", "old", 2, 1, 0.3125, 0.15625, 0.375, 2)],
    health.days_to_reingest: [
        (june_timestamp(1).date(), 2, 1, 0, "a", june_timestamp(2), "running", True),
        (june_timestamp(2).date(), 2, 1, 1, "b", june_timestamp(2), "success", False),
    ],
    health.clock_formats: [
        ("9:9", 5, 0, 0, 0, 1),
        ("9.9", 2, 2, 1, 1, 0),
        ("none", 2, 2, 2, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("season"))
    for spec, rows in SEASON_TABLES.items():
        table(spark, spec, rows).coalesce(2).write.parquet(get_table_path(path, spec))
    return path


def assert_rows_equal(actual_df, expected_rows):
    assert sorted(
        (tuple(row.values()) for row in collect_dicts(actual_df)), key=str
    ) == sorted(expected_rows, key=str)


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_report_matches_expected_rows(spark, folder, query):
    assert_rows_equal(query(spark, folder), EXPECTED_ROWS[query])


def test_filters_keep_null_swings_only_when_no_minimum_is_set(spark, folder):
    filters = {
        1: GameFilter("A"),
        2: GameFilter(None, "May 2025"),
        3: GameFilter("B", None, 75),
    }
    assert_rows_equal(
        games.filter_games(spark, folder, filters).drop("game_date", "short_name"),
        [
            (1, "1", 1, 0.75),
            (1, "2", 2, 0.0),
            (1, "3", 3, None),
            (1, "4", 4, None),
            (2, "3", 1, None),
            (3, "1", 1, 0.75),
        ],
    )


def test_month_splits_distinguish_null_months_from_totals(spark, folder):
    assert_rows_equal(
        teams.team_month_splits(spark, folder).filter("team = 'A'").drop("team"),
        [
            ("2025-05", "away", 1, 1, 1.0, 6.0, 0),
            ("2025-05", "all", 1, 1, 1.0, 6.0, 0),
            ("2025-06", "home", 2, 1, 0.5, 1.0, 2),
            ("2025-06", "all", 2, 1, 0.5, 1.0, 2),
            ("unknown", "home", 1, 0, 0.0, None, 0),
            ("unknown", "all", 1, 0, 0.0, None, 0),
            ("all", "home", 3, 1, 1 / 3, 1.0, 2),
            ("all", "away", 1, 1, 1.0, 6.0, 0),
            ("all", "all", 4, 2, 0.5, 8 / 3, 2),
        ],
    )


def test_error_slices_count_eligible_plays_once_per_dimension(spark, folder):
    assert_rows_equal(
        evaluation.model_error_slices(spark, folder)
        .filter("model_path = 'new'")
        .drop("model_path"),
        [
            ("month", "2025-06", 4, 0.5625, 1.0, 0.296875),
            ("period", "4", 3, 2 / 3, 1.0, 0.625 / 3),
            ("period", "unknown", 1, 0.25, 1.0, 0.5625),
            ("phase", "early", 2, 0.25, 1.0, 0.5625),
            ("phase", "late", 2, 0.875, 1.0, 0.03125),
        ],
    )
