"""Tests for game statistics and dashboard tables against hand-computed results."""

from __future__ import annotations

import pytest

from hoopline.operators import audits, games, plays, predictions, season
from hoopline.operators.features import game_labels
from hoopline.schemas import GAMES, PLAYS, PREDICTIONS, TRAINING_RUNS
from tests.support import (
    june_timestamp,
    collect_by_key,
    make_play,
    collect_dicts,
    table,
)


def test_game_stats_computes_leads_and_winner(spark, either_slicing):
    # Score margins in play order -> (lead changes, largest home lead, largest away lead, winner).
    cases = {
        (2, -1, 1): (2, 2, 1, "Home"),
        (2, 0, -2): (0, 2, 2, "Away"),
        (2, *[None] * 9, -1, None): (1, 2, 1, "Away"),
        (2, 5, 3): (0, 5, 2, "Home"),
        (-2, -5, -3): (0, -2, 5, "Away"),
        (2, 0): (0, 2, 0, "Away"),
        (1, -1) * 7: (13, 1, 1, "Away"),
        (None,): (None, None, None, None),
        (): (None, None, None, None),
    }
    rows = [
        make_play(str(margins), i, None if margin is None else 50 + margin, 50)
        for margins in cases
        for i, margin in enumerate(margins)
    ]
    stats_df = games.game_stats(
        table(spark, GAMES, [{"game_id": str(margins)} for margins in cases]),
        table(spark, PLAYS, rows),
        table(spark, PREDICTIONS, []),
    )
    actual = collect_by_key(stats_df, "game_id")
    columns = ["lead_changes", "largest_home_lead", "largest_away_lead", "winner"]
    assert {
        case: tuple(actual[str(case)][name] for name in columns) for case in cases
    } == cases
    assert actual["(None,)"]["total_plays"] is None
    assert actual["(2, 0)"]["scored_plays"] == 0


@pytest.fixture
def scored_game(spark):
    """Return plays and predictions where models a and b tie for the latest prediction.

    Model a ties through an orphaned prediction (no matching play) and has not scored p2.
    """
    play_rows = [
        make_play("g", i, i, 0, updated_at=june_timestamp(i)) for i in (1, 2, 3)
    ]
    scores = [
        ("a", "p1", 0.25, 2),
        ("a", "p3", 0.75, 2),
        ("a", "vanished", 1.0, 5),
        ("b", "p2", 0.0, 5),
    ]
    prediction_rows = [
        dict(
            zip(
                PREDICTIONS.columns,
                ("g", play_id, model, probability, june_timestamp(day)),
            )
        )
        for model, play_id, probability, day in scores
    ]
    return table(spark, PLAYS, play_rows), table(spark, PREDICTIONS, prediction_rows)


def test_play_log_does_not_fall_back_to_older_model(scored_game):
    play_log_df = plays.play_log(*scored_game).orderBy("position")
    assert [
        (row.model_path, row.home_win_probability) for row in play_log_df.collect()
    ] == [
        ("a", 0.25),
        ("a", None),
        ("a", 0.75),
    ]


def test_orphaned_predictions_affect_model_selection_but_not_probability(scored_game):
    (latest,) = collect_dicts(predictions.get_latest_probability(*scored_game))
    assert list(latest.values()) == ["g", 2, "a", june_timestamp(5), "p3", 3, 0.75]
    (trajectory,) = predictions.summarize_probability_trajectory(*scored_game).collect()
    assert (trajectory.win_probability_swing, trajectory.scored_plays) == (0.5, 2)


def test_backlog_counts_unscored_and_stale_plays(scored_game):
    assert [
        tuple(row) for row in predictions.find_scoring_backlog(*scored_game).collect()
    ] == [("g", "a", 3, 1, 1)]


def test_null_clock_on_last_play_causes_label_winner_mismatch(spark):
    rows = [
        make_play("g", 1, 98, 99),
        make_play("g", 2, 100, 99, seconds_remaining=None),
    ]
    (game,) = game_labels(table(spark, PLAYS, rows)).collect()
    assert (game.label_play_id, game.home_win, game.winner) == ("p1", 0, "Home")
    assert game.disagrees


def test_game_cards_use_placeholders_for_missing_values(spark):
    game_rows = [
        {"game_id": "bare", "short_name": "", "status": ""},
        {
            "game_id": "g",
            "short_name": "B @ A",
            "game_date": june_timestamp(3),
            "home_team_abbrev": "A",
        },
    ]
    stats_df = games.game_stats(
        table(spark, GAMES, game_rows),
        table(spark, PLAYS, [make_play("g", 1, 2**31 - 1, 95)]),
        table(spark, PREDICTIONS, []),
    )
    cards = collect_by_key(season.game_cards(stats_df), "game_id")
    assert list(cards["bare"].values())[1:] == [
        "bare",
        "unknown",
        "Unknown date",
        "bare - Unknown date",
        *["n/a"] * 5,
    ]
    assert cards["g"]["picker_label"] == "B @ A - Jun 3, 2025 - 95-2147483647"
    assert cards["g"]["score_text"] == "n/a 95 - A 2147483647"


def test_empty_warehouse_returns_overview_and_kpi_rows(spark):
    empty_dfs = [
        table(spark, spec, []) for spec in (GAMES, PLAYS, PREDICTIONS, TRAINING_RUNS)
    ]
    assert tuple(audits.warehouse_overview(*empty_dfs[:3]).first()) == (
        0,
        0,
        0,
        0,
        None,
    )
    assert tuple(season.compute_season_kpis(*empty_dfs).first()) == (
        0,
        0,
        None,
        None,
        None,
    )
