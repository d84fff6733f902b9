"""Tests for team standings, rating equations and schedule groups (connected components)."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import fmean

import pytest

from hoopline.operators import ratings, schedule, teams
from hoopline.session import create_local_df
from tests.support import collect_by_key

RESULT_COLUMNS = {
    "game_id": "string",
    "game_date": "timestamp",
    "home_team_abbrev": "string",
    "away_team_abbrev": "string",
    "home_score_final": "int",
    "away_score_final": "int",
}


def make_results_df(spark, games):
    return create_local_df(
        spark, [(n, None, *game) for n, game in enumerate(games)], RESULT_COLUMNS
    )


def test_ties_and_unplayed_games_count_as_losses_for_both_teams(spark):
    games = [
        ("A", "B", 100, 95),
        ("B", "A", 90, 90),
        ("A", "C", None, None),
        ("D", "D", 9, 1),
    ]
    standings_df = teams.compute_standings(make_results_df(spark, games)).orderBy(
        "position"
    )
    assert [tuple(row) for row in standings_df.collect()] == [
        ("D", 1, 2, 1, 1, 0.5, 5.0, 5.0, 0.0, 0),
        ("A", 2, 3, 1, 2, 1 / 3, 95.0, 92.5, 2.5, 2),
        ("B", 3, 2, 0, 2, 0.0, 92.5, 95.0, -2.5, 2),
        ("C", 4, 1, 0, 1, 0.0, None, None, None, 0),
    ]


@pytest.fixture(scope="module")
def season():
    """Return games for a small league, an unbeaten touring team and an isolated pair.

    Also includes invalid and unplayed games, which the ratings must exclude.
    """
    rng = random.Random(1)
    league_games = [
        (*rng.sample("ABCDE", 2), rng.randint(80, 90), rng.randint(80, 90))
        for _ in range(25)
    ]
    tour_games = [("tour", opponent, 110, 80) for opponent in "ABCDE"]
    isolated_games = [("x", "y", 70, 60), ("y", "x", 60, 60)]
    return (
        league_games
        + tour_games
        + isolated_games
        + [("A", "A", 9, 1), ("A", None, 9, 1), ("A", "idle", None, None)]
    )


def get_margins_by_team(games):
    margins_by_team = defaultdict(list)
    for home, away, home_score, away_score in games:
        if away not in (None, home) and home_score is not None:
            margins_by_team[home].append((away, home_score - away_score))
            margins_by_team[away].append((home, away_score - home_score))
    return margins_by_team


def test_margin_ratings_satisfy_rating_equations(spark, season):
    ratings_by_team = collect_by_key(
        ratings.fit_margin_ratings(make_results_df(spark, season)), "team"
    )
    margins_by_team = get_margins_by_team(season)
    assert set(ratings_by_team) == set(margins_by_team)
    for team, games in margins_by_team.items():
        opponent_ratings = [
            ratings_by_team[opponent]["rating"] for opponent, _ in games
        ]
        margins = [margin for _, margin in games]
        row = ratings_by_team[team]
        assert row["rating"] == pytest.approx(
            sum(margins + opponent_ratings) / (len(games) + 1), abs=0.01
        )
        assert (row["games"], row["avg_margin"]) == (
            len(games),
            pytest.approx(fmean(margins)),
        )
        assert row["schedule_strength"] == pytest.approx(fmean(opponent_ratings))


def test_win_strengths_reproduce_observed_wins(spark, season):
    ratings_by_team = collect_by_key(
        ratings.fit_win_strengths(make_results_df(spark, season)), "team"
    )
    for team, games in get_margins_by_team(season).items():
        opponent_strengths = [
            ratings_by_team[opponent]["strength"]
            for opponent, margin in games
            if margin
        ]
        wins, strength = (
            sum(margin > 0 for _, margin in games),
            ratings_by_team[team]["strength"],
        )
        expected_wins = sum(
            strength / (strength + other) for other in [*opponent_strengths, 1, 1]
        )
        assert (ratings_by_team[team]["games"], ratings_by_team[team]["wins"]) == (
            len(opponent_strengths),
            wins,
        )
        assert expected_wins == pytest.approx(wins + 1, rel=0.002)


def test_ratings_without_results_are_empty(spark):
    assert ratings.fit_margin_ratings(
        make_results_df(spark, [("A", "B", None, None)])
    ).isEmpty()


def test_raises_when_ratings_do_not_converge(spark, season, monkeypatch):
    monkeypatch.setattr(ratings, "MAX_PASSES", 1)
    with pytest.raises(ratings.NotConvergedError):
        ratings.fit_margin_ratings(make_results_df(spark, season))


def test_schedule_groups_connect_teams_across_long_paths(spark, either_slicing):
    chain_edges = [(f"t{n:03}", f"t{n + 1:03}") for n in range(60)]
    chain_edges += [("t000", f"t{n:03}") for n in range(2, 22)]
    other_edges = [
        ("b", "a"),
        ("a", "b"),
        (None, "a"),
        ("solo", "solo"),
        ("alone", None),
        (None, None),
    ]
    games_df = make_results_df(
        spark, [(*edge, None, None) for edge in chain_edges + other_edges]
    )
    assert {
        row.team: row[1:] for row in schedule.find_schedule_groups(games_df).collect()
    } == {
        **{f"t{n:03}": ("t000", 61, 80) for n in range(61)},
        **dict.fromkeys("ab", ("a", 2, 3)),
        "solo": ("solo", 1, 1),
        "alone": ("alone", 1, 1),
    }
