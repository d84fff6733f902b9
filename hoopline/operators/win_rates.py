"""Empirical win probabilities from historical games, used as model-free baselines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from hoopline.functions import named_columns
from hoopline.functions.basketball import (
    IS_ELIGIBLE,
    PERIOD_SECONDS,
    PLAY_ORDER,
    REGULATION_PERIODS,
)
from hoopline.functions.ordered import last_by
from hoopline.operators.features import home_wins
from hoopline.session import create_local_df

# State grid for backward induction: one step every four minutes, with margins clamped to 20 points.
STEP_SECONDS = 240
LAST_STEP = REGULATION_PERIODS * PERIOD_SECONDS // STEP_SECONDS
MARGIN_LIMIT = 20


def compute_empirical_win_rates(plays: DataFrame) -> DataFrame:
    """Compute the home win rate per (minutes left, margin) state, counting a game once per state."""
    minutes_left = "CAST(floor(seconds_remaining / 60) AS INT)"
    return (
        plays.filter(IS_ELIGIBLE)
        .groupBy("game_id", *named_columns(minutes_left=minutes_left), "score_margin")
        .agg(*named_columns(plays="count(*)"))
        .join(home_wins(plays), "game_id")
        .groupBy("minutes_left", "score_margin")
        .agg(
            *named_columns(
                plays="sum(plays)",
                games="count(*)",
                home_wins="sum(home_win)",
                home_win_rate="avg(home_win)",
            )
        )
    )


def count_margin_transitions(plays: DataFrame) -> DataFrame:
    """Count games per transition from ``margin`` at a step to ``next_margin`` at ``step - 1``.

    A game's margin at a step is that of its last eligible play with at least that much time left.
    """

    def build_margin_expr(step: int) -> str:
        last_margin = last_by(
            "score_margin", PLAY_ORDER, f"seconds_remaining >= {step * STEP_SECONDS}"
        )
        return f"greatest(-{MARGIN_LIMIT}, least({MARGIN_LIMIT}, coalesce({last_margin}, 0)))"

    margins_expr = (
        f"array({', '.join(build_margin_expr(step) for step in range(LAST_STEP + 1))})"
    )
    return (
        plays.filter(IS_ELIGIBLE)
        .groupBy("game_id")
        .agg(*named_columns(path=margins_expr))
        .selectExpr("path", "posexplode(path) AS (step, margin)")
        .groupBy("step", "margin", *named_columns(next_margin="get(path, step - 1)"))
        .agg(*named_columns(games="count(*)"))
    )


def build_state_win_table(plays: DataFrame) -> DataFrame:
    """Compute the home win probability per (step, margin) by backward induction from final margins.

    The grid has at most 13 * 41 * 41 distinct transitions regardless of the number of games, so
    Spark counts them and the recurrence runs over the collected counts on the driver.
    """
    game_counts: Counter[tuple[int, int]] = Counter()
    expected_wins: Counter[tuple[int, int]] = Counter()
    for step, margin, next_margin, count in sorted(
        count_margin_transitions(plays).collect()
    ):
        next_state = (step - 1, next_margin)
        win_probability = (
            float(margin > 0)
            if step == 0
            else expected_wins[next_state] / game_counts[next_state]
        )
        game_counts[step, margin] += count
        expected_wins[step, margin] += count * win_probability
    return create_local_df(
        plays.sparkSession,
        [
            (*state, count, expected_wins[state] / count)
            for state, count in game_counts.items()
        ],
        {
            "step": "int",
            "margin": "int",
            "games": "bigint",
            "home_win_probability": "double",
        },
    )
