"""Team ratings adjusted for strength of schedule.

Both ratings solve one equation per team, and each equation involves the team's opponents. The
number of teams grows with the data, so the ratings stay in a DataFrame throughout: each solver step
joins them to the pairings and aggregates by team.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopline.functions import named_columns
from hoopline.operators.skew import Slices
from hoopline.operators.teams import compute_pairings
from hoopline.storage import checkpoint, scratch_tables

MAX_PASSES = 1000
_SAFE_STEP_SIZE = 0.8


class NotConvergedError(RuntimeError):
    """Raised when the ratings do not converge to the requested tolerance."""


@dataclass(frozen=True)
class _RatingEquations:
    """SQL terms of the per-team equation ``prior + sum(gap) = 0``, over ``rating`` and ``other``.

    Each slope is the term's negated derivative with respect to the team's own rating. A team's
    residual is normalized by ``1 + sum(weight)``, and each rating update is clipped to ``max_move``.
    """

    gap: str
    gap_slope: str
    prior: str
    prior_slope: str
    weight: str
    max_move: str = "double('inf')"


def _sigmoid_sql(logit: str) -> str:
    return f"(1 / (1 + exp(-({logit}))))"


_MARGIN_EQUATIONS = _RatingEquations(
    gap="total_margin - meetings * (rating - other)",
    gap_slope="meetings",
    prior="-rating",
    prior_slope="1",
    weight="meetings",
)

# Bradley-Terry on log strengths. The prior is one win and one loss against strength 1.
_WIN_EQUATIONS = _RatingEquations(
    gap=f"wins - meetings * {_sigmoid_sql('rating - other')}",
    gap_slope=f"meetings * {_sigmoid_sql('rating - other')} * {_sigmoid_sql('other - rating')}",
    prior=f"1 - 2 * {_sigmoid_sql('rating')}",
    prior_slope=f"2 * {_sigmoid_sql('rating')} * {_sigmoid_sql('-rating')}",
    weight="wins",
    max_move="1",
)


class _BarzilaiBorweinSolver:
    """Diagonally preconditioned gradient solver with Barzilai-Borwein (1988) step sizes.

    Plain fixed-point iteration needs a number of steps proportional to the games per team; these
    step sizes reduce that to about its square root. Each pass takes two such steps and a
    conservative one to damp overshoot, then materializes the ratings, checks convergence and
    estimates the next step size.
    """

    def __init__(
        self,
        pairs: DataFrame,
        equations: _RatingEquations,
        store: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.equations, self.store = equations, store
        self.pairs = store(pairs)
        self.by_team = Slices.of(self.pairs, ["team"], ["opponent"])
        self.by_opponent = Slices.of(self.pairs, ["opponent"], ["team"])

    def solve(self, tolerance: float) -> DataFrame:
        """Return each team's ``rating``, ``games``, ``wins``, ``total_margin`` and ``total_other``."""
        initial_pairs = self.pairs.select(
            "*", *named_columns(rating="0D", other="0D", move="0D", earlier="0D")
        )
        teams = self.store(self._evaluate(initial_pairs))
        step = _SAFE_STEP_SIZE
        for _ in range(MAX_PASSES):
            progress = teams.selectExpr(
                "coalesce(max(abs(error) / weight), 0) AS worst",
                "try_divide(sum(move * move * slope), sum(move * (earlier - error))) AS step",
            ).first()
            if progress.worst <= tolerance:
                return teams
            step = progress.step or step
            for step_size in (step, step, _SAFE_STEP_SIZE):
                teams = self._evaluate(self._moved(teams, step_size))
            teams = self.store(teams)
        raise NotConvergedError(
            f"Ratings are off by {progress.worst} after {MAX_PASSES} passes"
        )

    def _moved(self, teams: DataFrame, step: float) -> DataFrame:
        """Apply one gradient step and join both teams' updated ratings to the pairings."""
        max_delta = self.equations.max_move
        delta = f"greatest(-{max_delta}, least({max_delta}, {step!r}D * error / slope))"
        team_ratings = teams.selectExpr(
            "team",
            f"rating + {delta} AS rating",
            f"{delta} AS move",
            "error AS earlier",
        )
        opponent_ratings = team_ratings.selectExpr(
            "team AS opponent", "rating AS other"
        )
        return self.by_team.join(
            self.by_opponent.join(self.pairs, opponent_ratings), team_ratings
        )

    def _evaluate(self, rated_pairs: DataFrame) -> DataFrame:
        """Compute each team's residual (``error``) from the ratings joined to the pairings."""
        equations = self.equations
        aggregates = named_columns(
            error=f"{equations.prior} + sum({equations.gap})",
            slope=f"{equations.prior_slope} + sum({equations.gap_slope})",
            weight=f"1 + sum({equations.weight})",
            games="sum(meetings)",
            wins="sum(wins)",
            total_margin="sum(total_margin)",
            total_other="sum(meetings * other)",
        )
        return rated_pairs.groupBy("team", "rating", "move", "earlier").agg(*aggregates)


def _solve_ratings(
    pairs: DataFrame, equations: _RatingEquations, tolerance: float
) -> DataFrame:
    with scratch_tables(pairs.sparkSession) as store:
        return checkpoint(
            _BarzilaiBorweinSolver(pairs, equations, store).solve(tolerance)
        )


def fit_margin_ratings(results: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Fit team ratings in points: ``rating = sum(own margin + opponent's rating) / (games + 1)``.

    The extra game regularizes teams with few results towards 0 and makes the solution unique.
    Every team's equation holds to within ``tolerance`` points.
    """
    return _solve_ratings(
        compute_pairings(results), _MARGIN_EQUATIONS, tolerance
    ).selectExpr(
        "team",
        "games",
        "total_margin / games AS avg_margin",
        "rating",
        "total_other / games AS schedule_strength",
    )


def fit_win_strengths(results: DataFrame, tolerance: float = 0.0018) -> DataFrame:
    """Fit Bradley-Terry strengths on decided games: ``s`` beats ``o`` with probability ``s / (s + o)``.

    A prior of one win and one loss against strength 1 keeps an unbeaten team's strength finite.
    Expected wins match actual wins to within the relative ``tolerance``.
    """
    decided_pairs = (
        compute_pairings(results)
        .selectExpr("* EXCEPT (meetings)", "wins + defeats AS meetings")
        .filter("meetings > 0")
    )
    ratings = _solve_ratings(decided_pairs, _WIN_EQUATIONS, tolerance)
    return ratings.selectExpr("team", "games", "wins", "exp(rating) AS strength")
