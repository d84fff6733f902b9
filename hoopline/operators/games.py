"""Game-level aggregates: results, leads and win probability trajectories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hoopline.functions import basketball, named_columns
from hoopline.functions.basketball import HAS_SCORE, PLAY_ORDER
from hoopline.functions.numbers import safe_abs
from hoopline.functions.ordered import first_by, last_by
from hoopline.operators.plays import build_game_slices, scored_plays
from hoopline.operators.predictions import (
    build_trajectory_aggregates,
    summarize_probability_trajectory,
)
from hoopline.operators.skew import Slices
from hoopline.storage import checkpoint

HEADER_COLUMNS = (
    "game_id",
    "game_date",
    "short_name",
    "status",
    "home_team_abbrev",
    "away_team_abbrev",
)

# Leads use the stored margin, which is ignored unless the play has both scores.
_HOME_LEAD = f"IF({HAS_SCORE}, score_margin, NULL)"
_FINAL_MARGIN = basketball.margin("home_score_final", "away_score_final")


def final_score_aggregates(order_by: Sequence[str] = PLAY_ORDER) -> dict[str, str]:
    """Build aggregate expressions for a game's last recorded score, null if there is none."""
    final_score = last_by("struct(home_score, away_score)", order_by, HAS_SCORE)
    return {
        "home_score_final": f"{final_score}.home_score",
        "away_score_final": f"{final_score}.away_score",
    }


def final_scores(plays: DataFrame) -> DataFrame:
    """Return ``home_score_final`` and ``away_score_final`` for every game that has a score."""
    return (
        plays.filter(HAS_SCORE)
        .groupBy("game_id")
        .agg(*named_columns(**final_score_aggregates()))
    )


def with_play_totals(
    games: DataFrame, plays: DataFrame, counts: Mapping[str, str], **aggregates: str
) -> DataFrame:
    """Add each game's play count for every condition in ``counts``, plus any ``aggregates``."""
    count_exprs = {name: f"count_if({condition})" for name, condition in counts.items()}
    per_game = plays.groupBy("game_id").agg(*named_columns(**count_exprs, **aggregates))
    return games.join(per_game, "game_id", "left").fillna(0, list(counts))


def summarize_leads(plays: DataFrame, slices: Slices, **aggregates: str) -> DataFrame:
    """Return each game's play count, lead changes, largest leads and any extra ``aggregates``.

    Leads are the extremes of the margin and are not clamped: if the home team always trailed, its
    largest lead is negative, and if the away team never led, its largest lead equals the home
    team's smallest.
    """
    return (
        slices.scan(plays, previous={"previous_lead": _HOME_LEAD})
        .groupBy("game_id")
        .agg(
            *named_columns(
                total_plays="count(*)",
                lead_changes=f"count_if({basketball.lead_changed('previous_lead', _HOME_LEAD)})",
                largest_home_lead=f"max({_HOME_LEAD})",
                largest_away_lead=safe_abs(f"min({_HOME_LEAD})"),
                **aggregates,
            )
        )
    )


def _attach_stats(games: DataFrame, summary: DataFrame) -> DataFrame:
    stats = summary.filter("home_score_final IS NOT NULL").selectExpr(
        "game_id",
        "home_score_final",
        "away_score_final",
        f"{basketball.winner('home_score_final', 'away_score_final')} AS winner",
        "CAST(home_score_final AS BIGINT) + away_score_final AS total_score",
        f"{_FINAL_MARGIN} AS final_margin",
        f"{safe_abs(_FINAL_MARGIN)} AS abs_final_margin",
        "opening_home_win_probability",
        "final_home_win_probability",
        "win_probability_swing",
        "lead_changes",
        "largest_home_lead",
        "largest_away_lead",
        "coalesce(scored_plays, 0) AS scored_plays",
        "total_plays",
    )
    return games.selectExpr(*HEADER_COLUMNS).join(stats, "game_id", "left")


def game_stats(games: DataFrame, plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return every game with its fourteen statistics, all null if none of its plays has a score."""
    slices = build_game_slices(plays)
    scored = scored_plays(
        plays, predictions, slices, "home_score", "away_score", "score_margin"
    )
    trajectory_aggs = build_trajectory_aggregates("home_win_probability", PLAY_ORDER)
    return _attach_stats(
        games,
        summarize_leads(scored, slices, **final_score_aggregates(), **trajectory_aggs),
    )


def game_stats_from_scored_plays(
    games: DataFrame, plays: DataFrame, order_by: Sequence[str] = PLAY_ORDER
) -> DataFrame:
    """Compute ``game_stats`` from plays that include ``home_win_probability``, as in a snapshot."""
    plays = plays.filter("game_id IS NOT NULL")
    summary = summarize_leads(
        plays,
        Slices.of(plays, ["game_id"], order_by),
        **final_score_aggregates(order_by),
        **build_trajectory_aggregates("home_win_probability", order_by),
    )
    # Game records can have any number of duplicates, which skews the join. Spark splits skewed
    # joins automatically, but only if the other side is not an unmaterialized aggregate.
    return _attach_stats(games, checkpoint(summary))


def game_swings(
    games: DataFrame, plays: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return every game with only the swing from ``game_stats``, which avoids sorting the plays."""
    games_with_score = plays.filter(HAS_SCORE).select("game_id").distinct()
    swings = summarize_probability_trajectory(plays, predictions).join(
        games_with_score, "game_id"
    )
    return games.selectExpr(*HEADER_COLUMNS).join(
        swings.select("game_id", "win_probability_swing"), "game_id", "left"
    )


def comeback_wins(plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return comeback wins with the winner's largest deficit and lowest win probability."""

    def build_max_deficit_sql(team_score: str, opponent_score: str) -> str:
        deficit = f"CAST({opponent_score} AS BIGINT) - {team_score}"
        return first_by(
            f"struct({deficit} AS deficit, play_id)", [f"-({deficit})", *PLAY_ORDER]
        )

    home_won = "home_score_final > away_score_final"
    return (
        plays.filter(HAS_SCORE)
        .groupBy("game_id")
        .agg(
            *named_columns(
                **final_score_aggregates(),
                home_low=build_max_deficit_sql("home_score", "away_score"),
                away_low=build_max_deficit_sql("away_score", "home_score"),
            )
        )
        .selectExpr("*", f"IF({home_won}, home_low, away_low) AS low")
        .filter("home_score_final != away_score_final AND low.deficit > 0")
        .join(summarize_probability_trajectory(plays, predictions), "game_id", "left")
        .select(
            "game_id",
            *named_columns(
                winner=basketball.winner("home_score_final", "away_score_final"),
                largest_deficit="try_cast(low.deficit AS INT)",
                deficit_play_id="low.play_id",
                lowest_win_probability=(
                    f"IF({home_won}, lowest_home_win_probability, 1 - highest_home_win_probability)"
                ),
            ),
        )
    )
