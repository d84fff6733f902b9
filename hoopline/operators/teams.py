"""Team win-loss records. Teams are identified by an exact match on their abbreviation.

The ``results`` input is a games table with ``home_score_final`` and ``away_score_final``, as built
by ``build_game_results`` or ``games.game_stats``. A win requires a strictly higher final score, so
ties and games without a score count as losses for both teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions import dates, named_columns
from hoopline.functions.basketball import CLOSE_GAME_POINTS
from hoopline.operators.games import final_scores
from hoopline.operators.skew import scan_in_order, add_trailing_mean

RECENT_FORM_GAMES = 10

_RECORD_AGGREGATES = {
    "games": "count(*)",
    "wins": "count_if(won)",
    "losses": "count_if(NOT won)",
    "win_pct": "count_if(won) / count(*)",
    "avg_points_for": "avg(points_for)",
    "avg_points_allowed": "avg(points_allowed)",
    "avg_margin": "avg(margin)",
    "close_games": f"count_if(abs(margin) <= {CLOSE_GAME_POINTS})",
}


def build_game_results(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Join each game to its final score, which is null if the game has none."""
    return games.join(final_scores(plays), "game_id", "left")


def unpivot_team_games(results: DataFrame) -> DataFrame:
    """Unpivot each game into a home row and an away row, dropping rows with a null team."""
    unpivot_expr = """stack(2,
        'home', home_team_abbrev, away_team_abbrev, home_score_final, away_score_final,
        'away', away_team_abbrev, home_team_abbrev, away_score_final, home_score_final
    ) AS (side, team, opponent, points_for, points_allowed)"""
    return (
        results.selectExpr("game_id", "game_date", unpivot_expr)
        .filter("team IS NOT NULL")
        .selectExpr(
            "*",
            "CAST(points_for AS BIGINT) - points_allowed AS margin",
            "coalesce(points_for > points_allowed, false) AS won",
        )
    )


def compute_standings(results: DataFrame) -> DataFrame:
    """Each team's record, ranked by winning share and then by mean margin."""
    records = (
        unpivot_team_games(results)
        .groupBy("team")
        .agg(*named_columns(**_RECORD_AGGREGATES))
    )
    rank_order = ["-win_pct", "avg_margin IS NULL", "-avg_margin", "team"]
    ranked = scan_in_order(records, [], rank_order, position="position")
    return ranked.selectExpr("team", "position", *_RECORD_AGGREGATES)


def build_game_log(results: DataFrame) -> DataFrame:
    """Number each team's games chronologically, with cumulative wins and a rolling mean margin."""
    numbered = scan_in_order(
        unpivot_team_games(results),
        ["team"],
        [*dates.oldest_first("game_date"), "game_id", "side"],
        position="game_number",
        running={"wins_so_far": "IF(won, 1, 0)"},
    )
    with_rolling_margin = add_trailing_mean(
        numbered,
        ["team"],
        "game_number",
        name="last10_margin",
        value="margin",
        length=RECENT_FORM_GAMES,
    )
    return with_rolling_margin.selectExpr(
        "game_id",
        "side",
        "team",
        "opponent",
        "game_date",
        "points_for",
        "points_allowed",
        "won",
        "game_number",
        "wins_so_far",
        "last10_margin",
    )


def compute_month_splits(results: DataFrame) -> DataFrame:
    """Aggregate each team's record by month and side, with subtotals and totals labelled ``all``."""
    metric_names = ["games", "wins", "win_pct", "avg_margin", "close_games"]
    grouping_sets = [
        ["team", "month", "side"],
        ["team", "month"],
        ["team", "side"],
        ["team"],
    ]
    return (
        unpivot_team_games(results)
        .selectExpr(
            "*", f"coalesce({dates.format_month_key('game_date')}, 'unknown') AS month"
        )
        .groupingSets(grouping_sets, "team", "month", "side")
        .agg(
            *named_columns(**{name: _RECORD_AGGREGATES[name] for name in metric_names})
        )
        .fillna("all", ["month", "side"])
    )


def compute_pairings(results: DataFrame) -> DataFrame:
    """Return each team's record against each opponent, counting only games with a final score.

    Every pair appears twice, once from each team's perspective.
    """
    return (
        unpivot_team_games(results.filter("home_score_final IS NOT NULL"))
        .filter("team != opponent")
        .groupBy("team", "opponent")
        .agg(
            *named_columns(
                meetings="count(*)",
                wins="count_if(margin > 0)",
                defeats="count_if(margin < 0)",
                total_margin="sum(margin)",
                last_meeting="max(game_date)",
            )
        )
    )


def compute_head_to_head(results: DataFrame) -> DataFrame:
    """Return one record per pair of teams that have met, with ``team_a`` first alphabetically."""
    return (
        compute_pairings(results)
        .filter("team < opponent")
        .selectExpr(
            "team AS team_a",
            "opponent AS team_b",
            "meetings",
            "wins AS wins_a",
            "defeats AS wins_b",
            "meetings - wins - defeats AS ties",
            "total_margin / meetings AS avg_margin_a",
            "last_meeting",
        )
    )
