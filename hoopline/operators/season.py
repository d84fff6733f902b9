"""Season dashboard tables: game listings, filters, display text and KPIs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions import dates, named_columns
from hoopline.functions.basketball import HAS_SCORE
from hoopline.functions.numbers import (
    MISSING_TEXT,
    format_count,
    format_metric,
    format_percent,
)
from hoopline.functions.ordered import first_by
from hoopline.operators.games import HEADER_COLUMNS
from hoopline.operators.picking import get_top_n_per_key
from hoopline.operators.predictions import summarize_probability_trajectory
from hoopline.operators.skew import Slices, scan_in_order

NEWEST_GAME_FIRST = (*dates.newest_first("game_date"), "game_id")
NEWEST_TRAINING_RUN_FIRST = (*dates.newest_first("created_at"), "run_id")


def list_games(games: DataFrame) -> DataFrame:
    """Return the selectable games, numbered newest first with null dates last."""
    headers = games.selectExpr(*HEADER_COLUMNS)
    return Slices.of(headers, [], NEWEST_GAME_FIRST).scan(headers, position="position")


def season_board(stats: DataFrame) -> DataFrame:
    """Return the result, swing and lead changes per ``game_stats`` row, numbered newest first."""
    detail_columns = [
        "game_date",
        "short_name",
        "status",
        "away_team_abbrev",
        "away_score_final",
        "home_team_abbrev",
        "home_score_final",
        "abs_final_margin",
        "total_score",
        "win_probability_swing",
        "lead_changes",
        "final_home_win_probability",
    ]
    board = stats.selectExpr("game_id", *detail_columns)
    numbered = scan_in_order(board, [], NEWEST_GAME_FIRST, position="position")
    return numbered.selectExpr("game_id", "position", *detail_columns)


@dataclass(frozen=True)
class GameFilter:
    """Filter criteria for games: team, month (e.g. ``March 2025``) and minimum swing in percent."""

    team: str | None = None
    month: str | None = None
    min_swing: float = 0

    def keeps(self) -> Column:
        """Return the filter predicate. A null swing is treated as zero."""
        predicate = F.expr("coalesce(win_probability_swing, 0)") >= self.min_swing / 100
        if self.team is not None:
            predicate &= F.lit(self.team).isin(
                F.col("home_team_abbrev"), F.col("away_team_abbrev")
            )
        if self.month is not None:
            predicate &= F.expr(dates.format_month_label("game_date")) == self.month
        return predicate


def filter_games(swings: DataFrame, filters: Mapping[int, GameFilter]) -> DataFrame:
    """Return the games matching each filter, newest first. All filters run in a single pass."""
    matching_ids = F.array(
        *(
            F.when(game_filter.keeps(), filter_id)
            for filter_id, game_filter in filters.items()
        )
    )
    detail_columns = ["game_date", "short_name", "win_probability_swing"]
    matched_games = swings.select(
        F.explode(matching_ids).alias("filter_id"), "game_id", *detail_columns
    ).filter("filter_id IS NOT NULL")
    numbered = scan_in_order(
        matched_games, ["filter_id"], NEWEST_GAME_FIRST, position="position"
    )
    return numbered.selectExpr("filter_id", "game_id", "position", *detail_columns)


def filter_options(games: DataFrame) -> DataFrame:
    """Return the team (alphabetical) and month (chronological) options with their game counts."""
    month_start = f"trunc({dates.utc_day('game_date')}, 'month')"
    options_expr = f"""stack(3,
        'month', {dates.format_month_label("game_date")}, {month_start},
        'team', home_team_abbrev, NULL,
        'team', nullif(away_team_abbrev, home_team_abbrev), NULL) AS (kind, label, month_start)"""
    option_counts = (
        games.selectExpr(options_expr)
        .filter("label IS NOT NULL")
        .groupBy("kind", "label", "month_start")
        .agg(*named_columns(games="count(*)"))
    )
    numbered = scan_in_order(
        option_counts, ["kind"], ["month_start", "label"], position="position"
    )
    return numbered.selectExpr("kind", "label", "position", "games")


def count_games_by_date(games: DataFrame) -> DataFrame:
    """Count games per day, numbered chronologically with null dates last.

    The unpartitioned window is safe because it has only one row per calendar day.
    """
    daily_counts = games.groupBy(
        *named_columns(game_day=dates.utc_day("game_date"))
    ).agg(*named_columns(games="count(*)"))
    position_expr = (
        "CAST(row_number() OVER (ORDER BY game_day NULLS LAST) AS BIGINT) AS position"
    )
    return daily_counts.selectExpr(position_expr, "game_day", "games")


def find_most_dramatic_games(stats: DataFrame, per_month: int = 10) -> DataFrame:
    """Return each month's top games, ranked by lead changes and then win probability swing."""
    swing_column = "win_probability_swing"
    dated_games = stats.filter(
        "game_date IS NOT NULL AND lead_changes IS NOT NULL"
    ).selectExpr("*", f"{dates.format_month_key('game_date')} AS month")
    rank_order = [
        "-lead_changes",
        f"{swing_column} IS NULL",
        f"-{swing_column}",
        "game_id",
    ]
    return get_top_n_per_key(dated_games, ["month"], rank_order, per_month).selectExpr(
        "month",
        "position",
        "game_id",
        "short_name",
        "lead_changes",
        swing_column,
        "abs_final_margin",
    )


def game_cards(stats: DataFrame) -> DataFrame:
    """Format each ``game_stats`` row as non-null display strings, with the away score first."""

    def format_date(pattern: str) -> str:
        return f"coalesce({dates.format_day('game_date', pattern)}, 'Unknown date')"

    def format_team_score(side: str) -> str:
        return f"concat(coalesce({side}_team_abbrev, '{MISSING_TEXT}'), ' ', {side}_score_final)"

    title = "coalesce(nullif(short_name, ''), game_id)"
    short_score = "concat(away_score_final, '-', home_score_final)"
    score = f"concat({format_team_score('away')}, ' - ', {format_team_score('home')})"
    return stats.select(
        "game_id",
        *named_columns(
            title=title,
            status_text="coalesce(nullif(status, ''), 'unknown')",
            date_text=format_date("MMMM d, yyyy"),
            picker_label=f"concat_ws(' - ', {title}, {format_date('MMM d, yyyy')}, {short_score})",
            score_text=f"coalesce({score}, '{MISSING_TEXT}')",
            probability_text=format_percent("final_home_win_probability"),
            swing_text=format_percent("win_probability_swing"),
            lead_changes_text=format_count("lead_changes"),
            total_plays_text=format_count("total_plays"),
        ),
    )


def format_training_run_cards(runs: DataFrame) -> DataFrame:
    """Format each training run's split sizes and test metrics as display strings."""
    size_columns = ["train_rows", "train_games", "test_rows", "test_games"]
    metric_columns = ["roc_auc", "log_loss", "brier_score"]
    return runs.select(
        "run_id",
        "model_path",
        *named_columns(
            **{f"{size}_text": format_count(size) for size in size_columns},
            **{f"{metric}_text": format_metric(metric) for metric in metric_columns},
            calibration_text=format_percent("calibration_accuracy"),
        ),
    )


def compute_season_kpis(
    games: DataFrame, plays: DataFrame, predictions: DataFrame, training_runs: DataFrame
) -> DataFrame:
    """Return one row with game and scored play counts, mean swing and the latest run's metrics."""
    games_with_score = (
        plays.filter(HAS_SCORE).selectExpr("game_id", "true AS has_score").distinct()
    )
    latest_run = training_runs.agg(
        *named_columns(
            run=first_by(
                "struct(calibration_accuracy, roc_auc)", NEWEST_TRAINING_RUN_FIRST
            )
        )
    )
    return (
        summarize_probability_trajectory(plays, predictions)
        .join(games_with_score, "game_id", "left")
        .join(games.selectExpr("game_id", "true AS listed"), "game_id", "full")
        .agg(
            *named_columns(
                games="count(listed)",
                scored_plays="coalesce(sum(scored_plays), 0)",
                avg_swing="avg(win_probability_swing) FILTER (WHERE listed AND has_score)",
            )
        )
        .withColumn("run", latest_run.scalar())
        .selectExpr("* EXCEPT (run)", "run.*")
    )


def compute_snapshot_kpis(stats: DataFrame, scored_plays: DataFrame) -> DataFrame:
    """Return one row with a snapshot's game count, count of plays with a probability and mean swing."""
    scored_play_count = scored_plays.agg(F.count("home_win_probability")).scalar()
    totals = stats.agg(
        *named_columns(games="count(*)", avg_swing="avg(win_probability_swing)")
    )
    return totals.select("games", scored_play_count.alias("scored_plays"), "avg_swing")
