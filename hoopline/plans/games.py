"""Reports on games and their plays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators import games, plays, predictions, season
from hoopline.operators.season import GameFilter
from hoopline.schemas import GAMES, PLAYS, PREDICTIONS, TRAINING_RUNS
from hoopline.sources.tables import read_table, read_tables

# Default filters for ``filter_games``, keyed by filter ID.
SAVED_FILTERS = {
    1: GameFilter(team="ALDR"),
    2: GameFilter(month="January 2025", min_swing=50),
    3: GameFilter(min_swing=75),
    4: GameFilter(team="ALDR", month="March 2025", min_swing=25),
}


def game_stats(
    spark: SparkSession, data_dir: str, game_id: str | None = None
) -> DataFrame:
    """Return result, lead and win probability statistics for all games, or only ``game_id``."""
    tables = read_tables(spark, data_dir, GAMES, PLAYS, PREDICTIONS, game_id=game_id)
    return games.game_stats(*tables)


def game_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all games, numbered newest first, without reading the plays table."""
    return season.list_games(read_table(spark, data_dir, GAMES))


def season_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all games, numbered newest first, with their result, swing and lead changes."""
    return season.season_board(game_stats(spark, data_dir))


def filter_games(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[int, GameFilter] = SAVED_FILTERS,
) -> DataFrame:
    """Return the games matching each filter on team, month and minimum swing."""
    swings = games.game_swings(*read_tables(spark, data_dir, GAMES, PLAYS, PREDICTIONS))
    return season.filter_games(swings, filters)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams and months available as filter values."""
    return season.filter_options(read_table(spark, data_dir, GAMES))


def game_cards(
    spark: SparkSession, data_dir: str, game_id: str | None = None
) -> DataFrame:
    """Return formatted display strings for all games, or only ``game_id``."""
    return season.game_cards(game_stats(spark, data_dir, game_id))


def season_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season KPIs as a single row."""
    tables = read_tables(spark, data_dir, GAMES, PLAYS, PREDICTIONS, TRAINING_RUNS)
    return season.compute_season_kpis(*tables)


def most_dramatic_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten games, ranked by lead changes and then win probability swing."""
    return season.find_most_dramatic_games(game_stats(spark, data_dir))


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games in which the winner came from behind."""
    return games.comeback_wins(*read_tables(spark, data_dir, PLAYS, PREDICTIONS))


def latest_probability(
    spark: SparkSession, data_dir: str, game_id: str | None = None
) -> DataFrame:
    """Return the latest model and home win probability for all scored games, or only ``game_id``."""
    tables = read_tables(spark, data_dir, PLAYS, PREDICTIONS, game_id=game_id)
    return predictions.get_latest_probability(*tables)


def play_log(
    spark: SparkSession, data_dir: str, game_id: str | None = None
) -> DataFrame:
    """Return numbered plays with their win probabilities for all games, or only ``game_id``."""
    return plays.play_log(
        *read_tables(spark, data_dir, PLAYS, PREDICTIONS, game_id=game_id)
    )


def game_timelines(
    spark: SparkSession, data_dir: str, game_id: str | None = None
) -> DataFrame:
    """Return the win probability and margin time series for all games, or only ``game_id``."""
    return plays.build_timelines(
        *read_tables(spark, data_dir, PLAYS, PREDICTIONS, game_id=game_id)
    )


def lead_change_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays on which the lead changed."""
    return plays.lead_change_plays(read_table(spark, data_dir, PLAYS))


def turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three plays per game with the largest change in win probability."""
    return plays.find_turning_points(*read_tables(spark, data_dir, PLAYS, PREDICTIONS))


def play_type_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the change in win probability by play type."""
    return plays.compute_play_type_impact(
        *read_tables(spark, data_dir, PLAYS, PREDICTIONS)
    )
