"""Team reports: standings, recent form, head-to-head records and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators import ratings, schedule, teams
from hoopline.schemas import GAMES, PLAYS
from hoopline.sources.tables import read_table, read_tables


def _load_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.build_game_results(*read_tables(spark, data_dir, GAMES, PLAYS))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All teams, ranked by winning share."""
    return teams.compute_standings(_load_game_results(spark, data_dir))


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and game, with the team's running record and recent form."""
    return teams.build_game_log(_load_game_results(spark, data_dir))


def team_month_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record by month and home/away, with totals."""
    return teams.compute_month_splits(_load_game_results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of teams that have played each other."""
    return teams.compute_head_to_head(_load_game_results(spark, data_dir))


def team_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted scoring margin."""
    return ratings.fit_margin_ratings(_load_game_results(spark, data_dir))


def team_win_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit team strengths that determine the pre-game win probability of any matchup."""
    return ratings.fit_win_strengths(_load_game_results(spark, data_dir))


def schedule_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph with teams as vertices and games as edges."""
    return schedule.find_schedule_groups(read_table(spark, data_dir, GAMES))
