"""Warehouse health reports: table sizes, data quality, scoring backlog and recent runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.functions import dates
from hoopline.operators import audits, ingest_runs, predictions, season
from hoopline.operators.picking import get_top_n
from hoopline.schemas import GAMES, INGEST_RUNS, PLAYS, PREDICTIONS, TRAINING_RUNS
from hoopline.sources.tables import read_ledger, read_table, read_tables


def warehouse_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of warehouse size and freshness."""
    return audits.warehouse_overview(
        *read_tables(spark, data_dir, GAMES, PLAYS, PREDICTIONS)
    )


def games_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per day."""
    return season.count_games_by_date(read_table(spark, data_dir, GAMES))


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate a foreign key constraint."""
    return audits.find_orphans(*read_tables(spark, data_dir, GAMES, PLAYS, PREDICTIONS))


def play_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why plays cannot be scored, along with other data quality issues, per game."""
    return audits.audit_play_quality(read_table(spark, data_dir, PLAYS))


def clock_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored clock formats and count the plays each one makes unscorable."""
    return audits.profile_clock_formats(read_table(spark, data_dir, PLAYS))


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's scoring coverage and the number of games where it is the latest."""
    return predictions.compute_model_coverage(read_table(spark, data_dir, PREDICTIONS))


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games with missing or stale predictions."""
    return predictions.find_scoring_backlog(
        *read_tables(spark, data_dir, PLAYS, PREDICTIONS)
    )


def days_to_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days in the ingest ledger and flag those that need to be reingested."""
    return ingest_runs.find_days_to_reingest(read_table(spark, data_dir, INGEST_RUNS))


def recent_ingest_runs(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the most recent ingest runs, regardless of status."""
    sort_order = [*dates.newest_first("started_at"), "run_id"]
    recent_runs = get_top_n(
        read_ledger(spark, data_dir, INGEST_RUNS), sort_order, count
    )
    return recent_runs.selectExpr("run_id", "position", "* EXCEPT (run_id, position)")


def training_run_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each training run's split sizes and metrics for display."""
    return season.format_training_run_cards(read_table(spark, data_dir, TRAINING_RUNS))


def recent_training_runs(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most recent training runs with their split sizes and metrics."""
    runs = read_ledger(spark, data_dir, TRAINING_RUNS).drop("metrics_json")
    return get_top_n(runs, season.NEWEST_TRAINING_RUN_FIRST, count).selectExpr(
        "run_id", "position", "* EXCEPT (run_id, position, model_path)", "model_path"
    )
