"""Export CSV snapshots and build reports from an archived snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.jobs import publishing
from hoopline.schemas import GAMES, PLAYS, PREDICTIONS, SNAPSHOT_LINES
from hoopline.sources import snapshot
from hoopline.sources.tables import read_table, read_tables
from hoopline.storage import new_work_folder


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export games and scored plays as CSV, and read the plays back."""
    tables = read_tables(spark, data_dir, GAMES, PLAYS, PREDICTIONS)
    return publishing.export_snapshot(*tables, new_work_folder(spark, "snapshot")).plays


def load_games_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived snapshot's games into typed rows with day and month columns."""
    lines = read_table(spark, data_dir, SNAPSHOT_LINES)
    return snapshot.add_calendar_columns(
        snapshot.parse_archive_lines(lines, snapshot.GAME_RECORDS)
    )


def load_plays_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived snapshot's plays into typed rows; malformed numbers become null."""
    return snapshot.parse_archive_lines(
        read_table(spark, data_dir, SNAPSHOT_LINES), snapshot.PLAY_RECORDS
    )


def season_report_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived snapshot, write the dashboard tables and return the standings."""
    work_dir = new_work_folder(spark, "season-report")
    lines = read_table(spark, data_dir, SNAPSHOT_LINES)
    games = snapshot.restore_archive_csv(
        lines, f"{work_dir}/snapshot", snapshot.GAME_RECORDS
    )
    plays = snapshot.restore_archive_csv(
        lines, f"{work_dir}/snapshot", snapshot.PLAY_RECORDS
    )
    return publishing.write_season_report(games, plays, f"{work_dir}/report")[
        "standings"
    ]
