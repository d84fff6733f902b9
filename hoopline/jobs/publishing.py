"""Publish the season's CSV snapshot and the dashboard tables derived from a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.operators import season, teams
from hoopline.operators.games import game_stats_from_scored_plays
from hoopline.operators.predictions import add_latest_probability
from hoopline.session import map_concurrently
from hoopline.sources.snapshot import (
    EXPORTED_GAMES,
    EXPORTED_PLAYS,
    Snapshot,
    read_export,
    write_export,
)
from hoopline.storage import scratch_tables


def export_snapshot(
    games: DataFrame, plays: DataFrame, predictions: DataFrame, output_dir: str
) -> Snapshot:
    """Overwrite the snapshot in ``output_dir`` with all games, plays and latest probabilities.

    Returns the snapshot as read back from the written files.
    """
    write_export(games, output_dir, EXPORTED_GAMES)
    write_export(add_latest_probability(plays, predictions), output_dir, EXPORTED_PLAYS)
    return read_export(games.sparkSession, output_dir)


def write_season_report(
    games: DataFrame,
    scored_plays: DataFrame,
    output_dir: str,
    tie_breaker: str = "line_id",
) -> dict[str, DataFrame]:
    """Write ``game_stats``, ``season_board``, ``kpis`` and ``standings`` for a snapshot's records.

    Plays are ordered by sequence number (null or unparseable last), then by ``tie_breaker``.
    Returns the written Parquet tables, keyed by name.
    """
    spark = games.sparkSession

    def write_table(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}", mode="overwrite")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    order_by = ["sequence_number IS NULL", "sequence_number", tie_breaker]
    # CSV is slow to parse, so materialize the few columns that the report reads repeatedly.
    required_cols = [
        "sequence_number",
        "home_score",
        "away_score",
        "score_margin",
        "home_win_probability",
    ]
    with scratch_tables(spark) as materialize:
        plays = materialize(scored_plays.select("game_id", tie_breaker, *required_cols))
        stats = write_table(
            "game_stats", game_stats_from_scored_plays(games, plays, order_by)
        )
        builders = {
            "season_board": lambda: season.season_board(stats).orderBy("position"),
            "kpis": lambda: season.compute_snapshot_kpis(stats, plays),
            "standings": lambda: teams.compute_standings(stats),
        }
        tables = map_concurrently(
            spark, lambda name: write_table(name, builders[name]()), builders
        )
    return {"game_stats": stats, **dict(zip(builders, tables))}
