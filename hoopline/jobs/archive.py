"""Import a past season's CSV snapshot so that it is included in training and reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.picking import get_last_per_key
from hoopline.operators.skew import Slices
from hoopline.schemas import GAMES, PLAYS, TableSpec
from hoopline.sources import ledger
from hoopline.sources.snapshot import GAME_RECORDS, PLAY_RECORDS
from hoopline.sources.warehouse import Warehouse
from hoopline.storage import scratch_tables

# The model_path value for predictions imported from a snapshot.
SNAPSHOT_MODEL = "snapshot"

_FEED_JSON_EXPR = """to_json(named_struct(
    'id', play_id,
    'period', named_struct('number', period),
    'clock', named_struct('displayValue', clock_display),
    'homeScore', home_score,
    'awayScore', away_score,
    'type', named_struct('text', play_type_text),
    'text', text))"""


@dataclass(frozen=True)
class SeasonImportResult:
    """Result of an import: the timestamp written to its rows, and the rejected play records."""

    imported_at: dt.datetime
    rejected_plays: DataFrame


def import_season(
    warehouse: Warehouse, games: DataFrame, plays: DataFrame
) -> SeasonImportResult:
    """Upsert a snapshot's typed records into games, plays and predictions, in that order.

    Records are deduplicated by key, keeping the highest ``line_id``. Play ids are derived from the
    game id and sequence number. Games without an id, and plays without a sequence number or a
    matching game, are quarantined with a ``reason``. Probabilities outside [0, 1] are skipped. The
    import is idempotent apart from timestamps.
    """
    warehouse.prepare()
    imported_at = ledger.utc_now()
    run_id = ledger.new_run_id()
    timestamp_cols = dict.fromkeys(["updated_at", "scored_at"], F.lit(imported_at))
    reason_expr = """CASE WHEN sequence_number IS NULL THEN 'no_sequence_number'
                     WHEN has_game IS NULL THEN 'no_game' END AS reason"""
    with scratch_tables(warehouse.spark) as materialize:
        games, plays = materialize(games), materialize(plays)
        invalid_games = games.filter("game_id IS NULL").selectExpr(
            "*", "'no_game_id' AS reason"
        )
        warehouse.quarantine(invalid_games, GAME_RECORDS.name, run_id)
        games = materialize(
            get_last_per_key(
                games.filter("game_id IS NOT NULL"), ["game_id"], ["line_id"]
            )
        )

        game_keys = games.selectExpr("game_id", "true AS has_game")
        validated = Slices.of(plays, ["game_id"], ["line_id"]).join(
            plays, game_keys, "left"
        )
        validated = materialize(validated.selectExpr(*plays.columns, reason_expr))
        rejected = warehouse.quarantine(
            validated.filter("reason IS NOT NULL"), PLAY_RECORDS.name, run_id
        )
        accepted = validated.filter("reason IS NULL")
        plays = materialize(
            get_last_per_key(accepted, ["game_id", "sequence_number"], ["line_id"])
            .selectExpr("*", "concat(game_id, '-', sequence_number) AS play_id")
            .selectExpr("*", f"{_FEED_JSON_EXPR} AS raw_json")
            .withColumns(timestamp_cols)
        )

        warehouse.games.upsert(
            _add_missing_columns(games.withColumns(timestamp_cols), GAMES)
        )
        warehouse.plays.upsert(_add_missing_columns(plays, PLAYS))
        scored_plays = plays.filter("home_win_probability BETWEEN 0 AND 1")
        warehouse.predictions.upsert(
            scored_plays.withColumn("model_path", F.lit(SNAPSHOT_MODEL))
        )
    return SeasonImportResult(imported_at, rejected)


def _add_missing_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a null column for each column in the table schema that is missing from ``df``."""
    missing_cols = [name for name in spec.columns if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_cols, F.lit(None)))
