"""Explicit schemas for all tables. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, column types, primary key and additional non-nullable columns."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)


PLAY_KEY = ["game_id", "play_id"]

GAMES = TableSpec(
    "games",
    {
        "game_id": "string",
        "game_date": "timestamp",
        "name": "string",
        "short_name": "string",
        "status": "string",
        "home_team_id": "string",
        "home_team_name": "string",
        "home_team_abbrev": "string",
        "away_team_id": "string",
        "away_team_name": "string",
        "away_team_abbrev": "string",
        "updated_at": "timestamp",
    },
    key=("game_id",),
)

PLAYS = TableSpec(
    "play_by_play",
    {
        "game_id": "string",
        "play_id": "string",
        "sequence_number": "int",
        "period": "int",
        "clock_display": "string",
        "seconds_remaining": "int",
        "home_score": "int",
        "away_score": "int",
        "score_margin": "int",
        "scoring_play": "boolean",
        "team_id": "string",
        "play_type_id": "string",
        "play_type_text": "string",
        "text": "string",
        "raw_json": "string",
        "updated_at": "timestamp",
    },
    key=("game_id", "play_id"),
    required=("sequence_number", "raw_json"),
)

PREDICTIONS = TableSpec(
    "model_predictions",
    {
        "game_id": "string",
        "play_id": "string",
        "model_path": "string",
        "home_win_probability": "double",
        "scored_at": "timestamp",
    },
    key=("game_id", "play_id", "model_path"),
    required=("home_win_probability", "scored_at"),
)

INGEST_RUNS = TableSpec(
    "ingest_runs",
    {
        "run_id": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "source": "string",
        "requested_events": "bigint",
        "successful_events": "bigint",
        "total_plays": "bigint",
        "status": "string",
        "error": "string",
    },
    key=("run_id",),
    required=(
        "started_at",
        "source",
        "requested_events",
        "successful_events",
        "total_plays",
        "status",
    ),
)

TRAINING_RUNS = TableSpec(
    "model_training_runs",
    {
        "run_id": "string",
        "created_at": "timestamp",
        "model_path": "string",
        "train_games": "bigint",
        "test_games": "bigint",
        "train_rows": "bigint",
        "test_rows": "bigint",
        "brier_score": "double",
        "log_loss": "double",
        "roc_auc": "double",
        "calibration_accuracy": "double",
        "metrics_json": "string",
    },
    key=("run_id",),
    required=(
        "created_at",
        "model_path",
        "train_games",
        "test_games",
        "train_rows",
        "test_rows",
        "brier_score",
        "log_loss",
        "roc_auc",
        "calibration_accuracy",
        "metrics_json",
    ),
)

INGEST_REQUESTS = TableSpec(
    "ingest_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "event_ids": "array<string>",
        "start_date": "date",
        "end_date": "date",
    },
)

SCOREBOARDS = TableSpec(
    "scoreboard_docs",
    {
        "fetch_id": "bigint",
        "board_date": "date",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
)

SUMMARIES = TableSpec(
    "summary_docs",
    {
        "fetch_id": "bigint",
        "event_id": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
)

PREDICTION_BATCHES = TableSpec(
    "prediction_batches", {"batch_id": "bigint", **PREDICTIONS.columns}
)

PREDICTION_REQUESTS = TableSpec(
    "prediction_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "period": "int",
        "seconds_remaining": "int",
        "home_score": "int",
        "away_score": "int",
        "scoring_play": "boolean",
    },
)

REQUEST_LOG = TableSpec(
    "request_log",
    {
        "bench_id": "bigint",
        "endpoint": "string",
        "started_at": "timestamp",
        "latency_ms": "double",
        "ok": "boolean",
    },
)

SNAPSHOT_LINES = TableSpec(
    "snapshot_lines", {"line_id": "bigint", "file_name": "string", "csv_text": "string"}
)
