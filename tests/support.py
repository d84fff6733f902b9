"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hoopline.schemas import TableSpec
from hoopline.session import create_local_df


def june_timestamp(day: int, hour: int = 0, microsecond: int = 0) -> dt.datetime:
    """Return a UTC timestamp in June 2025."""
    return dt.datetime(
        2025, 6, day, hour, microsecond=microsecond, tzinfo=dt.timezone.utc
    )


def table(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the schema of ``spec``, filling omitted columns with null."""
    values = [[row.get(name) for name in spec.columns] for row in rows]
    return create_local_df(spark, values, spec.columns)


def make_play(
    game_id: str, number: int, home: int | None, away: int | None, **overrides: Any
) -> dict:
    """Build a play row, which is eligible if both scores are non-null."""
    return {
        "game_id": game_id,
        "play_id": f"p{number}",
        "sequence_number": number,
        "period": 4,
        "seconds_remaining": 600,
        "home_score": home,
        "away_score": away,
        "score_margin": None if home is None or away is None else home - away,
        "raw_json": "{}",
        **overrides,
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_columns: str) -> dict[Any, dict]:
    """Collect all rows into a dictionary by key, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _normalize_rows(arrow_table: pa.Table) -> list[tuple]:
    """Return rows in a deterministic order that tolerates small floating-point differences."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in arrow_table.columns
    ]
    float_mask = [pa.types.is_floating(column.type) for column in columns]

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            value for value, is_float in zip(row, float_mask) if not is_float
        ]
        return repr(exact_values), [
            value or 0 for value, is_float in zip(row, float_mask) if is_float
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def make_summary(
    fetch_id: int, event_id: str, body: Any, day: int = 1, status: int | None = 200
) -> dict:
    """Build a summary row for the landing table, serializing a dictionary ``body`` as JSON."""
    return {
        "fetch_id": fetch_id,
        "event_id": event_id,
        "fetched_at": june_timestamp(day),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_game_document(
    status: str, *plays: tuple[str, int, int], game_id: str | None = None
) -> dict:
    """Build a summary body from plays given as (id, home score, away score)."""
    return {
        "header": {
            "competitions": [{"id": game_id, "status": {"type": {"name": status}}}]
        },
        "plays": [
            {
                "id": play_id,
                "homeScore": home,
                "awayScore": away,
                "period": 4,
                "clock": "1:00",
            }
            for play_id, home, away in plays
        ],
    }


def make_scoreboard(fetch_id: int, day: int, *event_ids: Any) -> dict:
    """Build a valid scoreboard row for a day in June 2025."""
    return {
        "fetch_id": fetch_id,
        "board_date": june_timestamp(day).date(),
        "fetched_at": june_timestamp(day),
        "http_status": 200,
        "body": json.dumps({"events": [{"id": event_id} for event_id in event_ids]}),
    }


def list_data_files(table_dir: str | Path) -> set[Path]:
    """Return the Parquet files visible to readers of a keyed table."""
    return set(Path(table_dir).glob("*.parquet"))


class SimulatedCrash(BaseException):
    """Simulates a process crash. Library code must never catch it."""


def stop(*_arguments: Any, **_options: Any) -> None:
    raise SimulatedCrash
