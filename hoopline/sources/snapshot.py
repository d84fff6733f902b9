"""Read and write a season's CSV snapshot: a games dataset and a plays dataset with probabilities.

External files are read as strings and cast afterwards, so a malformed value becomes null without
dropping its record. Quoted fields may contain line breaks, which makes a file unsplittable, so
files are written small enough for one task each.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions import dates, numbers
from hoopline.schemas import GAMES, TableSpec, to_ddl

RECORDS_PER_FILE = 1_000_000

# Required snapshot columns, in the order used by archived snapshots.
GAME_RECORDS = TableSpec(
    "games.csv",
    {
        "game_id": "string",
        "game_date": "timestamp",
        "short_name": "string",
        "status": "string",
        "home_team_abbrev": "string",
        "away_team_abbrev": "string",
    },
)
PLAY_RECORDS = TableSpec(
    "plays.csv",
    {
        "game_id": "string",
        "sequence_number": "int",
        "period": "int",
        "clock_display": "string",
        "seconds_remaining": "int",
        "home_score": "int",
        "away_score": "int",
        "score_margin": "int",
        "home_win_probability": "double",
        "play_type_text": "string",
        "text": "string",
    },
)
# Exports also include every game column and the play id.
EXPORTED_GAMES = TableSpec(GAME_RECORDS.name, GAMES.columns)
EXPORTED_PLAYS = TableSpec(
    PLAY_RECORDS.name,
    {"game_id": "string", "play_id": "string", **PLAY_RECORDS.columns},
)

# Quotes are escaped by doubling, backslashes are literal, and whitespace is not trimmed.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    **CSV_DIALECT,
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "emptyValue": "",
    "maxRecordsPerFile": RECORDS_PER_FILE,
}
_READ_OPTIONS = {**CSV_DIALECT, "multiLine": "true", "lineSep": "\n"}

_PARSERS = {
    "string": "nullif({}, '')".format,
    "int": numbers.parse_whole_decimal,
    "double": numbers.parse_decimal,
    "timestamp": dates.parse_instant,
}


class Snapshot(NamedTuple):
    """The games and plays datasets of an export."""

    games: DataFrame
    plays: DataFrame


def _all_string_schema(spec: TableSpec) -> str:
    return to_ddl(dict.fromkeys(spec.columns, "string"))


def _cast_records(
    raw_df: DataFrame, spec: TableSpec, *passthrough_cols: str
) -> DataFrame:
    """Cast records to the schema, keeping ``line_id`` and dropping header rows at any position."""
    cast_exprs = [
        f"{_PARSERS[dtype](name)} AS {name}" for name, dtype in spec.columns.items()
    ]
    return raw_df.filter("NOT game_id <=> 'game_id'").selectExpr(
        "line_id", *passthrough_cols, *cast_exprs
    )


def add_calendar_columns(games_df: DataFrame) -> DataFrame:
    """Add the ``game_day`` and ``month`` columns that dashboards group games by."""
    return games_df.selectExpr(
        "*",
        f"{dates.utc_day('game_date')} AS game_day",
        f"{dates.format_month_label('game_date')} AS month",
    )


def write_export(df: DataFrame, folder: str, spec: TableSpec) -> None:
    """Overwrite one dataset of the snapshot in ``folder``. Nulls are written as empty fields."""
    writer = df.selectExpr(*spec.columns).write.options(**_WRITE_OPTIONS)
    writer.csv(f"{folder}/{spec.name}", mode="overwrite")


def read_export(spark: SparkSession, folder: str) -> Snapshot:
    """Read the output of ``write_export``. Values round-trip, except that ``''`` becomes null."""

    def read_dataset(spec: TableSpec) -> DataFrame:
        reader = spark.read.schema(spec.schema).options(
            **_READ_OPTIONS, **_TIMESTAMP_OPTIONS
        )
        return reader.csv(f"{folder}/{spec.name}", header=True, mode="FAILFAST")

    return Snapshot(read_dataset(EXPORTED_GAMES), read_dataset(EXPORTED_PLAYS))


def read_csv_by_header(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read CSV written by any tool, resolving columns by header name.

    ``line_id`` follows the row order within each file, and ``play_id`` is kept if present.
    """
    raw_df = spark.read.options(**CSV_DIALECT).csv(path, header=True, multiLine=True)
    numbered_df = raw_df.withColumn("line_id", F.monotonically_increasing_id())
    has_extra_id = "play_id" in raw_df.columns and "play_id" not in spec.columns
    return _cast_records(numbered_df, spec, *(["play_id"] if has_extra_id else []))


def parse_archive_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one file from an archive that stores a complete CSV record per row."""
    record = F.from_csv("csv_text", _all_string_schema(spec), CSV_DIALECT)
    file_lines_df = lines_df.filter(F.col("file_name") == spec.name)
    # Wrap the record in a generator so it is parsed once, and not again for the header filter.
    return _cast_records(
        file_lines_df.select("line_id", F.inline(F.array(record))), spec
    )


def restore_archive_csv(lines_df: DataFrame, folder: str, spec: TableSpec) -> DataFrame:
    """Write one archived file as CSV, with ``line_id`` as the first column, and read it back."""
    path = f"{folder}/{spec.name}"
    records_df = lines_df.filter(F.col("file_name") == spec.name).selectExpr(
        "concat(line_id, ',', csv_text)"
    )
    records_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).mode(
        "overwrite"
    ).text(path)
    reader = lines_df.sparkSession.read.schema(
        f"line_id bigint, {_all_string_schema(spec)}"
    )
    return _cast_records(reader.options(**_READ_OPTIONS).csv(path), spec)
