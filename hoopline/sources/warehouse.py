"""The warehouse: games, plays, predictions and the two run ledgers under one folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.schemas import (
    GAMES,
    INGEST_RUNS,
    PLAYS,
    PREDICTIONS,
    TRAINING_RUNS,
    TableSpec,
)
from hoopline.session import map_concurrently
from hoopline.sources.keyed_table import (
    DEFAULT_ROWS_PER_FILE,
    DELIVERY_ID_COLUMN,
    KeyedTable,
)
from hoopline.sources.tables import TABLE_SUFFIX, read_table, get_table_path
from hoopline.storage import Folder

TABLES = (GAMES, PLAYS, PREDICTIONS, INGEST_RUNS, TRAINING_RUNS)
LEGACY_PLAYS_TABLE = f"{PLAYS.name}_legacy"


class Warehouse:
    """The five tables under ``root``. ``rows_per_file`` applies only to newly created tables."""

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
    ) -> None:
        self.spark, self.root = spark, root
        self.tables = [
            KeyedTable(spark, spec, get_table_path(root, spec), rows_per_file)
            for spec in TABLES
        ]
        (
            self.games,
            self.plays,
            self.predictions,
            self.ingest_runs,
            self.training_runs,
        ) = self.tables

    def import_tables(self, source_folder: str, *specs: TableSpec) -> Warehouse:
        """Seed missing tables from plain Parquet: those in ``specs``, or all five by default."""

        def import_table(table: KeyedTable) -> None:
            table.prepare(read_table(self.spark, source_folder, table.spec))

        selected_tables = [
            table for table in self.tables if table.spec in (specs or TABLES)
        ]
        map_concurrently(self.spark, import_table, selected_tables)
        return self

    def prepare(self) -> None:
        """Archive a legacy plays table, complete interrupted commits and create missing tables."""
        if self._has_outdated_plays():
            timestamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
            legacy_name = f"{LEGACY_PLAYS_TABLE}_{timestamp}{TABLE_SUFFIX}"
            Folder(self.spark, self.root).rename(
                f"{PLAYS.name}{TABLE_SUFFIX}", legacy_name
            )
        map_concurrently(self.spark, KeyedTable.prepare, self.tables)

    def _has_outdated_plays(self) -> bool:
        """Return whether the plays table predates ``play_id`` or ``sequence_number``."""
        if (
            self.plays.exists()
            or not Folder(self.spark, self.plays.path).has_children()
        ):
            return False
        columns = self.spark.read.parquet(self.plays.path).columns
        return not {"play_id", "sequence_number"} <= set(columns)

    def quarantine(
        self, rejected_df: DataFrame, category: str, run_id: str
    ) -> DataFrame:
        """Save rejected rows for inspection and return them. A rerun overwrites its own output."""
        path = f"{self.quarantine_path(category)}/run={run_id}"
        rejected_df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(rejected_df.schema).parquet(path)

    def quarantine_path(self, category: str) -> str:
        return f"{self.root}/_quarantine/{category}"

    def inventory(self) -> DataFrame:
        """Return the row count and column names of each table, including archived legacy ones."""

        def describe_table(name: str) -> DataFrame:
            df = self.spark.read.parquet(f"{self.root}/{name}{TABLE_SUFFIX}")
            return df.select(
                F.lit(
                    LEGACY_PLAYS_TABLE if name.startswith(LEGACY_PLAYS_TABLE) else name
                ).alias("table_kind"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.lit(sorted(set(df.columns) - {DELIVERY_ID_COLUMN})).alias(
                    "column_names"
                ),
            )

        entries = Folder(self.spark, self.root).children()
        table_names = [
            name.removesuffix(TABLE_SUFFIX)
            for name in entries
            if name.endswith(TABLE_SUFFIX)
        ]
        return reduce(
            DataFrame.union, map_concurrently(self.spark, describe_table, table_names)
        )
