"""A scratch workspace on shared storage for running jobs against read-only input tables."""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from hoopline.jobs.training import ModelShelf
from hoopline.model.boosted import Boosting
from hoopline.schemas import PLAYS, SCOREBOARDS, TableSpec
from hoopline.session import map_concurrently
from hoopline.sources.keyed_table import DEFAULT_ROWS_PER_FILE, KeyedTable
from hoopline.sources.landing import Landing
from hoopline.sources.tables import read_table, get_table_size_bytes
from hoopline.sources.warehouse import Warehouse
from hoopline.storage import get_application_folder, new_work_folder
from hoopline.streaming.runner import StreamOptions

REPLAY_BATCHES = 3
# Each state partition writes several files per micro-batch, so use fewer for small tables.
STATE_PARTITION_BYTES = 2**20
MIN_STATE_PARTITIONS = 4


def get_model_registry(
    spark: SparkSession, data_dir: str, settings: Boosting
) -> ModelShelf:
    """Return the registry of models this application has trained on the plays in ``data_dir``."""
    plays = read_table(spark, data_dir, PLAYS)
    return ModelShelf(f"{get_application_folder(spark)}/models", plays, settings)


class Workspace:
    """A new working directory with helpers to stage the tables in ``data_dir`` as job inputs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.folder = new_work_folder(spark, "workspace")
        self.landing = Landing(spark, self.path("landing"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, spec: TableSpec) -> DataFrame:
        return read_table(self.spark, self.data_dir, spec)

    def warehouse(self, *specs: TableSpec) -> Warehouse:
        """Create a warehouse seeded with copies of the given tables."""
        return Warehouse(self.spark, self.path("warehouse")).import_tables(
            self.data_dir, *specs
        )

    def output_table(
        self, spec: TableSpec, rows_per_file: int = DEFAULT_ROWS_PER_FILE
    ) -> KeyedTable:
        """Create a keyed table in the workspace."""
        return KeyedTable(self.spark, spec, self.path(spec.name), rows_per_file)

    def read_output(self, spec: TableSpec) -> DataFrame:
        """Read the Parquet files that a job wrote to ``path(spec.name)``."""
        return self.spark.read.schema(spec.schema).parquet(self.path(spec.name))

    def land(self, *specs: TableSpec) -> Landing:
        """Write the given tables to the landing zone and return the landing zone."""

        def land_table(spec: TableSpec) -> None:
            self.landing.deliver(spec, self.table(spec))

        map_concurrently(self.spark, land_table, specs)
        return self.landing

    def replay(self, spec: TableSpec) -> DataFrame:
        """Land a table as files without a shuffle and stream it in several micro-batches."""
        df = self.table(spec)
        self.landing.deliver(
            spec, df, rows_per_file=math.ceil(df.count() / REPLAY_BATCHES)
        )
        num_files = len(self.landing.read(spec).inputFiles())
        return self.landing.stream(
            spec, files_per_batch=max(num_files // REPLAY_BATCHES, 1)
        )

    def stream_options(
        self, *state_specs: TableSpec, interval: str | None = None
    ) -> StreamOptions:
        """Build options for a new stream, sizing state partitions for the tables held in state."""
        size_bytes = sum(self._size(spec) for spec in state_specs)
        target_partitions = max(
            math.ceil(size_bytes / STATE_PARTITION_BYTES), MIN_STATE_PARTITIONS
        )
        num_partitions = min(
            target_partitions, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        checkpoint_dir = self.path(f"progress-{uuid.uuid4().hex}")
        return StreamOptions(
            checkpoint_dir, interval, num_partitions if state_specs else None
        )

    def scoreboard_range(self) -> tuple[dt.date | None, dt.date | None]:
        """Return the earliest and latest scoreboard dates."""
        date_range = self.table(SCOREBOARDS).selectExpr(
            "min(board_date)", "max(board_date)"
        )
        return tuple(date_range.first())

    def _size(self, spec: TableSpec) -> int:
        return get_table_size_bytes(self.spark, self.data_dir, spec)
