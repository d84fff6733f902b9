"""Helpers for starting streaming queries with a foreachBatch, Parquet or upsert sink."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hoopline.sources.keyed_table import KeyedTable

# State can grow as large as the input, so default to RocksDB instead of the executor heap.
# Explicit session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config while a starting query takes its own copy."""
    with _SETTINGS_LOCK:
        original_conf = spark.conf.getAll
        defaults = {
            name: value
            for name, value in STATE_STORE_DEFAULTS.items()
            if name not in original_conf
        }
        overrides = {**defaults, **values}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in overrides:
                if name in original_conf:
                    spark.conf.set(name, original_conf[name])
                else:
                    spark.conf.unset(name)


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location (on shared storage) and trigger settings for a streaming query.

    Without an ``interval`` such as ``"10 seconds"``, the query processes available data and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed on the first run.
    """

    checkpoint_folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def batch_name(self, batch_id: int) -> str:
        """Return a batch name that is stable across replays and unique across streams."""
        return f"{hashlib.sha256(self.checkpoint_folder.encode()).hexdigest()[:12]}-{batch_id}"

    def for_each_batch(
        self,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``batch_handler``, which must be idempotent to allow replays."""
        return self._start(
            df, df.writeStream.outputMode(mode).foreachBatch(batch_handler)
        )

    def append_files(self, df: DataFrame, output_dir: str) -> StreamingQuery:
        """Append to Parquet files. The sink's metadata log guarantees exactly-once output."""
        return self._start(
            df, df.writeStream.format("parquet").option("path", output_dir)
        )

    def upsert_into(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Sync ``table`` with a streaming aggregation by upserting each batch's updated groups."""
        table.prepare()

        def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
            table.upsert(updates_df)

        return self.for_each_batch(aggregated_df, upsert_batch, mode="update")

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        partition_conf = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with _override_settings(
            df.sparkSession, partition_conf if self.state_partitions else {}
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint_folder
            )
