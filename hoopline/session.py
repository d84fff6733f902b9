"""SparkSession setup and helpers for local DataFrames and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Tuned for long sequences of jobs. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sorting dominates joins on string keys, so allow shuffled hash joins for small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let streaming queries share generated code instead of recompiling it per query.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("hoopline").config(map=conf).getOrCreate()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    rows = list(rows)
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    casts = [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in columns.items()
    ]
    return spark.createDataFrame(pa.table(values)).selectExpr(*casts)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently, running Spark jobs in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def submit_in_background(
    spark: SparkSession, step: Callable[[], Result]
) -> Future[Result]:
    """Run a step in a background thread that inherits the caller's Spark job group."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(step))
    pool.shutdown(wait=False)
    return future
