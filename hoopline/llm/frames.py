"""Spark helpers shared by the corpus operators: batched text processing and scratch tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.llm.arrays import release_memory, iter_slices
from hoopline.schemas import to_ddl
from hoopline.storage import scratch_tables

Materializer = Callable[[DataFrame], DataFrame]
Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "9m"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.expr("make_valid_utf8(coalesce(CAST(text AS STRING), '')) AS text")


def temp_column_name() -> str:
    """Return a random temporary column name, to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def fold_index(num_folds: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``. Null if the ID is null."""
    return F.expr(f"crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {num_folds}")


def _set_default_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size if unset. By default the JVM and Python each buffer 64 MB/task."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` in small batches, then release memory, since Python workers are reused."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(apply_and_release, schema)


def add_text_columns(
    docs_df: DataFrame,
    func: Callable[..., Sequence],
    columns: Mapping[str, str],
    *extra_cols: str,
) -> DataFrame:
    """Add ``columns`` by applying ``func`` to a few megabytes of text at a time.

    ``func`` returns one array per column, in order. There is no shuffle, and existing columns with
    the same names are replaced. Only the text and ``extra_cols`` are sent to Python; the latter are
    passed to ``func`` as additional arguments.
    """
    column_names = list(columns)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field("text")):
                yield pa.StructArray.from_arrays(
                    func(*batch[row_slice].flatten()), column_names
                )
        release_memory()

    _set_default_batch_size(docs_df.sparkSession)
    # Mark the UDF nondeterministic so a later filter on a new column cannot evaluate it twice.
    columns_udf = F.arrow_udf(compute_columns, to_ddl(columns)).asNondeterministic()
    result_col = temp_column_name()
    return (
        docs_df.withColumn(
            result_col, columns_udf(F.struct(sanitized_text(), *extra_cols))
        )
        .withColumns({name: F.col(result_col)[name] for name in column_names})
        .drop(result_col)
    )


def sum_vectors(
    docs_df: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    *extra_cols: str,
) -> np.ndarray:
    """Sum the length-``size`` vectors that ``func`` computes from the text and ``extra_cols``.

    Each task emits one sparse partial sum, and only the total is collected to the driver.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(size)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                total += func(batch[row_slice])
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total[nonzero_indices]}
        )

    partial_sums_df = map_batches(
        docs_df.select(sanitized_text(), *extra_cols),
        sum_partition,
        "cell long, amount double",
    )
    sparse_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    sums = np.zeros(size)
    sums[sparse_sums["cell"].to_numpy()] = sparse_sums["amount"].to_numpy()
    return sums


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to shared storage until the context exits.

    A materialized step no longer needs its shuffle files, so they are deleted immediately instead
    of at the next garbage collection. Peak disk usage is then that of the job's largest step rather
    than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_tables(spark) as materialize:
            yield materialize
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
