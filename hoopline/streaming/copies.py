"""Deduplication for streams with heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per ``key_col`` in each Arrow batch, ahead of streaming deduplication.

    Unlike batch deduplication, the streaming operator does no partial aggregation before its
    shuffle, so without this step all duplicates of a hot key would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key_col)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return df.mapInArrow(deduplicate_batches, df.schema)
