"""Row selection by sort order: last row per key, global top N and top N per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.functions.ordered import last_by, struct_of


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Partial aggregation keeps hot keys from skewing the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    last_rows = df.groupBy(*keys).agg(
        *named_columns(_chosen=last_by(struct_of(value_columns), order))
    )
    return last_rows.selectExpr(*keys, "_chosen.*")


def get_top_n(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with a 1-based ``position``."""
    position = (
        f"CAST(row_number() OVER (ORDER BY {', '.join(order)}) AS BIGINT) AS position"
    )
    return df.orderBy(*map(F.expr, order)).limit(n).selectExpr("*", position)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``position``.

    Spark also applies the row-number limit before the shuffle, so each task shuffles at most
    ``n`` rows per key regardless of skew.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return (
        df.selectExpr("*", f"{row_number} AS position")
        .filter(F.col("position") <= n)
        .withColumn("position", F.expr("CAST(position AS BIGINT)"))
    )
