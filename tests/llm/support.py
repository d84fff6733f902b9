"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.session import create_local_df

# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = (
    "row size key count text_id digest score draw weight label rank shard block component first "
    "begin end taken payload labels"
).split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents(spark, enumerate(texts))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a two-partition documents DataFrame from (id, text) pairs."""
    return create_local_df(
        spark, rows, {"doc_id": "bigint", "text": "string"}
    ).coalesce(2)


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names are likely to collide with an operator's internal columns."""
    extra_columns = {
        name: F.lit("clutter") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns | {"odd.name": F.lit(1)})


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls last."""
    return sort_null_safe(map(tuple, df.select(*columns).collect()))


def sort_null_safe(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ke lo mi nu ra se to vi"
) -> str:
    """Generate a text of random words, each with two to four syllables."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
