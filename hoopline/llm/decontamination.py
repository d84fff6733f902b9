"""Benchmark contamination detection for a training corpus, using winnowed fingerprints.

A benchmark within ``max_broadcast_bytes`` is indexed once and broadcast to every task, so the
corpus is scanned once with no shuffle. A larger benchmark is joined to the corpus on fingerprints,
and each text is then searched only for its candidate items. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.llm.arrays import to_list_array, lengths_to_offsets, iter_slices
from hoopline.llm.frames import (
    add_text_columns,
    map_batches,
    temp_column_name,
    sanitized_text,
)
from hoopline.llm.winnowing import WindowIndex, Winnower, window_lengths, word_hashes
from hoopline.storage import checkpoint

_CONTAMINATION_COLUMNS = {
    "n_words": "long",
    "n_hit": "long",
    "item_ids": "array<string>",
    "hit_spans": "array<struct<start long, end long>>",
}
_FINGERPRINT_SCHEMA = "text_id long, fingerprint long"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Add columns measuring each document's overlap with ``benchmark_df`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    compared by 64-bit hash. An item's windows are its n-grams of ``window`` words, or the whole
    item if it is shorter. A document word inside any occurrence of a window is a *hit*.

    n_words, n_hit: the number of words and hits in the text.
    item_ids: the IDs of items with a window in the text, as sorted distinct strings.
    hit_spans: the ranges of consecutive hits, as zero-based word offsets, end exclusive.
    contaminated: true if there are hits and they make up at least ``min_percent`` of the words.

    Null texts and items have no words. An item with a null ID produces hits but is not listed.
    Duplicate rows are preserved, existing columns with these names are replaced, and either input
    may be empty.
    """
    items_df = benchmark_df.select(F.col("item_id").cast("string"), sanitized_text())
    size_expr = (
        "coalesce(sum(octet_length(text) + coalesce(octet_length(item_id), 0) + 8), 0)"
    )
    if items_df.selectExpr(size_expr).first()[0] <= max_broadcast_bytes:
        overlap_df = _match_all_items(docs_df, items_df, window)
    else:
        overlap_df = _match_candidate_items(docs_df, items_df, window)
    return overlap_df.withColumns(
        {
            "item_ids": F.expr("sort_array(array_distinct(array_compact(item_ids)))"),
            "contaminated": F.expr(
                f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
            ),
        }
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Return the uncontaminated rows of ``docs_df`` with all columns unchanged."""
    flagged_df = find_contamination(
        docs_df.select("text", F.struct("*").alias("row")), benchmark_df, **options
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def _compute_overlap(index: WindowIndex, item_ids: pa.Array, texts: pa.Array) -> list:
    matches = index.search(texts)
    hits = np.flatnonzero(matches.is_hit)
    rows = np.searchsorted(matches.offsets, hits, side="right") - 1
    # Adding the row index creates a gap between texts, so spans never cross a text boundary.
    first_hits = np.flatnonzero(np.diff(hits + rows, prepend=-2) > 1)
    starts = hits[first_hits] - matches.offsets[rows[first_hits]]
    ends = starts + np.diff(first_hits, append=len(hits))

    def group_by_text(values: pa.Array, row_indices: np.ndarray) -> pa.Array:
        return to_list_array(
            values, lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        )

    return [
        np.diff(matches.offsets),
        np.bincount(rows, minlength=len(texts)),
        group_by_text(item_ids.take(matches.items), matches.rows),
        group_by_text(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
            rows[first_hits],
        ),
    ]


def _match_all_items(docs_df: DataFrame, items_df: DataFrame, window: int) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    return add_text_columns(
        docs_df,
        partial(_compute_overlap, WindowIndex(texts, window), item_ids),
        _CONTAMINATION_COLUMNS,
    )


def _match_candidate_items(
    docs_df: DataFrame, items_df: DataFrame, window: int
) -> DataFrame:
    def compute_candidate_overlap(texts: pa.Array, candidates: pa.Array) -> list:
        batch_items = pa.Table.from_struct_array(pc.list_flatten(candidates))
        batch_items = batch_items.group_by(
            ["item_id", "text"], use_threads=False
        ).aggregate([])
        index = WindowIndex(batch_items["text"].combine_chunks(), window)
        return _compute_overlap(index, batch_items["item_id"].combine_chunks(), texts)

    join_key = temp_column_name()
    candidates_col = temp_column_name()
    candidates_df = checkpoint(_find_candidate_items(docs_df, items_df, window)).toDF(
        join_key, candidates_col
    )
    joined_df = docs_df.join(
        candidates_df, F.xxhash64(sanitized_text()) == F.col(join_key), "left"
    )
    return add_text_columns(
        joined_df, compute_candidate_overlap, _CONTAMINATION_COLUMNS, candidates_col
    ).drop(join_key, candidates_col)


def _find_candidate_items(
    docs_df: DataFrame, items_df: DataFrame, window: int
) -> DataFrame:
    """Return, for each text hash, the benchmark items that share a fingerprint with the text."""

    def compute_window_lengths(texts: pa.Array) -> list[np.ndarray]:
        return [window_lengths(word_hashes(texts)[1], window)]

    items_df = add_text_columns(
        items_df, compute_window_lengths, {"length": "long"}
    ).filter("length > 0")
    items_df = checkpoint(items_df.withColumn("text_id", F.xxhash64("text")))
    winnowers: dict[Winnower, list[int]] = {}
    for (length,) in items_df.select("length").distinct().collect():
        winnowers.setdefault(Winnower.for_length(length, window), []).append(length)

    item_fingerprints_df = items_df.selectExpr("text_id", "0L AS fingerprint").limit(0)
    for winnower, lengths in winnowers.items():
        subset_df = items_df.filter(F.col("length").isin(lengths))
        item_fingerprints_df = item_fingerprints_df.union(
            map_batches(
                subset_df,
                partial(_compute_fingerprints, [winnower]),
                _FINGERPRINT_SCHEMA,
            )
        )
    item_fingerprints_df = checkpoint(
        item_fingerprints_df.withColumnRenamed("text_id", "item_text_id").distinct()
    )
    corpus_df = docs_df.select(sanitized_text()).withColumn(
        "text_id", F.xxhash64("text")
    )
    return (
        map_batches(
            corpus_df,
            partial(_compute_fingerprints, list(winnowers)),
            _FINGERPRINT_SCHEMA,
        )
        .join(item_fingerprints_df, "fingerprint")
        .select("text_id", "item_text_id")
        .distinct()
        .join(items_df.withColumnRenamed("text_id", "item_text_id"), "item_text_id")
        .groupBy("text_id")
        .agg(*named_columns(items="collect_set(struct(item_id, text))"))
    )


def _compute_fingerprints(
    winnowers: Sequence[Winnower], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            hashes, offsets = word_hashes(batch["text"][row_slice])
            for winnower in winnowers:
                rows, fingerprints = winnower.per_text(hashes, offsets)
                text_ids = batch["text_id"][row_slice].take(rows)
                yield pa.record_batch(
                    {"text_id": text_ids, "fingerprint": fingerprints.view(np.int64)}
                )
