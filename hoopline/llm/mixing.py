"""Mix corpus sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words, which is repeated as needed and split
into fixed-size blocks. The mix has one *slot* per block. Slot ``i`` maps to the golden-ratio point
``i * phi mod 1`` and is assigned to the source whose cumulative weight interval contains that
point. A source's n-th slot is joined to its n-th block. This keeps every contiguous range of slots,
however short, close to the target weights, whereas a random order would drift.

The points are rounded to the lattice ``i * step mod slots``, which visits each position exactly
once, so every source gets exactly its allocated number of blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.llm.arrays import split_on_whitespace
from hoopline.llm.frames import add_text_columns, temp_column_name, sanitized_text
from hoopline.operators.skew import Slices, scan_in_order
from hoopline.storage import checkpoint

# Bins for the range join of lattice positions to sources. Equal widths avoid skew by source size.
_CELLS = 16_384
# There are few sources, so slice even the small ones to keep all cores busy.
_DOCUMENTS_PER_SLICE = 256


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document word ranges to slots. Contains ids and counts, but no text.

    sources: ``source``, ``source_size``, ``weight`` and ``target``.
    documents: one row per input row, with ``doc_id``, ``source``, ``size``, ``source_size``,
        ``target`` and ``taken``, the number of words sampled including repeats.
    pieces: the contents of each ``slot``. Each row places ``words`` words of ``doc_id``, starting
        at ``first_word``, at ``slot_offset``. ``epoch`` is the pass number over the source.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank``, the source's
    1-based rank in code point order with nulls last. Targets are proportional to the weights but
    capped at ``max_epochs`` times the source's size; any excess is redistributed to the other
    sources by weight. Each source contributes its target, rounded to the nearest word. The plan is
    deterministic given the input rows and ``seed``.

    Texts are split into words on ASCII whitespace. Null texts have no words and are never sampled.
    A null source is treated as its own source, and sources without a positive weight contribute
    nothing. Duplicate rows are treated as separate documents, null ids pass through, other columns
    are ignored, and empty input gives empty output.
    """
    rows = docs.select("doc_id", "source", sanitized_text()).withColumn(
        "row_key", _row_key()
    )
    doc_sizes = checkpoint(
        add_text_columns(rows, _count_words, {"size": "long"}).drop("text")
    )
    sources = _with_block_ranges(
        _compute_source_targets(doc_sizes, weight, share, max_epochs), block_words
    )

    # Wrap the source in an array to make the join key null-safe.
    shuffled = doc_sizes.selectExpr(
        "*", "array(source) AS key", f"xxhash64({seed}, row_key) AS draw"
    )
    source_slices = Slices.of(
        shuffled, ["source"], ["draw"], smallest=_DOCUMENTS_PER_SLICE
    )
    doc_offsets = source_slices.scan(shuffled, running={"end": "size"})
    source_stats = sources.selectExpr(
        "array(source) AS key", "source_rank", "source_size", "target", "quota"
    )
    doc_offsets = checkpoint(
        doc_offsets.join(source_stats, "key").withColumn("begin", F.expr("end - size"))
    )

    pieces = _split_into_blocks(doc_offsets, block_words).join(
        _assign_slots(sources), ["source_rank", "block"]
    )
    sampled_counts = pieces.groupBy("source_rank", "begin", "size").agg(
        *named_columns(taken="sum(words)")
    )
    return MixPlan(
        sources.select("source", "source_size", "weight", "target"),
        doc_offsets.join(
            checkpoint(sampled_counts), ["source_rank", "begin", "size"], "left"
        )
        .fillna(0, ["taken"])
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "row_key"
        ),
        pieces.select(
            "slot", "slot_offset", "source", "doc_id", "epoch", "first_word", "words"
        ),
    )


def sample_whole_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated as many times as the mix samples it.

    At most one document per source is partially sampled; it is rounded up to a full copy if at
    least half is used. Rows with the same id, source and text are represented by one of them.
    """
    plan_key_col = temp_column_name()
    plan_id_col = temp_column_name()
    copies_col = temp_column_name()
    copy_counts = (
        mix.documents.filter("2 * taken >= size AND size > 0")
        .groupBy("row_key", "doc_id")
        .agg(F.expr("sum((2 * taken + size) DIV (2 * size))"))
        .toDF(plan_key_col, plan_id_col, copies_col)
    )
    doc_key_col = temp_column_name()
    doc_id_col = temp_column_name()
    unique_docs = docs.withColumns(
        {doc_key_col: _row_key(), doc_id_col: F.array("doc_id")}
    )
    unique_docs = unique_docs.dropDuplicates([doc_key_col, doc_id_col])
    joined = unique_docs.join(
        copy_counts,
        (F.col(doc_key_col) == F.col(plan_key_col))
        & (F.col(doc_id_col) == F.array(plan_id_col)),
    )
    repeated = joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    )
    return repeated.drop(doc_key_col, doc_id_col, plan_key_col, plan_id_col, copies_col)


def golden_ratio_step(num_slots: int) -> int:
    """Return the step near ``num_slots / phi`` that spreads most evenly modulo ``num_slots``.

    The discrepancy of the lattice is bounded by the sum of the partial quotients of the continued
    fraction of ``step / num_slots``, so the step with the smallest sum is chosen.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, num_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    centre = (math.isqrt(5 * num_slots * num_slots) - num_slots) // 2
    candidates = sorted(
        range(max(centre - 64, 1), centre + 65), key=lambda step: abs(step - centre)
    )
    return min(
        (step for step in candidates if math.gcd(step, num_slots) == 1),
        key=sum_partial_quotients,
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "source", F.isnull("source"), sanitized_text())


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    return [np.diff(split_on_whitespace(texts)[1])]


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count with the water-filling algorithm.

    Sources are sorted by cap per unit weight. Assuming that a prefix of them is capped gives a
    candidate level (words per unit weight) at which the rest share the remaining budget. The true
    level is the maximum of these candidates, so no iteration is needed.
    """
    sources = doc_sizes.groupBy("source").agg(*named_columns(source_size="sum(size)"))
    sources = (
        scan_in_order(sources, [], ["source IS NULL", "source"], position="source_rank")
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("cap", F.expr(f"IF(weight > 0, {max_epochs} * source_size, 0)"))
    )
    running_totals = checkpoint(
        scan_in_order(
            sources,
            [],
            ["try_divide(cap, weight)", "source_rank"],
            running={"caps": "cap", "weights": "weight"},
            overall={"all_words": "source_size", "all_weights": "weight"},
        )
    )
    remaining_words = f"{float(share)}D * all_words - (caps - cap)"
    words_per_weight = (
        f"max(try_divide({remaining_words}, all_weights - (weights - weight)))"
    )
    words_per_weight = running_totals.selectExpr(
        f"coalesce({words_per_weight}, 0D)"
    ).first()[0]
    return running_totals.select(
        *sources.columns,
        F.least(F.col("cap"), F.col("weight") * words_per_weight).alias("target"),
    )


def _with_block_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota, block count and range of lattice positions."""
    sources = sources.selectExpr("*", "CAST(target + 0.5 AS BIGINT) AS quota")
    sources = sources.selectExpr(
        "*", f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
    )
    with_ranges = Slices.of(sources, [], ["source_rank"]).scan(
        sources, running={"stop": "blocks"}
    )
    return checkpoint(with_ranges)


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a source, with ``block`` as its index among that source's slots."""
    num_slots = sources.selectExpr("coalesce(max(stop), 0)").first()[0]
    step = golden_ratio_step(max(num_slots, 1))
    bin_size = num_slots // _CELLS + 1
    position_expr = (
        f"CAST(CAST(id AS DECIMAL(19, 0)) * {step}L % {max(num_slots, 1)}L AS BIGINT)"
    )
    points = sources.sparkSession.range(num_slots).selectExpr(
        "id AS slot", f"{position_expr} AS place"
    )
    source_ranges = sources.filter("blocks > 0").selectExpr(
        "source_rank",
        "stop - blocks AS start",
        "stop",
        f"explode(sequence((stop - blocks) DIV {bin_size}, (stop - 1) DIV {bin_size})) AS cell",
    )
    assigned = checkpoint(
        points.withColumn("cell", F.expr(f"place DIV {bin_size}"))
        .join(source_ranges, "cell")
        .filter("place >= start AND place < stop")
        .select("slot", "source_rank")
    )
    ranked = Slices.of(assigned, ["source_rank"], ["slot"], num_slots).scan(
        assigned, position="rank"
    )
    return ranked.selectExpr("slot", "source_rank", "rank - 1 AS block")


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries, returning one row per document, epoch and block."""
    return (
        doc_offsets.filter("size > 0 AND begin < quota")
        .selectExpr(
            "*", "explode(sequence(0, (quota - 1 - begin) DIV source_size)) AS epoch"
        )
        .selectExpr("*", "begin + epoch * source_size AS head")
        .selectExpr("*", "least(head + size, quota) AS tail")
        .selectExpr(
            "*",
            f"explode(sequence(head DIV {block_words}, (tail - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(head, block * {block_words}) AS cut")
        .selectExpr(
            "*",
            f"cut - block * {block_words} AS slot_offset",
            "cut - head AS first_word",
            f"least(tail, (block + 1) * {block_words}) - cut AS words",
        )
    )
