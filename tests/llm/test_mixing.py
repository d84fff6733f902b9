"""Test mixing targets against an iterative reference, and check the schedule's invariants."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline.llm import queries
from hoopline.llm.mixing import golden_ratio_step, plan_mix, sample_whole_documents
from hoopline.session import create_local_df
from tests.llm.support import add_clashing_columns, collect_tuples

COLUMNS = {"doc_id": "bigint", "source": "string", "text": "string"}
CYCLIC_WEIGHT_EXPR = "(source_rank - 1) % 3 + 1"


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (
            sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 150 + ["B"] * 25 + ["a"] * 12 + ["é"] * 40
    sources += [None] * 6 + ["tiny"] + [""] * 30
    rows = [
        (doc_id, source, "w " * rng.randrange(60))
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (900, "silent", None), (901, "hot", "w " * 3000)]


def test_sources_meet_targets_in_evenly_interleaved_blocks(spark, rows, either_slicing):
    mix = plan_mix(
        create_local_df(spark, rows, COLUMNS),
        F.expr(CYCLIC_WEIGHT_EXPR),
        block_words=16,
    )
    doc_sizes = {doc_id: len((text or "").split()) for doc_id, _, text in rows}
    source_sizes, sampled_words = Counter(), Counter()
    for doc_id, source, _ in rows:
        source_sizes[source] += doc_sizes[doc_id]
    targets = compute_expected_targets(source_sizes)
    assert (
        2
        < sum(targets[source] == 3 * source_sizes[source] for source in source_sizes)
        < len(source_sizes)
    )

    docs = mix.documents.collect()
    assert sorted(row.doc_id for row in docs) == sorted(doc_sizes)
    for row in docs:
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        epochs = round(row.target) / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5 for source in source_sizes
    )

    slot_offsets = defaultdict(list)
    usage_counts = Counter()
    for piece in mix.pieces.collect():
        slot_offsets[piece.slot, piece.source] += range(
            piece.slot_offset, piece.slot_offset + piece.words
        )
        positions = range(piece.first_word, piece.first_word + piece.words)
        assert positions.stop <= doc_sizes[piece.doc_id]
        usage_counts.update(
            (piece.doc_id, piece.epoch, position) for position in positions
        )
    assert set(usage_counts.values()) == {1} and len(usage_counts) == sum(
        sampled_words.values()
    )
    assert sorted(slot for slot, _ in slot_offsets) == list(range(len(slot_offsets)))
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in slot_offsets.values()
    )
    assert sum(len(offsets) != 16 for offsets in slot_offsets.values()) <= len(
        source_sizes
    )

    schedule = [source for _, source in sorted(slot_offsets, key=lambda key: key[0])]
    for source in set(schedule):
        running_count = np.cumsum([slot_source == source for slot_source in schedule])
        assert (
            np.abs(
                running_count
                - running_count[-1] * np.arange(1, len(schedule) + 1) / len(schedule)
            ).max()
            < 3
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, rows):
    def collect_sampled_words(docs, seed):
        return collect_tuples(
            plan_mix(docs, F.expr(CYCLIC_WEIGHT_EXPR), seed=seed).documents,
            "doc_id",
            "taken",
        )

    docs = create_local_df(spark, rows, COLUMNS)
    assert (
        collect_sampled_words(docs.repartition(3), seed=0)
        == collect_sampled_words(docs, seed=0)
        != collect_sampled_words(docs, seed=1)
    )


def test_handles_edge_case_rows_and_samples_whole_documents(spark):
    rows = [
        (1, "a", "w " * 90),
        (2, "b", "x y"),
        (2, "b", "x y"),
        (None, None, "z"),
        (4, "b", None),
    ]
    docs = add_clashing_columns(create_local_df(spark, rows, COLUMNS))
    mix = queries.plan_cyclic_mix(docs)
    assert collect_tuples(mix.documents, "doc_id", "size", "target", "taken") == [
        (1, 90, 80.0, 80),
        *[(2, 2, 12.0, 6)] * 2,
        (4, 0, 12.0, 0),
        (None, 1, 3.0, 3),
    ]
    sampled_df = sample_whole_documents(docs, mix)
    assert sampled_df.columns == docs.columns
    assert Counter(collect_tuples(sampled_df, *COLUMNS)) == {
        rows[0]: 1,
        rows[1]: 6,
        rows[3]: 3,
    }


def test_skips_zero_or_null_weight_sources_and_enforces_epoch_cap(spark):
    docs = create_local_df(
        spark, [(1, "a", "x y"), (2, "b", "x y z"), (3, "c", "x")], COLUMNS
    )
    weight = F.expr("CASE source WHEN 'a' THEN 0 WHEN 'b' THEN 0.5 END")
    mix = plan_mix(docs, weight, share=10, max_epochs=2)
    assert collect_tuples(mix.documents, "doc_id", "taken") == [(1, 0), (2, 6), (3, 0)]


@pytest.mark.parametrize("rows", [[], [(1, "a", " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = queries.plan_cyclic_mix(create_local_df(spark, rows, COLUMNS))
    assert collect_tuples(mix.documents, "target", "taken") == [(0.0, 0)] * len(rows)
    assert mix.pieces.isEmpty()


@pytest.mark.parametrize("slots", [1, 2, 6, 987, 10**13])
def test_golden_ratio_step_is_coprime_with_slot_count(slots):
    step = golden_ratio_step(slots)
    assert math.gcd(step, slots) == 1 and abs(step - slots * 0.6180339887498949) <= 65
