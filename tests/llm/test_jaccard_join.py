"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from functools import reduce
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from hoopline.llm import jaccard_join
from hoopline.llm.components import leaders_of
from hoopline.llm.frames import stored_steps
from hoopline.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from hoopline.llm.parity_sketch import ParitySketcher
from tests.llm.support import (
    add_clashing_columns,
    documents,
    make_documents,
    generate_text,
    collect_tuples,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "group_size")


def make_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_groups(texts, width, percent):
    shingles, labels = [make_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


@given(st.integers(1, 700), st.integers(0, 2**32), st.sampled_from([40, 75, 90]))
@settings(deadline=None, max_examples=200)
def test_sets_at_similarity_threshold_pass_all_sketch_filters(
    num_common, seed, percent
):
    rng = np.random.default_rng(seed)
    sketcher = ParitySketcher(percent=percent)
    num_differing = num_common * 100 // percent - num_common
    # A narrow hash range concentrates values in a few segments and leaves the rest empty.
    hashes = rng.integers(
        2 ** int(rng.choice([58, 64])), size=num_common + num_differing, dtype=np.uint64
    )
    split_index = rng.integers(num_differing + 1)
    left = np.sort(hashes[: num_common + split_index])
    right = np.sort(hashes[split_index:])
    band = sketcher.bands(max(len(left), len(right)))[0]

    assert band in sketcher.bands(min(len(left), len(right)))
    differing_bits = sketcher.bits(left, band) ^ sketcher.bits(right, band)
    assert np.unpackbits(differing_bits.view(np.uint8)).sum() <= num_differing
    assert (
        len(np.intersect1d(sketcher.keys(left, band), sketcher.keys(right, band))) > 0
    )
    for a, b in ((left, right), (right, left)):
        unmatched_keys = np.setdiff1d(
            sketcher.leading_keys(a, band), sketcher.leading_keys(b, band)
        )
        assert len(unmatched_keys) <= sketcher.slack(len(a), band)


@pytest.mark.parametrize(
    ("width", "percent", "pairs_per_bucket"), [(5, 75, 1), (2, 50, 1 << 22)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, percent, pairs_per_bucket):
    monkeypatch.setattr(jaccard_join, "_PAIRS_PER_BUCKET", pairs_per_bucket)
    rng = random.Random(percent)
    boilerplate = generate_text(rng, 30)
    texts = [
        f"{boilerplate} {generate_text(rng, rng.randint(0, 25))}" for _ in range(70)
    ]
    for length in (1, 4, 6, 9, 20, 60, 125, 135, 150, 260, 520):
        words = generate_text(rng, length).split()
        # Each text is an edit of the previous one, so the first and last connect only transitively.
        for _ in range(12):
            texts.append(" ".join(words))
            start = rng.randrange(len(words))
            edit_size = rng.randint(0, 1 + length * (100 - percent) // 150)
            words[start : start + edit_size] = generate_text(
                rng, rng.randint(1, edit_size + 1)
            ).split()
    rng.shuffle(texts)
    expected = brute_force_groups(texts, width, percent)
    assert 20 < len({row[2] for row in expected}) < len(texts) - 50
    result_df = find_near_duplicate_groups(
        documents(spark, texts), ParitySketcher(width, percent)
    )
    assert collect_tuples(result_df, *RESULT_COLUMNS) == expected


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_similar = jaccard_join._similar

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_similar", spy_similar)
    base = generate_text(rng, 120).split()
    texts = [
        " ".join([*base[: n % 120], f"edit{n}", *base[n % 120 + 1 :]])
        for n in range(1500)
    ]
    result_df = find_near_duplicate_groups(
        documents(spark, texts + [" ".join(base)] * 500)
    )
    assert set(collect_tuples(result_df, "component_id", "group_size")) == {(0, 2000)}
    assert sum(pair_counts) < 10 * len(texts)


def test_bucket_without_sampled_pivot_preserves_edges(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PAIRS_PER_BUCKET", 1)
    # The second pass samples the five unmatched members at a rate of 1/2; use ids it never picks.
    ids = [row.id for row in spark.range(99).filter("xxhash64(id, 1) % 2 != 0").take(7)]
    # Three pairs of identical sets share a bucket whose centre is not similar to any of them.
    candidates = spark.createDataFrame(
        [(text_id, 1, 0, [n // 2], [(0, [0])]) for n, text_id in enumerate(ids)],
        "text_id long, size long, own_band long, shingles array<long>, "
        "sketches array<struct<band long, bits array<long>>>",
    )
    members = candidates.selectExpr(
        "0L AS key", "text_id", "size", "text_id AS component", "size AS reach"
    )
    with stored_steps(spark) as materialize:
        merges = jaccard_join._merge_components(
            members, materialize(candidates), 75, materialize
        )
        groups = reduce(jaccard_join._apply_component_merges, merges, members).groupBy(
            "component"
        )
        actual = sorted(
            sorted(text_ids)
            for _, text_ids in groups.agg(F.collect_list("text_id")).collect()
        )
    assert actual == [ids[:2], ids[2:4], ids[4:6], ids[6:]]


def test_components_match_below_and_above_edge_limit(spark):
    chains = spark.range(300).filter("id % 50 > 0")
    edges = chains.selectExpr("xxhash64(id) AS a", "xxhash64(id - 1) AS b").coalesce(2)

    def collect_components(limit):
        members = leaders_of(edges, limit).groupBy("leader").agg(F.collect_set("node"))
        return sorted(sorted(nodes) for _, nodes in members.collect())

    assert (
        collect_components(1000) == collect_components(10)
        and len(collect_components(1000)) == 6
    )


def test_small_edge_set_is_processed_in_its_original_partitions(spark, tmp_path):
    def record_partition(batches):
        (tmp_path / str(TaskContext.get().partitionId())).touch()
        yield from batches

    chain = spark.range(1, 41, numPartitions=4)
    edges = chain.selectExpr("xxhash64(id) AS a", "xxhash64(id - 1) AS b")
    tracked_edges = edges.mapInArrow(record_partition, edges.schema)
    # Do not record tasks that only count the edges.
    tracked_edges.count = edges.count
    rows = leaders_of(tracked_edges).collect()
    assert len(rows) == 41 and len({row.leader for row in rows}) == 1
    assert len(list(tmp_path.iterdir())) == 4


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One  two"),
        (5, "one\vTWO"),
        (5, "one\vTWO"),
        (6, "one\N{NO-BREAK SPACE}two"),
        (7, "É"),
        (8, "é"),
        (None, "one two"),
        (None, "alone"),
        (10, long_text),
        (9, f"{long_text} and more"),
    ]
    num_shingles = len(make_shingles(long_text, 5))
    assert collect_tuples(
        find_near_duplicate_groups(add_clashing_columns(make_documents(spark, rows))),
        *RESULT_COLUMNS,
    ) == [
        (1, 0, 1, 1),
        (2, 0, 2, 1),
        (3, 0, 3, 1),
        (4, 1, 4, 4),
        (5, 1, 4, 4),
        (5, 1, 4, 4),
        (6, 1, 6, 1),
        (7, 1, 7, 1),
        (8, 1, 8, 1),
        (9, num_shingles + 2, 9, 2),
        (10, num_shingles, 9, 2),
        (None, 1, 4, 4),
        (None, 1, None, 1),
    ]


def test_deduplication_keeps_smallest_id_and_all_columns(spark):
    docs = add_clashing_columns(
        make_documents(
            spark, [(3, "a b"), (2, "A b"), (1, None), (4, None), (None, "a b")]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (2, "A b"),
        (4, None),
        (None, "a b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            find_near_duplicate_groups(documents(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
