"""Test winnowing-based decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from hoopline.llm.decontamination import drop_contaminated, find_contamination
from hoopline.llm.winnowing import Winnower
from hoopline.session import create_local_df
from tests.llm.support import (
    add_clashing_columns,
    documents,
    make_documents,
    generate_text,
    collect_tuples,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "limit", [1 << 20, -1], ids=["broadcast", "joined"]
)


def make_benchmark(spark, rows):
    return add_clashing_columns(
        create_local_df(spark, rows, {"item_id": "bigint", "text": "string"}).coalesce(
            1
        )
    )


def words_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def brute_force_overlap(text, items):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words) - width + 1):
            if width and tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(str(item_id))
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids),
        len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words),
    )


def test_winnowing_has_expected_fingerprint_density():
    hashes = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    text_indices, _ = Winnower.for_length(13, 13).per_text(
        hashes, np.array([0, 5, 5, 20_000])
    )
    assert set(text_indices) == {2} and len(text_indices) == pytest.approx(
        20_000 * 2 / 7, rel=0.05
    )


@PARAMETRIZE_JOIN_STRATEGY
def test_finds_all_ngram_matches(spark, limit):
    rng = random.Random(0)
    items = [
        generate_text(rng, length, "a bé")
        for length in (0, 2, 3, 5, 7, 8, 12, 13, 14, 30, 30, 60)
    ]
    items += [items[-1], "solo", "la " * 20]
    texts = ["la " * 12, "LA, " * 300, "x " * 19 + "solo", "x " * 20 + "solo"]
    for _ in range(200):
        item_words = rng.choice(items).split()
        start = rng.choice([0, rng.randint(0, len(item_words))])
        passage = rng.choice([" ", "_", "!\n"]).join(
            item_words[start : start + rng.randint(10, 16)]
        )
        prefix, suffix = (
            generate_text(rng, rng.choice([0, 0, 9, 200]), "a bé c") for _ in range(2)
        )
        texts.append(f"{prefix} {passage.replace('a', rng.choice('aA'))} {suffix}")
    # An n-gram split across two adjacent documents must not match either of them.
    texts += [" ".join(items[7].split()[:6]), " ".join(items[7].split()[6:])]

    result_df = find_contamination(
        documents(spark, texts),
        make_benchmark(spark, enumerate(items)),
        max_broadcast_bytes=limit,
    )
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    for row, text in zip(rows, texts, strict=True):
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force_overlap(text, items)
        assert row.n_hit == len(hit_positions)


@PARAMETRIZE_JOIN_STRATEGY
def test_handles_edge_case_rows(spark, limit):
    long_text = generate_text(random.Random(1), 100_000)
    benchmark_df = make_benchmark(
        spark, [(9, "a b"), (10, "a b"), (10, "a b"), (None, "c"), (1, None)]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, f"{long_text} a b"),
        (None, "c"),
    ]
    docs = add_clashing_columns(make_documents(spark, rows))
    assert collect_tuples(
        find_contamination(docs, benchmark_df, max_broadcast_bytes=limit),
        *RESULT_COLUMNS,
    ) == [
        (1, 0, 0, [], False),
        (2, 0, 0, [], False),
        *[(3, 2, 2, ["10", "9"], True)] * 2,
        (4, 100_002, 2, ["10", "9"], False),
        (None, 1, 1, [], True),
    ]
    clean_df = drop_contaminated(docs, benchmark_df, max_broadcast_bytes=limit)
    assert clean_df.columns == docs.columns and collect_tuples(clean_df, "doc_id") == [
        (1,),
        (2,),
        (4,),
    ]


@PARAMETRIZE_JOIN_STRATEGY
def test_handles_empty_documents_or_benchmark(spark, limit):
    def collect_contamination(texts, items):
        tables = documents(spark, texts), make_benchmark(spark, items)
        return collect_tuples(
            find_contamination(*tables, max_broadcast_bytes=limit), *RESULT_COLUMNS
        )

    assert collect_contamination(["a", None], []) == [
        (0, 1, 0, [], False),
        (1, 0, 0, [], False),
    ]
    assert collect_contamination([], [(1, "a")]) == []
