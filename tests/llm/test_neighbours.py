"""Test projection-based nearest neighbour search against a brute-force ranking."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from hoopline.llm import queries
from hoopline.llm.neighbours import nearest_neighbours
from hoopline.llm.projected_tree import ProjectedTree, SearchConfig, chi_square_quantile
from hoopline.session import create_local_df
from tests.llm.support import add_clashing_columns, collect_tuples

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_embeddings(spark, rows):
    return add_clashing_columns(
        create_local_df(spark, rows, {"vec_id": "bigint", "embedding": "array<double>"})
    )


def recall(results, vectors):
    """Validate ranks and scores, and return recall@20 against the exact nearest neighbours."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in results:
        results_by_query[query_id].append((-score, vec_id))
        assert rank == len(results_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=1e-14
        )
    assert sorted(results_by_query) == list(range(0, len(vectors), 20))
    for query_id, ranked in results_by_query.items():
        assert ranked == sorted(set(ranked)) and len(ranked) == 20
        expected_ids = [
            n for n in np.argsort(-vectors @ vectors[query_id]) if n != query_id
        ][:20]
        hits += len({vec_id for _, vec_id in ranked}.intersection(expected_ids))
    return hits / (20 * len(results_by_query))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    assert chi_square_quantile(0.99, 7) == pytest.approx(18.475, abs=1e-3)


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(80, 64)), 50, axis=0) + 0.2 * rng.normal(
        size=(4000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    tree = ProjectedTree(ids, vectors, SearchConfig())
    neighbour_ids, scores = tree.nearest(ids[::20], vectors[::20])
    rows = [
        (20 * q, rank + 1, neighbour_ids[q, rank], scores[q, rank])
        for q, rank in np.ndindex(neighbour_ids.shape)
    ]
    assert recall(rows, vectors) >= 0.95
    assert tree.verified < 0.1 * len(neighbour_ids) * len(vectors)


def test_sharded_search_meets_recall_target_on_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 24)) * rng.lognormal(0, 0.5, (2000, 1))
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), values_per_task=2000
    )
    assert recall(collect_tuples(result_df, *RESULT_COLUMNS), vectors) >= 0.95


def test_search_meets_recall_target_on_sample_embeddings(spark, data_dir):
    embeddings = collect_tuples(
        queries.read(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    results = collect_tuples(
        queries.embedding_neighbours(spark, data_dir), *RESULT_COLUMNS
    )
    assert recall(results, np.array([vector for _, vector in embeddings])) >= 0.9


def test_breaks_ties_by_smallest_id(spark):
    embeddings_df = make_embeddings(spark, [(n, [0.1, 0.7, 0.3]) for n in range(600)])
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id = 3"),
        SearchConfig(4),
        values_per_task=900,
    )
    assert collect_tuples(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 4),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 5.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (2, [4.0, 0.0]),
    ]
    rows += [
        (3, [9.0, 9.0, 9.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, start=4),
    ]
    embeddings_df = make_embeddings(spark, rows)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (1, 2)")
    )
    assert collect_tuples(result_df, *RESULT_COLUMNS) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
    ]
    assert nearest_neighbours(embeddings_df, embeddings_df.limit(0)).isEmpty()
    assert nearest_neighbours(embeddings_df.limit(0), embeddings_df).isEmpty()
