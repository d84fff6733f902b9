"""Batch approximate nearest neighbour search by inner product.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate or densely
clustered vectors cannot cause task skew. Each shard is indexed with a ``ProjectedTree`` and
searched for each block, and the per-shard top-k results are then merged for each query. A true
neighbour is also in the top k of its own shard, so the per-shard search confidence holds globally.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions import named_columns
from hoopline.llm.projected_tree import ProjectedTree, SearchConfig

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    values_per_task: int = 1 << 20,
) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product of the
    original vectors in double precision. Ranks start at 1, ties go to the smaller id, and a query
    never matches its own id. Each shard or block holds about ``values_per_task`` vector components.

    Rows are skipped if their id is null or their vector is null, zero, or has a null or non-finite
    component. Valid rows are deduplicated by id, keeping the lexicographically smallest vector.
    Only vectors of the same dimension are compared. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    num_shards, num_blocks = (
        _num_partitions(df, values_per_task) for df in (vectors, queries)
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return _filter_valid_vectors(df).selectExpr(
            "*",
            "size(embedding) AS dimensions",
            f"CAST(pmod(xxhash64(vec_id), {num_partitions}) AS INT) AS {partition_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )

    group_keys = ["dimensions", "shard", "block"]
    candidates = (
        partition_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
        .groupBy(*group_keys)
        .cogroup(
            partition_and_replicate(
                queries, "block", num_blocks, "shard", num_shards
            ).groupBy(*group_keys)
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, config), _NEIGHBOUR_SCHEMA
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    ranked = candidates.selectExpr("query_id", rank_expr, "vec_id", "score")
    return ranked.filter(f"rank <= {config.neighbours}")


def _search_shard(shard: pa.Table, block: pa.Table, config: SearchConfig) -> pa.Table:
    if not len(shard) or not len(block):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    query_ids, queries = _to_sorted_matrix(block)
    ids, scores = ProjectedTree(*_to_sorted_matrix(shard), config).nearest(
        query_ids, queries
    )
    hit_indices = np.nonzero(scores > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[hit_indices[0]],
            "vec_id": ids[hit_indices],
            "score": scores[hit_indices],
        }
    )


def _num_partitions(df: DataFrame, values_per_task: int) -> int:
    num_values = (
        df.filter("embedding IS NOT NULL").agg(F.sum(F.size("embedding"))).first()[0]
    )
    return -(-(num_values or 1) // values_per_task)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("CAST(vec_id AS BIGINT)", "CAST(embedding AS ARRAY<DOUBLE>)")
        .filter("vec_id IS NOT NULL AND exists(embedding, value -> value != 0)")
        .filter("forall(embedding, value -> abs(value) < double('inf'))")
        .groupBy("vec_id")
        .agg(*named_columns(embedding="min(embedding)"))
    )


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, so the tree does not depend on input row order."""
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)
