"""Connected components over an edge list of 64-bit node IDs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopline.functions import named_columns
from hoopline.operators.schedule import find_connected_components
from hoopline.storage import checkpoint

MAX_EDGES_PER_BATCH = 1_000_000


def leaders_of(
    edges_df: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` in the materialized edges ``(a, b)`` to its component ID, ``leader``.

    Each partition builds a local spanning forest, ``links_at_once`` edges at a time to bound memory
    usage. Graph contraction then merges trees that share a node. Contraction takes a logarithmic
    number of iterations with several shuffles each, so it runs on the tree roots only.
    """
    forest_df = edges_df.mapInArrow(
        partial(_build_spanning_forest, links_at_once), "node long, root long"
    )
    nodes_df = checkpoint(
        forest_df.groupBy("node").agg(
            *named_columns(root="min(root)", roots="collect_set(root)")
        )
    )
    components_df = find_connected_components(
        nodes_df.selectExpr("root AS a", "explode(roots) AS b")
    )
    joined_df = nodes_df.join(
        components_df.withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.selectExpr("node", "coalesce(leader, root) AS leader")


def _build_spanning_forest(
    links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack([edges, np.stack([batch["a"], batch["b"]])])
        while edges.shape[1] > links_at_once:
            yield _union_find(edges[:, :links_at_once])
            edges = edges[:, links_at_once:]
    yield _union_find(edges)


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Repeatedly attach each root to its smallest adjacent root and apply path compression."""
    nodes, edges = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return pa.record_batch({"node": nodes, "root": nodes[parents]})
