"""Approximate inner-product search with a kd-tree over random projections (Sun et al., 2014).

Vectors are augmented with one coordinate to equalize their norms, which reduces maximum inner
product search to Euclidean nearest-neighbour search (Bachrach et al., 2014). Under ``m`` Gaussian
projections, the ratio of squared projected distance to squared true distance follows a chi-square
distribution with ``m`` degrees of freedom. The search visits leaves in order of projected distance
and computes exact inner products for their candidates. It stops once any point better than the
current k-th best would, at the configured confidence, project closer than every unvisited leaf.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_NO_ID = np.iinfo(np.int64).max
_QUERIES_PER_PASS = 128


def chi_square_cdf(value: float, degrees: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = degrees / 2, value / 2
    if x <= 0:
        return 0.0
    terms = range(int(x + 12 * x**0.5) + 30)
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse chi-square CDF at ``probability`` by bisection."""
    low, high = 0.0, 4.0 * degrees + 100
    for _ in range(50):
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, degrees) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Each true neighbour is found with probability at least ``confidence``."""

    neighbours: int = 20
    confidence: float = 0.95
    projections: int = 12
    leaf_size: int = 128
    seed: int = 0


class ProjectedTree:
    """A kd-tree index over non-zero, finite vectors of the same dimension.

    ``verified`` counts the exact inner products computed so far.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._search = config
        self._stop_ratio = chi_square_quantile(config.confidence, config.projections)
        self.verified = 0

        norms = _vector_norms(vectors)
        self._longest = norms.max()
        extra_coord = np.sqrt(1 - (norms / self._longest) ** 2)
        shape = (vectors.shape[1] + 1, config.projections)
        self._directions = np.random.default_rng(config.seed).standard_normal(shape)
        points = (
            np.column_stack([vectors / self._longest, extra_coord]) @ self._directions
        )

        leaves = _build_kd_leaves(points, np.arange(len(points)), config.leaf_size)
        self._low = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self._high = np.array([points[leaf].max(axis=0) for leaf in leaves])
        # Pad leaves to the same size with -1, a sentinel for a point at infinite distance.
        self._members = np.full((len(leaves), max(map(len, leaves))), -1)
        for leaf_idx, leaf in enumerate(leaves):
            self._members[leaf_idx, : len(leaf)] = leaf
        self._points = points[self._members]
        self._squares = np.where(
            self._members >= 0, (self._points**2).sum(axis=2), np.inf
        )

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k neighbour ids and inner products for each query, excluding its own id.

        Inner products are padded with -inf when fewer than k neighbours are found.
        """
        starts = range(0, len(ids), _QUERIES_PER_PASS)
        batches = [slice(start, start + _QUERIES_PER_PASS) for start in starts]
        top_ids, scores = zip(
            *(self._nearest(ids[batch], queries[batch]) for batch in batches)
        )
        return np.concatenate(top_ids), np.concatenate(scores)

    def _nearest(
        self, ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        norms = _vector_norms(queries)
        points = queries / norms[:, None] @ self._directions[:-1]
        axis_dists = np.maximum(
            self._low - points[:, None], points[:, None] - self._high
        ).clip(0)
        leaf_sq_dists = (axis_dists**2).sum(axis=2)

        top_ids = np.full((len(ids), self._search.neighbours), _NO_ID)
        top_scores = np.full(top_ids.shape, -np.inf)
        active = np.arange(len(ids))
        for leaves in np.argsort(leaf_sq_dists, axis=1, kind="stable").T:
            # Squared distance to the current k-th neighbour, plus a tolerance for rounding errors.
            kth_sq_dist = (
                2 - 2 * (top_scores[active, -1] / norms[active] / self._longest) + 1e-9
            )
            sq_radius = self._stop_ratio * kth_sq_dist
            in_range = leaf_sq_dists[active, leaves[active]] < sq_radius
            active = active[in_range]
            sq_radius = sq_radius[in_range]
            if not len(active):
                break
            active_points = points[active]
            leaf_ids = leaves[active]
            partial_dists = (
                self._squares[leaf_ids]
                - 2 * (self._points[leaf_ids] @ active_points[:, :, None])[..., 0]
            )
            rows, cols = np.nonzero(
                partial_dists < (sq_radius - (active_points**2).sum(axis=1))[:, None]
            )
            rows, candidates = active[rows], self._members[leaf_ids[rows], cols]
            scores = np.einsum(
                "ij,ij->i", queries.take(rows, 0), self._vectors.take(candidates, 0)
            )
            self.verified += len(scores)
            mask = (scores >= top_scores[rows, -1]) & (
                self._ids[candidates] != ids[rows]
            )
            _merge(
                top_ids,
                top_scores,
                rows[mask],
                self._ids[candidates[mask]],
                scores[mask],
            )
        return top_ids, top_scores


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _build_kd_leaves(
    points: np.ndarray, indices: np.ndarray, leaf_size: int
) -> list[np.ndarray]:
    """Build kd-tree leaves by splitting each node at the median of its highest-variance axis."""
    if len(indices) <= leaf_size:
        return [indices]
    node_points = points[indices]
    mid = len(indices) // 2
    ordered = indices[
        np.argsort(node_points[:, node_points.var(axis=0).argmax()], kind="stable")
    ]
    return _build_kd_leaves(points, ordered[:mid], leaf_size) + _build_kd_leaves(
        points, ordered[mid:], leaf_size
    )


def _merge(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge candidates into each row's sorted top-k in place, breaking ties by the smaller id."""
    updated_rows = np.unique(rows)
    k = top_scores.shape[1]
    rows = np.concatenate([np.repeat(updated_rows, k), rows])
    ids = np.concatenate([top_ids[updated_rows].ravel(), ids])
    scores = np.concatenate([top_scores[updated_rows].ravel(), scores])
    order = np.lexsort((ids, -scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
    ]
    top_ids[updated_rows], top_scores[updated_rows] = (
        ids[top_indices],
        scores[top_indices],
    )
