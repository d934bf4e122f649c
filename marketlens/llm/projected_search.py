"""Nearest neighbour search within one shard, using low-dimensional random projections.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). Under m Gaussian projections, the ratio of two points'
squared projected distance to their true squared distance is chi-square distributed with m degrees
of freedom. Once the remaining points are far enough away in the projected space, a closer neighbour
is unlikely and the search can terminate early.
"""

import math
from dataclasses import dataclass

import numpy as np

from marketlens.llm.arrays import run_start_mask, groups

_LEAF_SIZE = 512

# Comparison tolerance, because matrix products round differently from the final scores.
_TOLERANCE = 1e-12


def chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + i for i in range(100 + 2 * int(value)))
        log_terms = (
            power * math.log(value / 2) - math.lgamma(power + 1) for power in powers
        )
        return sum(math.exp(log_term - value / 2) for log_term in log_terms)

    low, high = 0.0, 100.0 + 3 * degrees_of_freedom
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


@dataclass(frozen=True)
class Projection:
    """Maps vectors to a low-dimensional space where larger inner products mean smaller distances.

    Candidates are divided by the largest norm and augmented with one coordinate that gives them
    unit length. Queries are normalised to unit length. Before projection, their squared distance is
    then 2 - 2 * score / (largest norm * query norm).
    """

    matrix: np.ndarray
    largest_norm: float
    quantile: float

    @classmethod
    def draw(
        cls,
        dimensions: int,
        largest_norm: float,
        num_projections: int,
        confidence: float,
        seed: int,
    ) -> "Projection":
        """Sample 2-stable (Gaussian) projections for vectors of the given dimensionality."""
        matrix = np.random.default_rng(seed).standard_normal(
            (dimensions + 1, num_projections)
        )
        return cls(
            matrix, largest_norm, chi_square_quantile(num_projections, confidence)
        )

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Scale, augment and project candidate vectors."""
        scaled = vectors / self.largest_norm
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        return scaled @ self.matrix[:-1] + extra_coord * self.matrix[-1]

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and project query vectors."""
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def highest_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum possible score, that of a candidate at distance 0."""
        return self.largest_norm * np.linalg.norm(queries, axis=1)

    def horizon(self, scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected radius where the chi-square test rules out better scores."""
        return self.quantile * (2 - 2 * scores / max_scores + _TOLERANCE)


@dataclass(frozen=True)
class KdTree:
    """A complete kd-tree. Node i has children 2i and 2i + 1, and each leaf is a bounding box."""

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, num_leaves: int) -> "KdTree":
        """Build at least ``num_leaves`` leaves by median splits on the highest-variance axis."""
        num_leaves = 1 << (num_leaves - 1).bit_length()
        axes = np.zeros(num_leaves, int)
        split_values = np.zeros(num_leaves)
        highs = np.full((2 * num_leaves, points.shape[1]), np.inf)
        lows, points_by_node = -highs, {1: points}
        for node in range(1, num_leaves):
            node_points = points_by_node.pop(node)
            children = slice(2 * node, 2 * node + 2)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                split_values[node] = np.median(node_points[:, axes[node]])
            lows[children], highs[children] = lows[node], highs[node]
            highs[2 * node, axes[node]] = lows[2 * node + 1, axes[node]] = split_values[
                node
            ]
            is_right = node_points[:, axes[node]] > split_values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, split_values, lows[num_leaves:], highs[num_leaves:])

    def __len__(self) -> int:
        return len(self.lows)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(len(self).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        total = np.zeros((len(points), len(self)))
        for values, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            total += (values - np.clip(values, lows, highs)) ** 2
        return total


class ShardIndex:
    """One shard's vectors, indexed by a kd-tree over their projections."""

    def __init__(self, vectors: np.ndarray, projection: Projection):
        self._vectors = vectors
        self._projection = projection
        self._points = projection.of_candidates(vectors)
        self._tree = KdTree.build(self._points, math.ceil(len(vectors) / _LEAF_SIZE))
        self._members = dict(groups(self._tree.leaf_of(self._points)))

    def search(
        self, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top k; missing results score -inf.

        Each query visits leaves in order of projected distance. It scores the points within its
        search radius, which shrinks as better matches are found, and stops at the first leaf
        outside it. Scores below ``min_scores`` are pruned, and ties are broken by the earlier row.
        """
        points = self._projection.of_queries(queries)
        max_scores = self._projection.highest_scores(queries)
        distances = self._tree.distances(points)
        rows = np.zeros((len(queries), k), int)
        scores = np.full((len(queries), k), -np.inf)
        for leaves in np.argsort(distances, axis=1, kind="stable").T:
            min_scores = np.maximum(min_scores, scores[:, -1])
            sq_radii = self._projection.horizon(min_scores, max_scores)
            active = np.flatnonzero(
                distances[np.arange(len(queries)), leaves] <= sq_radii
            )
            if not len(active):
                break
            candidate_pairs = [np.empty((2, 0), int)]
            for leaf, positions in groups(leaves[active]):
                if leaf in self._members:
                    query_rows = active[positions]
                    vector_rows = self._members[leaf]
                    sq_distances = _squared_distances(
                        points[query_rows], self._points[vector_rows]
                    )
                    approx_scores = queries[query_rows] @ self._vectors[vector_rows].T
                    approx_scores[sq_distances > sq_radii[query_rows, None]] = -np.inf
                    query_idx, vector_idx = _select_candidates(
                        approx_scores,
                        min_scores[query_rows],
                        _TOLERANCE * max_scores[query_rows],
                        k,
                    )
                    candidate_pairs.append(
                        np.stack([query_rows[query_idx], vector_rows[vector_idx]])
                    )
            query_rows, vector_rows = np.concatenate(candidate_pairs, axis=1)
            # Sum sequentially so that a pair gets the same score regardless of shard or batch.
            exact_scores = np.cumsum(
                queries[query_rows] * self._vectors[vector_rows], axis=1
            )[:, -1]
            _update_top_k(rows, scores, query_rows, vector_rows, exact_scores)
        return rows, scores


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _select_candidates(
    approx_scores: np.ndarray, min_scores: np.ndarray, tolerance: np.ndarray, k: int
) -> tuple:
    """Return the indices of entries that may be in their row's top k and meet its minimum score."""
    min_scores, unbounded = min_scores.copy(), np.isinf(min_scores)
    if approx_scores.shape[1] > k:
        min_scores[unbounded] = np.partition(approx_scores[unbounded], -k, axis=1)[
            :, -k
        ]
    return np.nonzero(approx_scores > (min_scores - tolerance)[:, None])


def _update_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    query_rows: np.ndarray,
    vector_rows: np.ndarray,
    exact_scores: np.ndarray,
) -> None:
    """Merge newly scored pairs into each query's top-k ``rows`` and ``scores``, in place."""
    updated_queries = np.unique(query_rows)
    k = rows.shape[1]
    all_query_rows = np.append(np.repeat(updated_queries, k), query_rows)
    vector_rows = np.append(rows[updated_queries], vector_rows)
    exact_scores = np.append(scores[updated_queries], exact_scores)
    order = np.lexsort([vector_rows, -exact_scores, all_query_rows])
    top_k_idx = order[
        np.flatnonzero(run_start_mask(all_query_rows[order]))[:, None] + np.arange(k)
    ]
    rows[updated_queries], scores[updated_queries] = (
        vector_rows[top_k_idx],
        exact_scores[top_k_idx],
    )
