"""Per-shard vantage-point tree with batched k-nearest-neighbour search.

Based on Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric
Spaces" (1993). Nodes use binary heap numbering: the root is 1, and node n splits its vectors by
distance to its vantage point, with the nearer half under 2n and the farther half under 2n + 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Well above the floating-point error of a distance, so rounding never prunes a true neighbour.
DISTANCE_TOLERANCE = 1e-9


class Node(NamedTuple):
    """A leaf with ``ids`` and ``vectors``, or an internal node with one vantage point and no ids.

    Every vector in the subtree is between ``near`` and ``far`` from the parent's vantage point,
    and has at least ``earlier_copies`` duplicates with smaller ids in the tree.
    """

    near: float
    far: float
    earlier_copies: int
    ids: np.ndarray
    vectors: np.ndarray


def euclidean_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return Euclidean distances between corresponding rows, or between rows and one vector."""
    return np.sqrt(np.square(x - y).sum(axis=1))


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int
) -> Iterator[tuple[int, Node]]:
    """Yield ``(node_id, node)`` pairs. Splits are by rank, so duplicates cannot skew the tree."""
    duplicate_counts = _count_earlier_duplicates(ids, vectors)
    stack = [(1, 0.0, np.inf, np.argsort(ids, kind="stable"))]
    while stack:
        node_id, near, far, indices = stack.pop()
        bounds = near, far, int(duplicate_counts[indices].min())
        if len(indices) <= leaf_size:
            yield node_id, Node(*bounds, ids[indices], vectors[indices])
            continue
        # Pick the point farthest from the parent's vantage point: boundary points spread distances.
        vantage_point = vectors[indices[-1:]]
        yield node_id, Node(*bounds, ids[:0], vantage_point)
        distances = euclidean_distances(vectors[indices], vantage_point)
        for side, half in enumerate(
            np.array_split(np.argsort(distances, kind="stable"), 2)
        ):
            stack.append(
                (
                    2 * node_id + side,
                    distances[half[0]],
                    distances[half[-1]],
                    indices[half],
                )
            )


class KnnSearch:
    """Find each query's ``k`` nearest neighbours in one tree, excluding vectors with its own id.

    The triangle inequality gives a lower bound on the distance to any vector in a subtree. The
    subtree is pruned if that bound times ``relaxation`` exceeds the query's current k-th best
    distance, from this tree or another (passed in ``limits``). Subtrees containing only duplicates
    that cannot reach the top k after tie-breaking by id are also pruned.

    Attributes:
        scores, ids: one row per query, sorted by distance and then id. Unfilled scores are NaN.
        compared: the number of query-vector pairs examined in leaves.
    """

    def __init__(
        self,
        tree: Mapping[int, Node],
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
        limits: np.ndarray | float = np.inf,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._k, self._relaxation = k, relaxation
        self._limits = np.full(len(queries), limits)
        self.scores = np.full((len(queries), k), np.nan)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0
        with np.errstate(over="ignore", invalid="ignore"):
            self._visit(1, np.arange(len(queries)))

    def _visit(self, node_id: int, query_idx: np.ndarray) -> None:
        node = self._tree[node_id]
        # Require more than k earlier duplicates, since one of them may be the query itself.
        if not len(query_idx) or node.earlier_copies > self._k:
            return
        if len(node.ids):
            self._scan(node, query_idx)
            return
        distances = euclidean_distances(self._queries[query_idx], node.vectors)
        inner, outer = 2 * node_id, 2 * node_id + 1
        is_inside = distances <= (self._tree[inner].far + self._tree[outer].near) / 2
        # Visit each query's nearer child first to tighten its pruning bound for the other child.
        for child, mask in ((inner, is_inside), (outer, True), (inner, ~is_inside)):
            near, far = self._tree[child][:2]
            lower_bound = np.maximum(
                near - distances, distances - far
            ) - DISTANCE_TOLERANCE * (distances + far)
            is_pruned = lower_bound * self._relaxation > self._limits[query_idx]
            self._visit(child, query_idx[mask & ~is_pruned])

    def _scan(self, leaf: Node, query_idx: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then update the top k using exact distances."""
        queries = self._queries[query_idx]
        self.compared += len(query_idx) * len(leaf.ids)
        sq_norm_sums = np.square(queries).sum(axis=1)[:, None] + np.square(
            leaf.vectors
        ).sum(axis=1)
        sq_lower_bounds = (
            sq_norm_sums * (1 - DISTANCE_TOLERANCE) - 2 * queries @ leaf.vectors.T
        )
        is_candidate = ~(sq_lower_bounds > self._limits[query_idx, None] ** 2)
        is_candidate &= self._query_ids[query_idx, None] != leaf.ids
        has_candidates = is_candidate.any(axis=1)
        query_idx, (row_idx, col_idx) = query_idx[has_candidates], np.nonzero(
            is_candidate[has_candidates]
        )
        distances = np.full((len(query_idx), len(leaf.ids)), np.nan)
        chunk_size = max(1, (1 << 20) // queries.shape[1])
        for start in range(0, len(row_idx), chunk_size):
            rows = row_idx[start : start + chunk_size]
            columns = col_idx[start : start + chunk_size]
            distances[rows, columns] = euclidean_distances(
                self._queries[query_idx[rows]], leaf.vectors[columns]
            )
        scores = np.hstack([self.scores[query_idx], distances])
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(leaf.ids, distances.shape)]
        )
        top_k = np.lexsort((ids, scores))[:, : self._k]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self._limits[query_idx] = np.fmin(
            self._limits[query_idx], self.scores[query_idx, -1]
        )


def _count_earlier_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each vector, count the byte-identical vectors with a smaller id."""
    seen: Counter[bytes] = Counter()
    counts = np.zeros(len(ids), np.int64)
    for row in np.argsort(ids, kind="stable"):
        vector_bytes = vectors[row].tobytes()
        counts[row] = seen[vector_bytes]
        seen[vector_bytes] += 1
    return counts
