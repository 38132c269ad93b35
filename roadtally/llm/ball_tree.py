"""Branch-and-bound maximum inner product search for a batch of queries, using a ball tree per shard of integer vectors."""

import heapq
import itertools

import numpy as np

SENTINEL_SCORE = np.iinfo(np.int64).min
SENTINEL_ID = np.iinfo(np.int64).max

# Bounds are computed in floating point; this margin prevents rounding errors from pruning a valid branch.
_ROUNDING_MARGIN = 1e-9


class BallTreeNode:
    """A node holding rows within ``radius`` of ``centre``, split at the median along the axis between two distant points."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_rows: int):
        node_points = points[rows]
        self.rows = rows
        self.centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - self.centre, axis=1)
        self.radius = distances.max() + _ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(self.centre)
        )
        self.halves: list[BallTreeNode] = []
        if len(rows) > leaf_rows:
            left_pivot = node_points[distances.argmax()]
            right_pivot = node_points[
                np.linalg.norm(node_points - left_pivot, axis=1).argmax()
            ]
            sorted_rows = rows[
                np.argsort(node_points @ (right_pivot - left_pivot), kind="stable")
            ]
            self.halves = [
                BallTreeNode(points, child_rows, leaf_rows)
                for child_rows in np.array_split(sorted_rows, 2)
            ]

    def upper_bounds(self, queries: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return the Cauchy-Schwarz upper bound on each query's inner product with any row in this node."""
        return queries @ self.centre + query_norms * self.radius


class TopKResults:
    """The running top k rows for each query, ordered by score descending, then id ascending.

    Each list is prefilled with the k-th best entry from other shards, the threshold a new row must beat.
    """

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self._floor_scores = threshold_scores[:, None]
        self._floor_ids = threshold_ids[:, None]
        self.scores, self.ids = self._floor_scores.repeat(
            k, axis=1
        ), self._floor_ids.repeat(k, axis=1)

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        """Merge eligible candidates into the top k. ``scores[i, j]`` scores row ``ids[j]`` for query ``query_indices[i]``."""
        kth_scores = self.scores[query_indices, -1:]
        kth_ids = self.ids[query_indices, -1:]
        is_better = is_eligible & (
            (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        )
        changed = np.flatnonzero(is_better.any(axis=1))
        if not len(changed):
            return
        query_indices = query_indices[changed]
        is_better = is_better[changed]
        columns = np.argsort(~is_better, axis=1, kind="stable")[
            :, : is_better.sum(axis=1).max()
        ]
        new_scores = np.take_along_axis(
            np.where(is_better, scores[changed], SENTINEL_SCORE), columns, axis=1
        )
        all_scores = np.hstack([self.scores[query_indices], new_scores])
        all_ids = np.hstack([self.ids[query_indices], ids[columns]])
        top_k_indices = np.lexsort((all_ids, ~all_scores))[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(
            all_scores, top_k_indices, axis=1
        )
        self.ids[query_indices] = np.take_along_axis(all_ids, top_k_indices, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row id and score of every result from this shard."""
        is_threshold = (self.scores == self._floor_scores) & (
            self.ids == self._floor_ids
        )
        is_new = ~is_threshold & (self.scores != SENTINEL_SCORE)
        return np.nonzero(is_new)[0], self.ids[is_new], self.scores[is_new]


def search(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    top_k: TopKResults,
    leaf_rows: int,
) -> int:
    """Update ``top_k`` with this shard's best rows, excluding self-matches. Return the number of scores computed.

    Nodes are visited best-first by their highest upper bound. A node is pruned for any query whose
    k-th score exceeds the node's bound.
    """
    points = vectors.astype(float)
    query_points = queries.astype(float)
    query_norms = np.linalg.norm(query_points, axis=1)
    if query_norms.max() * np.linalg.norm(points, axis=1).max() < 2**52:
        vectors, queries = (
            points,
            query_points,
        )  # Floats are exact in this range and much faster than integers
    tiebreaker = itertools.count()
    query_indices = np.arange(len(queries))
    heap = [
        (
            0.0,
            next(tiebreaker),
            BallTreeNode(points, np.argsort(ids), leaf_rows),
            query_indices,
            np.full(len(queries), np.inf),
        )
    ]
    n_scored = 0
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= top_k.scores[active, -1]]
        if not len(active):
            continue
        for child in node.halves:
            bounds = child.upper_bounds(query_points[active], query_norms[active])
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )
        if not node.halves:
            scores = (queries[active] @ vectors[node.rows].T).astype(np.int64)
            top_k.offer(
                active,
                scores,
                ids[node.rows],
                query_ids[active, None] != ids[node.rows],
            )
            n_scored += scores.size
    return n_scored
