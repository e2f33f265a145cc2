"""A KD-tree for maximum inner product search over one shard's integer vectors."""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


class KDNode:
    """The bounding box of the given `rows` of `points`, split at the median of its widest axis."""

    def __init__(
        self, points: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
    ):
        self.rows = np.arange(len(points)) if rows is None else rows
        node_points = points[self.rows]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        self.corners = np.concatenate([high, low]).astype(float)
        self.children = []
        if len(node_points) > leaf_size:
            middle = len(node_points) // 2
            order = self.rows[
                node_points[:, (high - low).argmax()].argpartition(middle)
            ]
            self.children = [
                KDNode(points, leaf_size, half) for half in np.split(order, [middle])
            ]

    def leaves(self) -> Iterator[np.ndarray]:
        """Yield the row indices of each leaf."""
        if not self.children:
            yield self.rows
        for child in self.children:
            yield from child.leaves()


def best_first_search(
    root: KDNode,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    excluded_ids: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k scores and ids, padded with NO_SCORE. Ties go to the smaller id.

    Points that score below a query's minimum or have its excluded id are skipped. All queries
    share one traversal, so they should be close to each other. A node is pruned for a query once
    its upper bound is below the query's minimum score, which rises to the kth best score so far.
    """
    top_scores = np.full((len(queries), k), NO_SCORE)
    top_ids = np.full((len(queries), k), NO_ID)
    signed_parts = np.hstack([queries.clip(min=0), queries.clip(max=0)]).astype(float)
    max_abs_score = np.abs(signed_parts).sum(axis=1).max() * np.abs(root.corners).max()
    # Doubles multiply much faster than integers, and are exact up to 2**53.
    query_matrix = queries.astype(float) if max_abs_score < 2**53 else queries
    tolerance = max_abs_score * 1e-12
    min_scores = min_scores.copy()
    tiebreaker = count()
    heap = [
        (
            0.0,
            next(tiebreaker),
            root,
            np.arange(len(queries)),
            np.full(len(queries), np.inf),
        )
    ]
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds + tolerance >= min_scores[active]]
        if not len(active):
            continue
        for child in node.children:
            bounds = signed_parts[active] @ child.corners
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )
        if node.children:
            continue
        scores = (query_matrix[active] @ points[node.rows].T).astype(np.int64)
        candidate_ids = ids[node.rows]
        eligible = (scores >= min_scores[active, None]) & (
            candidate_ids != excluded_ids[active, None]
        )
        eligible &= (scores > top_scores[active, -1:]) | (
            candidate_ids < top_ids[active, -1:]
        )
        row_mask = eligible.any(axis=1)
        column_mask = eligible.any(axis=0)
        if row_mask.any():
            active = active[row_mask]
            scores = np.where(eligible, scores, NO_SCORE)[row_mask][:, column_mask]
            candidate_ids = np.hstack(
                [
                    top_ids[active],
                    np.broadcast_to(candidate_ids[column_mask], scores.shape),
                ]
            )
            scores = np.hstack([top_scores[active], scores])
            top_indices = np.lexsort((candidate_ids, ~scores))[:, :k]
            top_scores[active] = np.take_along_axis(scores, top_indices, axis=1)
            top_ids[active] = np.take_along_axis(candidate_ids, top_indices, axis=1)
            min_scores[active] = np.maximum(min_scores[active], top_scores[active, -1])
    return top_scores, top_ids
