"""A ball tree for batched maximum inner product search over integer vectors.

The upper bound and traversal order follow Ram and Gray, "Maximum Inner-Product Search using
Cone Trees" (2012): no point in a ball scores above ``query . centre + |query| * radius``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LOWEST = np.iinfo(np.int64).min + 1
HIGHEST = np.iinfo(np.int64).max
# Sentinel score for an unfilled top-k slot.
EMPTY_SCORE = LOWEST - 1

# Relative tolerance added to the bounds, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallNode:
    """An internal node with two ``children``, or a leaf with ``ids`` and ``vectors``."""

    centre: np.ndarray
    radius: float
    least_id: int
    children: tuple[BallNode, ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> BallNode:
    """Build a ball tree by splitting at the median along the axis between two distant points.

    Median splits keep the tree balanced even when points are duplicated.
    """
    points = vectors.astype(float)
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    radius = (
        distances.max() * (1 + _BOUND_TOLERANCE)
        + np.linalg.norm(centre) * _BOUND_TOLERANCE
    )
    if len(ids) <= leaf_size:
        return BallNode(centre, radius, ids.min(), ids=ids, vectors=vectors)
    pivot_a = points[distances.argmax()]
    pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
    halves = np.array_split(np.lexsort((ids, points @ (pivot_a - pivot_b))), 2)
    children = tuple(build_tree(ids[half], vectors[half], leaf_size) for half in halves)
    return BallNode(centre, radius, ids.min(), children)


class TopKSearch:
    """The running top ``k`` ``scores`` and ``ids`` for each query, in descending score order.

    ``min_scores`` are scores already reached by k candidates elsewhere; lower scores are discarded.
    ``compared`` counts the inner products computed after pruning.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self.scores = np.full((len(queries), k), EMPTY_SCORE)
        self.ids = np.full((len(queries), k), HIGHEST)
        self.compared = 0
        self._own_ids = query_ids
        self._queries = queries
        self._floors = min_scores
        self._points = queries.astype(float)
        self._norms = np.linalg.norm(self._points, axis=1)

    def run(self, root: BallNode) -> TopKSearch:
        """Search a tree and merge its candidates into the current results."""
        all_queries = np.arange(len(self._queries))
        self._visit(root, all_queries, self._bounds(root, all_queries))
        return self

    def _bounds(self, node: BallNode, active: np.ndarray) -> np.ndarray:
        upper_bounds = (
            self._points[active] @ node.centre + self._norms[active] * node.radius
        )
        return np.maximum(np.floor(upper_bounds), LOWEST * (1 - _BOUND_TOLERANCE))

    def _visit(self, node: BallNode, active: np.ndarray, bounds: np.ndarray) -> None:
        active = active[self._could_enter(active, bounds[:, None], node.least_id)[:, 0]]
        if not len(active):
            return
        if not node.children:
            self._scan(node, active)
            return
        left, right = node.children
        left_bounds = self._bounds(left, active)
        right_bounds = self._bounds(right, active)
        # Each query visits the child with the higher upper bound first.
        left_first = left_bounds >= right_bounds
        self._visit(left, active[left_first], left_bounds[left_first])
        self._visit(right, active, right_bounds)
        self._visit(left, active[~left_first], left_bounds[~left_first])

    def _could_enter(self, active: np.ndarray, scores: np.ndarray, ids) -> np.ndarray:
        kth_score = self.scores[active, -1:]
        kth_id = self.ids[active, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        return is_better & (scores >= self._floors[active, None])

    def _scan(self, leaf: BallNode, active: np.ndarray) -> None:
        scores = self._exact_scores(leaf, active)
        self.compared += scores.size
        is_candidate = self._could_enter(active, scores, leaf.ids)
        is_candidate &= leaf.ids != self._own_ids[active, None]
        changed = is_candidate.any(axis=1)
        active = active[changed]
        candidate_scores = np.where(is_candidate[changed], scores[changed], EMPTY_SCORE)
        scores = np.hstack([self.scores[active], candidate_scores])
        ids = np.hstack(
            [self.ids[active], np.broadcast_to(leaf.ids, candidate_scores.shape)]
        )
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[active] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[active] = np.take_along_axis(ids, top_k, axis=1)

    def _exact_scores(self, leaf: BallNode, active: np.ndarray) -> np.ndarray:
        """Compute exact inner products, clipped to the range from ``LOWEST`` to ``HIGHEST``.

        Doubles represent every partial sum exactly below 2**53; larger sums need Python integers.
        """
        if (
            self._norms[active].max() * (np.linalg.norm(leaf.centre) + leaf.radius)
            < 2.0**52
        ):
            return (self._points[active] @ leaf.vectors.T.astype(float)).astype(
                np.int64
            )
        scores = self._queries[active].astype(object) @ leaf.vectors.T.astype(object)
        return np.clip(scores, LOWEST, HIGHEST).astype(np.int64)
