"""BK-trees over 64-bit fingerprints, built and searched level by level, vectorised across trees.

A node has at most one child per Hamming distance. By the triangle inequality, a query at distance
``d`` from a node only needs to follow the edges from ``d - radius`` to ``d + radius`` (Burkhard
and Keller, 1973).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NUM_DISTANCES = 65
_BATCH_SIZE = 1 << 16


class BKForest(NamedTuple):
    """One BK-tree per bucket, with nodes sorted by bucket and each bucket's root first.

    ``edges`` encodes each node's incoming edge as ``parent_index * 65 + distance``; -1 for a root.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
    """Build one BK-tree per bucket.

    When fingerprints share an edge, the first becomes the child and the rest its descendants.
    """
    order = np.lexsort((fingerprints, buckets))
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    edges = np.full(len(order), -1)
    pending = np.arange(len(order))
    parents = np.searchsorted(buckets, buckets)
    while (is_descendant := pending != parents).any():
        pending = pending[is_descendant]
        parents = parents[is_descendant]
        edge_keys = parents * _NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        new_edges, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edges[pending[first_indices]] = new_edges
        parents = pending[first_indices][inverse]
    return BKForest(buckets, fingerprints, edges)


def query_radius(
    forest: BKForest, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of query and node indices for same-bucket matches within ``radius``."""
    children = np.argsort(forest.edges)
    edges = forest.edges[children]
    roots = np.searchsorted(forest.buckets, buckets)
    queries_with_tree = np.flatnonzero(
        forest.buckets.take(roots, mode="clip") == buckets
    )
    stack = [(queries_with_tree, roots[queries_with_tree])]
    while stack:
        queries, nodes = stack.pop()
        if len(queries) > _BATCH_SIZE:
            stack.append((queries[_BATCH_SIZE:], nodes[_BATCH_SIZE:]))
            queries, nodes = queries[:_BATCH_SIZE], nodes[:_BATCH_SIZE]
        distances = hamming_distance(fingerprints[queries], forest.fingerprints[nodes])
        is_match = distances <= radius
        yield queries[is_match], nodes[is_match]
        starts, ends = (
            np.searchsorted(
                edges,
                nodes * _NUM_DISTANCES + np.clip(distances + offset, 0, _NUM_DISTANCES),
            )
            for offset in (-radius, radius + 1)
        )
        counts = ends - starts
        if total := counts.sum():
            edge_indices = np.repeat(ends - np.cumsum(counts), counts) + np.arange(
                total
            )
            stack.append((np.repeat(queries, counts), children[edge_indices]))


def find_spanning_edges(
    forest: BKForest, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that form the same connected components as all ``query_radius`` matches.

    Matches are merged with union-find, so there are fewer edges than fingerprints.
    """
    values, inverse = np.unique(
        np.hstack([fingerprints, forest.fingerprints]), return_inverse=True
    )
    roots = np.arange(len(values))
    for queries, nodes in query_radius(forest, buckets, fingerprints, radius):
        left = inverse[queries]
        right = inverse[len(fingerprints) + nodes]
        while (disconnected := roots[left] != roots[right]).any():
            left = roots[left[disconnected]]
            right = roots[right[disconnected]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    has_parent = roots != np.arange(len(values))
    return values[has_parent], values[roots[has_parent]]
