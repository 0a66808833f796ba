"""Find connected components by alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with component size, the edge count never increases, and no task
has to collect all neighbours of a node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spendmill.operators.groups import join_aggregates, with_group_totals
from spendmill.session import materialize


def find_connected_components(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the ``group_keys`` columns, ``node`` and ``other``; each group is a separate
    graph. Root nodes have no row of their own in the result.
    """
    directed_edges = edges.filter("node != other").selectExpr(
        *group_keys, "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = materialize(directed_edges.distinct())
    while not _has_converged(edges, group_keys):
        edges = materialize(_small_star(_large_star(edges, group_keys), group_keys))
    return edges


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(*group_keys, col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    with_min = join_aggregates(edges, min_neighbours, [*group_keys, "root"], "left")
    return with_min.selectExpr(*group_keys, "node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    with_min = with_group_totals(
        edges, [*group_keys, "node"], F.min("root").alias("least")
    )
    new_edges = with_min.selectExpr(
        *group_keys, "if(root = least, node, root) AS node", "least AS root"
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        *group_keys, "stack(2, node, true, root, false) AS (end, has_root)"
    )
    degrees = endpoints.groupBy(*group_keys, "end").agg(
        expr("any(has_root) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
