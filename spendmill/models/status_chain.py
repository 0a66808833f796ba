"""Cancellation probability by order status, modeled as an absorbing Markov chain per shop.

The chain is solved exactly by state elimination: transitions into an eliminated status are
redirected to its successors. Statuses are free text, so their cardinality per shop is unbounded.
Each Spark pass eliminates an independent set of statuses, lowest degree first, until the rest fit
in a single task. A pass removes about a third of a chain and nearly all rare statuses. The
algorithm is subtraction-free (Grassmann, Taksar and Heyman, 1985), so nearly closed cycles do not
lose precision.

A *transition* (a row of ``steps``) goes from an open ``status`` to an open ``target``, or to null
on absorption. ``share`` is its weight among the status's outgoing transitions, and ``gain`` is the
part of that weight that ends in a cancellation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline_outer,
    lit,
    log2,
    nullif,
    sort_array,
    struct,
    xxhash64,
)

from spendmill.functions.business import is_cancelled
from spendmill.models import kernels
from spendmill.operators.groups import join_aggregates, with_group_totals
from spendmill.session import materialize, repartition_for_parallelism
from spendmill.settings import DEFAULTS, Settings

# Terminal order statuses other than cancellation.
FINAL_STATUSES = ["delivered", "returned"]
STATUSES_PER_TASK = 1_000

_STATUS = ["shop_id", "status"]
_TARGET = ["shop_id", "target"]


def cancel_odds(
    transition_counts: DataFrame,
    max_statuses: int = STATUSES_PER_TASK,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute ``cancel_odds`` per shop for each source and target status in ``transition_counts``."""
    transition_counts = materialize(
        transition_counts.selectExpr(
            "shop_id", "from_status AS status", "to_status", "moves"
        )
    )
    endpoints = transition_counts.selectExpr(
        "shop_id", "stack(2, status, moves, to_status, 0L) AS (status, moves)"
    )
    cancelled = is_cancelled(settings, "status")
    is_open = ~cancelled & ~col("status").isin(FINAL_STATUSES) & (col("moves_out") > 0)
    outgoing_counts = endpoints.groupBy(*_STATUS).agg(F.sum("moves").alias("moves_out"))
    statuses = materialize(
        outgoing_counts.withColumns({"is_open": is_open, "cancelled": cancelled})
    )

    steps = materialize(_build_initial_transitions(transition_counts, statuses))
    small_shop_batches = []
    eliminated_batches = []
    while not (large_shops := _find_large_shops(steps, max_statuses)).isEmpty():
        small_shop_batches.append(
            join_aggregates(steps, large_shops, ["shop_id"], "left_anti")
        )
        eliminated_steps, steps = _eliminate(
            join_aggregates(steps, large_shops, ["shop_id"], "left_semi"),
            len(eliminated_batches),
        )
        eliminated_batches.append(eliminated_steps)
    odds = _solve_per_shop(reduce(DataFrame.unionByName, small_shop_batches, steps))
    for eliminated_steps in reversed(eliminated_batches):
        odds = materialize(odds)
        odds = odds.unionByName(_back_substitute_odds(eliminated_steps, odds))
    return statuses.join(odds, _STATUS, "left").selectExpr(
        *_STATUS,
        "moves_out",
        "least(coalesce(odds, double(cancelled)), 1D) AS cancel_odds",
    )


def _build_initial_transitions(
    transition_counts: DataFrame, statuses: DataFrame
) -> DataFrame:
    from_open = transition_counts.join(statuses.filter("is_open"), _STATUS, "left_semi")
    targets = statuses.withColumnRenamed("status", "to_status")
    steps = from_open.join(targets, ["shop_id", "to_status"]).selectExpr(
        *_STATUS,
        "if(is_open, to_status, NULL) AS target",
        "double(moves) AS share",
        "if(cancelled, double(moves), 0D) AS gain",
    )
    return _merge_transitions(steps)


def _merge_transitions(steps: DataFrame) -> DataFrame:
    """Sum transitions by status and target. Self-loops do not affect absorption, so get zero weight."""
    without_self_loops = steps.withColumns(
        {
            "target": nullif("target", "status"),
            "share": expr("if(target = status, 0D, share)"),
        }
    )
    sums = (F.sum(name).alias(name) for name in ("share", "gain"))
    return without_self_loops.groupBy(*_STATUS, "target").agg(*sums)


def _find_large_shops(steps: DataFrame, max_statuses: int) -> DataFrame:
    status_counts = steps.select(*_STATUS).distinct().groupBy("shop_id").count()
    return status_counts.filter(col("count") > max_statuses).select("shop_id")


def _eliminate(steps: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Eliminate the statuses that rank below all their neighbours.

    Return their normalized outgoing transitions and the transitions of the reduced chain.
    """
    edges = steps.selectExpr(
        "shop_id", "stack(2, status, target, target, status) (status, target)"
    )
    rank = struct(floor(log2(count("*") + 1)), xxhash64("status", lit(seed)), "status")
    ranks = edges.filter("status IS NOT NULL").groupBy(*_STATUS).agg(rank.alias("rank"))
    neighbour_ranks = join_aggregates(edges, ranks.toDF(*_TARGET, "rival"), _TARGET)
    min_neighbour_ranks = neighbour_ranks.groupBy(*_STATUS).agg(
        F.min("rival").alias("rival")
    )
    independent_set = ranks.join(min_neighbour_ranks, _STATUS, "left").filter(
        "rival IS NULL OR rank < rival"
    )

    outgoing_steps = join_aggregates(
        steps, independent_set.select(*_STATUS), _STATUS, "left_semi"
    )
    # A status with no outgoing weight is a closed cycle: treat it as absorbed without cancellation.
    eliminated_steps = with_group_totals(
        outgoing_steps, _STATUS, F.sum("share").alias("whole")
    ).selectExpr(
        *_STATUS,
        "if(whole > 0, target, NULL) AS target",
        "if(whole > 0, share / whole, 1D) AS share",
        "if(whole > 0, gain / whole, 0D) AS gain",
    )
    eliminated_steps = materialize(eliminated_steps)
    next_steps = eliminated_steps.selectExpr(
        "shop_id", "status AS target", "struct(target, share, gain) AS next"
    )
    joined_steps = steps.join(eliminated_steps, _STATUS, "left_anti").join(
        next_steps, _TARGET, "left"
    )
    remaining_steps = joined_steps.selectExpr(
        *_STATUS,
        "if(next IS NULL, target, next.target) AS target",
        "share * coalesce(next.share, 1D) AS share",
        "coalesce(share * next.gain, gain) AS gain",
    )
    return eliminated_steps, materialize(_merge_transitions(remaining_steps))


def _solve_per_shop(steps: DataFrame) -> DataFrame:
    fields = ["status", "target", "share", "gain"]
    solve_udf = kernels.make_array_udf(kernels.absorption_odds)
    return (
        repartition_for_parallelism(steps, "shop_id")
        .groupBy("shop_id")
        .agg(sort_array(collect_list(struct(*fields))).alias("steps"))
        .withColumn("status", array_distinct("steps.status"))
        .withColumn("odds", solve_udf("status", *(f"steps.{name}" for name in fields)))
        .select("shop_id", inline_outer(arrays_zip("status", "odds")))
    )


def _back_substitute_odds(eliminated_steps: DataFrame, odds: DataFrame) -> DataFrame:
    with_target_odds = eliminated_steps.join(
        odds.withColumnRenamed("status", "target"), _TARGET, "left"
    )
    return with_target_odds.groupBy(*_STATUS).agg(
        expr("sum(coalesce(share * odds, gain)) AS odds")
    )
