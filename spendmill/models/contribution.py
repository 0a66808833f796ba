"""Estimate campaign revenue contributions with non-negative ridge regression on daily shop totals.

Campaigns are partitioned into blocks of bounded size. A single-block shop is fitted in one task.

A shop can have any number of campaigns, but its number of days is bounded. Multi-block shops
therefore solve the dual problem for the daily residuals, from which each weight is derived
independently: it is the campaign's *score* (the dot product of spend and residual), clipped at 0.
The dual is solved from compact block summaries using Newton's method with an exact line search.
Both solvers converge to the same minimum, and neither has an iteration limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    first,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from spendmill.functions.numbers import sum_columns
from spendmill.models import kernels
from spendmill.operators.ads import aggregate_campaign_days
from spendmill.operators.groups import join_aggregates, top_per_group, with_group_totals
from spendmill.operators.kpis import join_daily_totals
from spendmill.session import materialize, repartition_for_parallelism
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import CAMPAIGN

CELLS_PER_BLOCK = 2_000_000

# Maximum sign changes per line search. A step stops at this limit and the next resumes from there.
_BREAKPOINTS_PER_STEP = 1_000_000
_MATRIX_TYPE = "array<array<double>>"


def fit_campaign_weights(
    ads: DataFrame,
    orders: DataFrame,
    *,
    penalty: float = 1e6,
    min_days: int = 14,
    cells_per_block: int = CELLS_PER_BLOCK,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Model each shop's daily revenue as ``base_bdt`` plus ``weight`` times spend per campaign.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights.
    """
    spend_scale = math.sqrt(penalty)
    shops = _build_revenue_series(join_daily_totals(ads, orders, settings), min_days)
    blocks = materialize(
        _build_spend_blocks(
            aggregate_campaign_days(ads), shops, spend_scale, cells_per_block
        )
    )
    ridge_weights = _apply_array_kernel(kernels.ridge_weights, "spend", "revenue")
    fitted = blocks.filter("blocks = 1").withColumn("weights", ridge_weights)
    multi_block = blocks.filter("blocks > 1")
    for converged in [] if multi_block.isEmpty() else _fit_across_blocks(multi_block):
        fitted = fitted.unionByName(converged, allowMissingColumns=True)
    campaign_weights = fitted.selectExpr(
        "shop_id",
        "mean_revenue",
        "size(revenue) AS days",
        "inline_outer(arrays_zip(campaigns, weights))",
    )
    weight = col("weights") / spend_scale
    contributions = campaign_weights.select(
        "shop_id",
        "campaigns.*",
        weight.alias("weight"),
        (weight * col("campaigns.spend_bdt")).alias("contribution_bdt"),
        "mean_revenue",
        "days",
    )
    intercept = expr(
        "max(mean_revenue) - sum(contribution_bdt) / max(days) AS base_bdt"
    )
    with_intercept = with_group_totals(
        materialize(contributions), ["shop_id"], intercept
    )
    return with_intercept.drop("mean_revenue", "days")


def _build_revenue_series(daily_totals: DataFrame, min_days: int) -> DataFrame:
    """Collect each shop's sorted KPI ``dates`` and mean-centred ``revenue`` into arrays."""
    shops = daily_totals.groupBy("shop_id").agg(
        expr(
            "sort_array(collect_list(struct(date, double(revenue_bdt) AS revenue))) AS series"
        ),
        expr("double(sum(revenue_bdt)) / count(*) AS mean_revenue"),
    )
    return shops.filter(size("series") >= min_days).selectExpr(
        "shop_id",
        "mean_revenue",
        "series.date AS dates",
        "transform(series, day -> day.revenue - mean_revenue) AS revenue",
    )


def _build_spend_blocks(
    campaign_days: DataFrame, shops: DataFrame, spend_scale: float, cells_per_block: int
) -> DataFrame:
    """Split each shop's campaign-by-date spend into blocks of about ``cells_per_block`` values.

    Each block is one row. Mean-centring each campaign leaves the intercept unconstrained, and
    dividing by ``spend_scale`` normalises the ridge penalty to 1.
    """
    campaigns = campaign_days.groupBy(*CAMPAIGN).agg(
        expr(
            "map_from_entries(collect_list(struct(date, double(spend_bdt)))) AS by_date"
        ),
        *sum_columns("spend_bdt"),
    )
    shop_sizes = shops.select("shop_id", "dates").join(
        campaigns.groupBy("shop_id").count(), "shop_id"
    )
    mean = col("spend_bdt").cast("double") / size("dates")
    spend = transform(
        "dates", lambda day: (zeroifnull(col("by_date")[day]) - mean) / spend_scale
    )
    num_blocks = ceil(col("count") * size("dates") / cells_per_block)
    bucketed = join_aggregates(campaigns, shop_sizes, ["shop_id"]).select(
        "shop_id",
        num_blocks.alias("blocks"),
        pmod(xxhash64("campaign_name"), num_blocks).alias("block"),
        struct("campaign_name", "spend_bdt").alias("campaigns"),
        spend.alias("spend"),
    )
    grouped = repartition_for_parallelism(bucketed, "shop_id", "block").groupBy(
        "shop_id", "blocks", "block"
    )
    packed = grouped.agg(
        sort_array(collect_list(struct("campaigns", "spend"))).alias("rows")
    )
    unpacked = packed.select(
        "shop_id", "blocks", "block", "rows.campaigns", "rows.spend"
    )
    return join_aggregates(unpacked, shops.drop("dates"), ["shop_id"])


def _fit_across_blocks(blocks: DataFrame) -> list[DataFrame]:
    """Fit ``weights`` for multi-block shops, with one DataFrame per batch of converged shops."""
    residuals = blocks.groupBy("shop_id").agg(first("revenue").alias("residual"))
    fitted_batches = []
    while pending_count := residuals.count():
        scored_blocks = materialize(
            _solve_active_set(join_aggregates(blocks, residuals, ["shop_id"]))
        )
        residuals = materialize(_compute_next_residuals(scored_blocks)).filter(
            "residual IS NOT NULL"
        )
        if residuals.count() < pending_count:
            weights = expr(
                "zip_with(scores, aimed, (s, a) -> if(s > 0, greatest(a, 0D), 0D))"
            )
            converged = scored_blocks.join(residuals, "shop_id", "left_anti")
            fitted_batches.append(converged.withColumn("weights", weights))
    return fitted_batches


def _solve_active_set(blocks: DataFrame) -> DataFrame:
    """Fit an unconstrained ridge model to the campaigns with positive ``scores``.

    The ``aimed`` column holds the scores at the resulting Newton target.
    """
    factor = _apply_array_kernel(kernels.block_factor, "spend", "residual")
    by_shop = blocks.withColumn("factor", factor).groupBy(
        "shop_id", "revenue", "residual"
    )
    shop_factors = by_shop.agg(
        expr("sort_array(collect_list(struct(block, factor))) AS parts")
    )
    target_udf = kernels.make_array_udf(kernels.newton_target, _MATRIX_TYPE)
    targets = shop_factors.withColumn(
        "fit", target_udf("revenue", "residual", "parts.factor")
    ).selectExpr(
        "shop_id",
        "fit[0] AS target",
        "fit[1][0] AS curvature",
        "inline_outer(arrays_zip(parts.block, slice(fit, 3, size(parts)))) AS (block, loads)",
    )
    score_arrays = kernels.make_array_udf(kernels.block_scores, _MATRIX_TYPE)(
        "spend", "residual", "target", "loads"
    )
    scored = blocks.join(targets, ["shop_id", "block"]).withColumn("both", score_arrays)
    return scored.selectExpr(
        "* EXCEPT (spend, both)", "both[0] AS scores", "both[1] AS aimed"
    )


def _compute_next_residuals(scored_blocks: DataFrame) -> DataFrame:
    """Compute each shop's next ``residual`` by line search towards its Newton target.

    Shops with no breakpoints have converged and are omitted.
    """
    scores = scored_blocks.selectExpr("shop_id", "inline(arrays_zip(scores, aimed))")
    breakpoints = scores.filter("(scores > 0) != (aimed > 0)").selectExpr(
        "shop_id",
        "scores / (scores - aimed) AS kink",
        "(aimed - scores) * abs(aimed - scores) AS bend",
    )
    nearest = top_per_group(
        breakpoints, ["shop_id"], ["kink"], _BREAKPOINTS_PER_STEP
    ).groupBy("shop_id")
    breakpoints_sql = "sort_array(collect_list(struct(kink, bend)))"
    full_path_sql = f"array_append({breakpoints_sql}, struct(1D AS kink, 0D AS bend))"
    search_paths = nearest.agg(
        expr(
            f"if(count(*) < {_BREAKPOINTS_PER_STEP}, {full_path_sql}, {breakpoints_sql}) AS way"
        )
    )
    shops = scored_blocks.select(
        "shop_id", "residual", "target", "curvature"
    ).distinct()
    next_residual = kernels.make_array_udf(kernels.newton_step)(
        *shops.columns[1:], "way.kink", "way.bend"
    )
    return shops.join(search_paths, "shop_id").select(
        "shop_id", next_residual.alias("residual")
    )


def _apply_array_kernel(kernel: Callable, *columns: str) -> Column:
    return kernels.make_array_udf(kernel)(*columns)
