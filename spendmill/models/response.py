"""Spend response models: ROAS confidence intervals, response curves and budget allocation."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    ln,
    nullifzero,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    sort_array,
    struct,
    zeroifnull,
)

from spendmill.functions.dates import date_literal
from spendmill.functions.numbers import clamp, safe_divide
from spendmill.models import kernels
from spendmill.operators.ads import aggregate_campaign_days
from spendmill.operators.groups import join_aggregates, with_group_totals
from spendmill.operators.kpis import join_daily_totals
from spendmill.session import materialize, repartition_for_parallelism
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import CAMPAIGN

# The elasticity prior and its strength, expressed as the variation in log spend needed to outweigh
# it. The upper bound on elasticity guarantees diminishing returns.
PRIOR_ELASTICITY = 0.6
PRIOR_VARIATION = 2.0
ELASTICITY_RANGE = (0.2, 0.95)
# Pseudo-count of conversations that shrinks a campaign's efficiency towards its shop's average.
PRIOR_CONVERSATIONS = 20


def bootstrap_roas_intervals(
    daily_kpis: DataFrame,
    confidence: float = 0.9,
    draws: int = 2_000,
    min_days: int = 7,
) -> DataFrame:
    """Compute each shop's ROAS over days with spend, with a bootstrap confidence interval.

    A task holds only a shop's daily totals. Sampling is seeded by shop ID for reproducibility.
    """
    shops = (
        repartition_for_parallelism(daily_kpis.filter("ad_spend_bdt > 0"), "shop_id")
        .selectExpr(
            "*", "double(revenue_bdt) AS revenue", "double(ad_spend_bdt) AS spend"
        )
        .groupBy("shop_id")
        .agg(
            count("*").alias("days"),
            safe_divide(F.sum("revenue_bdt"), F.sum("ad_spend_bdt")).alias("roas"),
            sort_array(collect_list(struct("date", "revenue", "spend"))).alias(
                "series"
            ),
        )
        .filter(col("days") >= min_days)
    )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    resample = partial(kernels.resampled_ratios, draws=draws, ranks=quantiles)
    bounds = kernels.make_array_udf(resample)(
        "shop_id", "series.revenue", "series.spend"
    )
    return shops.withColumn("ends", bounds).selectExpr(
        "shop_id", "days", "roas", "ends[0] AS roas_low", "ends[1] AS roas_high"
    )


def fit_response_curves(
    daily_kpis: DataFrame, min_days: int = 7, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a log-log regression of revenue on spend per shop and predict at both spend targets."""
    log_revenue = ln("revenue_bdt")
    log_spend = ln("ad_spend_bdt")
    grouped = daily_kpis.filter("revenue_bdt > 0 AND ad_spend_bdt > 0").groupBy(
        "shop_id"
    )
    regressions = grouped.agg(
        count("*").alias("days"),
        regr_intercept(log_revenue, log_spend).alias("intercept"),
        regr_slope(log_revenue, log_spend).alias("elasticity"),
        expr("min(ad_spend_bdt) < max(ad_spend_bdt) AS spend_varies"),
    )
    predictions = {
        f"revenue_at_{budget:.0f}": expr(f"exp(intercept + elasticity * ln({budget}))")
        for budget in (settings.targets.min_spend, settings.targets.max_spend)
    }
    fitted = regressions.filter(col("spend_varies") & (col("days") >= min_days))
    return fitted.drop("spend_varies").withColumns(predictions)


def fit_campaign_curves(
    ads: DataFrame,
    orders: DataFrame,
    as_of: date,
    recent_days: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit ``conversations = efficiency * spend ** elasticity`` for each active campaign.

    A campaign is active if it has spend in the ``recent_days`` ending on its shop's last spend
    date. Data after ``as_of`` is excluded, ``date`` is the day after ``as_of``, and
    ``days_since_spend`` measures how stale the shop's data is. Elasticity is estimated per shop
    from within-campaign variation, and efficiency from the recent days. ``conversation_bdt`` is the
    shop's revenue per conversation.
    """
    ads = ads.filter(col("date") <= date_literal(as_of))
    orders = orders.filter(col("order_date") <= date_literal(as_of))
    daily_totals = join_daily_totals(ads, orders, settings).filter("ad_spend_bdt > 0")
    revenue_per_conversation = safe_divide(
        F.sum("revenue_bdt"), expr("sum(conversations) FILTER (WHERE has_orders)")
    )
    shops = daily_totals.groupBy("shop_id").agg(
        F.max("date").alias("last_spend"),
        revenue_per_conversation.alias("conversation_bdt"),
    )
    campaign_spend = aggregate_campaign_days(ads).filter("spend_bdt > 0")
    campaign_days = join_aggregates(campaign_spend, shops, ["shop_id"]).selectExpr(
        *CAMPAIGN,
        f"DATE '{as_of}' + 1 AS plan_date",
        f"datediff(DATE '{as_of}', last_spend) AS days_since_spend",
        "conversation_bdt",
        f"datediff(last_spend, date) < {recent_days} AS is_recent",
        "double(spend_bdt) AS spend",
        "double(greatest(conversations, 0)) AS started",
    )
    campaign_days = materialize(campaign_days)
    shop_columns = [
        col("plan_date").alias("date"),
        "days_since_spend",
        "conversation_bdt",
    ]
    with_elasticity = join_aggregates(
        campaign_days, _estimate_elasticities(campaign_days), ["shop_id"]
    )
    campaign_stats = with_elasticity.groupBy(
        *CAMPAIGN, *shop_columns, "elasticity"
    ).agg(
        expr("avg(spend) FILTER (WHERE is_recent) AS recent_spend_bdt"),
        expr("sum(started) FILTER (WHERE is_recent) AS started"),
        expr("sum(pow(spend, elasticity)) FILTER (WHERE is_recent) AS effort"),
        F.min("spend").alias("least_spend"),
        F.max("spend").alias("most_spend"),
    )
    active_campaigns = campaign_stats.filter("effort IS NOT NULL")
    shop_efficiency = expr("greatest(sum(started), 1) / sum(effort) AS usual")
    efficiency = (col("started") + PRIOR_CONVERSATIONS) / (
        col("effort") + PRIOR_CONVERSATIONS / col("usual")
    )
    curves = with_group_totals(
        active_campaigns, ["shop_id"], shop_efficiency
    ).withColumn("efficiency", efficiency)
    return curves.drop("started", "effort", "usual")


def allocate_budget(
    curves: DataFrame, max_shift: float = 1.5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Choose each shop's budget within the target range and allocate it across campaigns.

    ``curves`` is the output of ``fit_campaign_curves``. The optimal allocation equalises marginal
    returns. The curves are unreliable far from observed spend, so each recent share moves towards
    its optimum by a factor of at most ``max_shift``, and the shares are then renormalised. The
    budget is the largest expected to meet the ROAS target, falling back to the minimum spend.
    ``is_extrapolated`` flags estimates for a spend outside the campaign's observed range.
    """
    targets = settings.targets
    elasticity = col("elasticity")
    efficiency = col("efficiency")
    exponent = 1 / (1 - elasticity)
    optimal_weights = with_group_totals(
        materialize(curves.withColumn("claim", efficiency**exponent)),
        ["shop_id"],
        F.sum("claim").alias("all_claims"),
        F.sum("recent_spend_bdt").alias("all_spend"),
    )
    recent_share = safe_divide("recent_spend_bdt", "all_spend")
    optimal_share = safe_divide("claim", "all_claims")
    weight = recent_share * clamp(
        optimal_share / recent_share, 1 / max_shift, max_shift
    )
    weighted = with_group_totals(
        materialize(optimal_weights.withColumn("weight", weight)),
        ["shop_id"],
        F.sum("weight").alias("all_weights"),
        F.sum(efficiency * F.pow("weight", elasticity)).alias("all_started"),
    )
    # Expected shop revenue is revenue_scale * budget ** elasticity.
    revenue_scale = expr(
        "greatest(conversation_bdt, 0) * all_started / pow(all_weights, elasticity)"
    )
    budget_at_min_roas = (revenue_scale / float(targets.min_roas)) ** exponent
    budget = clamp(
        budget_at_min_roas, float(targets.min_spend), float(targets.max_spend)
    )
    recommended = budget * safe_divide("weight", "all_weights")
    conversations = efficiency * recommended**elasticity
    return weighted.select(
        "shop_id",
        "date",
        "campaign_name",
        budget.alias("shop_budget_bdt"),
        recommended.alias("recommended_bdt"),
        "recent_spend_bdt",
        "elasticity",
        conversations.alias("expected_conversations"),
        (conversations * col("conversation_bdt")).alias("expected_revenue_bdt"),
        (~recommended.between(col("least_spend"), col("most_spend"))).alias(
            "is_extrapolated"
        ),
        "days_since_spend",
    )


def _estimate_elasticities(campaign_days: DataFrame) -> DataFrame:
    log_conversations = ln(nullifzero("started"))
    log_spend = ln("spend")
    campaigns = campaign_days.groupBy(*CAMPAIGN).agg(
        zeroifnull(regr_sxy(log_conversations, log_spend)).alias("covariation"),
        zeroifnull(regr_sxx(log_conversations, log_spend)).alias("variation"),
    )
    slope = (F.sum("covariation") + PRIOR_ELASTICITY * PRIOR_VARIATION) / (
        F.sum("variation") + PRIOR_VARIATION
    )
    return campaigns.groupBy("shop_id").agg(
        clamp(slope, *ELASTICITY_RANGE).alias("elasticity")
    )
