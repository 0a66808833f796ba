"""Multi-day KPIs. Ratios are always computed from summed totals, never from daily ratios."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    expr,
    lag,
    last_day,
    least,
    lit,
    log1p,
    struct,
    trunc,
    try_divide,
    when,
)

from spendmill.functions.dates import week_start
from spendmill.functions.numbers import safe_divide, sum_columns
from spendmill.operators.groups import (
    join_aggregates,
    calendar_window,
    fill_calendar,
    stack_columns,
    with_group_totals,
)
from spendmill.operators.kpis import daily_ad_totals, with_ratios
from spendmill.operators.sequences import OrderedWindow, apply_ordered_window
from spendmill.session import materialize
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import SHOP_DAY, SHOP_WEEK, TOTAL


def compute_period_totals(daily_kpis: DataFrame) -> DataFrame:
    """Roll up daily KPIs by week, month and all time; a null ``shop_id`` means all shops."""
    period_starts = {
        "week": trunc("date", "week"),
        "month": trunc("date", "month"),
        "all": lit(None).cast("date"),
    }
    period_key = ["grain", "period_start"]
    key = [*period_key, "shop_id"]
    grouped = daily_kpis.select(
        "*", stack_columns(*period_key, period_starts)
    ).groupingSets([key, period_key], *key)
    totals = grouped.agg(
        count("*").alias("kpi_days"),
        *sum_columns("conversations", "revenue_bdt"),
        F.sum("orders").alias("orders"),
        *sum_columns("ad_spend_bdt"),
    )
    return with_ratios(totals)


def compare_trailing_weeks(daily_kpis: DataFrame) -> DataFrame:
    """Compute trailing 7-day KPIs for each KPI day and compare revenue with the prior 7 days."""
    current_window = calendar_window(["shop_id"], -6, 0)
    prior_window = calendar_window(["shop_id"], -13, -7)
    revenue, orders, spend = (
        F.sum(name).over(current_window)
        for name in ("revenue_bdt", "orders", "ad_spend_bdt")
    )
    prior_revenue = F.sum("revenue_bdt").over(prior_window)
    return daily_kpis.select(
        *SHOP_DAY,
        count("*").over(current_window).alias("days_7d"),
        revenue.cast(TOTAL).alias("revenue_7d"),
        orders.alias("orders_7d"),
        spend.cast(TOTAL).alias("spend_7d"),
        safe_divide(revenue, spend).alias("roas_7d"),
        safe_divide(spend, orders).alias("cpa_7d"),
        prior_revenue.cast(TOTAL).alias("revenue_prior_7d"),
        safe_divide(revenue, prior_revenue).alias("revenue_ratio"),
    )


def rank_shops_by_weekly_roas(daily_kpis: DataFrame) -> DataFrame:
    """Rank shops with positive spend by weekly return on ad spend (ROAS) and add the weekly median.

    Shops are counted per distinct ROAS, and both rank and median are derived from the cumulative
    count, so no single task has to hold a whole week.
    """
    weekly = daily_kpis.groupBy("shop_id", week_start("date")).agg(
        *sum_columns("revenue_bdt", "ad_spend_bdt")
    )
    roas = safe_divide("revenue_bdt", "ad_spend_bdt")
    weekly = materialize(weekly.filter("ad_spend_bdt > 0").withColumn("roas", roas))

    def add_cumulative_count(df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.running_total(df, "at_or_below", col("count"))

    roas_counts = weekly.groupBy("week_start", "roas").count()
    cumulative_counts = apply_ordered_window(
        roas_counts, ["week_start"], ["roas"], add_cumulative_count
    )
    distribution = with_group_totals(
        cumulative_counts, ["week_start"], F.sum("count").alias("peers")
    )
    # One ROAS value covers the midpoint, or two if the midpoint falls exactly between them.
    median_rows = distribution.filter(
        "peers BETWEEN 2 * (at_or_below - count) AND 2 * at_or_below"
    )
    medians = median_rows.groupBy("week_start").agg(avg("roas").alias("median_roas"))
    ranked = join_aggregates(
        join_aggregates(weekly, distribution, ["week_start", "roas"]),
        medians,
        ["week_start"],
    )
    return ranked.select(
        *SHOP_WEEK,
        "revenue_bdt",
        "ad_spend_bdt",
        "roas",
        "peers",
        expr("peers - at_or_below + 1 AS roas_rank"),
        "median_roas",
    )


def decompose_weekly_roas_changes(daily_kpis: DataFrame) -> DataFrame:
    """Decompose each shop's week-over-week ROAS change using the log-mean Divisia index (LMDI).

    ROAS is the product of conversations per spend, orders per conversation and order value. Each
    factor's effect is its log change times the logarithmic mean of both ROAS values, so the three
    effects sum exactly to the change. Only days with both feeds are included, and only weeks in
    which every total is positive.
    """
    funnel_cols = ["ad_spend_bdt", "conversations", "orders", "revenue_bdt"]
    effect_names = [
        "conversation_cost_effect",
        "conversion_effect",
        "order_value_effect",
    ]
    shop_window = Window.partitionBy("shop_id").orderBy("week_start")
    weekly = (
        daily_kpis.filter("has_ads AND has_orders")
        .groupBy("shop_id", week_start("date"))
        .agg(*sum_columns(*funnel_cols))
        .filter(least(*funnel_cols) > 0)
        .withColumn("before", lag(struct("week_start", *funnel_cols)).over(shop_window))
        .filter("before.week_start = week_start - 7")
    )

    def compute_ratio_pair(numerator: str, denominator: str) -> tuple[Column, Column]:
        return safe_divide(f"before.{numerator}", f"before.{denominator}"), safe_divide(
            numerator, denominator
        )

    def log_change(old: Column, new: Column) -> Column:
        return log1p((new - old) / old)

    previous_roas, roas = compute_ratio_pair("revenue_bdt", "ad_spend_bdt")
    log_mean = coalesce(
        try_divide(roas - previous_roas, log_change(previous_roas, roas)), roas
    )
    effects = (
        (log_mean * log_change(*compute_ratio_pair(numerator, denominator))).alias(name)
        for name, (denominator, numerator) in zip(effect_names, pairwise(funnel_cols))
    )
    return weekly.select(
        *SHOP_WEEK, previous_roas.alias("previous_roas"), roas.alias("roas"), *effects
    )


def compute_monthly_pacing(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare month-to-date spend on each calendar day with the target range for the days elapsed."""
    daily = daily_ad_totals(ads).withColumnRenamed("ad_spend_bdt", "spend_bdt")
    month_window = Window.partitionBy("shop_id", trunc("date", "month")).orderBy("date")
    month_to_date = fill_calendar(daily, ["shop_id"], "spend_bdt").withColumn(
        "mtd_spend_bdt", F.sum("spend_bdt").over(month_window).cast(TOTAL)
    )
    mtd_spend = col("mtd_spend_bdt")
    elapsed_days = dayofmonth("date")
    pace = (
        when(mtd_spend < elapsed_days * settings.targets.min_spend, "under")
        .when(mtd_spend > elapsed_days * settings.targets.max_spend, "over")
        .otherwise("on")
    )
    projected = safe_divide(mtd_spend, elapsed_days) * dayofmonth(last_day("date"))
    return month_to_date.withColumns({"pace": pace, "projected_bdt": projected})
