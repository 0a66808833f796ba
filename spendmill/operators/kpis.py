"""Daily KPIs. Orders have no campaign attribution, so they join to ads only on shop and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, when, zeroifnull

from spendmill.functions.business import is_cancelled, is_small_order, order_amount
from spendmill.functions.numbers import safe_divide, sum_or_zero, sum_columns
from spendmill.operators.ads import campaign_rows
from spendmill.operators.groups import latest_per_key
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import MEASURES, SHOP_DAY, TOTAL

KPI_COLUMNS = [*SHOP_DAY, "scope", "scope_keys", *MEASURES]


def daily_order_totals(orders: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate successful orders and revenue per shop and date, overall and by value class.

    A day with only cancelled orders has a row of zeros.
    """
    flagged = orders.select(
        "shop_id",
        col("order_date").alias("date"),
        order_amount().alias("amount"),
        when(~is_cancelled(settings), is_small_order(settings)).alias("small"),
    )
    class_totals = flagged.groupBy(*SHOP_DAY).agg(
        expr("count_if(small IS NULL) AS cancelled_orders"),
        expr("count_if(small) AS mco_orders"),
        expr("count_if(NOT small) AS pcmo_orders"),
        sum_or_zero(expr("if(small, amount, NULL)")).alias("mco_revenue"),
        sum_or_zero(expr("if(NOT small, amount, NULL)")).alias("pcmo_revenue"),
    )
    return class_totals.selectExpr(
        "*",
        f"CAST(mco_revenue + pcmo_revenue AS {TOTAL}) AS revenue_bdt",
        "mco_orders + pcmo_orders AS orders",
    )


def daily_ad_totals(ads: DataFrame) -> DataFrame:
    """Aggregate spend and conversations per shop and date."""
    spend = sum_or_zero("spend_bdt").alias("ad_spend_bdt")
    return (
        campaign_rows(ads).groupBy(*SHOP_DAY).agg(spend, *sum_columns("conversations"))
    )


def join_daily_totals(
    ads: DataFrame, orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join both feeds' totals for every KPI day (a shop and date with an order or campaign row).

    Each feed is aggregated before the join, so only daily totals are shuffled. A missing feed
    defaults to 0 and is flagged by ``has_orders`` or ``has_ads``. To compute a subset of days,
    filter the inputs: predicates on the result are not pushed down through a full outer join.
    """
    order_totals = daily_order_totals(orders, settings)
    ad_totals = daily_ad_totals(ads)
    measures = [
        name
        for name in order_totals.columns + ad_totals.columns
        if name not in SHOP_DAY
    ]
    return order_totals.join(ad_totals, SHOP_DAY, "full").selectExpr(
        *SHOP_DAY,
        "orders IS NOT NULL AS has_orders",
        "ad_spend_bdt IS NOT NULL AS has_ads",
        *(f"coalesce({name}, 0) AS {name}" for name in measures),
    )


def kpi_ratios() -> dict[str, tuple[Column, Column]]:
    """Return the numerator and denominator of each KPI ratio."""
    revenue = col("revenue_bdt")
    orders = col("orders")
    spend = col("ad_spend_bdt")
    return {
        "blended_cpa": (spend, orders),
        "roas": (revenue, spend),
        "conv_to_order_pct": (orders * 100, col("conversations")),
        "aov": (revenue, orders),
    }


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add cost per order, return on ad spend, conversion rate and average order value."""
    return totals.withColumns(
        {name: safe_divide(*parts) for name, parts in kpi_ratios().items()}
    )


def kpi_days(
    ads: DataFrame, orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``KPI_COLUMNS`` per KPI day, plus the other totals from ``join_daily_totals``."""
    scope_cols = {"scope": lit("account"), "scope_keys": lit("{}")}
    return with_ratios(join_daily_totals(ads, orders, settings)).withColumns(scope_cols)


def get_kpi_dates(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the shop and date of every KPI day without scanning the amount columns."""
    order_dates = orders.select("shop_id", "order_date")
    return campaign_rows(ads).select(*SHOP_DAY).union(order_dates).distinct()


def with_history_days(
    daily_df: DataFrame, prior_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``history_days``, the running count of KPI days per shop, including the current day.

    If ``daily_df`` covers only recent history, ``prior_counts`` supplies each shop's ``count`` of
    earlier days.
    """
    row_num = (
        row_number().over(Window.partitionBy("shop_id").orderBy("date")).cast("bigint")
    )
    if prior_counts is None:
        return daily_df.withColumn("history_days", row_num)
    joined = daily_df.join(prior_counts, "shop_id", "left")
    return joined.withColumn("history_days", row_num + zeroifnull("count")).drop(
        "count"
    )


def get_latest_day(daily_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the given columns for each shop's latest KPI day."""
    return latest_per_key(daily_df, ["shop_id"], "date", columns)


def get_latest_facts(ads: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ads and orders for each shop's latest KPI day, found without scanning amounts."""
    dates = (
        campaign_rows(ads)
        .select(*SHOP_DAY)
        .union(orders.select("shop_id", "order_date"))
    )
    latest_dates = dates.groupBy("shop_id").agg(F.max("date").alias("date"))
    order_join_keys = ["shop_id", "order_date"]
    latest_orders = orders.join(
        latest_dates.toDF(*order_join_keys), order_join_keys, "left_semi"
    )
    return ads.join(latest_dates, SHOP_DAY, "left_semi"), latest_orders
