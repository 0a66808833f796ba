"""Order analytics: cancellations, receivables and buyer activity."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    nullif,
    trunc,
    when,
)

from spendmill.functions.business import is_cancelled, order_amount, order_class
from spendmill.functions.dates import date_literal, week_start
from spendmill.functions.numbers import safe_divide, sum_or_zero, sum_columns
from spendmill.operators.groups import calendar_window
from spendmill.operators.sequences import OrderedWindow, apply_ordered_window
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import MONEY, ORDER_KEY, SHOP_DAY

# Inclusive upper bound in days of each aging bucket, except the open-ended last one.
AGING_BUCKET_DAYS = [7, 14, 30, 60]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Sketch sizes, for a KLL rank error of about 0.07% and an HLL cardinality error of about 1%.
QUANTILE_SKETCH_SIZE = 4096
BUYER_SKETCH_BITS = 13

BUYER_KEY = ["shop_id", "conversation_id"]


def summarize_weekly_cancellations(
    orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate placed and cancelled orders, and retained and lost revenue, by shop, week and class."""
    cancelled = is_cancelled(settings)
    amount = order_amount()
    value_class = order_class(settings).alias("classification")
    return orders.groupBy("shop_id", week_start("order_date"), value_class).agg(
        count("*").alias("placed_orders"),
        count_if(cancelled).alias("cancelled_orders"),
        (count_if(cancelled) / count("*")).alias("cancel_rate"),
        sum_or_zero(when(~cancelled, amount)).alias("revenue_bdt"),
        sum_or_zero(when(cancelled, amount)).alias("lost_bdt"),
    )


def compute_aged_receivables(
    orders: DataFrame, report_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum amounts due on successful orders placed up to ``report_date``, by age on that date."""
    as_of_date = date_literal(report_date)
    age = datediff(as_of_date, "order_date")
    lower_bounds = [0, *(upper + 1 for upper in AGING_BUCKET_DAYS)]
    labels = (
        when(age <= upper, f"{lower}-{upper}")
        for lower, upper in zip(lower_bounds, AGING_BUCKET_DAYS)
    )
    bucket = coalesce(*labels, lit(f"{lower_bounds[-1]}+"))
    unpaid = orders.filter(
        (col("due_amount_bdt") > 0)
        & (col("order_date") <= as_of_date)
        & ~is_cancelled(settings)
    )
    buckets = unpaid.groupBy("shop_id", bucket.alias("bucket")).agg(
        count("*").alias("open_orders"),
        sum_or_zero("due_amount_bdt").alias("due_bdt"),
        F.min("order_date").alias("oldest_date"),
    )
    total_due = F.sum("due_bdt").over(Window.partitionBy("shop_id"))
    return buckets.withColumn("due_share", safe_divide("due_bdt", total_due))


def find_likely_duplicate_orders(
    orders: DataFrame, max_days_apart: int = 1, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match orders to the previous order with the same buyer and amount within ``max_days_apart``."""
    candidates = orders.filter(
        (col("conversation_id") != "") & (order_amount() > 0)
    ).select(
        *BUYER_KEY,
        "order_date",
        "order_id",
        order_amount().alias("amount"),
        (~is_cancelled(settings)).alias("counted"),
    )

    def add_previous_order(df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.previous(df, "order_id", "order_date", "counted")

    pairs = apply_ordered_window(
        candidates,
        [*BUYER_KEY, "amount"],
        ["order_date", "order_id"],
        add_previous_order,
    )
    return pairs.selectExpr(
        *ORDER_KEY,
        "previous.order_id AS previous_order_id",
        "conversation_id",
        f"try_cast(amount AS {MONEY}) AS order_amount_bdt",
        "datediff(order_date, previous.order_date) AS days_apart",
        "counted AND previous.counted AS counted_twice",
    ).filter(col("days_apart") <= max_days_apart)


def build_buyer_cohorts(orders: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute weekly retention, orders and revenue for cohorts of buyers by first purchase week."""
    purchases = orders.filter((col("conversation_id") != "") & ~is_cancelled(settings))
    buyer_weeks = (
        purchases.groupBy(*BUYER_KEY, week_start("order_date"))
        .agg(
            count("*").alias("order_count"),
            sum_or_zero(order_amount()).alias("revenue_bdt"),
        )
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy(*BUYER_KEY))
        )
    )
    cohort_key = ["shop_id", "cohort_week"]
    week_no = expr("int(datediff(week_start, cohort_week) DIV 7) AS week_no")
    cohort_weeks = buyer_weeks.groupBy(*cohort_key, week_no).agg(
        count("*").alias("buyers"),
        F.sum("order_count").alias("order_count"),
        *sum_columns("revenue_bdt"),
    )
    cohort_size = F.max("buyers").over(Window.partitionBy(*cohort_key))
    return cohort_weeks.withColumn("retention", col("buyers") / cohort_size)


def compute_monthly_order_value_quantiles(
    orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of successful order amounts per shop and month; a null shop means all shops.

    Per-shop KLL sketches are merged for the overall row. Amounts are scaled by 10,000 and stored as
    integers, so every quantile is exactly equal to an observed amount.
    """
    scaled_amount = (order_amount() * 10_000).cast("bigint")
    per_shop = (
        orders.filter(~is_cancelled(settings))
        .groupBy("shop_id", trunc("order_date", "month").alias("month_start"))
        .agg(kll_sketch_agg_bigint(scaled_amount, QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    overall = per_shop.groupBy("month_start").agg(
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank)) * Decimal("0.0001")
        for name, rank in QUANTILES.items()
    }
    return per_shop.unionByName(overall, allowMissingColumns=True).select(
        "shop_id",
        "month_start",
        kll_sketch_get_n_bigint("sketch").alias("order_count"),
        *(amount.try_cast(MONEY).alias(name) for name, amount in quantiles.items()),
    )


def estimate_rolling_distinct_buyers(
    orders: DataFrame,
    window_days: tuple[int, ...] = (7, 28),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct buyers over each trailing window in ``window_days``, per day with orders.

    Only one HLL sketch per shop and day is shuffled, and each window unions its daily sketches.
    """
    buyer_id = when(~is_cancelled(settings), nullif("conversation_id", lit("")))
    daily = orders.groupBy("shop_id", col("order_date").alias("date")).agg(
        hll_sketch_agg(buyer_id, BUYER_SKETCH_BITS).alias("buyers")
    )
    windows = {
        f"buyers_{days}d": calendar_window(["shop_id"], 1 - days, 0)
        for days in window_days
    }
    estimates = (
        hll_sketch_estimate(hll_union_agg("buyers").over(window)).alias(name)
        for name, window in windows.items()
    )
    return daily.select(*SHOP_DAY, *estimates)
