"""Seven-day revenue forecast based on each shop's recent level and day-of-week seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    sqrt,
    zeroifnull,
)

from spendmill.functions.dates import date_literal, date_range, date_filter
from spendmill.functions.numbers import safe_divide
from spendmill.operators.groups import fill_calendar
from spendmill.operators.kpis import daily_order_totals
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import SHOP_DAY

# Half-life of the exponential decay weights used to estimate the level.
HALF_LIFE_DAYS = 7
# Weeks of history at which a shop's own seasonality has the same weight as the global average.
PRIOR_WEEKS = 20


def forecast_week(
    orders: DataFrame, cutoff: date, min_days: int = 14, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``forecast_bdt`` for the seven days after ``cutoff`` from orders up to that date.

    A shop needs orders on at least ``min_days`` dates, including one in the last week. Revenue is
    square-root transformed so that a single outlier order does not inflate the whole week.
    """
    cutoff_date = date_literal(cutoff)
    age = datediff(cutoff_date, "date")
    shop_window = Window.partitionBy("shop_id")
    is_trading = (count("*").over(shop_window) >= min_days) & (
        F.min(age).over(shop_window) < 7
    )
    history = daily_order_totals(
        orders.filter(col("order_date") <= cutoff_date), settings
    )
    history = history.withColumn("is_trading", is_trading).filter("is_trading")

    sqrt_revenue = sqrt(greatest("revenue_bdt", lit(0)))
    weight = F.pow(0.5, age / HALF_LIFE_DAYS)
    weekday_stats = (
        fill_calendar(history, ["shop_id"], "revenue_bdt", extra=age)
        .groupBy("shop_id", (7 - age % 7).alias("days_ahead"))
        .agg(
            count("*").alias("weeks"),
            avg(sqrt_revenue).alias("mean"),
            F.sum(weight).alias("weight"),
            F.sum(weight * sqrt_revenue).alias("weighted"),
        )
        .withColumn("own", safe_divide("mean", avg("mean").over(shop_window)))
    )
    # Safe to broadcast: seven rows regardless of the number of shops.
    global_seasonality = weekday_stats.groupBy("days_ahead").agg(
        avg("own").alias("common")
    )
    seasonality = expr(
        f"(own * weeks + common * {PRIOR_WEEKS}) / (weeks + {PRIOR_WEEKS})"
    )
    level = safe_divide(
        F.sum("weighted").over(shop_window),
        F.sum(col("weight") * seasonality).over(shop_window),
    )
    return weekday_stats.join(broadcast(global_seasonality), "days_ahead").select(
        "shop_id",
        date_add(cutoff_date, "days_ahead").alias("date"),
        zeroifnull((level * seasonality) ** 2).alias("forecast_bdt"),
    )


def backtest_week(
    orders: DataFrame, cutoff: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the forecast to actual revenue and a seasonal naive baseline (the previous week)."""
    backtest_range = date_range(cutoff - timedelta(days=6), cutoff + timedelta(days=7))
    revenue = daily_order_totals(
        orders.filter(date_filter("order_date", backtest_range)), settings
    )
    actual = revenue.selectExpr(*SHOP_DAY, "revenue_bdt AS actual_bdt")
    naive = revenue.selectExpr(
        "shop_id", "date + 7 AS date", "revenue_bdt AS naive_bdt"
    )
    return (
        forecast_week(orders, cutoff, settings=settings)
        .join(actual, SHOP_DAY, "left")
        .join(naive, SHOP_DAY, "left")
        .fillna(0, ["actual_bdt", "naive_bdt"])
        .select(*SHOP_DAY, "actual_bdt", "naive_bdt", "forecast_bdt")
    )
