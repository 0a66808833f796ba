"""Drill-down queries that expose intermediate results to trace a KPI back to the fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from spendmill.functions.business import order_revenue
from spendmill.functions.dates import date_filter
from spendmill.operators import kpis, normalize
from spendmill.operators.ads import campaign_rows
from spendmill.operators.scores import with_score
from spendmill.sources.datasets import read_facts, read_table
from spendmill.tables import (
    AD_FIELDS,
    ADS,
    CLASS_KPIS,
    ORDER_KEY,
    ORDERS,
    SHOP_DAY,
    TARGET_FLAGS,
    TOTAL,
)


def order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid, due and total amounts for each order."""
    return _select_order_columns(
        spark, data_dir, "paid_amount_bdt", "due_amount_bdt", "order_amount_bdt"
    )


def flag_successful_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status and whether it counts as successful."""
    return _select_order_columns(
        spark, data_dir, "order_status", "successful_order_flag"
    )


def classify_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's amount and value class."""
    return _select_order_columns(spark, data_dir, "order_amount_bdt", "classification")


def filter_campaign_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign-level ad rows used to aggregate spend and conversations."""
    return campaign_rows(read_table(spark, data_dir, ADS)).select("shop_id", *AD_FIELDS)


def filter_run_date(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 2, 29)
) -> DataFrame:
    """Return the order and campaign rows for ``run_date`` with the revenue or spend each adds."""
    ads, orders = read_facts(spark, data_dir)
    spend = campaign_rows(ads).select(
        *SHOP_DAY, lit("ads"), "campaign_name", "spend_bdt"
    )
    sales = orders.select(
        "shop_id", "order_date", lit("orders"), "order_id", order_revenue()
    )
    line_items = spend.union(sales).toDF(*SHOP_DAY, "feed", "item", "counted_bdt")
    amount = zeroifnull("counted_bdt").cast(TOTAL)
    return line_items.filter(date_filter("date", [run_date])).withColumn(
        "counted_bdt", amount
    )


def daily_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's daily revenue and successful order count for dates with any orders."""
    daily_totals = kpis.daily_order_totals(read_table(spark, data_dir, ORDERS))
    return daily_totals.select(*SHOP_DAY, "revenue_bdt", "orders")


def daily_class_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's daily order count and revenue by value class."""
    daily_totals = kpis.daily_order_totals(read_table(spark, data_dir, ORDERS))
    return daily_totals.select(*SHOP_DAY, *CLASS_KPIS)


def daily_ad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's daily spend and conversations for dates with campaign-level rows."""
    return kpis.daily_ad_totals(read_table(spark, data_dir, ADS))


def blended_cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cost per order with the underlying spend and order count."""
    return _select_kpi_columns(spark, data_dir, "ad_spend_bdt", "orders", "blended_cpa")


def roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ROAS (return on ad spend) with the underlying revenue and spend."""
    return _select_kpi_columns(spark, data_dir, "revenue_bdt", "ad_spend_bdt", "roas")


def conv_to_order_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders per 100 conversations with the underlying counts."""
    return _select_kpi_columns(
        spark, data_dir, "orders", "conversations", "conv_to_order_pct"
    )


def aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily average order value with the underlying revenue and order count."""
    return _select_kpi_columns(spark, data_dir, "revenue_bdt", "orders", "aov")


def target_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five daily target flags with the metrics they evaluate."""
    metric_columns = ["revenue_bdt", "orders", "ad_spend_bdt", "roas", "blended_cpa"]
    return _select_kpi_columns(spark, data_dir, *metric_columns, *TARGET_FLAGS)


def _select_order_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    orders = normalize.classify_orders(read_table(spark, data_dir, ORDERS))
    return orders.select(*ORDER_KEY, "order_date", *columns)


def _select_kpi_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return with_score(kpis.kpi_days(*read_facts(spark, data_dir))).select(
        *SHOP_DAY, *columns
    )
