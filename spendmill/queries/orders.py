"""Queries for order history, order metrics and buyer analytics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmill.analytics import history, orders
from spendmill.queries.workspace import create_warehouse
from spendmill.sources.datasets import read_orders_and_updates, read_table
from spendmill.tables import ORDER_HISTORY, ORDERS


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each order with its validity interval (SCD Type 2)."""
    versions = history.build_order_versions(*read_orders_and_updates(spark, data_dir))
    warehouse = create_warehouse(spark, data_dir)
    with warehouse.begin() as txn:
        txn.replace(ORDER_HISTORY, versions)
    return warehouse.read(ORDER_HISTORY)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration in hours of each order status transition per shop."""
    return history.summarize_status_transitions(
        *read_orders_and_updates(spark, data_dir)
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily orders and revenue as first reported the next morning with the final values."""
    return history.compare_initial_and_final_revenue(
        *read_orders_and_updates(spark, data_dir)
    )


def class_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cancellations and lost revenue by shop and order value class."""
    return orders.summarize_weekly_cancellations(read_table(spark, data_dir, ORDERS))


def receivables_aging(
    spark: SparkSession, data_dir: str, report_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Bucket unpaid amounts already counted as revenue by their age as of ``report_date``."""
    return orders.compute_aged_receivables(
        read_table(spark, data_dir, ORDERS), report_date
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders: same conversation, same amount and at most one day apart."""
    return orders.find_likely_duplicate_orders(read_table(spark, data_dir, ORDERS))


def repeat_buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and revenue for buyer cohorts defined by first order week."""
    return orders.build_buyer_cohorts(read_table(spark, data_dir, ORDERS))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 order value, per shop and overall."""
    return orders.compute_monthly_order_value_quantiles(
        read_table(spark, data_dir, ORDERS)
    )


def active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 28-day distinct buyer counts per shop and date."""
    return orders.estimate_rolling_distinct_buyers(read_table(spark, data_dir, ORDERS))
