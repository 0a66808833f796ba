"""Data quality checks for uploads and stored facts that would distort the KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmill.analytics import quality
from spendmill.sources.datasets import (
    read_facts,
    read_raw_rows,
    read_table,
    read_updates,
)
from spendmill.tables import ADS, FEEDS, ORDERS_FEED


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the headers seen in each shop's reports and flag unrecognized ones."""
    ads, orders = (
        quality.profile_headers(read_raw_rows(spark, data_dir, f), f) for f in FEEDS
    )
    return ads.union(orders)


def export_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order export with its total row to detect lost, duplicate or corrupt rows."""
    return quality.reconcile_upload_totals(read_raw_rows(spark, data_dir, ORDERS_FEED))


def hierarchy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign days whose campaign, ad set and ad levels do not reconcile."""
    return quality.find_level_mismatches(read_table(spark, data_dir, ADS))


def double_counted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spend double-counted in KPIs because a campaign day has several name spellings."""
    return quality.find_campaign_spelling_duplicates(read_table(spark, data_dir, ADS))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with missing ads or orders data that a shop should re-upload."""
    return quality.find_date_gaps(*read_facts(spark, data_dir))


def stale_kpi_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose KPIs would be stale if each upload recomputed only its first date."""
    return quality.find_stale_days(read_updates(spark, data_dir))
