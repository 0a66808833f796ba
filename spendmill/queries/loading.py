"""Queries that load report files, updates and JSON batches into the ads and orders tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendmill.functions.dates import date_filter, parse_report_date, utc_date
from spendmill.operators.normalize import DERIVED_ORDER_COLUMNS, classify_orders
from spendmill.operators.receipts import build_file_receipts, build_upload_receipts
from spendmill.operators.scores import diff_kpis
from spendmill.operators.validate import validate_report_rows
from spendmill.plans import archive, ingest, order_loads, updates
from spendmill.plans.recompute import read_scored_kpis
from spendmill.plans.routine import run_daily_pipeline
from spendmill.plans.upkeep import build_kpis
from spendmill.queries.workspace import create_upload_folder, create_warehouse
from spendmill.sources.datasets import (
    read_raw_rows,
    read_table,
    read_unparsed,
    read_updates,
)
from spendmill.sources.reports import parse_report_files
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import (
    ADS,
    ADS_FEED,
    FEEDS,
    JSON_BATCHES,
    KPIS,
    MEASURES,
    ORDER_KEY,
    ORDER_UPDATES,
    ORDERS,
    ORDERS_FEED,
    REPORT_FILES,
    SHOP_DAY,
    SHOPS,
    UPLOAD_KEY,
    Feed,
)


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all report files and return the KPIs and scores for the affected dates."""
    warehouse = create_warehouse(spark, data_dir, SHOPS, ADS, ORDERS)
    affected = ingest.ingest_uploads(
        warehouse, create_upload_folder(spark, data_dir)
    ).touched
    return read_scored_kpis(warehouse, affected.dates).select(
        *SHOP_DAY, *MEASURES, "points", "color"
    )


def daily_cycle(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1, 1, tzinfo=UTC),
    num_days: int = 6,
) -> DataFrame:
    """Simulate ``num_days`` daily runs after ``start`` and return each shop's briefing per run."""
    warehouse = create_warehouse(spark, data_dir, SHOPS, ADS, ORDERS)
    build_kpis(warehouse, start)
    files = read_unparsed(spark, data_dir, REPORT_FILES)
    run_times = (start + timedelta(days=offset) for offset in range(1, num_days + 1))
    return reduce(
        DataFrame.union, [run_daily_pipeline(warehouse, files, ts) for ts in run_times]
    )


def ingest_ads_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded ads reports (CSV or workbook) and return the full ads table."""
    return _ingest_and_read_facts(spark, data_dir, ADS_FEED)


def ingest_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded order exports and return the full orders table."""
    return _ingest_and_read_facts(spark, data_dir, ORDERS_FEED)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's receipt: read and rejected row counts, and the unparsed run date."""
    files = read_unparsed(spark, data_dir, REPORT_FILES)
    validated = {
        feed: validate_report_rows(parse_report_files(files, feed), feed)
        for feed in FEEDS
    }
    return build_upload_receipts(build_file_receipts(files, validated)).drop(
        "upload_date"
    )


def infer_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's run date as both raw text and a parsed date."""
    date_text = col("run_date")
    return ingest_summary(spark, data_dir).select(
        *UPLOAD_KEY,
        date_text.alias("date_text"),
        parse_report_date(date_text).alias("run_date"),
    )


def upsert_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest ad update per key and return the full ads table."""
    return _read_feed_facts(
        _build_updated_warehouse(spark, data_dir, ADS_FEED), ADS_FEED
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest update per order and return the full orders table."""
    return _read_feed_facts(
        _build_updated_warehouse(spark, data_dir, ORDERS_FEED), ORDERS_FEED
    )


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order updates and return each order's audit timestamps and last update row ID."""
    orders = _build_updated_warehouse(spark, data_dir, ORDERS_FEED).read(ORDERS)
    last_row_id_expr = "if(source = 'update', source_id, NULL) AS last_row_id"
    return orders.selectExpr(*ORDER_KEY, "inserted_at", "updated_at", last_row_id_expr)


def apply_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each JSON order batch atomically and return the full orders table."""
    return _apply_batches_and_read_facts(spark, data_dir, ORDERS_FEED)


def apply_ad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each JSON ads batch atomically and return the full ads table."""
    return _apply_batches_and_read_facts(spark, data_dir, ADS_FEED)


def resume_order_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order updates in daily loads across a simulated crash and return the load ledger.

    The first run stops halfway, leaving one load written but uncommitted. The second run
    recovers using only the state in the warehouse directory.
    """
    warehouse = create_warehouse(spark, data_dir, ORDERS)
    order_updates = read_table(spark, data_dir, ORDER_UPDATES)
    if pending_loads := order_loads.prepare_pending_loads(warehouse, order_updates):
        midpoint = len(pending_loads) // 2
        order_loads.commit_loads(warehouse, pending_loads[:midpoint])
        pending_loads[midpoint].write(warehouse.begin())
    restarted = Warehouse(spark, warehouse.root)
    order_loads.run_loads(restarted, order_updates)
    return order_loads.summarize_loads(restarted)


def retract_uploads(
    spark: SparkSession,
    data_dir: str,
    upload_dates: Collection[date] = (date(2024, 3, 2), date(2024, 3, 14)),
) -> DataFrame:
    """Merge all updates, retract uploads made on ``upload_dates`` (UTC) and return the KPI diff."""
    warehouse = create_warehouse(spark, data_dir, ADS, ORDERS)
    feed_updates = read_updates(spark, data_dir)
    updates.merge_updates(warehouse, feed_updates, refresh=False)
    build_kpis(warehouse)
    kpis_before = read_scored_kpis(warehouse)
    uploads = (
        df.select(*UPLOAD_KEY, utc_date("uploaded_at").alias("day"))
        for df in feed_updates.values()
    )
    uploads_to_retract = reduce(DataFrame.union, uploads).filter(
        date_filter("day", upload_dates)
    )
    original_facts = {feed: read_table(spark, data_dir, feed.facts) for feed in FEEDS}
    updates.retract_uploads(warehouse, uploads_to_retract, original_facts, feed_updates)
    return diff_kpis(kpis_before, read_scored_kpis(warehouse))


def rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild facts and KPIs from the raw archive at current rates and return the KPIs."""
    warehouse = create_warehouse(spark, data_dir, SHOPS)
    archive.rebuild(
        warehouse, {feed: read_raw_rows(spark, data_dir, feed) for feed in FEEDS}
    )
    return warehouse.read(KPIS).select(*SHOP_DAY, *MEASURES)


def _ingest_and_read_facts(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_warehouse(spark, data_dir, SHOPS, feed.facts)
    folder = create_upload_folder(spark, data_dir, col("feed") == feed.name)
    ingest.ingest_feed(warehouse, folder, feed)
    return _read_feed_facts(warehouse, feed)


def _build_updated_warehouse(
    spark: SparkSession, data_dir: str, feed: Feed
) -> Warehouse:
    warehouse = create_warehouse(spark, data_dir, feed.facts)
    updates.merge_updates(
        warehouse, read_updates(spark, data_dir, [feed]), refresh=False
    )
    return warehouse


def _apply_batches_and_read_facts(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    warehouse = create_warehouse(spark, data_dir, feed.facts)
    batches = read_unparsed(spark, data_dir, JSON_BATCHES)
    updates.apply_batches(warehouse, batches, feed, refresh=False)
    last_batch_id_expr = "if(source = 'batch', source_id, NULL) AS last_batch_id"
    return warehouse.read(feed.facts).selectExpr(
        "shop_id", *feed.fields, last_batch_id_expr
    )


def _read_feed_facts(warehouse: Warehouse, feed: Feed) -> DataFrame:
    facts = warehouse.read(feed.facts)
    columns = list(feed.fields)
    if feed is ORDERS_FEED:
        facts = classify_orders(facts)
        columns = columns + DERIVED_ORDER_COLUMNS
    return facts.select("shop_id", *columns, "inserted_at", "updated_at")
