"""Queries that replay all stored input through each streaming job, with a mid-stream restart."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendmill.operators.normalize import DERIVED_ORDER_COLUMNS, classify_orders
from spendmill.plans.recompute import read_scored_kpis
from spendmill.plans.upkeep import build_kpis
from spendmill.queries.workspace import create_warehouse
from spendmill.sources.datasets import read_table, read_updates
from spendmill.sources.warehouse import Warehouse
from spendmill.streaming import facts, monitors, watchlists
from spendmill.streaming.replay import replay_updates, replay_uploads
from spendmill.tables import (
    ADS,
    ADS_FEED,
    KPIS,
    MEASURES,
    ORDER_FIELDS,
    ORDERS,
    ORDERS_FEED,
    REPORT_FILES,
    SHOP_DAY,
    SHOPS,
    Feed,
)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the report files as they arrive, and return all KPIs with their scores."""
    warehouse = create_warehouse(spark, data_dir, SHOPS, ADS, ORDERS)
    build_kpis(warehouse)
    files = read_table(spark, data_dir, REPORT_FILES)
    replay_uploads(files, partial(facts.follow_uploads, warehouse))
    return read_scored_kpis(warehouse).select(*SHOP_DAY, *MEASURES, "points", "color")


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the KPIs from both update streams and return the full KPI table."""
    warehouse = create_warehouse(spark, data_dir, ADS, ORDERS)
    build_kpis(warehouse)
    replay_updates(
        read_updates(spark, data_dir), partial(facts.follow_updates, warehouse)
    )
    return warehouse.read(KPIS).select(*SHOP_DAY, *MEASURES)


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each order from a stream with duplicate and out-of-order rows."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, ORDERS_FEED, facts.follow_orders
    )
    return classify_orders(warehouse.read(facts.LIVE_ORDERS)).select(
        "shop_id", *ORDER_FIELDS, *DERIVED_ORDER_COLUMNS, "last_row_id", "first_seen"
    )


def stream_overspend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days still over the spend limit after all streamed ad updates are applied."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, ADS_FEED, watchlists.watch_spend
    )
    return warehouse.read(watchlists.OVERSPEND_ALERTS)


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaid orders with no status change for three days as of the end of the stream."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, ORDERS_FEED, watchlists.watch_unpaid_orders
    )
    return watchlists.find_stuck_orders(warehouse)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of received, rejected and late rows per shop and feed."""
    warehouse = create_warehouse(spark, data_dir)
    replay_updates(
        read_updates(spark, data_dir), partial(monitors.monitor_feeds, warehouse)
    )
    return monitors.compute_feed_health(warehouse)


def stream_upload_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload in either stream and whether both its ads and orders have arrived."""
    warehouse = create_warehouse(spark, data_dir)
    replay_updates(
        read_updates(spark, data_dir), partial(monitors.monitor_uploads, warehouse)
    )
    return monitors.compute_upload_pairs(warehouse)


def _replay_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    warehouse = create_warehouse(spark, data_dir)
    replay_updates(
        read_updates(spark, data_dir, [feed]),
        lambda streams: start_query(warehouse, streams[feed]),
    )
    return warehouse
