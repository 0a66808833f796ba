"""Streaming jobs that maintain the fact tables and their derived KPIs and scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spendmill.operators.groups import latest_per_key
from spendmill.operators.validate import validate_updates, filter_valid_updates
from spendmill.plans import steps
from spendmill.plans.ingest import load_files
from spendmill.plans.updates import store_updates
from spendmill.session import run_concurrently
from spendmill.settings import DEFAULTS, Settings
from spendmill.sources.warehouse import Load, Warehouse
from spendmill.streaming.runner import union_feeds, start_loads
from spendmill.tables import (
    ORDER_FIELDS,
    ORDER_KEY,
    ORDER_VALUES,
    ORDERS_FEED,
    Feed,
    Table,
)

LIVE_ORDERS = Table(
    "live_orders",
    {
        "shop_id": "bigint",
        **ORDER_FIELDS,
        "last_row_id": "bigint",
        "first_seen": "timestamp",
    },
    ORDER_KEY,
    "order_date",
)


def follow_uploads(
    warehouse: Warehouse,
    files: DataFrame,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Ingest a stream of report files, write receipts and refresh the affected KPIs and scores."""

    def ingest_batch(load: Load, batch_df: DataFrame) -> None:
        load_files(load, batch_df, settings=settings)

    # Spark packs 32 small files per task, grouping the largest together. Without repartitioning,
    # a batch would be stored as one file per task and much of its parsing would run on one core.
    return start_loads(
        files, warehouse, "uploads", ingest_batch, interval, spread_by=["file_id"]
    )


def follow_updates(
    warehouse: Warehouse,
    updates: Mapping[Feed, DataFrame],
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Merge update streams into the fact tables and refresh KPIs and scores for affected dates.

    Dates are recomputed from the merged facts, which removes a restated row's prior contribution.
    """

    def merge_batch(load: Load, batch_df: DataFrame) -> None:
        updates_by_feed = {
            feed: batch_df.filter(col("feed") == feed.name) for feed in updates
        }
        steps.refresh_affected_days(
            load, store_updates(load, updates_by_feed), settings=settings
        )

    return start_loads(
        union_feeds(updates), warehouse, "updates", merge_batch, interval
    )


def follow_orders(
    warehouse: Warehouse, updates: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_orders`` with the latest state and first-seen time of each updated order."""

    def merge_batch(load: Load, batch_df: DataFrame) -> None:
        renames = {"row_id": "last_row_id", "uploaded_at": "first_seen"}
        changes_df = LIVE_ORDERS.conform(
            filter_valid_updates(batch_df, ORDERS_FEED).withColumnsRenamed(renames)
        )

        def keep_latest(existing_df: DataFrame) -> DataFrame:
            first_seen = F.min("first_seen").alias("first_seen")
            versions_df = existing_df.unionByName(changes_df)
            return latest_per_key(
                versions_df, ORDER_KEY, "last_row_id", ORDER_VALUES, first_seen
            )

        run_concurrently(
            load.spark,
            lambda: steps.merge_keys(load, LIVE_ORDERS, changes_df, keep_latest),
            lambda: steps.quarantine(load, [validate_updates(batch_df, ORDERS_FEED)]),
        )

    return start_loads(updates, warehouse, LIVE_ORDERS.name, merge_batch, interval)
