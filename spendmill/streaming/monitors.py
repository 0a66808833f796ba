"""Deduplicated row counts for monitoring the update streams.

Duplicates can arrive arbitrarily late, so seen row IDs are tracked in bitmaps, with 64 consecutive
IDs per state entry. Setting a bit is idempotent, and bitmaps are partially aggregated before the
shuffle. Each batch writes only the entries it changed, and readers count the set bits.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, when, window
from pyspark.sql.streaming import StreamingQuery

from spendmill.functions.dates import utc_date
from spendmill.operators.validate import validate_updates
from spendmill.plans.steps import upsert_rows
from spendmill.sources.warehouse import Load, Warehouse
from spendmill.streaming.runner import start_loads
from spendmill.tables import UPLOAD_KEY, Feed, Table

# A row is late if it is uploaded more than this many days after its reporting date.
EXPECTED_LAG_DAYS = 1

_ID_BLOCK_COLUMNS = {
    "feed": "string",
    "shop_id": "bigint",
    "upload_date": "date",
    "id_block": "bigint",
}
HOURLY_ROWS = Table(
    "hourly_rows",
    {
        **_ID_BLOCK_COLUMNS,
        "window_start": "timestamp",
        **dict.fromkeys(["seen", "refused", "late"], "bigint"),
        "max_lag_days": "int",
    },
    [*_ID_BLOCK_COLUMNS, "window_start"],
    "upload_date",
)
UPLOAD_ROWS = Table(
    "upload_rows",
    {
        **_ID_BLOCK_COLUMNS,
        "upload_id": "bigint",
        "seen": "bigint",
        "first_seen": "timestamp",
    },
    [*_ID_BLOCK_COLUMNS, "upload_id"],
    "upload_date",
)


def monitor_feeds(
    warehouse: Warehouse, updates: Mapping[Feed, DataFrame], interval: str | None = None
) -> StreamingQuery:
    """Maintain the hourly row ID bitmaps read by ``compute_feed_health``."""
    grouped = _prepare_monitored_rows(updates).groupBy(
        *_ID_BLOCK_COLUMNS, window("uploaded_at", "1 hour")
    )
    bitmaps_df = grouped.agg(
        _aggregate_id_bitmap("true").alias("seen"),
        _aggregate_id_bitmap("lag_days IS NULL").alias("refused"),
        _aggregate_id_bitmap(f"lag_days > {EXPECTED_LAG_DAYS}").alias("late"),
        F.max("lag_days").alias("max_lag_days"),
    )
    hourly_df = bitmaps_df.withColumn("window_start", col("window.start"))
    return _start_upsert_stream(HOURLY_ROWS, hourly_df, warehouse, interval)


def compute_feed_health(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> DataFrame:
    """Count received, rejected and late rows per feed, shop and hour.

    If given, ``dates`` restricts the result to those UTC upload dates.
    """
    grouped = warehouse.read(HOURLY_ROWS, dates).groupBy(
        "feed", "shop_id", "window_start"
    )
    return grouped.agg(
        expr("sum(bit_count(seen)) AS row_count"),
        expr("sum(bit_count(refused)) AS refused_rows"),
        expr("sum(bit_count(late)) AS late_rows"),
        F.max("max_lag_days").alias("max_lag_days"),
    )


def monitor_uploads(
    warehouse: Warehouse, updates: Mapping[Feed, DataFrame], interval: str | None = None
) -> StreamingQuery:
    """Maintain the per-upload row ID bitmaps read by ``compute_upload_pairs``.

    An upload's ads and orders can arrive arbitrarily far apart. A stream-stream join would have to
    buffer unmatched rows indefinitely, so the streams are unioned and aggregated instead.
    """
    grouped = _prepare_monitored_rows(updates).groupBy(*UPLOAD_ROWS.key)
    bitmaps_df = grouped.agg(
        _aggregate_id_bitmap("true").alias("seen"),
        F.min("uploaded_at").alias("first_seen"),
    )
    return _start_upsert_stream(UPLOAD_ROWS, bitmaps_df, warehouse, interval)


def compute_upload_pairs(warehouse: Warehouse) -> DataFrame:
    """Count each upload's ads and orders rows, and flag uploads missing either feed."""
    grouped = warehouse.read(UPLOAD_ROWS).groupBy(*UPLOAD_KEY)
    uploads_df = grouped.agg(
        expr("sum(if(feed = 'ads', bit_count(seen), 0)) AS ads_rows"),
        expr("sum(if(feed = 'orders', bit_count(seen), 0)) AS orders_rows"),
        F.min("first_seen").alias("first_seen"),
    )
    pairing_status = (
        when(col("orders_rows") == 0, "ads_only")
        .when(col("ads_rows") == 0, "orders_only")
        .otherwise("complete")
    )
    return uploads_df.withColumn("pairing", pairing_status)


def _prepare_monitored_rows(updates: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union all feeds, adding each row's bitmap position and ``lag_days`` (null if rejected)."""
    feed_dfs = (
        validate_updates(feed_df, feed).selectExpr(
            "feed",
            *UPLOAD_KEY,
            "uploaded_at",
            "shiftright(row_id, 6) AS id_block",
            "shiftleft(1L, int(row_id & 63)) AS id_bit",
            f"if(reasons IS NULL, {feed.day}, NULL) AS date",
        )
        for feed, feed_df in updates.items()
    )
    combined_df = reduce(DataFrame.union, feed_dfs).withColumn(
        "upload_date", utc_date("uploaded_at")
    )
    return combined_df.withColumn("lag_days", datediff("upload_date", "date"))


def _aggregate_id_bitmap(condition: str) -> Column:
    return expr(f"bit_or(if({condition}, id_bit, 0L))")


def _start_upsert_stream(
    table: Table, changes_df: DataFrame, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    def upsert_batch(load: Load, batch_df: DataFrame) -> None:
        upsert_rows(load, table, batch_df)

    return start_loads(
        table.conform(changes_df), warehouse, table.name, upsert_batch, interval
    )
