"""Change history of orders and reported spend across uploads, which upserts do not preserve."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spendmill.functions.business import order_revenue, normalized_status
from spendmill.functions.dates import utc_date
from spendmill.functions.numbers import sum_or_zero
from spendmill.operators.ads import campaign_rows
from spendmill.operators.sequences import OrderedWindow, apply_ordered_window
from spendmill.operators.validate import filter_valid_updates
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import (
    AD_KEY,
    ADS_FEED,
    ORDER_HISTORY,
    ORDER_KEY,
    ORDER_VALUES,
    ORDERS_FEED,
    TOTAL,
)

# Offset from midnight UTC at which the morning job reports on the previous day.
MORNING_RUN_TIME = timedelta(hours=1)

_MICROSECONDS_PER_HOUR = 3_600_000_000
# An order's stored row sorts before all its updates.
_ARRIVAL_ORDER = ["is_update", "row_id"]


def build_order_timeline(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Union stored orders and valid updates: one row per reported state, timestamped ``seen_at``."""
    state_cols = [*ORDER_KEY, *ORDER_VALUES]
    stored = orders.selectExpr(*state_cols, "updated_at", "false", "0L")
    updated = filter_valid_updates(updates, ORDERS_FEED).selectExpr(
        *state_cols, "uploaded_at", "true", "row_id"
    )
    return stored.union(updated).toDF(*state_cols, "seen_at", *_ARRIVAL_ORDER)


def build_order_versions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order history, starting a new version whenever any value changes."""

    def assign_versions(states: DataFrame, window: OrderedWindow) -> DataFrame:
        changes = window.mark_changes(states, *ORDER_VALUES).filter("changed")
        return window.following(
            window.running_total(changes, "version_no", lit(1)), "seen_at"
        )

    versions = apply_ordered_window(
        build_order_timeline(orders, updates),
        ORDER_KEY,
        _ARRIVAL_ORDER,
        assign_versions,
    )
    validity = {"valid_from": col("seen_at"), "valid_to": col("following.seen_at")}
    return ORDER_HISTORY.conform(versions.withColumns(validity))


def summarize_status_transitions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the count and mean duration of each order status transition per shop."""

    def add_next_status(states: DataFrame, window: OrderedWindow) -> DataFrame:
        changes = window.mark_changes(states, "status").filter("changed")
        return window.following(changes, "status", "seen_at").filter(
            "following IS NOT NULL"
        )

    timeline = build_order_timeline(orders, updates)
    statuses = timeline.select(
        *ORDER_KEY, *_ARRIVAL_ORDER, "seen_at", normalized_status().alias("status")
    )
    elapsed_micros = unix_micros("following.seen_at") - unix_micros("seen_at")
    transitions = apply_ordered_window(
        statuses, ORDER_KEY, _ARRIVAL_ORDER, add_next_status
    ).select(
        *ORDER_KEY,
        col("status").alias("from_status"),
        col("following.status").alias("to_status"),
        (elapsed_micros / _MICROSECONDS_PER_HOUR).alias("hours"),
    )
    return transitions.groupBy("shop_id", "from_status", "to_status").agg(
        count("*").alias("moves"),
        count_distinct("order_id").alias("order_count"),
        avg("hours").alias("mean_hours"),
    )


def compare_initial_and_final_revenue(
    orders: DataFrame,
    updates: DataFrame,
    run_time: timedelta = MORNING_RUN_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare daily orders and revenue as of the next morning's run with their final values.

    Updates are first deduplicated to the latest per order and first run that could read them, so
    a window partition holds about one row per calendar day however often the order was uploaded.
    """
    timeline = build_order_timeline(
        orders.withColumn("updated_at", col("inserted_at")), updates
    )
    # The cutoff is inclusive: a run also reads rows that arrive exactly at its run time.
    offset_micros = run_time // timedelta(microseconds=1) + 1
    first_run_date = utc_date(timestamp_micros(unix_micros("seen_at") - offset_micros))
    state = struct(
        *_ARRIVAL_ORDER, "order_date", order_revenue(settings).alias("revenue")
    )
    states = timeline.select(
        *ORDER_KEY, first_run_date.alias("run_date"), state.alias("state")
    )
    latest_per_run = (
        states.filter("state.is_update")
        .groupBy(*ORDER_KEY, "run_date")
        .agg(F.max("state"))
    )
    run_window = Window.partitionBy(*ORDER_KEY).orderBy("run_date", "state.is_update")
    snapshots = (
        states.filter("NOT state.is_update")
        .union(latest_per_run)
        .withColumns(
            {
                "state": F.max("state").over(run_window),
                "until": lead("run_date").over(run_window),
            }
        )
    )
    order_date = col("state.order_date")
    is_final = isnull("until")
    is_initial = (order_date >= col("run_date")) & (
        is_final | (order_date < col("until"))
    )
    eligible = snapshots.filter(isnotnull("state.revenue") & (is_initial | is_final))
    daily = eligible.groupBy("shop_id", order_date.alias("date")).agg(
        count_if(is_initial).alias("first_orders"),
        sum_or_zero(when(is_initial, col("state.revenue"))).alias("first_revenue"),
        count_if(is_final).alias("final_orders"),
        sum_or_zero(when(is_final, col("state.revenue"))).alias("final_revenue"),
    )
    return daily.withColumn(
        "revenue_change", expr("final_revenue - first_revenue").cast(TOTAL)
    )


def summarize_spend_revisions(updates: DataFrame) -> DataFrame:
    """Summarize spend revisions per campaign row: count, first and last value, and days to settle."""
    reports = campaign_rows(filter_valid_updates(updates, ADS_FEED)).select(
        *AD_KEY, "row_id", "spend_bdt", "uploaded_at"
    )
    flagged = apply_ordered_window(
        reports,
        AD_KEY,
        ["row_id"],
        lambda df, window: window.mark_changes(df, "spend_bdt"),
    )
    return flagged.groupBy(*AD_KEY).agg(
        count("*").alias("reports"),
        min_by("spend_bdt", "row_id").alias("first_spend"),
        max_by("spend_bdt", "row_id").alias("last_spend"),
        (count_if("changed") - 1).alias("changes"),
        datediff(utc_date(_last_changed_at()), "date").alias("settled_after_days"),
    )


def _last_changed_at() -> Column:
    return max_by("uploaded_at", when(col("changed"), col("row_id")))
