"""Merge order updates incrementally by upload date, recording each load in a ledger.

A load's orders and ledger entries are committed atomically, so the job is safe to rerun after a
crash. The ledger tracks every loaded row, so a late-arriving row triggers another load for its
upload date and is merged exactly once. All pending loads are planned in one pass, and each then
writes only the orders that it changes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    when,
)

from spendmill.functions.dates import date_literal, date_filter, utc_date
from spendmill.operators.key_filter import KeyFilter
from spendmill.operators.merge import upsert_in_steps
from spendmill.operators.validate import filter_accepted, validate_updates
from spendmill.plans.steps import mark_dates_stale, exclude_retracted, quarantine
from spendmill.session import run_concurrently, materialize
from spendmill.sources.warehouse import ConcurrentLoadError, Load, Warehouse
from spendmill.tables import ORDER_KEY, ORDER_LEDGER, ORDERS, ORDERS_FEED


@dataclass(frozen=True)
class DailyLoad:
    """The rows to write, affected order dates and expected commit version for one UTC upload date.

    In ``orders``, ``left_date`` is the date partition that previously held the order, if any.
    """

    load_date: date
    orders: DataFrame
    entries: DataFrame
    dates: list[date]
    version: int

    def write(self, load: Load) -> None:
        """Write the orders and ledger entries, which become visible when ``load`` commits."""
        if load.version != self.version:
            raise ConcurrentLoadError(
                f"{load.warehouse.root} changed after the loads were planned"
            )
        moved = self.orders.filter("left_date != order_date")
        deletes = moved.selectExpr(*ORDER_KEY, "left_date AS order_date")
        run_concurrently(
            load.spark,
            lambda: load.patch(ORDERS, self.orders, self.dates, removed=deletes),
            lambda: load.patch(ORDER_LEDGER, self.entries, [self.load_date]),
        )
        mark_dates_stale(load, self.dates)


def run_loads(
    warehouse: Warehouse,
    updates: DataFrame,
    before: date | None = None,
    since: date | None = None,
) -> list[date]:
    """Load the rows missing from the ledger, oldest upload date first, and return those dates.

    ``since`` (inclusive) and ``before`` (exclusive) optionally bound the upload dates; other dates
    are left for a later run. The KPI refresh is also deferred.
    """
    return commit_loads(
        warehouse, prepare_pending_loads(warehouse, updates, before, since)
    )


def commit_loads(warehouse: Warehouse, pending_loads: list[DailyLoad]) -> list[date]:
    """Commit a prefix of the ``prepare_pending_loads`` result in order; return the load dates."""
    for daily_load in pending_loads:
        with warehouse.begin() as load:
            daily_load.write(load)
    return [daily_load.load_date for daily_load in pending_loads]


def prepare_pending_loads(
    warehouse: Warehouse,
    updates: DataFrame,
    before: date | None = None,
    since: date | None = None,
) -> list[DailyLoad]:
    """Plan the pending loads in execution order and quarantine their rejected rows."""
    with warehouse.begin() as load:
        ledger = load.read(ORDER_LEDGER)
        if since:
            updates = updates.filter(col("uploaded_at") >= _utc_midnight(since))
            ledger = ledger.filter(col("load_date") >= date_literal(since))
        if before:
            updates = updates.filter(col("uploaded_at") < _utc_midnight(before))
        pending = exclude_retracted(load, updates).join(ledger, "row_id", "left_anti")
        with_load_date = pending.withColumn("load_date", utc_date("uploaded_at"))
        validated = materialize(validate_updates(with_load_date, ORDERS_FEED))
        keys = materialize(filter_accepted(validated).select(*ORDER_KEY).distinct())
        candidates = load.look_up(ORDERS, KeyFilter.of(keys))
        existing = materialize(candidates.join(keys, ORDER_KEY, "left_semi"))
        orders, entries, _ = run_concurrently(
            load.spark,
            lambda: materialize(
                _build_order_versions(filter_accepted(validated), existing),
                split_by="load_date",
            ),
            lambda: materialize(
                _build_ledger_entries(validated, existing), split_by="load_date"
            ),
            lambda: quarantine(load, [validated]),
        )
    affected_dates = orders.selectExpr(
        "load_date", "explode(array(order_date, left_date)) AS date"
    )
    by_load = affected_dates.union(entries.selectExpr("load_date", "NULL")).groupBy(
        "load_date"
    )
    planned = sorted(by_load.agg(collect_set("date")).collect())
    loads = []
    for version, (day, dates) in enumerate(planned, load.version + 1):
        in_load = date_filter("load_date", [day])
        loads.append(
            DailyLoad(
                day, orders.filter(in_load), entries.filter(in_load), dates, version
            )
        )
    return loads


def summarize_loads(warehouse: Warehouse) -> DataFrame:
    """Count ledger rows and orders per shop and load date, treating late rows as on time."""
    by_order = warehouse.read(ORDER_LEDGER).groupBy(*ORDER_KEY, "load_date")
    loads = by_order.agg(
        count("*").alias("rows"), F.min("was_stored").alias("was_stored")
    )
    window = Window.partitionBy(*ORDER_KEY)
    is_new = ~F.min("was_stored").over(window) & (
        F.min("load_date").over(window) == loads.load_date
    )
    flagged = loads.withColumn("is_new", when(isnotnull("order_id"), is_new))
    return flagged.groupBy("shop_id", "load_date").agg(
        F.sum("rows").alias("rows_read"),
        expr("sum(if(order_id IS NULL, rows, 0)) AS rows_refused"),
        count_if("is_new").alias("orders_inserted"),
        count_if(~col("is_new")).alias("orders_updated"),
    )


def _utc_midnight(day: date) -> Column:
    return lit(datetime.combine(day, time(), UTC))


def _build_order_versions(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the state of each order after every load that changes it."""
    versions = upsert_in_steps(existing, changes, ORDERS_FEED, "load_date")
    initial_dates = existing.selectExpr(*ORDER_KEY, "order_date AS left_date")
    previous_date = lag("order_date").over(
        Window.partitionBy(*ORDER_KEY).orderBy("load_date")
    )
    joined = versions.join(initial_dates, ORDER_KEY, "left")
    return joined.withColumn("left_date", coalesce(previous_date, "left_date"))


def _build_ledger_entries(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Build one ledger entry per row, deduplicating repeated rows."""
    order_id = "if(reasons IS NULL, order_id, NULL) AS order_id"
    rows = validated.selectExpr("shop_id", "load_date", "row_id", order_id).distinct()
    entries = rows.join(
        existing.selectExpr(*ORDER_KEY, "true AS was_stored"), ORDER_KEY, "left"
    )
    return entries.fillna({"was_stored": False})
