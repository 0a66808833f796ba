"""Streaming overspend and unpaid order watchlists. Entries are removed once updates clear them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, min_by, unix_micros
from pyspark.sql.streaming import StreamingQuery

from spendmill.functions.business import is_cancelled, normalized_status
from spendmill.functions.dates import utc_date
from spendmill.functions.numbers import sum_or_zero, sum_columns
from spendmill.operators.ads import campaign_rows
from spendmill.operators.groups import (
    join_aggregates,
    latest_per_key,
    with_group_totals,
)
from spendmill.operators.validate import filter_valid_updates
from spendmill.plans.steps import merge_keys, get_change_scope
from spendmill.session import run_concurrently, materialize
from spendmill.settings import DEFAULTS, Settings
from spendmill.sources.warehouse import Load, Warehouse
from spendmill.streaming.runner import start_loads
from spendmill.tables import (
    AD_KEY,
    ADS,
    ADS_FEED,
    MONEY,
    ORDER_KEY,
    ORDERS_FEED,
    SHOP_DAY,
    TOTAL,
    Table,
)

CAMPAIGN_SPEND = Table(
    "campaign_spend",
    {
        **{name: ADS.columns[name] for name in AD_KEY},
        "row_id": "bigint",
        "spend_bdt": MONEY,
    },
    AD_KEY,
    "date",
)
OVERSPEND_ALERTS = Table(
    "overspend_alerts",
    {
        "shop_id": "bigint",
        "date": "date",
        "ad_spend_bdt": TOTAL,
        "excess_bdt": TOTAL,
        "top_campaign": "string",
    },
    SHOP_DAY,
    "date",
)
_ORDER_COLUMNS = {
    "shop_id": "bigint",
    "order_id": "string",
    "status": "string",
    "due_amount_bdt": MONEY,
}
# Each order's latest run of reports with the same status, plus the report preceding that run.
STATUS_REPORTS = Table(
    "status_reports",
    {
        **_ORDER_COLUMNS,
        "row_id": "bigint",
        "uploaded_at": "timestamp",
        "upload_date": "date",
    },
    ["row_id"],
    "upload_date",
)
UNPAID_ORDERS = Table(
    "unpaid_orders",
    {**_ORDER_COLUMNS, "status_since": "timestamp", "upload_date": "date"},
    ORDER_KEY,
    "upload_date",
)
# Progress key for the latest upload time seen, in microseconds since the Unix epoch.
_CLOCK_PROGRESS_KEY = "unpaid_orders_clock"


def watch_spend(
    warehouse: Warehouse,
    updates: DataFrame,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain ``overspend_alerts``: shop-days whose latest spend exceeds the target range."""

    def update_alerts(load: Load, batch_df: DataFrame) -> None:
        def keep_latest(existing_df: DataFrame) -> DataFrame:
            return latest_per_key(
                existing_df.unionByName(batch_df), AD_KEY, "row_id", ["spend_bdt"]
            )

        scope = merge_keys(load, CAMPAIGN_SPEND, batch_df, keep_latest)
        alerts_df = find_overspent_days(scope.rows(load, CAMPAIGN_SPEND), settings)
        load.patch(
            OVERSPEND_ALERTS, alerts_df, scope.dates, removed=scope.shop_days.distinct()
        )

    spend_df = CAMPAIGN_SPEND.conform(
        campaign_rows(filter_valid_updates(updates, ADS_FEED))
    )
    return start_loads(
        spend_df, warehouse, OVERSPEND_ALERTS.name, update_alerts, interval
    )


def find_overspent_days(
    spend_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return shop-days above the spend target, each with its highest-spending campaign.

    Ties are broken by campaign name in ascending order.
    """
    campaigns_df = spend_df.groupBy(*SHOP_DAY, "campaign_name").agg(
        *sum_columns("spend_bdt")
    )
    daily_df = campaigns_df.groupBy(*SHOP_DAY).agg(
        sum_or_zero("spend_bdt").alias("ad_spend_bdt"),
        expr(
            "min_by(campaign_name, struct(-spend_bdt, campaign_name)) AS top_campaign"
        ),
    )
    excess = col("ad_spend_bdt") - settings.targets.max_spend
    return daily_df.withColumn("excess_bdt", excess).filter("excess_bdt > 0")


def watch_unpaid_orders(
    warehouse: Warehouse,
    updates: DataFrame,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain ``unpaid_orders``, with each order's status start time, for ``find_stuck_orders``.

    A late row can split an order's latest run of identical statuses at any point, so all reports
    in that run are retained; older history can no longer affect the result. Each batch rewrites
    only the orders it contains.
    """

    def update_unpaid_orders(load: Load, batch_df: DataFrame) -> None:
        shop_reports_df = load.read(STATUS_REPORTS).filter(
            get_change_scope(batch_df, "upload_date").shops
        )
        order_keys_df = batch_df.select(*ORDER_KEY).distinct()
        existing_df = materialize(
            join_aggregates(shop_reports_df, order_keys_df, ORDER_KEY, "left_semi")
        )
        combined_df = existing_df.unionByName(batch_df)
        max_upload_micros = greatest(
            unix_micros(F.max("uploaded_at")),
            lit(load.progress.get(_CLOCK_PROGRESS_KEY)),
        )
        runs_df, scope, (load.progress[_CLOCK_PROGRESS_KEY],) = run_concurrently(
            load.spark,
            lambda: materialize(_get_latest_status_runs(combined_df)),
            lambda: get_change_scope(combined_df, "upload_date"),
            batch_df.agg(max_upload_micros).first,
        )
        unpaid_df = _get_unpaid_orders(runs_df.filter("in_run"), settings)
        run_concurrently(
            load.spark,
            lambda: load.patch(
                STATUS_REPORTS, runs_df, scope.dates, removed=existing_df
            ),
            lambda: load.patch(
                UNPAID_ORDERS, unpaid_df, scope.dates, removed=existing_df
            ),
        )

    derived_cols = {
        "status": normalized_status(),
        "upload_date": utc_date("uploaded_at"),
    }
    stream_df = STATUS_REPORTS.conform(
        filter_valid_updates(updates, ORDERS_FEED).withColumns(derived_cols)
    )
    return start_loads(
        stream_df, warehouse, UNPAID_ORDERS.name, update_unpaid_orders, interval
    )


def find_stuck_orders(
    warehouse: Warehouse, min_status_age: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Return unpaid orders whose status has not changed for at least ``min_status_age``.

    Age is measured against the latest upload time seen across all orders, so an order can become
    stuck without receiving another update.
    """
    snapshot = warehouse.begin()
    age_micros = lit(snapshot.progress.get(_CLOCK_PROGRESS_KEY)) - unix_micros(
        "status_since"
    )
    stuck_df = snapshot.read(UNPAID_ORDERS).filter(
        age_micros >= min_status_age // timedelta(microseconds=1)
    )
    return stuck_df.select(*ORDER_KEY, "status", "status_since", "due_amount_bdt")


def _get_latest_status_runs(reports_df: DataFrame) -> DataFrame:
    """Return each order's latest run of same-status reports (``in_run``) and the one before it."""
    status_ends_df = reports_df.groupBy(*ORDER_KEY, "status").agg(
        F.max("row_id").alias("end")
    )
    with_latest_df = with_group_totals(
        status_ends_df, ORDER_KEY, F.max("end").alias("last")
    )
    boundaries_df = (
        with_latest_df.filter("end < last")
        .groupBy(*ORDER_KEY)
        .agg(F.max("end").alias("before"))
    )
    joined_df = join_aggregates(reports_df.distinct(), boundaries_df, ORDER_KEY, "left")
    runs_df = joined_df.filter("before IS NULL OR row_id >= before")
    return runs_df.withColumn("in_run", expr("row_id IS DISTINCT FROM before"))


def _get_unpaid_orders(runs_df: DataFrame, settings: Settings) -> DataFrame:
    status_since = min_by("uploaded_at", "row_id").alias("status_since")
    orders_df = latest_per_key(
        runs_df, ORDER_KEY, "row_id", ["status", "due_amount_bdt"], status_since
    )
    is_cancelled_or_returned = is_cancelled(settings, "status") | (
        col("status") == "returned"
    )
    unpaid_df = orders_df.filter(
        (col("due_amount_bdt") > 0) & ~is_cancelled_or_returned
    )
    return unpaid_df.withColumn("upload_date", utc_date("status_since"))
