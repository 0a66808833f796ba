"""Queries for alert generation, deduplication, reporting and impact analysis."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spendmill.analytics import monitoring
from spendmill.operators.alerts import (
    current_alerts,
    has_enough_history,
    get_latest_alerts,
)
from spendmill.operators.display import format_alert_cards
from spendmill.operators.kpis import get_kpi_dates, kpi_days, with_history_days
from spendmill.operators.rules import build_trend_alerts
from spendmill.plans.recompute import (
    read_alert_page,
    replace_target_alerts,
    run_morning_job,
)
from spendmill.plans.updates import merge_alert_log
from spendmill.queries.workspace import create_warehouse
from spendmill.session import new_scratch_path
from spendmill.sources.datasets import export, is_warehouse, read_facts, read_table
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import (
    ADS,
    ALERT_KEY,
    ALERT_LOG,
    ALERTS,
    ORDERS,
    SHOP_DAY,
    TARGET_ALERTS,
)

_MESSAGE_COLUMNS = ["severity", "finding", "evidence", "recommendation"]
_RAISED_ALERT_COLUMNS = [
    *SHOP_DAY,
    "rule_id",
    "entity_level",
    "entity_id",
    "observed",
    "confidence",
    *_MESSAGE_COLUMNS,
]


def alert_history_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's running count of KPI days and whether it meets the minimum for alerts."""
    daily_history = with_history_days(get_kpi_dates(*read_facts(spark, data_dir)))
    return daily_history.withColumn("gets_alerts", has_enough_history())


def generate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an account alert per missed daily target, once a shop has enough history."""
    warehouse = create_warehouse(spark, data_dir)
    with warehouse.begin() as load:
        replace_target_alerts(
            load, with_history_days(kpi_days(*read_facts(spark, data_dir)))
        )
    return warehouse.read(TARGET_ALERTS).select(*_RAISED_ALERT_COLUMNS)


def spec_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from trend rules R1 to R5 for accounts, campaigns, ad sets and ads."""
    ads, orders = read_facts(spark, data_dir)
    return build_trend_alerts(ads, orders, get_kpi_dates(ads, orders)).select(
        *_RAISED_ALERT_COLUMNS
    )


def upsert_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alert log in two loads, deduplicating by shop, date, entity and rule."""
    warehouse = create_warehouse(spark, data_dir)
    merge_alert_log(warehouse, read_table(spark, data_dir, ALERT_LOG), loads=2)
    return warehouse.read(ALERTS).drop("alert_id", "is_raised")


def publish_alerts(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = datetime(2024, 3, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge the alert log, add the morning job's alerts and return each shop's alert page."""
    warehouse = create_warehouse(spark, data_dir, ADS, ORDERS)
    merge_alert_log(warehouse, read_table(spark, data_dir, ALERT_LOG))
    run_morning_job(warehouse, run_at)
    detail_columns = [*ALERT_KEY[1:], "origin", "inserted_at", *_MESSAGE_COLUMNS]
    return read_alert_page(warehouse).select("shop_id", "position", *detail_columns)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent alerts for each shop's alert page."""
    latest_alerts = get_latest_alerts(_read_current_alerts(spark, data_dir))
    return latest_alerts.select(
        "shop_id", "position", *ALERT_KEY[1:], *_MESSAGE_COLUMNS
    )


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return all current alerts with their display label and severity colour."""
    return export(
        format_alert_cards(_read_current_alerts(spark, data_dir)),
        new_scratch_path(spark, "alert-report"),
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of consecutive days on which the same alert was raised."""
    return monitoring.merge_consecutive_alerts(_read_current_alerts(spark, data_dir))


def alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaign spend and cost per conversation in the week before and after each alert."""
    alert_log = read_table(spark, data_dir, ALERT_LOG)
    ads = read_table(spark, data_dir, ADS)
    return monitoring.compare_pre_post_alert_metrics(alert_log, ads)


def _read_current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's alerts table, falling back to the deduplicated alert log."""
    if is_warehouse(spark, data_dir):
        snapshot = Warehouse(spark, data_dir).begin()
        if ALERTS.name in snapshot.parts or ALERT_LOG.name not in snapshot.parts:
            return snapshot.read(ALERTS)
    return current_alerts(read_table(spark, data_dir, ALERT_LOG))
