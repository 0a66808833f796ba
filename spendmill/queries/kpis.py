"""Queries that compute, refresh and report daily KPIs and target scores."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, nullifzero

from spendmill.functions.dates import date_range
from spendmill.operators.display import format_kpi_tiles
from spendmill.operators.kpis import (
    KPI_COLUMNS,
    join_daily_totals,
    kpi_days,
    get_latest_facts,
)
from spendmill.operators.scores import diff_scores, with_score
from spendmill.plans import recompute, steps
from spendmill.plans.updates import merge_updates
from spendmill.plans.upkeep import build_kpis
from spendmill.queries.workspace import create_warehouse
from spendmill.session import new_scratch_path
from spendmill.sources.datasets import export, is_warehouse, read_facts, read_updates
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import (
    ADS,
    HEADLINE_KPIS,
    KPIS,
    MEASURES,
    ORDERS,
    SCORES,
    SHOP_DAY,
)

_DASHBOARD_ALIASES = {"points": "north_star_points", "color": "north_star_color"}


def blend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shop's daily order and ad totals, keeping dates present in only one feed."""
    return join_daily_totals(*read_facts(spark, data_dir)).select(
        *SHOP_DAY,
        "has_orders",
        "has_ads",
        "revenue_bdt",
        "orders",
        "cancelled_orders",
        "ad_spend_bdt",
        nullifzero("conversations").alias("conversations"),
    )


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each shop's daily revenue, orders, spend, ratios and value class split."""
    warehouse = create_warehouse(spark, data_dir, ADS, ORDERS)
    with warehouse.begin() as load:
        steps.recompute_kpis(load)
    return warehouse.read(KPIS).select(*KPI_COLUMNS)


def north_star_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the five target flags, points and colour for each shop and KPI date."""
    warehouse = create_warehouse(spark, data_dir)
    scored_kpis = with_score(join_daily_totals(*read_facts(spark, data_dir)))
    with warehouse.begin() as load:
        load.replace(SCORES, scored_kpis.withColumn("inserted_at", current_timestamp()))
    return warehouse.read(SCORES).drop("inserted_at")


def kpis_with_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard metrics and score for each shop and KPI date."""
    return _select_dashboard_columns(with_score(kpi_days(*read_facts(spark, data_dir))))


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard metrics and score for each shop's latest KPI date.

    If ``data_dir`` is a warehouse with up-to-date KPIs, read those without scanning fact tables.
    """
    if is_warehouse(spark, data_dir):
        warehouse = Warehouse(spark, data_dir)
        if steps.get_stale_dates(warehouse.begin()) == set():
            return _select_dashboard_columns(recompute.read_dashboard(warehouse))
    return _select_dashboard_columns(
        with_score(kpi_days(*get_latest_facts(*read_facts(spark, data_dir))))
    )


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return seven labelled, formatted metrics for each shop and KPI date."""
    tiles = format_kpi_tiles(join_daily_totals(*read_facts(spark, data_dir)))
    return export(tiles, new_scratch_path(spark, "kpi-report"))


def daily_recompute(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = datetime(2024, 3, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Recompute the day before ``run_at`` and return its KPIs, score and alert count."""
    warehouse = create_warehouse(spark, data_dir, ADS, ORDERS)
    run = recompute.recompute_yesterday(warehouse, run_at)
    report = recompute.read_run_report(warehouse, [run.run_date]).join(
        run.history, SHOP_DAY
    )
    return report.select(
        *SHOP_DAY, *MEASURES, "points", "color", "history_days", "alert_count"
    )


def backfill_kpis(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 2, 29),
) -> DataFrame:
    """Backfill a date range, stopping after one step and resuming, and return the run report."""
    warehouse = create_warehouse(spark, data_dir, ADS, ORDERS)
    recompute.backfill(warehouse, start_date, end_date, max_steps=1)
    recompute.backfill(warehouse, start_date, end_date)
    report = recompute.read_run_report(warehouse, date_range(start_date, end_date))
    return report.select(*SHOP_DAY, *HEADLINE_KPIS, "points", "color", "alert_count")


def upsert_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2024, 3, 1, 7, tzinfo=UTC),
    refreshed_at: datetime = datetime(2024, 3, 15, 7, tzinfo=UTC),
) -> DataFrame:
    """Build the KPI table, merge all updates, refresh the affected dates and return the table."""
    warehouse = create_warehouse(spark, data_dir, ADS, ORDERS)
    build_kpis(warehouse, built_at)
    merge_updates(warehouse, read_updates(spark, data_dir), now=refreshed_at)
    return warehouse.read(KPIS)


def upsert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score table, merge all updates and return the scores that changed."""
    warehouse = create_warehouse(spark, data_dir, ADS, ORDERS)
    build_kpis(warehouse)
    previous_scores = warehouse.read(SCORES)
    merge_updates(warehouse, read_updates(spark, data_dir))
    return diff_scores(previous_scores, warehouse.read(SCORES))


def _select_dashboard_columns(scored_kpis: DataFrame) -> DataFrame:
    renamed = scored_kpis.withColumnsRenamed(_DASHBOARD_ALIASES)
    return renamed.select(*SHOP_DAY, *HEADLINE_KPIS, *_DASHBOARD_ALIASES.values())
