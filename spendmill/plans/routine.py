"""The daily pipeline: ingest overnight files, run the morning job and summarise the results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spendmill.functions.dates import date_literal
from spendmill.operators.alerts import build_target_rules
from spendmill.plans.ingest import load_files
from spendmill.plans.recompute import (
    read_dashboard,
    publish_alerts,
    recompute_yesterday,
)
from spendmill.settings import DEFAULTS, Settings
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import ALERTS, HEADLINE_KPIS, INGESTED_FILES

_COUNT_COLUMNS = ["ads_rows", "orders_rows", "refused_rows"]


def run_daily_pipeline(
    warehouse: Warehouse, files: DataFrame, now: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest new ``files`` uploaded by ``now``, recompute the previous day and publish its alerts.

    Returns one summary row per shop with any KPIs or ingested files: this run's row counts, the
    dashboard metrics and the cumulative target alert count. Later loads do not change the result.
    """
    with warehouse.begin() as load:
        available_files = files.filter(col("uploaded_at") <= lit(now))
        new_files = load_files(load, available_files, now=now, settings=settings).files
    run_date = recompute_yesterday(warehouse, now, settings=settings).run_date
    publish_alerts(warehouse, [run_date], now)

    shop_ids = warehouse.read(INGESTED_FILES).select("shop_id").dropna()
    is_target_rule = col("rule_id").isin(
        [rule.rule_id for rule in build_target_rules(settings.targets)]
    )
    alerts = warehouse.read(ALERTS).filter(col("is_raised") & is_target_rule)
    row_counts = new_files.filter("shop_id IS NOT NULL").select(
        "shop_id", *_COUNT_COLUMNS
    )
    by_shop = shop_ids.unionByName(row_counts, allowMissingColumns=True).groupBy(
        "shop_id"
    )
    summary = (
        by_shop.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .join(read_dashboard(warehouse), "shop_id", "full")
        .join(alerts.groupBy("shop_id").count(), "shop_id", "left")
    )
    return summary.fillna(0, [*_COUNT_COLUMNS, "count"]).select(
        "shop_id",
        date_literal(run_date).alias("run_date"),
        *_COUNT_COLUMNS,
        col("date").alias("kpi_date"),
        *HEADLINE_KPIS,
        "points",
        "score_inserted_at",
        col("count").alias("target_alerts"),
    )
