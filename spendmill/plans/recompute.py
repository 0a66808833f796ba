"""The morning job: recompute KPIs, scores and alerts for yesterday or for a date range."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta, tzinfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp, lit

from spendmill.functions.dates import date_literal, date_range
from spendmill.operators.alerts import (
    alert_origin,
    get_latest_alerts,
    merge_raised_alerts,
    target_alerts,
)
from spendmill.operators.kpis import get_latest_day, with_history_days
from spendmill.operators.rules import Thresholds, build_trend_alerts
from spendmill.operators.scores import with_score
from spendmill.plans.steps import read_kpi_dates, recompute_kpis, rescore
from spendmill.session import run_concurrently, materialize
from spendmill.settings import DEFAULTS, Settings
from spendmill.sources.warehouse import Load, Warehouse
from spendmill.tables import (
    ADS,
    ALERTS,
    HEADLINE_KPIS,
    KPIS,
    ORDERS,
    RULE_ALERTS,
    SCORES,
    SHOP_DAY,
    TARGET_ALERTS,
)


@dataclass(frozen=True)
class MorningRun:
    """The date processed by a morning job and each shop's ``history_days`` on that date."""

    run_date: date
    history: DataFrame


def recompute_yesterday(
    warehouse: Warehouse, now: datetime, tz: tzinfo = UTC, settings: Settings = DEFAULTS
) -> MorningRun:
    """Recompute KPIs, scores and target alerts for the day before ``now`` in time zone ``tz``.

    Other dates are unaffected, and a rerun produces the same KPIs, scores and alerts.
    """
    run_date = now.astimezone(tz).date() - timedelta(days=1)
    with warehouse.begin() as load:
        prior_day_counts = materialize(
            _count_days_before(read_kpi_dates(load), run_date)
        )
        kpis = _recompute(load, [run_date], prior_day_counts, now, settings)
    return MorningRun(run_date, kpis.select(*SHOP_DAY, "history_days"))


def backfill(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    *,
    days_per_step: int = 31,
    max_steps: int | None = None,
    run_name: str = "backfill",
    settings: Settings = DEFAULTS,
) -> list[date]:
    """Backfill KPIs, scores and target alerts from ``start_date`` through ``end_date``.

    Each step computes a batch of dates in one plan and commits it with a progress checkpoint.
    A rerun with the same name and range, after a crash or after ``max_steps``, resumes from that
    checkpoint. Returns the dates processed by this call.
    """
    checkpoint_key = f"{run_name} {start_date} {end_date}"
    snapshot = warehouse.begin()
    checkpoint = snapshot.progress.get(checkpoint_key, "")
    pending = [day for day in date_range(start_date, end_date) if str(day) > checkpoint]
    steps = [
        pending[i : i + days_per_step] for i in range(0, len(pending), days_per_step)
    ]
    steps = steps[:max_steps]
    if not steps:
        return []
    history = materialize(
        read_kpi_dates(snapshot).filter(col("date") < date_literal(steps[-1][0]))
    )
    for dates in steps:
        with warehouse.begin() as load:
            _recompute(
                load,
                dates,
                _count_days_before(history, dates[0]),
                datetime.now(UTC),
                settings,
            )
            load.progress[checkpoint_key] = str(dates[-1])
    return [day for dates in steps for day in dates]


def refresh_trend_alerts(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    settings: Settings = DEFAULTS,
    thresholds: Thresholds = Thresholds(),
) -> None:
    """Replace the R1 to R5 alerts for a date range, reading only the facts they depend on."""
    input_dates = date_range(
        start_date - timedelta(days=thresholds.days_needed - 1), end_date
    )
    with warehouse.begin() as load:
        ads = load.read(ADS, input_dates)
        orders = load.read(ORDERS, input_dates)
        alerts = build_trend_alerts(
            ads, orders, read_kpi_dates(load), settings, thresholds
        )
        raised = alerts.withColumn("inserted_at", current_timestamp())
        load.replace(RULE_ALERTS, raised, date_range(start_date, end_date))


def publish_alerts(
    warehouse: Warehouse, dates: Collection[date], now: datetime
) -> None:
    """Upsert the target and rule alerts for ``dates`` into the table that the alert page reads.

    Existing alerts with matching keys have their text updated. Nothing is deleted, so the page
    keeps an alert that a later run would no longer raise.
    """
    with warehouse.begin() as load:
        raised = load.read(TARGET_ALERTS, dates).union(load.read(RULE_ALERTS, dates))
        load.patch(
            ALERTS, merge_raised_alerts(load.read(ALERTS, dates), raised, now), dates
        )


def run_morning_job(
    warehouse: Warehouse, now: datetime, tz: tzinfo = UTC, settings: Settings = DEFAULTS
) -> date:
    """Recompute yesterday, evaluate and publish its target and trend alerts; return its date."""
    run_date = recompute_yesterday(warehouse, now, tz, settings).run_date
    refresh_trend_alerts(warehouse, run_date, run_date, settings)
    publish_alerts(warehouse, [run_date], now)
    return run_date


def read_scored_kpis(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> DataFrame:
    """Return the stored KPIs for ``dates`` (default: all), joined with their stored scores."""
    snapshot = warehouse.begin()
    scores = snapshot.read(SCORES, dates).withColumnRenamed(
        "inserted_at", "score_inserted_at"
    )
    return snapshot.read(KPIS, dates).join(scores, SHOP_DAY, "left")


def read_dashboard(warehouse: Warehouse) -> DataFrame:
    """Return each shop's latest stored KPI row and score, without scanning the fact tables."""
    snapshot = warehouse.begin()
    scored_at = "inserted_at AS score_inserted_at"
    scores = snapshot.read(SCORES).selectExpr(*SHOP_DAY, "points", "color", scored_at)
    return get_latest_day(snapshot.read(KPIS), list(HEADLINE_KPIS)).join(
        scores, SHOP_DAY, "left"
    )


def read_alert_page(warehouse: Warehouse) -> DataFrame:
    """Return each shop's latest stored alerts, logged or raised, with their ``origin``."""
    return get_latest_alerts(warehouse.read(ALERTS)).select("*", alert_origin())


def read_run_report(warehouse: Warehouse, dates: Collection[date]) -> DataFrame:
    """Return the morning job's KPIs, score and ``alert_count`` per shop day for ``dates``."""
    alerts = warehouse.read(TARGET_ALERTS, dates)
    counts = alerts.groupBy(*SHOP_DAY).agg(count("*").alias("alert_count"))
    return (
        read_scored_kpis(warehouse, dates)
        .join(counts, SHOP_DAY, "left")
        .fillna(0, ["alert_count"])
    )


def replace_target_alerts(
    load: Load,
    kpis: DataFrame,
    dates: Collection[date] | None = None,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Rebuild the target alerts for ``dates`` (default: all) from KPIs with ``history_days``."""
    alerts = target_alerts(with_score(kpis, settings), settings)
    raised_at = lit(now or datetime.now(UTC))
    load.replace(TARGET_ALERTS, alerts.withColumn("inserted_at", raised_at), dates)


def _recompute(
    load: Load,
    dates: list[date],
    prior_day_counts: DataFrame,
    now: datetime,
    settings: Settings,
) -> DataFrame:
    """Replace the KPIs, scores and alerts for consecutive dates; return the evaluated KPI rows."""
    recompute_kpis(load, dates, now=now, settings=settings)
    kpis = with_history_days(load.read(KPIS, dates), prior_day_counts)
    run_concurrently(
        load.spark,
        lambda: rescore(load, dates, now=now, settings=settings),
        lambda: replace_target_alerts(load, kpis, dates, now, settings),
    )
    return kpis


def _count_days_before(history: DataFrame, cutoff_date: date) -> DataFrame:
    return (
        history.filter(col("date") < date_literal(cutoff_date))
        .groupBy("shop_id")
        .count()
    )
