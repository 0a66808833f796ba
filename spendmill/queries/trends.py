"""KPI trend queries across days, weeks and shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmill.analytics import monitoring, periods
from spendmill.operators.kpis import join_daily_totals
from spendmill.operators.scores import with_score
from spendmill.sources.datasets import read_facts, read_table
from spendmill.tables import ADS


def compute_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and all-time KPIs, per shop and across all shops."""
    return periods.compute_period_totals(_load_daily_kpis(spark, data_dir))


def compute_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each KPI day's trailing 7-day window with the preceding 7 days."""
    return periods.compare_trailing_weeks(_load_daily_kpis(spark, data_dir))


def compute_shop_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shops by weekly return on ad spend (ROAS) and compute each week's median."""
    return periods.rank_shops_by_weekly_roas(_load_daily_kpis(spark, data_dir))


def compute_roas_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each shop's weekly ROAS change to conversation cost, conversion and order value."""
    return periods.decompose_weekly_roas_changes(_load_daily_kpis(spark, data_dir))


def compute_spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's month-to-date spend pacing and projected month-end spend."""
    return periods.compute_monthly_pacing(read_table(spark, data_dir, ADS))


def kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily revenue, order and spend outliers against each shop's previous four weeks."""
    return monitoring.detect_kpi_anomalies(_load_daily_kpis(spark, data_dir))


def compute_target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shop's streaks of consecutive days meeting or missing each daily target."""
    return monitoring.find_target_streaks(with_score(_load_daily_kpis(spark, data_dir)))


def _load_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_daily_totals(*read_facts(spark, data_dir))
