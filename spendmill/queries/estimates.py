"""Queries that fit statistical models to the fact tables and return their estimates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmill.models import (
    cancellations,
    contribution,
    forecast,
    response,
    segments,
    status_chain,
)
from spendmill.operators.kpis import join_daily_totals
from spendmill.queries.orders import order_status_transitions
from spendmill.sources.datasets import read_facts, read_table
from spendmill.tables import ADS, ORDERS


def roas_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's overall return on ad spend with a 90% bootstrap confidence interval."""
    return response.bootstrap_roas_intervals(
        join_daily_totals(*read_facts(spark, data_dir))
    )


def spend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each shop's spend response curve and predict revenue at both bounds of the spend band."""
    return response.fit_response_curves(join_daily_totals(*read_facts(spark, data_dir)))


def campaign_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's revenue per unit of spend from daily totals."""
    return contribution.fit_campaign_weights(*read_facts(spark, data_dir))


def budget_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 2, 29)
) -> DataFrame:
    """Allocate each shop's campaign budgets for the day after ``as_of`` to maximise return."""
    return response.allocate_budget(
        response.fit_campaign_curves(*read_facts(spark, data_dir), as_of)
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 22)
) -> DataFrame:
    """Return each shop's forecast and actual revenue for the week after ``cutoff``."""
    return forecast.backtest_week(read_table(spark, data_dir, ORDERS), cutoff)


def cancellation_risk(
    spark: SparkSession, data_dir: str, scoring_start: date = date(2024, 2, 1)
) -> DataFrame:
    """Return cancellation probabilities and outcomes for orders on or after ``scoring_start``."""
    return cancellations.score_cancellation_risk(
        read_table(spark, data_dir, ORDERS), scoring_start
    )


def status_cancel_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the eventual cancellation probability per shop and status from past transitions."""
    return status_chain.cancel_odds(order_status_transitions(spark, data_dir))


def ad_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ads across all shops into four segments by click-through rate and frequency."""
    return segments.segment_ads(read_table(spark, data_dir, ADS))
