"""Time series monitoring: KPI anomalies, target streaks and alert history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from spendmill.functions.cells import evaluate_once
from spendmill.functions.numbers import safe_divide, sum_columns
from spendmill.operators.ads import campaign_rows
from spendmill.operators.groups import (
    join_aggregates,
    calendar_window,
    stack_columns,
    consecutive_dates_group_id,
)
from spendmill.tables import CAMPAIGN, SHOP_DAY, TARGET_FLAGS, TOTAL

# Alert severity levels, most severe first.
SEVERITIES = ["high", "medium", "low"]


def detect_kpi_anomalies(
    daily_kpis: DataFrame,
    baseline_days: int = 28,
    min_days: int = 7,
    mad_threshold: int = 5,
) -> DataFrame:
    """Return KPI values over ``mad_threshold`` median absolute deviations from the baseline median.

    The baseline is the shop's daily KPIs over the preceding ``baseline_days`` calendar days and
    needs at least ``min_days`` observations. Medians use decimals, so the comparison is exact.
    """
    metrics = {
        name: col(name).cast(TOTAL)
        for name in ("revenue_bdt", "orders", "ad_spend_bdt")
    }
    baseline_window = calendar_window(["shop_id", "metric"], -baseline_days, -1)
    with_baseline = (
        daily_kpis.select(*SHOP_DAY, stack_columns("metric", "observed", metrics))
        .withColumn("baseline", collect_list("observed").over(baseline_window))
        .filter(size("baseline") >= min_days)
        .select("*", inline(transform(array(_median("baseline")), _median_and_mad)))
    )
    deviation = F.abs(col("observed") - col("median"))
    mad = col("mad")
    return with_baseline.filter(
        (deviation > mad * mad_threshold) & (mad > 0)
    ).selectExpr(
        *SHOP_DAY,
        "metric",
        "double(observed) AS observed",
        "bigint(size(baseline)) AS baseline_days",
        "double(median) AS baseline_median",
        "double(mad) AS baseline_mad",
        "if(observed > median, 'high', 'low') AS direction",
    )


def find_target_streaks(scores: DataFrame) -> DataFrame:
    """Find each shop's streaks of days hitting or missing each target. An unscored day ends one."""
    last_scored_date = F.max("date").over(Window.partitionBy("shop_id"))
    flags = scores.withColumn("is_last", col("date") == last_scored_date).select(
        *SHOP_DAY,
        "is_last",
        stack_columns("target", "hit", {flag: col(flag) for flag in TARGET_FLAGS}),
    )
    key = ["shop_id", "target", "hit"]
    streaks = flags.withColumn("run", consecutive_dates_group_id(key)).groupBy(
        *key, "run"
    )
    return streaks.agg(
        *_date_span_aggregates(), bool_or("is_last").alias("is_current")
    ).select("shop_id", "target", "start_date", "end_date", "days", "hit", "is_current")


def merge_consecutive_alerts(alerts: DataFrame) -> DataFrame:
    """Merge current alerts that repeat on consecutive days into one row with the highest severity."""
    key = ["shop_id", "entity_level", "entity_id", "rule_id"]
    worst_severity = coalesce(
        *(when(bool_or(col("severity") == s), s) for s in SEVERITIES)
    )
    streaks = alerts.withColumn("run", consecutive_dates_group_id(key)).groupBy(
        *key, "run"
    )
    return streaks.agg(
        *_date_span_aggregates(), worst_severity.alias("worst_severity")
    ).drop("run")


def compare_pre_post_alert_metrics(
    alert_log: DataFrame, ads: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compare campaign spend and conversations in the ``window_days`` before and after each alert.

    Alert dates are unioned with the campaign's daily rows so that a window computes the sums,
    avoiding a range join.
    """
    campaign_day_key = [*SHOP_DAY, "campaign_name"]
    metrics = ["spend_bdt", "conversations"]
    alerts = (
        alert_log.filter("entity_level = 'campaign' AND entity_id IS NOT NULL")
        .select(*SHOP_DAY, col("entity_id").alias("campaign_name"), "rule_id")
        .distinct()
    )
    daily = (
        campaign_rows(ads)
        .unionByName(alerts, allowMissingColumns=True)
        .groupBy(*campaign_day_key)
        .agg(*sum_columns(*metrics))
    )
    windows = {
        "before": calendar_window(CAMPAIGN, -window_days, -1),
        "after": calendar_window(CAMPAIGN, 1, window_days),
    }
    sums = (
        zeroifnull(F.sum(metric).over(window)).cast(TOTAL).alias(f"{name}_{period}")
        for name, metric in zip(("spend", "conversations"), metrics)
        for period, window in windows.items()
    )
    costs = {
        f"cost_{period}": safe_divide(f"spend_{period}", f"conversations_{period}")
        for period in windows
    }
    return join_aggregates(
        alerts, daily.select(*campaign_day_key, *sums), campaign_day_key
    ).withColumns(costs)


def _median(values: Column | str) -> Column:
    """Return the exact median of an array of decimals."""

    def median_of_sorted(sorted_values: Column) -> Column:
        low, high = (
            get(sorted_values, shiftright(size(sorted_values) - offset, 1))
            for offset in (1, 0)
        )
        return (low + high) * Decimal("0.5")

    return evaluate_once(sort_array(values), median_of_sorted)


def _median_and_mad(median: Column) -> Column:
    deviations = transform("baseline", lambda value: F.abs(value - median))
    return struct(median.alias("median"), _median(deviations).alias("mad"))


def _date_span_aggregates() -> list[Column]:
    start_date = F.min("date").alias("start_date")
    end_date = F.max("date").alias("end_date")
    return [start_date, end_date, count("*").alias("days")]
