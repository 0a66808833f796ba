"""Trend rules R1 to R5, which compare an entity's last three days with the preceding week.

====  ========  ==========================================================================
Rule  Entity    Fires when
====  ========  ==========================================================================
R1    campaign  cost per conversation has risen sharply
R2    ad        frequency is high and click-through rate has dropped (ad fatigue)
R3    ad set    daily impressions have dropped or risen sharply
R4    account   the conversation-to-order conversion rate has dropped sharply
R5    account   ROAS and CPA targets are met while spend is below its target range
====  ========  ==========================================================================
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_replace,
    when,
)

from spendmill.functions.business import is_at_level
from spendmill.functions.numbers import safe_divide
from spendmill.operators.ads import aggregate_campaign_days, filter_measured_ads
from spendmill.operators.alerts import Rule, has_enough_history, evaluate_rules
from spendmill.operators.groups import join_aggregates, calendar_window
from spendmill.operators.kpis import join_daily_totals, with_history_days
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import AD, CAMPAIGN


@dataclass(frozen=True)
class Thresholds:
    """Thresholds at which trend rules fire. Changes are ratios of recent to baseline values."""

    recent_days: int = 3
    baseline_days: int = 7
    min_conversations: int = 30
    min_impressions: int = 3_000
    cost_rise: float = 1.3
    steep_cost_rise: float = 1.75
    worn_frequency: float = 2.5
    ctr_fall: float = 0.85
    delivery_swing: float = 2.0
    conversion_fall: float = 0.7
    steep_conversion_fall: float = 0.5

    @property
    def days_needed(self) -> int:
        """The lookback period in days, including the day being evaluated."""
        return self.recent_days + self.baseline_days


def build_trend_alerts(
    ads: DataFrame,
    orders: DataFrame,
    history: DataFrame,
    settings: Settings = DEFAULTS,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Evaluate all five rules. ``history`` has every KPI day, to suppress alerts for new shops."""
    alert_dfs = [
        _detect_rising_cost(ads, thresholds),
        _detect_ad_fatigue(ads, thresholds),
        _detect_uneven_delivery(ads, thresholds),
        _detect_account_trends(
            join_daily_totals(ads, orders, settings), settings, thresholds
        ),
    ]
    eligible = with_history_days(history).filter(has_enough_history(settings))
    first_eligible_days = eligible.groupBy("shop_id").agg(
        F.min("date").alias("first_day")
    )
    alerts = join_aggregates(
        reduce(DataFrame.union, alert_dfs), first_eligible_days, ["shop_id"]
    )
    return alerts.filter("date >= first_day").drop("first_day")


def _detect_rising_cost(ads: DataFrame, thresholds: Thresholds) -> DataFrame:
    trends = _with_trend(
        aggregate_campaign_days(ads),
        CAMPAIGN,
        ["spend_bdt", "conversations"],
        thresholds,
    )
    # Spend with no conversations is the worst case, so floor the denominator at 1 to still get a cost.
    cost = safe_divide("recent_spend_bdt", greatest("recent_conversations", lit(1)))
    baseline = safe_divide("base_spend_bdt", "base_conversations")
    change = safe_divide(cost, baseline)
    rule = Rule(
        "R1",
        fires=(change >= thresholds.cost_rise)
        & (col("base_conversations") >= thresholds.min_conversations),
        observed=cost,
        evidence={"metric": "cost_per_conversation", "baseline": baseline},
        severity=when(change >= thresholds.steep_cost_rise, "high").otherwise("medium"),
        finding=format_string(
            "Cost per conversation rose from %.2f to %.2f BDT", baseline, cost
        ),
        action="Trim the budget and test a new audience",
        confidence=col("confidence"),
    )
    return evaluate_rules(trends, [rule], "campaign", col("campaign_name"))


def _detect_ad_fatigue(ads: DataFrame, thresholds: Thresholds) -> DataFrame:
    daily = (
        filter_measured_ads(ads)
        .repartition(*AD)
        .groupBy(*AD, "date")
        .agg(
            expr("sum(double(impressions)) AS impressions"),
            expr("sum(impressions * ctr_all) AS ctr_mass"),
            expr("sum(impressions * frequency) AS frequency_mass"),
        )
    )
    trends = _with_trend(
        daily, AD, ["impressions", "ctr_mass", "frequency_mass"], thresholds
    )
    ctr = safe_divide("recent_ctr_mass", "recent_impressions")
    baseline = safe_divide("base_ctr_mass", "base_impressions")
    frequency = safe_divide("recent_frequency_mass", "recent_impressions")
    rule = Rule(
        "R2",
        fires=(safe_divide(ctr, baseline) <= thresholds.ctr_fall)
        & (frequency >= thresholds.worn_frequency)
        & (col("base_impressions") >= thresholds.min_impressions),
        observed=ctr,
        evidence={"metric": "ctr_all", "baseline": baseline, "frequency": frequency},
        severity="medium",
        finding=format_string(
            "Click-through fell from %.2f%% to %.2f%% at frequency %.1f",
            baseline,
            ctr,
            frequency,
        ),
        action="Replace the creative",
        confidence=col("confidence"),
    )
    return evaluate_rules(trends, [rule], "ad", _path(AD[1:]))


def _detect_uneven_delivery(ads: DataFrame, thresholds: Thresholds) -> DataFrame:
    keys = [*CAMPAIGN, "adset_name"]
    adsets = ads.filter(is_at_level("adset") & isnotnull("impressions"))
    daily = adsets.groupBy(*keys, "date").agg(
        expr("sum(double(impressions)) AS impressions")
    )
    trends = _with_trend(daily, keys, ["impressions"], thresholds)
    per_day = safe_divide("recent_impressions", "recent_days")
    baseline = safe_divide("base_impressions", "base_days")
    rule = Rule(
        "R3",
        fires=~safe_divide(per_day, baseline).between(
            1 / thresholds.delivery_swing, thresholds.delivery_swing
        )
        & (col("base_impressions") >= thresholds.min_impressions),
        observed=per_day,
        evidence={"metric": "impressions_per_day", "baseline": baseline},
        severity=when(per_day < baseline, "medium").otherwise("low"),
        finding=format_string(
            "Daily impressions went from %.0f to %.0f", baseline, per_day
        ),
        action="Check the ad set's budget, bid and review status",
        confidence=col("confidence"),
    )
    return evaluate_rules(trends, [rule], "adset", _path(keys[1:]))


def _detect_account_trends(
    daily: DataFrame, settings: Settings, thresholds: Thresholds
) -> DataFrame:
    """Evaluate R4 and R5. Days missing a feed are excluded, since a missing upload is not a trend."""
    targets = settings.targets
    measures = ["revenue_bdt", "orders", "ad_spend_bdt", "conversations"]
    trends = _with_trend(
        daily.filter("has_ads AND has_orders"), ["shop_id"], measures, thresholds
    )
    conversion = safe_divide("recent_orders", "recent_conversations") * 100
    baseline = safe_divide("base_orders", "base_conversations") * 100
    change = safe_divide(conversion, baseline)
    conversion_drop_rule = Rule(
        "R4",
        fires=(change <= thresholds.conversion_fall)
        & (
            least("recent_conversations", "base_conversations")
            >= thresholds.min_conversations
        ),
        observed=conversion,
        evidence={"metric": "conv_to_order_pct", "baseline": baseline},
        severity=when(change <= thresholds.steep_conversion_fall, "high").otherwise(
            "medium"
        ),
        finding=format_string(
            "Conversion fell from %.1f%% to %.1f%%", baseline, conversion
        ),
        action="Answer chats sooner and follow up the open ones",
        confidence=col("confidence"),
    )
    roas = safe_divide("recent_revenue_bdt", "recent_ad_spend_bdt")
    cpa = safe_divide("recent_ad_spend_bdt", "recent_orders")
    spend = safe_divide("recent_ad_spend_bdt", "recent_days")
    underspend_rule = Rule(
        "R5",
        fires=(roas >= targets.min_roas)
        & (cpa <= targets.max_cpa)
        & (spend < targets.min_spend),
        observed=spend,
        evidence={"metric": "spend_per_day", "roas": roas, "blended_cpa": cpa},
        severity="low",
        finding=format_string(
            "Return is %.1f on only %.0f BDT of spend a day", roas, spend
        ),
        action="Raise the budgets of the best campaigns step by step",
        confidence=col("confidence"),
    )
    return evaluate_rules(trends, [conversion_drop_rule, underspend_rule])


def _with_trend(
    daily: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    thresholds: Thresholds,
) -> DataFrame:
    """Add rolling ``recent_`` and ``base_`` sums; ``confidence`` is low if any day is missing."""
    windows = {
        "recent": calendar_window(keys, 1 - thresholds.recent_days, 0),
        "base": calendar_window(
            keys, 1 - thresholds.days_needed, -thresholds.recent_days
        ),
    }
    aggs = {"days": count("*"), **{name: F.sum(name) for name in measures}}
    trend_cols = {
        f"{p}_{n}": agg.over(w) for p, w in windows.items() for n, agg in aggs.items()
    }
    is_complete = col("recent_days") + col("base_days") == thresholds.days_needed
    confidence = when(is_complete, "normal").otherwise("low")
    return daily.withColumns(trend_cols).withColumn("confidence", confidence)


def _path(columns: Sequence[str]) -> Column:
    """Build a ``campaign > ad set > ad`` label, escaped to avoid collisions between entities."""
    return concat_ws(
        " > ", *(regexp_replace(name, r"[>\\]", r"\\$0") for name in columns)
    )
