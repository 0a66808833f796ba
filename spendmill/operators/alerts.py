"""Evaluate alert rules and deduplicate alerts by shop, day, entity and rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from spendmill.functions.cells import json_object
from spendmill.operators.groups import join_aggregates, latest_per_key, top_per_group
from spendmill.settings import DEFAULTS, Settings, Targets
from spendmill.tables import ALERT_KEY, ALERT_VALUES, SHOP_DAY

ALERTS_PER_PAGE = 200


@dataclass(frozen=True, eq=False)
class Rule:
    """An alert's trigger and content. ``evidence`` is reported along with the observed value."""

    rule_id: str
    fires: Column
    observed: Column
    evidence: dict[str, object]
    severity: Column | str
    finding: Column | str
    action: str
    confidence: Column | str = "normal"

    def alert(self) -> Column:
        """Return the alert struct for a row, or null if the rule does not fire."""
        evidence = {"value": self.observed, **self.evidence}
        fields = struct(
            lit(self.rule_id).alias("rule_id"),
            self.observed.cast("double").alias("observed"),
            lit(self.confidence).alias("confidence"),
            lit(self.severity).alias("severity"),
            lit(self.finding).alias("finding"),
            json_object(*(lit(v).alias(name) for name, v in evidence.items())).alias(
                "evidence"
            ),
            json_object(lit(self.action).alias("action")).alias("recommendation"),
        )
        return when(self.fires, fields)


def evaluate_rules(
    daily_metrics: DataFrame,
    rules: Sequence[Rule],
    level: str = "account",
    entity: Column | None = None,
) -> DataFrame:
    """Evaluate all rules in one pass, returning one alert per entity, day and triggered rule."""
    alerts = daily_metrics.select(
        *SHOP_DAY,
        lit(level).alias("entity_level"),
        lit(entity).cast("string").alias("entity_id"),
        inline(array(*(rule.alert() for rule in rules))),
    )
    return alerts.filter("rule_id IS NOT NULL")


def build_target_rules(targets: Targets) -> list[Rule]:
    """Build one rule per target for scored daily KPIs. Profitability rules are the most severe."""

    def build_rule(rule_id, flag, metric, target, severity, finding, action) -> Rule:
        bounds = struct(*(lit(bound).alias(name) for name, bound in target.items()))
        evidence = {"metric": metric, "target": bounds}
        return Rule(
            rule_id, ~col(flag), col(metric), evidence, severity, finding, action
        )

    return [
        build_rule(
            "revenue_miss",
            "revenue_hit",
            "revenue_bdt",
            {"min": targets.min_revenue},
            "medium",
            f"Revenue is below {targets.min_revenue:,} BDT",
            "Check stock, prices and unanswered chats",
        ),
        build_rule(
            "orders_miss",
            "orders_hit",
            "orders",
            {"min": targets.min_orders, "max": targets.max_orders},
            "low",
            f"Orders are outside {targets.min_orders} to {targets.max_orders}",
            "Match the ad budget to what the shop can ship",
        ),
        build_rule(
            "spend_miss",
            "spend_hit",
            "ad_spend_bdt",
            {"min": targets.min_spend, "max": targets.max_spend},
            "low",
            f"Ad spend is outside {targets.min_spend:,} to {targets.max_spend:,} BDT",
            "Bring the daily budgets back into the band",
        ),
        build_rule(
            "roas_miss",
            "roas_hit",
            "roas",
            {"min": targets.min_roas},
            "high",
            f"Return on ad spend does not reach {targets.min_roas}",
            "Move budget away from the weakest campaigns",
        ),
        build_rule(
            "cpa_miss",
            "cpa_green",
            "blended_cpa",
            {"max": targets.max_cpa},
            "high",
            f"Cost per order is not within {targets.max_cpa:,} BDT",
            "Pause the ads with the dearest conversations",
        ),
    ]


def has_enough_history(settings: Settings = DEFAULTS) -> Column:
    """Check that ``history_days`` meets the alerting minimum, to suppress alerts for new shops."""
    return col("history_days") >= settings.alert_history_days


def target_alerts(scored_days: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return an account alert per missed target on scored days with enough ``history_days``."""
    eligible = scored_days.filter(has_enough_history(settings))
    return evaluate_rules(eligible, build_target_rules(settings.targets))


def current_alerts(log: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Deduplicate an alert log to one row per alert key, merging in ``stored`` alerts if given.

    Alerts raised by our own rules (``is_raised``) take precedence, then the highest ``alert_id``.
    A null ``entity_id`` denotes the account and is treated as a regular key value.
    """
    filled = log.fillna("normal", ["confidence"])
    entries = filled.selectExpr("*", "1L AS times_raised", "false AS is_raised")
    if stored is not None:
        entries = entries.unionByName(stored)
    deduplicated = latest_per_key(
        entries.withColumn("rank", struct("is_raised", "alert_id")),
        ALERT_KEY,
        "rank",
        [*ALERT_VALUES, "is_raised"],
        F.max("alert_id").alias("alert_id"),
        F.min("inserted_at").alias("inserted_at"),
        F.sum("times_raised").alias("times_raised"),
    )
    return deduplicated.drop("rank")


def merge_raised_alerts(
    stored: DataFrame, raised: DataFrame, now: datetime
) -> DataFrame:
    """Convert raised alerts to alerts table rows, preserving stored insert times and counts."""
    history = stored.select(*ALERT_KEY, "inserted_at", "times_raised", "alert_id")
    with_history = join_aggregates(
        raised.select(*ALERT_KEY, *ALERT_VALUES), history, ALERT_KEY, "left"
    )
    audit_columns = {
        "inserted_at": coalesce("inserted_at", lit(now)),
        "is_raised": lit(True),
    }
    return with_history.withColumns(audit_columns).fillna(0, ["times_raised"])


def alert_origin() -> Column:
    """Classify a stored alert as ``logged`` externally, ``raised`` by our rules, or ``both``."""
    return expr(
        "if(is_raised, if(alert_id IS NULL, 'raised', 'both'), 'logged') AS origin"
    )


def get_latest_alerts(alerts: DataFrame, limit: int = ALERTS_PER_PAGE) -> DataFrame:
    """Return each shop's latest alerts. The remaining key columns break ties deterministically."""
    order_by = [desc("date"), "entity_level", "entity_id", "rule_id"]
    return top_per_group(alerts, ["shop_id"], order_by, limit)
