"""The north-star score: one point for each daily target that a shop meets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import SHOP_DAY, TARGET_FLAGS


def with_score(daily_kpis: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the five target flags, ``points`` and a traffic-light ``color`` to daily KPIs.

    Ratios are compared by cross-multiplication, so floating-point error cannot fail a day that is
    exactly on target. A ratio without a positive denominator misses its target.
    """
    targets = settings.targets
    revenue = col("revenue_bdt")
    orders = col("orders")
    spend = col("ad_spend_bdt")
    flags = {
        "revenue_hit": revenue >= targets.min_revenue,
        "orders_hit": orders.between(targets.min_orders, targets.max_orders),
        "spend_hit": spend.between(targets.min_spend, targets.max_spend),
        "roas_hit": (spend > 0) & (revenue >= spend * targets.min_roas),
        "cpa_green": (orders > 0) & (spend <= orders * targets.max_cpa),
    }
    points = expr(" + ".join(f"int({flag})" for flag in flags))
    color = (
        when(col("points") >= targets.green_points, "Green")
        .when(col("points") >= targets.yellow_points, "Yellow")
        .otherwise("Red")
    )
    return (
        daily_kpis.withColumns(flags)
        .withColumn("points", points)
        .withColumn("color", color)
    )


def diff_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return scored KPI days that were ``removed``, ``restored`` or ``changed`` in a key metric."""
    metrics = {"revenue": "revenue_bdt", "orders": "orders", "spend": "ad_spend_bdt"}
    metrics |= {"points": "points"}
    sides = {"before": before, "after": after}
    old, new = (
        df.select(*SHOP_DAY, struct(*metrics.values()).alias(s))
        for s, df in sides.items()
    )
    changes = old.join(new, SHOP_DAY, "full").filter("before IS DISTINCT FROM after")
    return changes.selectExpr(
        *SHOP_DAY,
        "CASE WHEN after IS NULL THEN 'removed' WHEN before IS NULL THEN 'restored' ELSE 'changed'"
        " END AS action",
        *(
            f"{side}.{field} AS {name}_{side}"
            for name, field in metrics.items()
            for side in sides
        ),
    )


def diff_scores(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two score tables and return days that were inserted, deleted or had a flag change."""
    score = struct("points", *TARGET_FLAGS)
    joined = old.select(*SHOP_DAY, score.alias("old")).join(
        new.select(*SHOP_DAY, score.alias("new")), SHOP_DAY, "full"
    )
    changes = joined.selectExpr(
        *SHOP_DAY,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        " AS action",
        "old.points AS old_points",
        "new.points AS new_points",
        " + ".join(f"int(old.{flag} != new.{flag})" for flag in TARGET_FLAGS)
        + " AS flags_changed",
    )
    return changes.filter("action != 'update' OR flags_changed > 0")
