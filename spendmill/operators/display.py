"""Format KPIs and alerts for display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_number,
    inline,
    lit,
    struct,
    when,
)

from spendmill.functions.numbers import rounded_ratio
from spendmill.operators.kpis import kpi_ratios
from spendmill.tables import SHOP_DAY

NO_VALUE = "—"


def format_kpi_tiles(daily_kpis: DataFrame) -> DataFrame:
    """Format the seven labelled dashboard KPIs per shop and day, rounding half away from zero."""
    ratios = kpi_ratios()
    tiles = {
        "Revenue": format_number(F.round("revenue_bdt"), 0),
        "Orders": col("orders"),
        "Ad Spend": format_number(F.round("ad_spend_bdt"), 0),
        "Blended CPA": rounded_ratio(*ratios["blended_cpa"], places=0),
        "ROAS": rounded_ratio(*ratios["roas"], places=2),
        "Conv→Order %": rounded_ratio(*ratios["conv_to_order_pct"], places=2),
        "AOV": rounded_ratio(*ratios["aov"], places=0),
    }
    tile_structs = (
        struct(
            lit(position).alias("position"),
            lit(label).alias("label"),
            coalesce(value.cast("string"), lit(NO_VALUE)).alias("display"),
        )
        for position, (label, value) in enumerate(tiles.items(), start=1)
    )
    return daily_kpis.select(*SHOP_DAY, inline(array(*tile_structs)))


def format_alert_cards(alerts: DataFrame) -> DataFrame:
    """Format alerts with an entity label, a severity colour and recommendation text."""
    entity = coalesce("entity_id", lit(NO_VALUE))
    severity = col("severity")
    colour = (
        when(severity == "high", "red")
        .when(severity == "medium", "yellow")
        .otherwise("gray")
    )
    return alerts.select(
        "alert_id",
        *SHOP_DAY,
        "rule_id",
        concat_ws(" — ", "entity_level", entity).alias("entity_label"),
        "severity",
        colour.alias("tone"),
        "finding",
        coalesce("recommendation", lit("null")).alias("recommendation_text"),
    )
