"""Significance tests comparing each ad with the rest of its ad set on the days they ran together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, sqrt, when

from spendmill.functions.business import is_at_level
from spendmill.functions.numbers import safe_divide, sum_or_zero, sum_columns
from spendmill.operators.groups import latest_per_key, with_group_totals
from spendmill.operators.normalize import convert_to_bdt
from spendmill.operators.validate import validate_report_rows
from spendmill.session import materialize
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import AD, ADS_FEED, CAMPAIGN

# Critical value for a two-sided z-test at the 5% significance level.
Z_SCORE_THRESHOLD = 1.96


def get_daily_ad_metrics(
    raw_ads: DataFrame, shops: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest reported metrics per ad and date, keeping only days with positive spend.

    Uses raw rows because the ads table stores spend and conversations only at campaign level.
    """
    converted = convert_to_bdt(
        validate_report_rows(raw_ads, ADS_FEED, settings), shops, settings
    )
    reports = converted.select(
        *AD,
        "date",
        "id",
        (isnull("reasons") & is_at_level("ad")).alias("counts"),
        col("reported_spend_bdt").alias("spend_bdt"),
        expr("greatest(reported_conversations, 0) AS conversations"),
    )
    # Materialize before filtering, or Spark would parse each payload again for the filter.
    valid_reports = materialize(reports).filter("counts")
    latest = latest_per_key(
        valid_reports, [*AD, "date"], "id", ["spend_bdt", "conversations"]
    )
    return latest.filter("spend_bdt > 0")


def compare_ads_to_ad_set(
    daily_metrics: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Test each ad's conversations against the number expected from its share of ad set spend.

    Under the null hypothesis that all ads in a set perform equally, each conversation goes to an ad
    with probability equal to its share of that day's spend. An ad that never ran alongside another
    on a day with conversations is labeled ``untested``.
    """
    adset_aggs = [
        sum_or_zero("spend_bdt").alias("all_spend"),
        sum_or_zero("conversations").alias("all_started"),
    ]
    with_totals = with_group_totals(
        daily_metrics, [*CAMPAIGN, "adset_name", "date"], *adset_aggs
    )
    expected = col("all_started") * safe_divide("spend_bdt", "all_spend")
    other_ads_share = safe_divide(col("all_spend") - col("spend_bdt"), "all_spend")
    ad_stats = with_totals.groupBy(*AD).agg(
        count("*").alias("days"),
        *sum_columns("spend_bdt", "conversations"),
        safe_divide(F.sum("spend_bdt"), F.sum("conversations")).alias(
            "cost_per_conversation"
        ),
        F.sum(expected).alias("expected_conversations"),
        sqrt(F.sum(expected * other_ads_share)).alias("std_error"),
    )
    residual = col("conversations") - col("expected_conversations")
    margin = col("std_error") * z_threshold
    verdict = (
        when(col("std_error") == 0, "untested")
        .when(residual > margin, "cheaper")
        .when(residual < -margin, "dearer")
        .otherwise("unclear")
    )
    return ad_stats.withColumn("verdict", verdict)
