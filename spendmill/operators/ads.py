"""Filter the ads table to one reporting level, since its metrics are repeated at every level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spendmill.functions.business import is_at_level
from spendmill.functions.numbers import is_finite, safe_divide, sum_columns
from spendmill.tables import SHOP_DAY


def campaign_rows(ads: DataFrame) -> DataFrame:
    """Return the campaign-level rows, which are the source of spend and conversations."""
    return ads.filter(is_at_level("campaign"))


def aggregate_campaign_days(ads: DataFrame) -> DataFrame:
    """Sum spend and conversations per shop, campaign and date, across spellings of the level."""
    grouped = campaign_rows(ads).groupBy(*SHOP_DAY, "campaign_name")
    return grouped.agg(*sum_columns("spend_bdt", "conversations"))


def filter_measured_ads(ads: DataFrame) -> DataFrame:
    """Return ad-level rows with impressions and a finite click-through rate and frequency."""
    has_metrics = is_finite("ctr_all") & is_finite("frequency")
    return ads.filter(is_at_level("ad") & (col("impressions") > 0) & has_metrics)


def weighted_mean(rate: Column | str) -> Column:
    """Return a group's impression-weighted mean of ``rate``, ignoring rows where it is null."""
    rate = col(rate) if isinstance(rate, str) else rate
    weight = when(rate.isNotNull(), col("impressions").cast("double"))
    return safe_divide(F.sum(rate * weight), F.sum(weight))
