"""Campaign and ad performance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmill.analytics import campaigns, creatives, history
from spendmill.sources.datasets import read_facts, read_raw_rows, read_table
from spendmill.tables import AD_UPDATES, ADS, ADS_FEED, SHOPS


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly spend, unit costs, click-through rate and share of shop spend per campaign."""
    return campaigns.build_weekly_scorecard(read_table(spark, data_dir, ADS))


def prospecting_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each shop's weekly spend and conversations into prospecting and non-prospecting."""
    return campaigns.compute_weekly_prospecting_split(read_table(spark, data_dir, ADS))


def top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ads by clicks for each shop and week."""
    return campaigns.get_top_ads_by_clicks(read_table(spark, data_dir, ADS))


def ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ad's click-through rate and frequency between its first and last three days."""
    return campaigns.compute_ad_fatigue_metrics(read_table(spark, data_dir, ADS))


def creative_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each ad's cost per conversation differs significantly from its ad set's."""
    raw_ads = read_raw_rows(spark, data_dir, ADS_FEED)
    shops = read_table(spark, data_dir, SHOPS)
    return creatives.compare_ads_to_ad_set(
        creatives.get_daily_ad_metrics(raw_ads, shops)
    )


def allocate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily revenue and orders to campaigns in proportion to conversations started."""
    return campaigns.attribute_revenue_to_campaigns(*read_facts(spark, data_dir))


def spend_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's adstock (spend plus decayed carryover) to model lagged effects."""
    return campaigns.compute_adstock(read_table(spark, data_dir, ADS))


def spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise spend revisions per campaign and date: first and last values and days to settle."""
    return history.summarize_spend_revisions(read_table(spark, data_dir, AD_UPDATES))


def campaign_rename_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each campaign name to its current name so history can be joined across renames."""
    return campaigns.cluster_campaign_names(read_raw_rows(spark, data_dir, ADS_FEED))
