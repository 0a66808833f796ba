"""Campaign and ad performance metrics.

The number of campaigns per shop is unbounded, so shares of a shop's total are computed with a
join, and each window partition holds the daily rows of only one campaign or ad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    dense_rank,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    unix_date,
    when,
    zeroifnull,
)

from spendmill.functions.business import is_at_level
from spendmill.functions.dates import week_start
from spendmill.functions.numbers import is_finite, safe_divide, sum_or_zero, sum_columns
from spendmill.operators.ads import (
    aggregate_campaign_days,
    campaign_rows,
    filter_measured_ads,
    weighted_mean,
)
from spendmill.operators.components import find_connected_components
from spendmill.operators.groups import (
    join_aggregates,
    fill_calendar,
    top_per_group,
    with_group_totals,
)
from spendmill.operators.kpis import daily_order_totals
from spendmill.operators.normalize import resolve_headers
from spendmill.session import materialize
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import AD, ADS_FEED, CAMPAIGN, SHOP_DAY, SHOP_WEEK

# An amount doubled this many times stays well within the range of a double.
_DAYS_PER_RESCALE_PERIOD = 512


def build_weekly_scorecard(ads: DataFrame) -> DataFrame:
    """Compute weekly spend, unit costs, click-through rate and share of shop spend per campaign."""
    ctr = when((col("impressions") > 0) & is_finite("ctr_all"), col("ctr_all"))
    grouped = campaign_rows(ads).groupBy("shop_id", week_start("date"), "campaign_name")
    weekly = grouped.agg(
        # Count distinct dates with a weekday bitmask to avoid a second shuffle.
        expr("bigint(bit_count(bit_or(shiftleft(1, weekday(date))))) AS active_days"),
        F.sum("impressions").alias("impressions"),
        *sum_columns("spend_bdt", "conversations"),
        weighted_mean(ctr).alias("ctr_all"),
    )
    return with_group_totals(
        weekly, SHOP_WEEK, sum_or_zero("spend_bdt").alias("shop_spend")
    ).select(
        *SHOP_WEEK,
        "campaign_name",
        "active_days",
        "spend_bdt",
        zeroifnull("impressions").alias("impressions"),
        "conversations",
        safe_divide("spend_bdt", "conversations").alias("cost_per_conversation"),
        safe_divide(col("spend_bdt") * 1000, "impressions").alias("cpm_bdt"),
        safe_divide("spend_bdt", "shop_spend").alias("spend_share"),
        "ctr_all",
    )


def compute_weekly_prospecting_split(ads: DataFrame) -> DataFrame:
    """Split each shop's weekly spend and conversations into prospecting and other campaigns."""
    is_prospecting = col("is_prospecting").eqNullSafe(True)
    segments = {"prospecting": is_prospecting, "other": ~is_prospecting}
    sums = (
        sum_or_zero(when(in_segment, col(metric))).alias(
            f"{segment}_{metric.removesuffix('_bdt')}"
        )
        for metric in ("spend_bdt", "conversations")
        for segment, in_segment in segments.items()
    )
    costs = {
        f"{segment}_cost": safe_divide(f"{segment}_spend", f"{segment}_conversations")
        for segment in segments
    }
    share = safe_divide(
        "prospecting_spend", col("prospecting_spend") + col("other_spend")
    )
    weekly = campaign_rows(ads).groupBy("shop_id", week_start("date")).agg(*sums)
    return weekly.withColumns(costs | {"prospecting_share": share})


def get_top_ads_by_clicks(ads: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each shop's most clicked ads per week, deriving clicks from the click-through rate."""
    valid_ads = ads.filter(is_at_level("ad")).filter(
        "impressions > 0 AND ctr_all BETWEEN 0 AND 100"
    )
    weekly = valid_ads.groupBy(*AD, week_start("date")).agg(
        expr("sum(floor(impressions * ctr_all / 100 + 0.5)) AS click_count"),
        F.sum("impressions").alias("impressions"),
    )
    name_cols = AD[1:]
    top_ads = top_per_group(
        weekly, SHOP_WEEK, [desc("click_count"), "impressions", *name_cols], top_n
    )
    ctr = (safe_divide("click_count", "impressions") * 100).alias("ctr_all")
    return top_ads.select(
        *SHOP_WEEK, "position", *name_cols, "click_count", "impressions", ctr
    )


def compute_ad_fatigue_metrics(
    ads: DataFrame, window_days: int = 3, min_days: int = 7
) -> DataFrame:
    """Compare CTR and frequency between each ad's first and last ``window_days`` active days."""
    ad_window = Window.partitionBy(*AD)
    ranked = (
        filter_measured_ads(ads)
        .withColumn("day_no", dense_rank().over(ad_window.orderBy("date")))
        .withColumn("active_days", F.max("day_no").over(ad_window).cast("bigint"))
        .filter(col("active_days") >= min_days)
    )
    day_no = col("day_no")
    periods = {
        "early": day_no <= window_days,
        "recent": day_no > col("active_days") - window_days,
    }
    means = (
        weighted_mean(when(in_period, col(metric))).alias(
            f"{period}_{metric.removesuffix('_all')}"
        )
        for metric in ("ctr_all", "frequency")
        for period, in_period in periods.items()
    )
    ad_metrics = ranked.groupBy(*AD, "active_days").agg(
        F.max("date").alias("last_date"), *means
    )
    return ad_metrics.withColumn("ctr_ratio", safe_divide("recent_ctr", "early_ctr"))


def attribute_revenue_to_campaigns(
    ads: DataFrame, orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each KPI day's revenue and orders to campaigns in proportion to their conversations.

    If a day has no conversations, its full totals go to a row with a null campaign.
    """
    campaigns = aggregate_campaign_days(ads).withColumn(
        "started", greatest("conversations", lit(0))
    )
    conversations = campaigns.groupBy(*SHOP_DAY).agg(
        sum_or_zero("started").alias("all_started")
    )
    sales = daily_order_totals(orders, settings).select(
        *SHOP_DAY, "revenue_bdt", "orders"
    )
    daily = sales.join(conversations, SHOP_DAY, "full").fillna(
        0, ["revenue_bdt", "orders", "all_started"]
    )
    attributed = join_aggregates(campaigns, daily, SHOP_DAY).withColumn(
        "share", zeroifnull(safe_divide("started", "all_started"))
    )
    unattributed = daily.filter("all_started = 0").selectExpr(
        "*", "0 AS spend_bdt", "1D AS share"
    )
    revenue = col("revenue_bdt") * col("share")
    return attributed.unionByName(unattributed, allowMissingColumns=True).select(
        *SHOP_DAY,
        "campaign_name",
        "spend_bdt",
        "share",
        revenue.alias("allocated_revenue"),
        (col("orders") * col("share")).alias("allocated_orders"),
        safe_divide(revenue, "spend_bdt").alias("allocated_roas"),
    )


def compute_adstock(ads: DataFrame, days_after: int = 7) -> DataFrame:
    """Compute adstock per campaign and calendar day: spend plus half the previous day's adstock.

    The recurrence becomes a running sum when spend is scaled by 2 for each elapsed day. To avoid
    overflow, the scale factor resets every rescale period, and the closing values of all earlier
    periods are decayed and carried forward.
    """
    daily = fill_calendar(
        aggregate_campaign_days(ads), CAMPAIGN, "spend_bdt", days_after
    ).withColumn("day_of_era", pmod(unix_date("date"), _DAYS_PER_RESCALE_PERIOD) + 1)
    scale = F.pow(2.0, "day_of_era")
    period_window = Window.partitionBy(
        *CAMPAIGN, date_sub("date", "day_of_era")
    ).orderBy("date")
    period_adstock = daily.withColumn(
        "own", F.sum(col("spend_bdt") * scale).over(period_window) / scale
    )
    campaign_window = Window.partitionBy(*CAMPAIGN).orderBy("date")
    preceding_window = campaign_window.rowsBetween(Window.unboundedPreceding, -1)
    closing_values = collect_list(
        when(col("day_of_era") == _DAYS_PER_RESCALE_PERIOD, col("own"))
    )
    carryover = aggregate(
        "closings", lit(0.0), lambda acc, x: acc / 2.0**_DAYS_PER_RESCALE_PERIOD + x
    )
    adstock = (col("own") + carryover / scale).alias("carried_bdt")
    with_closing_values = period_adstock.withColumn(
        "closings", closing_values.over(preceding_window)
    )
    return with_closing_values.select(*CAMPAIGN, "date", "spend_bdt", adstock)


def cluster_campaign_names(raw_ads: DataFrame) -> DataFrame:
    """Group the campaign names in raw ads rows into families, linked by the ad ids they share.

    Each name is linked to the least name of an ad and not to all others, which connects the same
    names with no more links than rows.
    """
    resolved = resolve_headers(raw_ads, ADS_FEED)
    name_id_pairs = materialize(
        resolved.groupBy(*CAMPAIGN, "ids").agg(F.max("id").alias("id"))
    )
    name_id_pairs = name_id_pairs.filter("campaign_name IS NOT NULL")
    edges = with_group_totals(
        name_id_pairs.filter("ids IS NOT NULL"),
        ["shop_id", "ids"],
        F.min("campaign_name").alias("other"),
    )
    components = find_connected_components(
        edges.withColumnRenamed("campaign_name", "node"), ["shop_id"]
    )
    names = (
        name_id_pairs.groupBy(*CAMPAIGN)
        .agg(F.max("id").alias("id"))
        .join(components.withColumnRenamed("node", "campaign_name"), CAMPAIGN, "left")
        .withColumn("family_name", coalesce("root", "campaign_name"))
    )
    size = count("*")
    current_name = max_by("campaign_name", "id")
    clusters = with_group_totals(
        names,
        ["shop_id", "family_name"],
        size.alias("family_size"),
        current_name.alias("current_name"),
    )
    return clusters.drop("id", "root")
