"""Data quality checks for upload issues that distort KPIs but pass row-level validation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from spendmill.functions.business import LEVEL_ALIASES, is_at_level
from spendmill.functions.cells import is_non_empty
from spendmill.functions.dates import days_spanned
from spendmill.functions.numbers import sum_or_zero
from spendmill.operators.ads import campaign_rows
from spendmill.operators.groups import stack_columns, with_group_totals
from spendmill.operators.normalize import parse_orders
from spendmill.sources.reports import explode_cells
from spendmill.tables import FEEDS, SHOP_DAY, TOTAL, UPLOAD_KEY, Feed


def profile_headers(raw_rows: DataFrame, feed: Feed) -> DataFrame:
    """Profile each shop's report headers: counts, first and last seen, and whether recognized."""
    cells = explode_cells(raw_rows, *UPLOAD_KEY, "uploaded_at")
    profile = cells.groupBy(lit(feed.name).alias("feed"), "shop_id", "header").agg(
        count("*").alias("row_count"),
        count_if(is_non_empty("cell")).alias("filled_rows"),
        count_distinct("upload_id").alias("uploads"),
        F.min("uploaded_at").alias("first_seen"),
        F.max("uploaded_at").alias("last_seen"),
    )
    return profile.withColumn("is_known", col("header").isin(feed.headers))


def reconcile_upload_totals(raw_orders: DataFrame) -> DataFrame:
    """Reconcile each upload's raw order rows with its total row (the last with no id and no date)."""
    is_order = isnotnull("order_id")
    is_total = ~is_order & isnull("order_date")
    paid = col("paid_amount_bdt")
    due = col("due_amount_bdt")
    grouped = parse_orders(raw_orders).groupBy(*UPLOAD_KEY)
    uploads = grouped.agg(
        count("order_id").alias("order_rows"),
        sum_or_zero(when(is_order, paid)).alias("paid_sum"),
        sum_or_zero(when(is_order, due)).alias("due_sum"),
        max_by(paid, when(is_total, col("id"))).alias("stated_paid"),
        max_by(due, when(is_total, col("id"))).alias("stated_due"),
    )
    verdict = (
        when(isnull("stated_paid"), "no_total")
        .when(F.expr("stated_paid = paid_sum AND stated_due = due_sum"), "match")
        .otherwise("mismatch")
    )
    return uploads.withColumn("verdict", verdict)


def find_level_mismatches(ads: DataFrame) -> DataFrame:
    """Find campaign days with a missing report level or impressions that differ between levels."""
    sums = {
        f"{level}_impressions": F.sum(
            when(is_at_level(level), zeroifnull("impressions"))
        )
        for level in LEVEL_ALIASES
    }
    campaign_total, adset_total, ad_total = map(col, sums)
    problem = (
        when(campaign_total.isNull(), "no_campaign_row")
        .when(adset_total.isNull() | ad_total.isNull(), "missing_level")
        .when(
            (campaign_total != adset_total) | (campaign_total != ad_total), "mismatch"
        )
    )
    daily = ads.groupBy(*SHOP_DAY, "campaign_name").agg(
        *(expr.alias(name) for name, expr in sums.items())
    )
    return daily.withColumn("problem", problem).filter("problem IS NOT NULL")


def find_campaign_spelling_duplicates(ads: DataFrame) -> DataFrame:
    """Find campaign days duplicated by name case or padding, with spend in excess of the latest row."""
    spend = zeroifnull("spend_bdt")
    campaign_key = lower(trim("campaign_name")).alias("campaign_key")
    grouped = campaign_rows(ads).groupBy(*SHOP_DAY, campaign_key)
    daily = grouped.agg(
        count("*").alias("row_count"),
        sum_or_zero(spend).alias("counted_bdt"),
        max_by(spend, struct("updated_at", spend)).alias("kept_bdt"),
    )
    excess = F.expr("counted_bdt - kept_bdt").cast(TOTAL)
    return daily.filter("row_count > 1").withColumn("excess_bdt", excess)


def find_date_gaps(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """Find each feed's missing date ranges between a shop's first and last date in either table."""
    feed_dates = ads.select(
        *SHOP_DAY, when(is_at_level("campaign"), "ads").alias("seen")
    ).union(orders.select("shop_id", "order_date", lit("orders")))
    feed_names = [feed.name for feed in FEEDS]
    coverage = (
        feed_dates.groupBy(*SHOP_DAY)
        .agg(*(bool_or(col("seen") == name).alias(name) for name in feed_names))
        .select(
            *SHOP_DAY,
            stack_columns("feed", "present", {name: col(name) for name in feed_names}),
        )
    )
    feed_window = Window.partitionBy("shop_id", "feed").orderBy("date")
    preceding_window = feed_window.rowsBetween(Window.unboundedPreceding, -1)
    day, is_present = col("date"), col("present")
    # Emit each gap on the day the feed resumes, or on the shop's last day if it never does.
    start = coalesce(
        F.max(when(is_present, day + 1)).over(preceding_window),
        F.min(day).over(feed_window),
    )
    end = when(is_present, day - 1).when(lead(day).over(feed_window).isNull(), day)
    gaps = coverage.select(
        "shop_id", "feed", start.alias("gap_start"), end.alias("gap_end")
    )
    return gaps.withColumn("days", days_spanned("gap_start", "gap_end")).filter(
        "days > 0"
    )


def find_stale_days(updates: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find the days that would be stale if each upload recomputed only its run date.

    The run date is the date of the upload's first orders row, falling back to its first ads row.
    """
    feed_dfs = (
        feed_updates.select(
            *UPLOAD_KEY,
            "uploaded_at",
            "row_id",
            lit(feed.name).alias("feed"),
            col(feed.day).alias("date"),
            is_non_empty(feed.identity).alias("touches"),
        )
        for feed, feed_updates in updates.items()
    )
    grouped = reduce(DataFrame.union, feed_dfs).groupBy(*UPLOAD_KEY, "date")
    upload_days = grouped.agg(
        F.max("uploaded_at").alias("uploaded_at"),
        bool_or("touches").alias("touches"),
        F.expr("min(if(feed = 'orders', row_id, NULL)) AS first_order"),
        F.expr("min(if(feed = 'ads', row_id, NULL)) AS first_ad"),
    )
    upload_window = Window.partitionBy(*UPLOAD_KEY)
    first_dates = (
        min_by("date", id_col).over(upload_window)
        for id_col in ("first_order", "first_ad")
    )
    with_run_date = upload_days.withColumns(
        {
            "uploaded_at": F.max("uploaded_at").over(upload_window),
            "run_date": coalesce(*first_dates),
        }
    ).filter("date IS NOT NULL")
    last_recomputed_at = F.expr(
        "max(if(date = run_date, uploaded_at, NULL)) AS last_recomputed_at"
    )
    pending = with_group_totals(with_run_date, SHOP_DAY, last_recomputed_at).filter(
        "touches AND (last_recomputed_at IS NULL OR uploaded_at > last_recomputed_at)"
    )
    return pending.groupBy(*SHOP_DAY).agg(
        F.max("uploaded_at").alias("last_touched_at"),
        F.max("last_recomputed_at").alias("last_recomputed_at"),
        count("*").alias("pending_uploads"),
    )
