"""Ingestion receipts that summarize each upload for the shop."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from spendmill.functions.business import is_at_level
from spendmill.functions.dates import utc_date
from spendmill.tables import ADS_FEED, FILE_COLUMNS, ROW_COUNTS, UPLOAD_KEY, Feed


def build_file_receipts(
    files: DataFrame, validated: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return row counts and the first row's date for each file, including empty files."""
    feed_dfs = (
        feed_df.filter("source_row > 0").select(
            col("source_id").alias("file_id"),
            "source_row",
            "feed",
            "date_text",
            "reasons",
            (is_at_level("campaign") if feed is ADS_FEED else lit(False)).alias(
                "is_campaign"
            ),
        )
        for feed, feed_df in validated.items()
    )
    by_file = reduce(DataFrame.union, feed_dfs).groupBy("file_id")
    counts = by_file.agg(
        expr("count_if(feed = 'ads') AS ads_rows"),
        expr("count_if(feed = 'orders') AS orders_rows"),
        expr("count_if(is_campaign) AS campaign_rows"),
        expr("count(reasons) AS refused_rows"),
        expr("min_by(date_text, source_row) AS first_date"),
    )
    receipts = files.select(*FILE_COLUMNS).distinct().join(counts, "file_id", "left")
    return receipts.fillna(0, ROW_COUNTS).withColumn(
        "upload_date", utc_date("uploaded_at")
    )


def build_upload_receipts(receipts: DataFrame) -> DataFrame:
    """Aggregate ``build_file_receipts`` output per upload, regardless of when files were loaded.

    ``run_date`` is the upload's reporting date: the raw date cell of its first orders row, falling
    back to its first ads row. An upload with no ``campaign_rows`` has no spend.
    """
    first_dates = (
        expr(f"min_by(first_date, if({count_col} > 0, file_id, NULL))")
        for count_col in ("orders_rows", "ads_rows")
    )
    by_upload = receipts.filter("upload_id IS NOT NULL").groupBy(*UPLOAD_KEY)
    return by_upload.agg(
        *(F.sum(name).alias(name) for name in ROW_COUNTS),
        coalesce(*first_dates).alias("run_date"),
        F.min("upload_date").alias("upload_date"),
    )
