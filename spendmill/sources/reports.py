"""Report rows: the common schema for parsed CSV files, workbooks and archived payloads.

A report row has ``cells``, a map from header to text, and ``known``, the values for its feed's
headers in order. Spark prunes whichever column is unused. Lineage is recorded in ``source``,
``source_id`` and ``source_row``. Within a source, a higher ``(source_id, source_row)`` is more
recent and takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, expr, isnotnull, lit, to_json

from spendmill.functions.cells import payload_cells, payload_values
from spendmill.sources.csv_reports import parse_csv_rows
from spendmill.sources.workbooks import promote_header, parse_sheet_rows
from spendmill.tables import ORDERS_FEED, Feed

# Substrings of the MIME types that browsers send for workbooks.
WORKBOOK_MIME_PATTERN = "excel|spreadsheet"


def with_origin(
    df: DataFrame, source: str, id_col: str, row_col: str | None = None
) -> DataFrame:
    """Add lineage columns for source type and ordering. Row 0 refers to the whole source item."""
    source_row = expr(f"coalesce({row_col or 'NULL'}, 0L)")
    lineage_cols = {
        "source": lit(source),
        "source_id": col(id_col),
        "source_row": source_row,
    }
    return df.withColumns(lineage_cols)


def is_workbook() -> Column:
    """Match workbook files. Orders never match, as browsers also send Excel MIME types for CSV."""
    return expr(
        f"feed = 'ads' AND coalesce(mime_type, '') RLIKE '{WORKBOOK_MIME_PATTERN}'"
    )


def parse_report_files(files_df: DataFrame, feed: Feed | None = None) -> DataFrame:
    """Parse files into report rows using each file's own header, optionally for a single feed.

    An unreadable workbook produces a single row with an ``error`` and no cells.
    """
    files_df = files_df.filter(col("feed") == feed.name if feed else isnotnull("feed"))
    known_headers = feed.headers if feed else []
    rows_df = parse_csv_rows(files_df.filter(~is_workbook()), known_headers).withColumn(
        "error", _null_error_column()
    )
    if feed is not ORDERS_FEED:
        sheet_rows_df = promote_header(
            parse_sheet_rows(files_df.filter(is_workbook())), known_headers
        )
        rows_df = rows_df.unionByName(sheet_rows_df.drop("header_row"))
    return with_origin(rows_df, "file", "file_id", "row_seq")


def parse_archive_rows(archive_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a warehouse archive into the same report rows that its source files produced."""
    return with_origin(_parse_payloads(archive_df, feed), "file", "file_id", "row_seq")


def parse_raw_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``raw_ads`` or ``raw_orders`` into report rows, with ``id`` as the ordering key."""
    return with_origin(_parse_payloads(raw_df, feed), "raw", "id")


def build_payload_column(df: DataFrame) -> Column:
    """Return the archived ``payload`` column if present, otherwise serialise ``cells`` to JSON."""
    return (
        col("payload") if "payload" in df.columns else to_json("cells").alias("payload")
    )


def explode_cells(df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``cells`` into one row per ``header`` and ``cell``, keeping the given columns."""
    cells_df = df.select(*columns, explode_outer("cells").alias("header", "cell"))
    return cells_df.filter("header IS NOT NULL")


def _parse_payloads(archive_df: DataFrame, feed: Feed) -> DataFrame:
    cells = payload_cells("payload")
    known_values = payload_values("payload", feed.headers)
    return archive_df.withColumns(
        {"cells": cells, "known": known_values, "error": _null_error_column()}
    )


def _null_error_column() -> Column:
    return lit(None).cast("string")
