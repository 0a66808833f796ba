"""Queries that parse shop uploads: CSV files, workbooks and JSON batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, map_values

from spendmill.plans.archive import archive_files
from spendmill.plans.ingest import unpack_workbooks
from spendmill.plans.updates import unpack_batches
from spendmill.queries.workspace import create_upload_folder, create_warehouse
from spendmill.sources.csv_reports import parse_csv_rows
from spendmill.sources.datasets import read_unparsed
from spendmill.sources.reports import explode_cells, parse_report_files, is_workbook
from spendmill.sources.uploads import read_uploads
from spendmill.sources.workbooks import (
    promote_header,
    explode_sheet_cells,
    parse_sheet_rows,
)
from spendmill.tables import (
    ADS_ARCHIVE,
    ADS_FEED,
    JSON_BATCHES,
    ORDERS_ARCHIVE,
    ORDERS_FEED,
    REPORT_FILES,
    UNKNOWN_FEED_ARCHIVE,
    Feed,
)

_ARCHIVES = [ADS_ARCHIVE, ORDERS_ARCHIVE, UNKNOWN_FEED_ARCHIVE]


def scan_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the uploaded CSV files, keyed by each file's own header."""
    files = read_uploads(spark, create_upload_folder(spark, data_dir, ~is_workbook()))
    return explode_cells(parse_csv_rows(files), "file_id", "row_seq")


def scan_workbook_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of uploaded workbooks' data sheets, recording unreadable files."""
    files = read_uploads(spark, create_upload_folder(spark, data_dir, is_workbook()))
    return explode_sheet_cells(
        unpack_workbooks(create_warehouse(spark, data_dir), files)
    )


def promote_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's data cells keyed by header, skipping title rows above the header."""
    workbooks = read_unparsed(spark, data_dir, REPORT_FILES).filter(is_workbook())
    rows = promote_header(parse_sheet_rows(workbooks))
    cells = explode_cells(rows, "file_id", "row_seq", "header_row")
    return cells.select("file_id", "row_seq", "header", "cell", "header_row")


def scan_mixed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the uploaded files, choosing each file's parser by MIME type."""
    rows = parse_report_files(
        read_uploads(spark, create_upload_folder(spark, data_dir))
    )
    return explode_cells(rows, "feed", "file_id", "row_seq")


def land_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every uploaded row as JSON, and return the archive with each row's cell counts."""
    warehouse = create_warehouse(spark, data_dir)
    archive_files(warehouse, read_unparsed(spark, data_dir, REPORT_FILES))
    archive = reduce(DataFrame.union, map(warehouse.read, _ARCHIVES))
    cells = map_values(from_json("payload", "map<string,string>"))
    return archive.withColumn("cells", cells).selectExpr(
        "file_id",
        "row_seq",
        "upload_id",
        "shop_id",
        "feed",
        "source_file",
        "uploaded_at",
        "payload",
        "size(cells) AS header_count",
        "size(filter(cells, cell -> cell != '')) AS filled_cells",
    )


def expand_ad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON ads batches into typed rows, flagging cast failures."""
    return _read_batch_rows(spark, data_dir, ADS_FEED)


def expand_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON order batches into typed rows, flagging cast failures."""
    return _read_batch_rows(spark, data_dir, ORDERS_FEED)


def _read_batch_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    batches = read_unparsed(spark, data_dir, JSON_BATCHES)
    return unpack_batches(create_warehouse(spark, data_dir), batches, feed).selectExpr(
        "batch_id",
        "row_seq",
        "shop_id",
        *feed.fields,
        "size(failed_columns) > 0 AS cast_failed",
    )
