"""Helpers for reading input tables from a data directory and exporting results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spendmill.sources.folders import Folder
from spendmill.sources.reports import parse_raw_rows
from spendmill.sources.warehouse import COMMITS, Warehouse
from spendmill.tables import ADS, FEEDS, ORDER_UPDATES, ORDERS, Feed, Table

# Names may contain surrounding whitespace, quotes or line breaks, and must round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is a warehouse root."""
    return Folder(spark, str(folder)).has(COMMITS)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``, using its latest snapshot if the directory is a warehouse."""
    if is_warehouse(spark, data_dir):
        transaction = Warehouse(spark, data_dir).begin()
        if table.name not in transaction.parts:
            raise FileNotFoundError(
                f"The warehouse {data_dir} has no table {table.name}"
            )
        return transaction.read(table)
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ads and orders fact tables."""
    return read_table(spark, data_dir, ADS), read_table(spark, data_dir, ORDERS)


def read_orders_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the orders table and its unmerged updates."""
    return read_table(spark, data_dir, ORDERS), read_table(
        spark, data_dir, ORDER_UPDATES
    )


def read_updates(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read the updates table for each feed."""
    return {feed: read_table(spark, data_dir, feed.updates) for feed in feeds}


def read_raw_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw archive and parse it into report rows."""
    return parse_raw_rows(read_unparsed(spark, data_dir, feed.raw), feed)


def read_unparsed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table of files or JSON text, repartitioning it if it would underuse the cores.

    These tables compress so well that a single input split can take minutes to parse.
    """
    df = read_table(spark, data_dir, table)
    cores = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > cores
        else df.repartition(cores, *table.key)
    )


def export(
    report_df: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a report to ``folder``, which must not exist yet, and read it back."""
    options = _CSV_OPTIONS if file_format == "csv" else {}
    report_df.write.options(**options).save(folder, file_format)
    return report_df.sparkSession.read.options(**options).load(
        folder, file_format, report_df.schema
    )
