"""Scratch workspaces that let queries run jobs without modifying the data directory."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession

from spendmill.plans.upkeep import import_tables
from spendmill.session import new_scratch_path
from spendmill.sources.datasets import read_table
from spendmill.sources.uploads import store_uploads
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import REPORT_FILES, Table


def create_warehouse(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Create a scratch warehouse seeded with ``tables`` from ``data_dir``, without copying them."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if tables:
        import_tables(warehouse, data_dir, tables)
    return warehouse


def create_upload_folder(
    spark: SparkSession, data_dir: str, condition: Column | str = "true"
) -> str:
    """Create a scratch upload folder from the ``report_files`` rows matching ``condition``."""
    folder = new_scratch_path(spark, "uploads")
    store_uploads(read_table(spark, data_dir, REPORT_FILES).filter(condition), folder)
    return folder
