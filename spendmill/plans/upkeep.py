"""Warehouse initialisation and maintenance jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from spendmill.plans.steps import STALE_DATES, recompute_kpis, rescore, get_stale_dates
from spendmill.settings import DEFAULTS, Settings
from spendmill.sources.datasets import is_warehouse, table_path
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import ADS, ORDERS, Table


def import_tables(warehouse: Warehouse, data_dir: str, tables: Iterable[Table]) -> None:
    """Initialise tables from a data directory or another warehouse without modifying the source."""
    spark = warehouse.spark
    source_snapshot = (
        Warehouse(spark, data_dir).begin() if is_warehouse(spark, data_dir) else None
    )
    with warehouse.begin() as load:
        for table in tables:
            if source_snapshot:
                load.parts[table.name] = source_snapshot.parts.get(table.name, [])
            else:
                load.adopt(table, table_path(data_dir, table))
            if table in (ADS, ORDERS):
                load.progress.pop(STALE_DATES, None)


def build_kpis(
    warehouse: Warehouse, now: datetime | None = None, settings: Settings = DEFAULTS
) -> None:
    """Run a full refresh of KPIs and scores, e.g. after the initial load or a settings change."""
    with warehouse.begin() as load:
        recompute_kpis(load, now=now, settings=settings)
        rescore(load, now=now, settings=settings)


def refresh_stale_kpis(warehouse: Warehouse, settings: Settings = DEFAULTS) -> None:
    """Recompute KPIs and scores for the dates left stale by earlier loads."""
    with warehouse.begin() as load:
        stale_dates = get_stale_dates(load)
        recompute_kpis(load, stale_dates, settings=settings)
        rescore(load, stale_dates, settings=settings)


def fold_patches(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Rewrite patched dates with their patches applied, to avoid a join at read time."""
    with warehouse.begin() as load:
        for table in tables:
            load.fold_patches(table)


def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact a table written by multiple loads into a single directory."""
    with warehouse.begin() as load:
        load.replace(table, load.read(table))
