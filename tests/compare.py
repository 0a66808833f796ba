"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spendmill import tables
from spendmill.sources.datasets import table_path

INPUT_TABLES = [
    tables.SHOPS,
    tables.REPORT_FILES,
    tables.RAW_ADS,
    tables.RAW_ORDERS,
    tables.JSON_BATCHES,
    tables.ADS,
    tables.ORDERS,
    tables.AD_UPDATES,
    tables.ORDER_UPDATES,
    tables.ALERT_LOG,
]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(table_path(data_dir, table)).create_view(table.name)
    return connection


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with UTC timestamps, optionally selecting ``columns``."""
    selected = result.select(list(columns)) if columns else result
    table = selected.toArrow() if isinstance(selected, DataFrame) else selected
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is not None, v) if not isinstance(v, float) else (False, None)
            for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    utc_rows = (
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in r)
        for r in rows
    )
    return sorted(utc_rows, key=sort_key)


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a rounding tolerance for doubles only."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result`` has the same columns and rows as the SQL query's output."""
    expected = connection.sql(sql)
    assert sorted(result.column_names) == sorted(expected.columns)
    assert_rows_equal(
        rows_of(result, *expected.columns), rows_of(expected.to_arrow_table())
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
