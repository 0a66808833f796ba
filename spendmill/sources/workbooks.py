"""Parse ads reports from Excel workbooks, where title rows precede the header."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    exists,
    expr,
    map_from_arrays,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spendmill.functions.cells import get_cells_at, find_column_indices, contains_any
from spendmill.operators.groups import join_aggregates
from spendmill.session import materialize
from spendmill.sources import xlsx
from spendmill.tables import FILE_COLUMNS

# The sheet containing the report data, and the text that identifies its header row.
DATA_SHEET = "Raw Data Report"
HEADER_MARKER = "campaign name"

_SHEET_ROW = pa.struct(
    {
        "sheet_name": pa.string(),
        "position": pa.int32(),
        "row_no": pa.int32(),
        "columns": pa.list_(pa.int32()),
        "texts": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
        "error": pa.string(),
    }
)
_BATCH_SIZE = 4 << 20

# Pickle the XLSX parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def parse_sheet_rows(files: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """Return one row per non-empty row of each workbook's data sheet, with file metadata first.

    ``row_no`` is the sheet row number and ``position`` is the position among non-empty rows.
    ``columns``, ``texts`` and ``is_number`` have one entry per non-empty cell. An unreadable
    workbook produces a single row with only the file metadata and an ``error``.
    """

    def read_chunks(content: bytes) -> Iterator[list]:
        try:
            sheet_name, rows = xlsx.read_sheet(content, sheet)
        except xlsx.READ_ERRORS as error:
            yield [{"error": f"{type(error).__name__}: {error}"}]
            return
        chunk, chunk_bytes = [], 0
        for position, row in rows:
            chunk.append((sheet_name, position, *row, None))
            if (chunk_bytes := chunk_bytes + row.size) >= _BATCH_SIZE:
                yield chunk
                chunk, chunk_bytes = [], 0
        yield chunk

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            for index, content in enumerate(batch["content"]):
                for chunk in filter(None, read_chunks(content.as_py())):
                    file_metadata = metadata.take([index] * len(chunk))
                    rows = pa.array(chunk, _SHEET_ROW)
                    column_names = file_metadata.schema.names + _SHEET_ROW.names
                    yield pa.record_batch(
                        file_metadata.columns + rows.flatten(), column_names
                    )

    schema = StructType(
        [
            *(files.schema[name] for name in FILE_COLUMNS),
            *from_arrow_schema(pa.schema(_SHEET_ROW)),
        ]
    )
    return files.select(*FILE_COLUMNS, "content").mapInArrow(parse_batches, schema)


def explode_sheet_cells(df: DataFrame) -> DataFrame:
    """Explode the output of ``parse_sheet_rows`` into one row per non-empty cell."""
    cell_expr = (
        "inline(arrays_zip(columns, texts, is_number)) AS (col_no, cell, is_number)"
    )
    cells_df = df.selectExpr("file_id", "row_no", "sheet_name", cell_expr)
    return cells_df.select(
        "file_id", "row_no", "col_no", "sheet_name", "cell", "is_number"
    )


def promote_header(df: DataFrame, known_headers: Sequence[str] = ()) -> DataFrame:
    """Convert the data rows from ``parse_sheet_rows`` to header-keyed maps, as for CSV reports.

    The header is the first row containing ``HEADER_MARKER``, falling back to the first row. For
    duplicate header names, the leftmost column is used. Rows with an ``error`` pass through. The
    input is materialized so that workbooks are parsed once and no sheet has to be shuffled into a
    single task.
    """
    df = materialize(df)
    has_marker = exists("texts", lambda text: contains_any(text, [HEADER_MARKER]))
    candidates = df.filter((col("position") == 1) | has_marker).groupBy("file_id")
    sort_key = struct(
        (~has_marker).alias("unmarked"), "position", "row_no", "columns", "texts"
    )
    headers = array_distinct("first.texts")

    def get_column_numbers(names: Column | Sequence[str]) -> Column:
        return get_cells_at(
            col("first.columns"), find_column_indices("first.texts", names)
        )

    def get_cell_values(column_numbers: str) -> Column:
        # If no empty cells precede the column, index directly instead of searching the array.
        index_expr = (
            "if(get(columns, n - 1) = n, n, int(array_position(columns, n))) - 1"
        )
        return expr(f"transform({column_numbers}, n -> get(texts, {index_expr}))")

    headers_df = candidates.agg(F.min(sort_key).alias("first")).select(
        "file_id",
        col("first.position").alias("header_position"),
        col("first.row_no").alias("header_row"),
        headers.alias("headers"),
        get_column_numbers(headers).alias("header_columns"),
        get_column_numbers(known_headers).alias("wanted_columns"),
    )
    joined_df = join_aggregates(df, headers_df, ["file_id"], "left")
    return joined_df.filter("position > header_position OR error IS NOT NULL").select(
        *FILE_COLUMNS,
        expr("bigint(position - header_position) AS row_seq"),
        map_from_arrays("headers", get_cell_values("header_columns")).alias("cells"),
        get_cell_values("wanted_columns").alias("known"),
        "header_row",
        "error",
    )
