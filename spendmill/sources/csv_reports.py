"""Parser for CSV reports whose headers vary between files.

Spark's CSV source applies one header to all files by position, renames headers that differ only
in case and cannot distinguish empty cells from missing ones. Files are therefore parsed in the JVM
with column expressions. Small files are parsed in the task that read them. Records from large files
are repartitioned, because downstream processing costs far more than splitting a file into records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    expr,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from spendmill.functions.cells import get_cells_at, find_column_indices
from spendmill.session import repartition_for_parallelism
from spendmill.tables import FILE_COLUMNS

LARGE_FILE_BYTES = 2 * 1024 * 1024
RECORDS_PER_CHUNK = 2_000

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AFTER_COMMA = rf"\G,({_FIELD})"


def parse_csv_rows(
    files_df: DataFrame,
    known_headers: Sequence[str] = (),
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Parse CSV files into one row per data record, with file metadata and ``row_seq``.

    ``cells`` maps header to text, and ``known`` lists the values for ``known_headers``. Empty
    lines are skipped, missing trailing cells are null, and invalid UTF-8 becomes U+FFFD.
    Extra cells and cells under an empty header are dropped. For duplicate headers, the leftmost
    column is used.
    """
    is_large = (
        col("size") if "size" in files_df.columns else length("content")
    ) > large_bytes
    chunks_df = _split_records(files_df.filter(~is_large)).union(
        _repartition_into_chunks(_split_records(files_df.filter(is_large)))
    )
    records_df = (
        chunks_df.withColumn("header", _fields(col("header")))
        .withColumn("headers", array_distinct(array_remove("header", "")))
        .withColumn("columns", find_column_indices("header", col("headers")))
        .withColumn("wanted_columns", find_column_indices("header", known_headers))
        .selectExpr("*", "posexplode_outer(records) AS (at, record)")
        .withColumn("row_seq", expr("bigint(skipped + at)"))
        .withColumn("fields", _fields(col("record")))
    )
    fields = col("fields")
    return records_df.filter("row_seq > 0").select(
        *FILE_COLUMNS,
        "row_seq",
        map_from_arrays("headers", get_cells_at(fields, "columns")).alias("cells"),
        get_cells_at(fields, "wanted_columns").alias("known"),
    )


def _split_records(files_df: DataFrame) -> DataFrame:
    """Return one chunk per file, with its ``header``, ``records`` and a ``skipped`` offset of 0."""
    text = regexp_replace(
        make_valid_utf8(col("content").cast("string")), r"^\uFEFF", ""
    )
    split_df = files_df.withColumn("records", regexp_extract_all(text, lit(_RECORD)))
    return split_df.selectExpr(
        *FILE_COLUMNS, "get(records, 0) AS header", "0 AS skipped", "records"
    )


def _repartition_into_chunks(files_df: DataFrame) -> DataFrame:
    """Slice the output of ``_split_records`` into chunks and repartition them across all cores."""
    offsets_expr = f"sequence(0, size(records), {RECORDS_PER_CHUNK})"
    chunk_expr = (
        f"struct(at AS skipped, slice(records, at + 1, {RECORDS_PER_CHUNK}) AS records)"
    )
    explode_expr = f"inline(transform({offsets_expr}, at -> {chunk_expr}))"
    return repartition_for_parallelism(
        files_df.selectExpr(*FILE_COLUMNS, "header", explode_expr), "file_id", "skipped"
    )


def _fields(record: Column) -> Column:
    """Split a record into unquoted fields, with a fast path for the common case of no quotes."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
