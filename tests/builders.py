"""Builders for small synthetic test rows, files and data directories."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendmill.sources.datasets import table_path
from spendmill.tables import MONEY, ORIGIN_COLUMNS, Table
from tests.compare import INPUT_TABLES

WORKBOOK_MIME_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_XMLNS = f'xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_COLUMN_LETTERS = [
    prefix + letter for prefix in ("", "A") for letter in ascii_uppercase
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 4),
}


def day(day_offset: int) -> date:
    """Return the given day of March 2024; zero and negative offsets give earlier dates."""
    return date(2024, 2, 29) + timedelta(days=day_offset)


def utc_timestamp(day_offset: int, hour: float = 12) -> datetime:
    """Return the UTC timestamp for ``hour`` on ``day(day_offset)``."""
    return datetime(2024, 2, 29, tzinfo=UTC) + timedelta(days=day_offset, hours=hour)


_DEFAULTS = {
    "shop_id": 1,
    "upload_id": 1,
    "uploaded_at": utc_timestamp(10),
    "sent_at": utc_timestamp(10),
    "inserted_at": utc_timestamp(0),
    "updated_at": utc_timestamp(0),
}


def ad(
    day_offset: int, spend=0, conversations=0, name: str = "Lamps", **overrides
) -> dict:
    """Build a campaign-level row dated ``day(day_offset)`` for the ad fact or update table."""
    names = {"campaign_name": name, "adset_name": "All", "ad_name": "All"}
    metrics = {"spend_bdt": spend, "conversations": conversations}
    return {
        "date": day(day_offset),
        "delivery_level": "Campaign",
        **names,
        **metrics,
        **overrides,
    }


def order(
    order_id: str | None,
    day_offset: int,
    paid=0,
    status: str | None = "New",
    **overrides,
) -> dict:
    """Build a row dated ``day(day_offset)`` for the order fact or update table."""
    values = {
        "order_date": day(day_offset),
        "order_status": status,
        "paid_amount_bdt": paid,
    }
    return {"order_id": order_id, **values, **overrides}


def make_report_file(
    file_id: int, feed: str, content: bytes | str, **overrides
) -> dict:
    """Build a ``report_files`` row. Content with a ZIP signature gets the XLSX MIME type."""
    content = content.encode() if isinstance(content, str) else content
    mime_type = WORKBOOK_MIME_TYPE if content.startswith(b"PK") else "text/csv"
    return {
        "file_id": file_id,
        "feed": feed,
        "content": content,
        "mime_type": mime_type,
        **overrides,
    }


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema. Omitted fields use ``_DEFAULTS`` or null."""
    rows = [_DEFAULTS | row for row in rows]

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if dtype == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in table.columns.items()}
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the same schema and defaults as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        columns = [name for name in table.columns if name not in ORIGIN_COLUMNS]
        content = make_arrow_table(table, rows_by_table.get(table, [])).select(columns)
        pq.write_table(content, table_path(str(data_dir), table))
    return str(data_dir)


def to_csv_text(records: Iterable[Sequence], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def to_sheet_xml(rows: Iterable[Sequence]) -> str:
    """Serialize rows as worksheet XML, using inline strings for text and omitting None cells."""

    def to_cell_xml(row: int, column: int, value) -> str:
        cell_ref = f"{_COLUMN_LETTERS[column]}{row}"
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row}">{"".join(to_cell_xml(row, *cell) for cell in enumerate(values))}</row>'
        for row, values in enumerate(rows, start=1)
    )


def workbook(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from each sheet's row XML, numbering sheet parts in reverse tab order."""
    parts = {f"sheet{len(sheets) - n}": name for n, name in enumerate(sheets)}
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{part}"/>' for part, name in parts.items()
    )
    targets = {part: ("worksheet", f"worksheets/{part}") for part in parts}
    targets["strings"] = ("sharedStrings", "/xl/sharedStrings")
    relationships_xml = "".join(
        f'<Relationship Id="{part}" Type="{_RELATIONSHIPS_URI}/{rel_type}" Target="{path}.xml"/>'
        for part, (rel_type, path) in targets.items()
    )
    workbook_xml = f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}"><sheets>{sheets_xml}</sheets></workbook>'
    files = {
        "workbook.xml": workbook_xml,
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
    }
    for part, name in parts.items():
        sheet_data = f"<sheetData>{sheets[name]}</sheetData>"
        files[f"worksheets/{part}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}>{sheet_data}</worksheet>"
        )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in files.items():
            archive.writestr(f"xl/{name}", text)
    return content.getvalue()
