"""Row-by-row Python reference implementation of the upload job, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from datetime import datetime
from xml.etree import ElementTree

import pyarrow as pa

from spendmill.queries.cleaning_sql import (
    NORMALIZE_ADS_SQL,
    NORMALIZE_ORDERS_SQL,
    VALIDATE_ROWS_SQL,
)
from spendmill.queries.shared_sql import MEASURES, STORED_DAYS
from spendmill.tables import ADS_FEED, FEEDS
from tests.builders import make_arrow_table
from tests.compare import connect


def is_workbook(file: dict) -> bool:
    return file["feed"] == "ads" and bool(
        re.search("excel|spreadsheet", file["mime_type"] or "")
    )


def parse_sheet_cells(content: bytes) -> list[tuple[int, int, str, str, bool]]:
    """Return (row, column, sheet name, text, is_numeric) per non-empty cell; [] if unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return []

    def find_elements(part: str, tag: str) -> list[ElementTree.Element]:
        xml = (
            archive.read(f"xl/{part}")
            if f"xl/{part}" in archive.namelist()
            else "<none/>"
        )
        return ElementTree.fromstring(xml).findall(f".//{{*}}{tag}")

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
    sheet = min(
        find_elements("workbook.xml", "sheet"),
        key=lambda s: s.get("name") != "Raw Data Report",
    )
    (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
    shared_strings = [
        "".join(item.itertext()) for item in find_elements("sharedStrings.xml", "si")
    ]
    cells = []
    for cell in find_elements(targets[rel_id].removeprefix("/xl/"), "c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r")).groups()
        column = sum(
            (ord(c) - 64) * 26**power for power, c in enumerate(reversed(letters))
        )
        text = "".join(cell.itertext())
        text = shared_strings[int(text)] if cell.get("t") == "s" else text
        if text:
            cells.append(
                (int(row), column, sheet.get("name"), text, cell.get("t", "n") == "n")
            )
    return cells


def header_row(cells: list[tuple]) -> int:
    candidate_rows = [
        row for row, _, _, text, _ in cells if "campaign name" in text.lower()
    ]
    return min(candidate_rows or [row for row, *_ in cells], default=0)


def parse_report_rows(file: dict) -> list[dict]:
    """Parse a report file into one dict per row, keyed by header."""
    if is_workbook(file):
        cells = parse_sheet_cells(file["content"])
        grid = {}
        header_row_number = header_row(cells)
        for row, column, _, text, _ in sorted(cells):
            if row >= header_row_number:
                grid.setdefault(row, {})[column] = text
        records = list(grid.values())
    else:
        text = io.StringIO(file["content"].decode("utf-8-sig", "replace"), newline="")
        records = [dict(enumerate(record)) for record in csv.reader(text) if record]
    header = records[0] if records else {}
    columns = {name: column for column, name in reversed(header.items()) if name}
    return [
        {name: row.get(column) for name, column in columns.items()}
        for row in records[1:]
    ]


class ReferenceIngest:
    """Parse, validate and upsert a data directory's files in arrival order, up to ``until``."""

    def __init__(self, data_dir: str, until: datetime | str = "infinity") -> None:
        self._database = connect(data_dir)
        self.files = self._select(
            f"FROM report_files WHERE uploaded_at <= '{until}' ORDER BY 1"
        )
        self.rows = [
            {**file, "row_seq": row_seq, "cells": cells, "payload": json.dumps(cells)}
            for file in self.files
            for row_seq, cells in enumerate(parse_report_rows(file), start=1)
        ]
        for feed in FEEDS:
            raw_rows = [
                row | {"id": n}
                for n, row in enumerate(self.rows)
                if row["feed"] == feed.name
            ]
            self._replace(feed.raw.name, make_arrow_table(feed.raw, raw_rows))
        for rejected_row in self._select(VALIDATE_ROWS_SQL):
            self.rows[rejected_row["id"]]["reasons"] = rejected_row["reasons"]
        self.touched = set()
        for feed in FEEDS:
            self._upsert(feed)

    def rows_of(self, sql: str) -> pa.Table:
        """Run a query against the merged ``ads_norm`` and ``orders_norm`` tables."""
        return self._database.sql(sql).to_arrow_table()

    def scored_days(self) -> pa.Table:
        columns = f"shop_id, date, {MEASURES}, points, color"
        return self.rows_of(f"SELECT {columns} FROM {STORED_DAYS}")

    def _upsert(self, feed) -> None:
        def get_key(row: dict) -> tuple:
            return tuple(row[name] for name in feed.facts.key)

        sql = NORMALIZE_ADS_SQL if feed is ADS_FEED else NORMALIZE_ORDERS_SQL
        facts = {get_key(row): row for row in self._select(f"FROM {feed.facts.name}")}
        for row in self._select(f"FROM ({sql}) ORDER BY id"):
            source = self.rows[row["id"]]
            if "reasons" in source:
                continue
            if row.get("impressions") is not None:
                row["impressions"] = int(row["impressions"])
            existing = facts.get(
                get_key(row), row | {"inserted_at": source["uploaded_at"]}
            )
            self.touched |= {
                (row["shop_id"], version[feed.day]) for version in (existing, row)
            }
            facts[get_key(row)] = existing | row | {"updated_at": source["uploaded_at"]}
        self._replace(feed.facts.name, make_arrow_table(feed.facts, facts.values()))

    def _select(self, sql: str) -> list[dict]:
        return self.rows_of(sql).to_pylist()

    def _replace(self, name: str, table: pa.Table) -> None:
        self._database.from_arrow(table).create_view(name, replace=True)
