"""Parse one sheet of an XLSX workbook, for which Spark has no reader. Runs on executors."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised by corrupt archives and malformed XML parts.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# OOXML escape sequences for control characters (e.g. ``_x000D_``) and for a literal underscore.
_ESCAPED = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

# Rows from the first pass are cached up to this many bytes.
_KEPT_SIZE = 16 << 20
_CELL_SIZE = 100


class Row(NamedTuple):
    """A row's non-empty cells in column order: column numbers, text values and numeric flags."""

    row_no: int
    columns: tuple[int, ...]
    texts: tuple[str, ...]
    is_number: tuple[bool, ...]

    @property
    def size(self) -> int:
        """Approximate in-memory size in bytes."""
        return sum(map(len, self.texts)) + _CELL_SIZE * len(self.texts)


def read_sheet(
    content: bytes, preferred_sheet: str
) -> tuple[str, Iterator[tuple[int, Row]]]:
    """Return the name and rows of ``preferred_sheet``, falling back to the first tab.

    Each non-empty row is paired with its position among the non-empty rows in sheet order. For
    duplicate row numbers, the last occurrence is kept. The whole sheet is parsed before returning,
    so any corruption raises here. Large sheets are then parsed again instead of being cached.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = _index_paths_by_type(_read_relationships(archive, "")).get(
        "officeDocument", "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_path)
    sheet_rel_ids = {
        sheet.get("name"): rel_id
        for sheet in _iter_elements(archive, workbook_path, "sheet")
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }
    name = (
        preferred_sheet if preferred_sheet in sheet_rel_ids else list(sheet_rel_ids)[0]
    )
    strings_path = _index_paths_by_type(relationships).get("sharedStrings")
    shared_strings = (
        [_text(item) for item in _iter_elements(archive, strings_path, "si")]
        if strings_path
        else []
    )

    def iter_rows() -> Iterator[Row]:
        return _parse_rows(
            _iter_elements(archive, relationships[sheet_rel_ids[name]][1], "row"),
            shared_strings,
        )

    last_index, cached_rows, total_bytes = {}, [], 0
    for index, row in enumerate(iter_rows()):
        last_index[row.row_no] = index
        if (total_bytes := total_bytes + row.size) <= _KEPT_SIZE:
            cached_rows.append(row)
    row_numbers = sorted(last_index)
    indexed_rows = enumerate(cached_rows if total_bytes <= _KEPT_SIZE else iter_rows())
    deduplicated_rows = (
        row for index, row in indexed_rows if last_index[row.row_no] == index
    )
    return name, ((bisect(row_numbers, row.row_no), row) for row in deduplicated_rows)


def _parse_rows(
    elements: Iterator[Element], shared_strings: list[str]
) -> Iterator[Row]:
    row_no = 0
    for row in elements:
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        namespace, cells = row.tag.removesuffix("row"), {}
        for cell in row.findall(f"{namespace}c"):
            col_no = (
                _column_number(cell.get("r", "").rstrip("0123456789")) or col_no + 1
            )
            if not (0 < row_no <= MAX_ROWS and 0 < col_no <= MAX_COLUMNS):
                raise ValueError("a cell lies outside the sheet")
            cell_type = cell.get("t", "n")
            text = cell.findtext(f"{namespace}v")
            if cell_type == "inlineStr":
                text = "".join(map(_text, cell.findall(f"{namespace}is")))
            elif text and cell_type == "s":
                text = shared_strings[int(text)]
            elif text and cell_type == "b":
                text = "true" if text == "1" else "false"
            if text:
                cells[col_no] = (col_no, text, cell_type == "n")
        if cells:
            yield Row(row_no, *zip(*sorted(cells.values())))


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _text(item: Element) -> str:
    """Extract a string item's text, concatenating rich text runs and skipping phonetic guides."""
    text = ""
    for node in item:
        if node.tag.endswith("}r"):
            text += node.findtext(f"{node.tag[:-1]}t", "")
        elif node.tag.endswith("}t"):
            text += node.text or ""
    return (
        _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, name: str
) -> Iterator[Element]:
    """Stream the elements with tag ``name`` from an XML part, clearing each after use."""
    tag_suffix = "}" + name
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix) or element.tag == name:
                yield element
                element.clear()


def _read_relationships(
    archive: zipfile.ZipFile, part_path: str
) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as ``(type, archive path)``, keyed by relationship ID."""
    folder, name = posixpath.split(part_path)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in archive.namelist():
        return {}
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.get("Type", "")),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _iter_elements(archive, rels_path, "Relationship")
    }


def _index_paths_by_type(relationships: dict[str, tuple[str, str]]) -> dict[str, str]:
    return dict(relationships.values())
