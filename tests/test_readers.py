"""Tests for the CSV, workbook and upload directory readers. The corrupt files are synthetic."""

from __future__ import annotations

import tracemalloc

import pytest
from pyspark.sql.functions import count, expr

from spendmill.sources import xlsx
from spendmill.sources.csv_reports import parse_csv_rows
from spendmill.sources.reports import parse_report_files
from spendmill.sources.uploads import read_uploads, store_uploads
from spendmill.sources.workbooks import explode_sheet_cells, parse_sheet_rows
from spendmill.tables import ORDERS_FEED, REPORT_FILES
from tests.builders import (
    to_csv_text,
    make_df,
    make_report_file,
    to_sheet_xml,
    workbook,
)
from tests.compare import rows_of


def make_report_files_df(spark, *contents):
    return make_df(
        spark,
        REPORT_FILES,
        [make_report_file(n, "ads", c) for n, c in enumerate(contents)],
    )


def read(spark, *contents) -> list[dict]:
    parsed_df = parse_report_files(make_report_files_df(spark, *contents)).filter(
        "error IS NULL"
    )
    return [
        row.cells
        for row in sorted(parsed_df.collect(), key=lambda r: (r.file_id, r.row_seq))
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    expected = [{"a": "1", "A": "2"}, {" A": "3", "a": "4"}]
    assert (
        read(spark, "a,A\n1,2", "", "only,header\n", "\ufeff A,a\r\n\r\n3,4\r\n")
        == expected
    )


def test_csv_handles_quotes_ragged_rows_and_duplicate_headers(spark):
    text = '\na,,a,"b,c"\n"x ""y""\r\nz",2,3,\\\n12" lamp\n,,,,5\n""'
    assert read(spark, text) == [
        {"a": 'x "y"\r\nz', "b,c": "\\"},
        {"a": '12" lamp', "b,c": None},
        {"a": "", "b,c": ""},
        {"a": "", "b,c": None},
    ]


def test_csv_tolerates_invalid_bytes_unclosed_quotes_and_large_fields(spark):
    large_field = 'say "hi",\n' * 100_000
    rows = read(
        spark, b"a\ncaf\xe9", to_csv_text([["a"], [large_field]]), 'a,b\n"open,1\n2,3'
    )
    assert rows[:2] == [{"a": "caf\ufffd"}, {"a": large_field}]


def test_large_csv_is_split_across_partitions_and_preserves_row_order(spark):
    files_df = make_report_files_df(
        spark, to_csv_text([["n", "note"], *([n, "a\nb"] for n in range(1, 20_000))])
    )
    parsed_df = parse_csv_rows(files_df, large_bytes=1000)
    actual = rows_of(
        parsed_df.selectExpr("row_seq", "cells.n", "spark_partition_id() AS task")
    )
    assert [row[:2] for row in actual] == [(n, str(n)) for n in range(1, 20_000)]
    assert len({partition_id for *_, partition_id in actual}) > 1


def test_data_sheet_cells_of_each_type_keep_their_coordinates(spark):
    shared_strings = (
        "<si><r><t>Ri</t></r><r><t>ch </t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
    )
    sheet_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c><v>45352.50</v></c></row>'
        '<row><c r="AA4" t="str"><f>A1</f><v>sum</v></c><c r="AB4" s="1"/></row>'
    )
    content = workbook(
        {"Notes": to_sheet_xml([["no"]]), "Raw Data Report": sheet_xml}, shared_strings
    )
    cells_df = explode_sheet_cells(
        parse_sheet_rows(make_report_files_df(spark, content))
    )
    assert rows_of(cells_df, "row_no", "col_no", "cell", "is_number") == [
        (3, 2, "Rich ", False),
        (3, 4, "45352.50", True),
        (4, 27, "sum", False),
    ]


def test_header_is_first_marker_row_of_first_sheet_or_defaults_to_first_row(spark):
    rows_with_title = [["Title"], [], ["CAMPAIGN NAME", None, "n", "n"]]
    rows_with_title += [["x", "lost", 1, 2], [], [None, "y"]]
    unmarked_sheets = {
        "First": to_sheet_xml([[], ["a"], [1]]),
        "Second": to_sheet_xml([["b"], [2]]),
    }
    assert read(
        spark,
        workbook({"Sheet": to_sheet_xml(rows_with_title)}),
        workbook(unmarked_sheets),
    ) == [
        {"CAMPAIGN NAME": "x", "n": "1"},
        {"CAMPAIGN NAME": None, "n": None},
        {"a": "1"},
    ]


def test_each_corrupt_workbook_yields_one_error_and_no_rows(spark):
    valid_xml = to_sheet_xml([["a"], [1]])
    corrupt_workbooks = [
        workbook({"Sheet": valid_xml})[:-40],
        workbook({"Sheet": valid_xml + "<row"}),
        workbook({"Sheet": valid_xml + '<row><c t="s"><v>9</v></c></row>'}),
        workbook({}),
    ]
    parsed_df = parse_report_files(
        make_report_files_df(spark, *corrupt_workbooks)
    ).selectExpr("file_id", "error IS NOT NULL")
    assert rows_of(parsed_df) == [(n, True) for n in range(4)]


def test_wide_sparse_sheet_is_parsed_atomically_with_bounded_memory(spark, monkeypatch):
    sparse_xml = "".join(
        f'<row><c r="XFD{n}"><v>{n}</v></c></row>' for n in range(1, 50_001)
    )
    parsed_df = parse_report_files(
        make_report_files_df(
            spark,
            workbook({"Sheet": sparse_xml}),
            workbook({"Sheet": sparse_xml + "<row"}),
        )
    )
    summary_df = parsed_df.groupBy("file_id").agg(
        expr("sum(int(cells['1']))"), count("error")
    )
    assert rows_of(summary_df) == [(0, sum(range(2, 50_001)), 0), (1, None, 1)]

    monkeypatch.setattr(xlsx, "_KEPT_SIZE", 1000)
    content = workbook({"Sheet": sparse_xml})
    tracemalloc.start()
    assert sum(position for position, _ in xlsx.read_sheet(content, "")[1]) == sum(
        range(50_001)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 << 20


@pytest.fixture
def uploads(spark, tmp_path):
    rows = [
        make_report_file(
            1, "ads", b"\x00\xff", mime_type=None, source_file="../a b+c%2F:*.csv.gz"
        ),
        make_report_file(
            -2, "orders", "a\n1", mime_type="text/csv; charset=x", source_file="মার্চ"
        ),
        make_report_file(4, "stock", b""),
        make_report_file(
            3, "orders", "a\n2", mime_type="é" * 99, source_file="é" * 99 + "._COPYING_"
        ),
    ]
    files_df = make_df(spark, REPORT_FILES, rows)
    upload_dir = tmp_path / "up loads+1"
    store_uploads(files_df, str(upload_dir))
    return files_df, upload_dir


def test_uploads_round_trip_and_unrecognized_files_are_reported(spark, uploads):
    files_df, upload_dir = uploads
    (upload_dir / "readme.txt").write_text("not an upload")
    uploads_df = read_uploads(spark, str(upload_dir)).drop("size")
    assert rows_of(uploads_df.filter("feed IS NOT NULL")) == rows_of(files_df)
    (unrecognized_file,) = uploads_df.filter("feed IS NULL").collect()
    assert unrecognized_file.source_file.endswith("up loads+1/readme.txt")


def test_reading_one_feed_prunes_other_feed_partitions(spark, uploads):
    _, upload_dir = uploads
    uploads_df = read_uploads(spark, str(upload_dir))
    for path in upload_dir.glob("feed=ads/*/*"):
        path.unlink()
    assert rows_of(parse_report_files(uploads_df, ORDERS_FEED), "file_id") == [
        (-2,),
        (3,),
    ]
