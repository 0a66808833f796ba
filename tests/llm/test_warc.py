"""Round-trip tests and byte-level format checks for WARC archives."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from spendmill.llm import queries
from spendmill.llm.warc import read_warc, write_warc
from spendmill.llm.warc_zstd import iter_archive_records, compress_archive
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import (
    PAGES_SCHEMA,
    make_df,
    generate_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)


def get_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_zstd_dictionary(archive: bytes) -> zstandard.ZstdCompressionDict:
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.ZstdCompressionDict(zstandard.decompress(archive[8 : 8 + size]))


def test_edge_case_pages_round_trip_and_duplicates_refer_to_lowest_id(spark, tmp_path):
    adversarial_html = "é😀\0\r\n\r\nWARC/1.1\r\nPage-ID: 0\r\n\r\n"
    long_html = generate_text(0, 500_000)
    cases = [
        (5, "http://a.example/ x\r\nPage-ID: 1", adversarial_html, -2),
        (-2, "http://a.example/é", adversarial_html, None),
        (None, "http://b.example/", adversarial_html, -2),
        (6, None, None, None),
        (7, "", "", 6),
        *[(8, "http://c.example/", long_html, None)] * 2,
        (None, None, "alone", None),
    ]
    pages_df = with_extra_columns(
        make_df(spark, PAGES_SCHEMA, cases), "payload", "sha1", "original", "target"
    )
    write_warc(pages_df, str(tmp_path / "out"))
    records = read_warc(spark, str(tmp_path / "out")).toArrow()
    columns = [
        "page_id",
        "refers_to",
        "record_type",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert rows_of(records, *columns) == sort_rows(
        (
            (page_id, original_id, "revisit", *get_length_and_digest(html), None)
            if original_id
            else (
                page_id,
                None,
                "response",
                *get_length_and_digest(html),
                (html or "").encode(),
            )
        )
        for page_id, _, html, original_id in cases
    )
    urls = dict(rows_of(records, "page_id", "url"))
    assert (urls[-2], urls[7]) == ("http://a.example/é", None)
    assert urls[5] == "http://a.example/%20x%0D%0APage-ID:%201"


def test_each_record_decompresses_independently_with_archive_dictionary(
    spark, tmp_path
):
    rows = [
        (n, f"http://a.example/{n}", generate_text(-1, 200) + generate_text(n % 150))
        for n in range(200)
    ]
    warc_date = datetime(2024, 3, 1, tzinfo=UTC)
    write_warc(
        make_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(tmp_path / "out"),
        warc_date,
        0,
        150_000,
    )
    archives = {
        path.name: path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")
    }
    assert len(archives) > 1
    headers_by_page, sizes = {}, []
    for row in read_warc(spark, str(tmp_path / "out")).collect():
        archive = archives[row.archive.rpartition("/")[2]]
        frame = archive[row.frame_offset : row.frame_offset + row.frame_length]
        record = zstandard.ZstdDecompressor(read_zstd_dictionary(archive)).decompress(
            frame
        )
        header_bytes, block = record.split(b"\r\n\r\n", 1)
        version, *fields = header_bytes.decode().split("\r\n")
        headers_by_page[row.page_id] = headers = dict(
            field.split(": ", 1) for field in fields
        )
        assert (version, headers["WARC-Date"]) == ("WARC/1.1", "2024-03-01T00:00:00Z")
        assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        assert (
            zstandard.get_frame_parameters(frame).dict_id
            == read_zstd_dictionary(archive).dict_id()
        )
        sizes.append((len(record), len(zstandard.compress(record))))
    assert (
        headers_by_page[150]["WARC-Refers-To"] == headers_by_page[0]["WARC-Record-ID"]
    )
    assert (
        len({headers["WARC-Record-ID"] for headers in headers_by_page.values()}) == 200
    )
    assert sum(map(len, archives.values())) < 0.7 * sum(
        no_dict_size for _, no_dict_size in sizes
    )

    def decompress_stream(archive: bytes) -> bytes:
        decompressor = zstandard.ZstdDecompressor(read_zstd_dictionary(archive))
        return decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read()

    assert sum(len(decompress_stream(a)) for a in archives.values()) == sum(
        raw_size for raw_size, _ in sizes
    )


def test_small_payloads_are_not_deduplicated_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, None, "é" if n < 2 else "a") for n in range(4)]
    )
    write_warc(pages_df, str(tmp_path / "out"), min_revisit_bytes=2)
    with pytest.raises(Exception, match="already exists"):
        write_warc(pages_df, str(tmp_path / "out"))
    actual = rows_of(read_warc(spark, str(tmp_path / "out")), "page_id", "refers_to")
    assert actual == [(0, None), (1, 0), (2, None), (3, None)]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()


def test_corrupted_archive_raises():
    # The archive is corrupted on purpose.
    archive = compress_archive([generate_text(n).encode() for n in range(3)], 1024, 3)
    for corrupted in (archive[:-3], archive[:-1] + bytes([archive[-1] ^ 1])):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(iter_archive_records(corrupted))


def test_sample_pages_round_trip(spark):
    first_id_by_html, expected = {}, []
    for row in read_sample_rows("pages"):
        original_id = first_id_by_html.setdefault(row["html"] or "", row["page_id"])
        type_and_ref = (
            ("response", None)
            if original_id == row["page_id"]
            else ("revisit", original_id)
        )
        expected.append(
            (row["page_id"], *get_length_and_digest(row["html"]), *type_and_ref)
        )
    assert rows_of(queries.archived_pages(spark, sample_dir())) == expected
