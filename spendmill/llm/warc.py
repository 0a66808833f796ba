"""Read and write pages as dictionary-compressed WARC 1.1 archives."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    nullif,
    regexp_replace,
    replace,
    sha1,
    str_to_map,
    struct,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendmill.llm.batches import SLICE_BYTES
from spendmill.llm.warc_zstd import EMPTY_FRAME, iter_archive_records, compress_archive
from spendmill.operators.groups import join_aggregates
from spendmill.session import materialize
from spendmill.sources.folders import Folder

SUFFIX = ".warc.zst"
RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Target URI for pages without a URL.
DEFAULT_TARGET_URI = "about:blank"

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "frame_offset": pa.int64(),
        "frame_length": pa.int64(),
        "warc_head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
# Base32 alphabets used by ``conv`` and RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 << 20,
    dictionary_bytes: int = 112_640,
    level: int = 3,
) -> None:
    """Write each row's ``html`` to WARC archives in ``folder``, which must not already exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets a
    response record and the rest get revisit records. Each task buffers up to ``archive_bytes``,
    plus one record, per file. Spark commits the files, so task retries leave no duplicates.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty ``url``
    is stored as ``DEFAULT_TARGET_URI``, and whitespace in URLs is percent-encoded. Each row
    produces one record: rows tied for the lowest ID are all responses, and null IDs sort last.
    Empty input produces an archive with no records. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _with_originals(pages, min_revisit_bytes).select(
        _build_record(date).alias("record")
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_archive() -> pa.RecordBatch:
            content = compress_archive(buffer, dictionary_bytes, level)
            return pa.record_batch({"content": pa.array([content], pa.binary())})

        buffer, buffered_bytes = [], 0
        for record in (
            record.as_py() for batch in batches for record in batch["record"]
        ):
            buffer.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= archive_bytes:
                yield build_archive()
                buffer, buffered_bytes = [], 0
        if buffer:
            yield build_archive()

    # The text writer appends a line separator to each value's raw bytes, so use a valid zstd frame.
    archives = records.mapInArrow(compress, "content binary").selectExpr(
        "string(content)"
    )
    writer = archives.write.option("maxRecordsPerFile", 1)
    writer.text(folder, compression="none", lineSep=EMPTY_FRAME.decode("ascii"))
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names():
        output_folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of archives written by ``write_warc``, returning one row per record.

    Columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page),
    ``payload`` (null for revisits), ``payload_bytes``, ``payload_digest`` and the record location.
    Size and digest are computed from the payload for responses and read from headers for revisits.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_struct_array(
                pa.array(buffer, pa.struct(_RAW_RECORD_SCHEMA))
            )

        buffer, buffered_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            archive_path = path.as_py()
            for offset, length, record in iter_archive_records(content.as_buffer()):
                warc_header, http_header, payload = record[: -len(_BLANK_LINE)].split(
                    _BLANK_LINE, 2
                )
                buffer.append(
                    (archive_path, offset, length, warc_header, http_header, payload)
                )
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield build_batch()
                    buffer, buffered_bytes = [], 0
        yield build_batch()

    files = spark.read.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=f"*{SUFFIX}"
    )
    raw_records = files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_RAW_RECORD_SCHEMA)
    )
    records = raw_records.withColumns(
        {
            "warc": str_to_map("warc_head", lit(_LINE_END), lit(": ")),
            "http": str_to_map("http_head", lit(_LINE_END), lit(": ")),
            "sha1": sha1("payload"),
        }
    )
    warc = col("warc")
    is_response = col("warc")["WARC-Type"] == RESPONSE
    declared_size = col("http")["Content-Length"].cast("long")
    declared_digest = substring_index(warc["WARC-Payload-Digest"], ":", -1)
    return records.select(
        warc["Page-ID"].cast("long").alias("page_id"),
        nullif(warc["WARC-Target-URI"], lit(DEFAULT_TARGET_URI)).alias("url"),
        warc["WARC-Type"].alias("record_type"),
        warc["Refers-To-Page-ID"].cast("long").alias("refers_to"),
        when(is_response, col("payload")).alias("payload"),
        when(is_response, F.length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        when(is_response, _hex_to_base32("sha1"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "archive",
        "frame_offset",
        "frame_length",
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with the ``original`` whose payload it duplicates, if any.

    Only duplicated payloads are joined, so pages are not shuffled when there are few of them.
    """
    target_uri = coalesce(nullif("url", lit("")), lit(DEFAULT_TARGET_URI))
    for char in " \t\r\n":
        target_uri = replace(target_uri, lit(char), lit(f"%{ord(char):02X}"))
    payload = coalesce("html", lit("")).cast("binary")
    normalized = pages.select(
        "page_id", target_uri.alias("target"), payload.alias("payload")
    )
    # SHA-1 collisions can be crafted, so a second hash helps distinguish payloads.
    hashed = normalized.withColumns(
        {"sha1": sha1("payload"), "xxh64": xxhash64("payload")}
    )
    sort_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "target")
    by_hash = hashed.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "sha1", "xxh64"
    )
    payload_counts = by_hash.agg(
        F.min(sort_key).alias("original"), count("*").alias("copies")
    )
    duplicates = materialize(payload_counts.filter("copies > 1").drop("copies"))
    joined = join_aggregates(hashed, duplicates, ["sha1", "xxh64"], "left")
    is_not_original = ~col("original.page_id").eqNullSafe(col("page_id"))
    return joined.withColumn("original", when(is_not_original, col("original")))


def _build_record(date: str) -> Column:
    original = col("original")
    is_revisit = col("original").isNotNull()
    http = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http)
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(col("page_id"), col("target")),
        "WARC-Date": date,
        "WARC-Target-URI": col("target"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original["page_id"], original["target"])
        ),
        "WARC-Refers-To-Target-URI": original["target"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": original["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    return concat(
        _build_header("WARC/1.1", fields), http_header, payload, lit(_BLANK_LINE)
    )


def _build_header(start_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Serialize a header to bytes with its terminating blank line, omitting null fields."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat_ws(_LINE_END, lit(start_line), *lines, lit(_LINE_END)).cast("binary")


def _record_id(page_id: Column, target_uri: Column) -> Column:
    """Build a name-based UUID so a revisit can reference its original without a lookup."""
    digest = md5(concat_ws(" ", page_id, target_uri, "sha1"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(column: str) -> Column:
    """Convert a hex SHA-1 digest to Base32, encoding every ten hex digits as eight characters."""
    chunks = (
        lpad(conv(substring(column, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)
    )
    return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)
