"""The upload folder: a landing zone for unmodified report files from shops.

All file metadata is encoded in the path::

    feed=<feed>/mime_type=<type>/<file id>_<upload id>_<shop id>_<upload time>_<name>

The upload time is in epoch microseconds. Feed, type and name are percent-encoded, and the path may
have any parent folders. This layout avoids joining file contents to metadata and lets readers prune
files by feed or format. Spark skips zero-byte files, so an empty upload is stored as a placeholder
in an ``empty`` subfolder under its MIME type.

A file that does not match this layout has a null feed, shop ID and upload ID. Its path is used as
``source_file`` and the path's hash as ``file_id``, so that jobs can report it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    nullif,
    nvl,
    regexp_extract,
    regexp_replace,
    startswith,
    timestamp_micros,
    try_url_decode,
    unix_micros,
    when,
    xxhash64,
)

from spendmill.session import materialize, new_scratch_path
from spendmill.sources.folders import Folder
from spendmill.tables import FEEDS, REPORT_FILES, Feed

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PATH_PATTERN = r"/feed=([^/]*)/mime_type=([^/]*)/(empty/)?(-?\d+)_(-?\d+)_(-?\d+)_(-?\d+)_([^/]*)\z"
# File names are limited to 255 bytes, so long names continue in nested segments prefixed with "+".
_LONG_NAME_PATTERN = r"[^/]{200}(?=[^/])"
_NAME_CONTINUATION = "/+"
_EMPTY_FILE_PLACEHOLDER = b"\n"
_ZIP_MAGIC = b"PK\x03\x04"
_WORKBOOK_MIME_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read an upload folder as one row per file, with the ``report_files`` columns and ``size``."""
    reader = spark.read.options(recursiveFileLookup=True)
    binary_df = reader.load(folder, "binaryFile", _LISTING_SCHEMA)
    listing_df = _select_listing_columns(binary_df)
    input_files = binary_df.inputFiles()
    if listing_df.count() < len(input_files):
        uris = [uri.replace(":///", ":/", 1) for uri in input_files]
        all_uris_df = spark.createDataFrame(pa.table({"uri": uris}))
        skipped_uris_df = all_uris_df.subtract(listing_df.select("uri"))
        empty_files_df = skipped_uris_df.selectExpr(
            "uri", "timestamp_micros(0)", "0L", "X''"
        )
        listing_df = listing_df.union(
            materialize(empty_files_df.toDF(*listing_df.columns))
        )
    return _parse_file_metadata(listing_df)


def read_plain_files(
    spark: SparkSession,
    paths: Mapping[Feed, str],
    shop_id: int,
    upload_id: int,
    uploaded_at: datetime,
) -> DataFrame:
    """Read files of any name as one ``report_files`` upload, detecting workbooks by magic bytes."""
    staging_folder = Folder(spark, new_scratch_path(spark, "upload"))
    for feed, path in paths.items():
        staging_folder.copy_in(path, feed.name)
    binary_df = spark.read.load(staging_folder.uri, "binaryFile", _LISTING_SCHEMA)
    contents_df = binary_df.selectExpr(
        "substring_index(path, '/', -1) AS feed", "content"
    )
    metadata_rows = [
        (feed.name, FEEDS.index(feed), posixpath.basename(p))
        for feed, p in paths.items()
    ]
    metadata_df = spark.createDataFrame(
        metadata_rows, "feed string, place int, source_file string"
    )
    files_df = metadata_df.join(contents_df, "feed", "left").withColumns(
        {
            "file_id": col("place").cast("long") + upload_id * len(FEEDS),
            "upload_id": lit(upload_id),
            "shop_id": lit(shop_id),
            "uploaded_at": lit(uploaded_at),
            "mime_type": when(
                startswith("content", lit(_ZIP_MAGIC)), _WORKBOOK_MIME_TYPE
            ),
            "content": coalesce("content", lit(b"")),
        }
    )
    return materialize(REPORT_FILES.conform(files_df))


def stream_uploads(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream files from an upload folder, reading each file once as it arrives."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return _parse_file_metadata(
        _select_listing_columns(reader.load(folder, "binaryFile", _LISTING_SCHEMA))
    )


def store_uploads(
    files_df: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write ``report_files`` rows to an upload folder or its ``subfolder`` from the executors.

    Each file is written atomically. Task retries are idempotent: they write the same bytes to the
    same path.
    """
    root_uri = Folder(files_df.sparkSession, folder).create().uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if root_uri.startswith("file:"):
            filesystem = fs.LocalFileSystem()
            base_path = root_uri.removeprefix("file:")
        else:
            filesystem, base_path = fs.FileSystem.from_uri(
                root_uri.replace("s3a://", "s3://", 1)
            )
        for batch in batches:
            for file in batch.to_pylist():
                path = f"{base_path}/{file['path']}"
                parent_dir = posixpath.dirname(path)
                filesystem.create_dir(parent_dir)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(file["content"] or _EMPTY_FILE_PLACEHOLDER)
                filesystem.move(temp_path, path)
        yield from ()

    partition_dir = format_string(
        "feed=%s/mime_type=%s", _url_encode("feed"), _url_encode("mime_type")
    )
    numeric_cols = ["file_id", "upload_id", "shop_id", unix_micros("uploaded_at")]
    file_name = concat_ws("_", *numeric_cols, _url_encode("source_file"))
    empty_marker = when(length("content") == 0, "empty")
    relative_path = concat_ws(
        "/", lit(subfolder), partition_dir, empty_marker, file_name
    )
    path = regexp_replace(
        relative_path, _LONG_NAME_PATTERN, f"$0{_NAME_CONTINUATION}"
    ).alias("path")
    write_df = files_df.select(path, "content").mapInArrow(
        write_partition, "path string"
    )
    write_df.write.format("noop").mode("append").save()


def _url_encode(column: str) -> Column:
    """Percent-encode a column, including underscores, as Spark skips some names containing them."""
    return expr(
        f"replace(replace(url_encode(coalesce({column}, '')), '+', '%20'), '_', '%5F')"
    )


def _url_decode(text: Column) -> Column:
    return nullif(try_url_decode(text), lit(""))


def _select_listing_columns(binary_df: DataFrame) -> DataFrame:
    # Filters on ``_metadata.file_path`` prune files during listing; filters on ``path`` do not.
    uri_expr = "replace(_metadata.file_path, ':///', ':/') AS uri"
    return binary_df.selectExpr(
        uri_expr, "modificationTime", "_metadata.file_size AS size", "content"
    )


def _parse_file_metadata(listing_df: DataFrame) -> DataFrame:
    path = expr(
        f"try_url_decode(replace(replace(uri, '{_NAME_CONTINUATION}'), '+', '%2B'))"
    )
    (
        feed,
        mime_type,
        empty_marker,
        file_id,
        upload_id,
        shop_id,
        upload_micros,
        file_name,
    ) = (regexp_extract(path, _PATH_PATTERN, group) for group in range(1, 9))
    is_upload = path.rlike(_PATH_PATTERN)
    files_df = listing_df.withColumns(
        {
            "feed": when(is_upload, try_url_decode(feed)),
            "mime_type": _url_decode(mime_type),
            "file_id": coalesce(file_id.try_cast("bigint"), xxhash64(path)),
            "upload_id": upload_id.try_cast("bigint"),
            "shop_id": shop_id.try_cast("bigint"),
            "uploaded_at": nvl(
                timestamp_micros(upload_micros.try_cast("bigint")), "modificationTime"
            ),
            "source_file": when(is_upload, _url_decode(file_name)).otherwise(path),
            "content": when(empty_marker == "", col("content")).otherwise(lit(b"")),
        }
    )
    return files_df.selectExpr(*REPORT_FILES.columns, "size")
