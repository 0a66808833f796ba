"""Ingest uploaded report files into facts, KPIs, scores and receipts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, lit

from spendmill.functions.dates import utc_date
from spendmill.operators.receipts import build_file_receipts, build_upload_receipts
from spendmill.operators.validate import (
    require_all_accepted,
    prepare_report_rows,
    reject_unreadable_files,
    reject_unrecognised_files,
)
from spendmill.plans import steps
from spendmill.session import run_concurrently, materialize
from spendmill.settings import DEFAULTS, Settings
from spendmill.sources.reports import parse_report_files, is_workbook
from spendmill.sources.uploads import read_plain_files, read_uploads
from spendmill.sources.warehouse import Load, Warehouse
from spendmill.sources.workbooks import parse_sheet_rows
from spendmill.tables import FEEDS, INGESTED_FILES, SHOPS, Feed

# Generated upload ids start here, well above the ids used in an upload folder.
_GENERATED_UPLOAD_ID_BASE = 10**15


@dataclass(frozen=True)
class IngestResult:
    """The change scope of a load and the row counts for each newly ingested file."""

    touched: steps.ChangeScope
    files: DataFrame

    @property
    def receipts(self) -> DataFrame:
        """The per-file counts aggregated by upload."""
        return build_upload_receipts(self.files)


def ingest_uploads(
    warehouse: Warehouse,
    upload_folder: str,
    *,
    now: datetime | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> IngestResult:
    """Load an upload folder's new files, then recompute KPIs and scores for the affected days.

    Invalid rows and unreadable or misnamed files are quarantined, or with ``strict`` fail the job
    before any table is written. Each file is ingested once, so reruns are idempotent even if other
    data was merged in between. Facts, KPIs and scores are updated in one commit. Alerts are left to
    the morning job.
    """
    files = read_uploads(warehouse.spark, upload_folder)
    with warehouse.begin() as load:
        return load_files(load, files, now=now, strict=strict, settings=settings)


def upload_files(
    warehouse: Warehouse,
    shop_id: int,
    paths: Mapping[Feed, str],
    *,
    now: datetime | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> IngestResult:
    """Like ``ingest_uploads``, for one shop's ads report and orders export with any file names."""
    now = now or datetime.now(UTC)
    with warehouse.begin() as load:
        files = read_plain_files(
            load.spark, paths, shop_id, _GENERATED_UPLOAD_ID_BASE + load.version, now
        )
        # Use a separate source because these ids are not comparable with upload folder ids.
        return load_files(
            load, files, source="upload", now=now, strict=strict, settings=settings
        )


def ingest_feed(
    warehouse: Warehouse,
    upload_folder: str,
    feed: Feed,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> IngestResult:
    """Load one feed's new files from an upload folder into its facts, deferring the KPI refresh."""
    files = read_uploads(warehouse.spark, upload_folder).filter(
        col("feed") == feed.name
    )
    with warehouse.begin() as load:
        return load_files(
            load, files, [feed], refresh=False, strict=strict, settings=settings
        )


def load_files(
    load: Load,
    files: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    *,
    source: str = "file",
    refresh: bool = True,
    now: datetime | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> IngestResult:
    """Parse, validate, merge and record the ``files`` that have not been ingested yet."""
    if (files := _find_new_files(load, files)) is None:
        empty_df = load.read(INGESTED_FILES, days=())
        return IngestResult(
            steps.get_change_scope(empty_df, INGESTED_FILES.day), empty_df
        )
    unrecognised = reject_unrecognised_files(files)

    def validate(feed: Feed) -> DataFrame:
        rows = prepare_report_rows(
            parse_report_files(files, feed), feed, load.read(SHOPS), settings
        )
        return materialize(rows.withColumn("source", lit(source)), load.spark)

    validated = dict(
        zip(feeds, run_concurrently(load.spark, *(partial(validate, f) for f in feeds)))
    )
    if strict:
        for rows in (*validated.values(), unrecognised):
            require_all_accepted(rows)

    def write_rows() -> steps.ChangeScope:
        scope = steps.store_validated_rows(load, validated, unrecognised)
        if refresh:
            steps.refresh_affected_days(load, scope, now, settings)
        else:
            steps.mark_dates_stale(load, scope.dates)
        return scope

    def write_receipts() -> DataFrame:
        receipts = materialize(build_file_receipts(files, validated), load.spark)
        steps.upsert_rows(load, INGESTED_FILES, receipts)
        return receipts

    return IngestResult(*run_concurrently(load.spark, write_rows, write_receipts))


def read_upload_receipts(warehouse: Warehouse) -> DataFrame:
    """Return a receipt for every ingested upload."""
    return build_upload_receipts(warehouse.read(INGESTED_FILES))


def unpack_workbooks(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Parse the workbooks in ``files`` with ``parse_sheet_rows``, quarantining unreadable ones."""
    rows = materialize(parse_sheet_rows(files.filter(is_workbook())))
    with warehouse.begin() as load:
        steps.quarantine(load, [reject_unreadable_files(rows)])
    return rows.filter("error IS NULL")


def _find_new_files(load: Load, files: DataFrame) -> DataFrame | None:
    """Return the files not recorded as ingested for their upload dates, or None if there are none.

    File ids increase with arrival order, so a high-water mark filter, which opens no files, usually
    makes the anti join unnecessary.
    """
    if INGESTED_FILES.name not in load.parts:
        return None if files.isEmpty() else files
    (dates,) = files.agg(collect_set(utc_date("uploaded_at"))).first()
    ingested = load.read(INGESTED_FILES, dates).selectExpr("file_id", "true AS seen")
    file_status = files.select("file_id", "feed").join(ingested, "file_id", "left")
    min_new_id, max_ingested_id, new_misnamed_count = file_status.selectExpr(
        "min(file_id) FILTER (WHERE feed IS NOT NULL AND seen IS NULL)",
        "max(file_id) FILTER (WHERE feed IS NOT NULL AND seen)",
        "count_if(feed IS NULL AND seen IS NULL)",
    ).first()
    if min_new_id is None and not new_misnamed_count:
        return None
    is_candidate = isnotnull("feed") & (col("file_id") >= min_new_id)
    if not new_misnamed_count and (
        max_ingested_id is None or max_ingested_id < min_new_id
    ):
        return files.filter(is_candidate)
    return files.filter(is_candidate | isnull("feed")).join(
        ingested, "file_id", "left_anti"
    )
