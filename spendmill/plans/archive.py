"""Archive every uploaded row in raw form and rebuild the warehouse from the archive."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from spendmill.functions.dates import utc_date
from spendmill.operators.merge import upsert_facts
from spendmill.operators.validate import (
    filter_accepted,
    validate_report_rows,
    require_all_accepted,
    prepare_report_rows,
)
from spendmill.plans.steps import quarantine, recompute_kpis, rescore
from spendmill.session import run_concurrently, materialize
from spendmill.settings import DEFAULTS, Settings
from spendmill.sources.reports import (
    parse_archive_rows,
    parse_report_files,
    build_payload_column,
    parse_raw_rows,
)
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import (
    ARCHIVED_FILES,
    FEEDS,
    FILE_COLUMNS,
    INGESTED_FILES,
    ORDER_LEDGER,
    SHOPS,
    UNKNOWN_FEED_ARCHIVE,
    Feed,
)


def archive_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Append every row of each unarchived file, valid or not, to its feed's archive.

    ``archived_files`` records each file with its row count and read error, if any.
    Rows from files with an unknown feed go to ``stray_archive``.
    """
    with warehouse.begin() as load:
        new_files = files.join(load.read(ARCHIVED_FILES), "file_id", "left_anti")
        rows = parse_report_files(new_files)
        rows = rows.select(
            *FILE_COLUMNS, "row_seq", build_payload_column(rows), "error"
        )
        entries = rows.unionByName(
            new_files.select(*FILE_COLUMNS), allowMissingColumns=True
        )
        entries = materialize(
            entries.withColumn("upload_date", utc_date("uploaded_at"))
        )
        file_stats = entries.groupBy(*FILE_COLUMNS, "upload_date").agg(
            count("row_seq").alias("row_count"), F.max("error").alias("error")
        )
        report_rows = entries.filter("row_seq IS NOT NULL")
        feed_name = col("feed")
        appends = {
            ARCHIVED_FILES: file_stats,
            UNKNOWN_FEED_ARCHIVE: report_rows.filter(
                ~feed_name.isin([feed.name for feed in FEEDS])
            ),
            **{
                feed.archive: report_rows.filter(feed_name == feed.name)
                for feed in FEEDS
            },
        }
        run_concurrently(
            load.spark, *(partial(load.append, *args) for args in appends.items())
        )


def rebuild(
    warehouse: Warehouse,
    rows: Mapping[Feed, DataFrame] | None = None,
    *,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Rebuild facts, KPIs and scores from archived report rows at the current exchange rates.

    ``rows`` defaults to the warehouse's own archive. Readers see the old tables until the rebuild
    commits. Tracking records are dropped for files and order loads that are no longer in the facts,
    so that their jobs reload them.
    """
    with warehouse.begin() as load:
        ingested = load.read(INGESTED_FILES)
        for tracking_table in (INGESTED_FILES, ORDER_LEDGER):
            load.parts.pop(tracking_table.name, None)
        if rows is None:
            if ARCHIVED_FILES.name not in load.parts:
                raise FileNotFoundError(
                    f"{warehouse.root} has no archive to rebuild from"
                )
            rows = {
                feed: parse_archive_rows(load.read(feed.archive), feed)
                for feed in FEEDS
            }
            archived = ingested.join(load.read(ARCHIVED_FILES), "file_id", "left_semi")
            load.replace(INGESTED_FILES, archived)

        def rebuild_feed(feed: Feed) -> DataFrame:
            validated = materialize(
                prepare_report_rows(rows[feed], feed, load.read(SHOPS), settings)
            )
            empty_facts = load.read(feed.facts, days=())
            load.replace(
                feed.facts, upsert_facts(empty_facts, filter_accepted(validated), feed)
            )
            return validated

        def rebuild_kpis() -> None:
            recompute_kpis(load, now=now, settings=settings)
            rescore(load, now=now, settings=settings)

        validated = run_concurrently(
            load.spark, *(partial(rebuild_feed, feed) for feed in rows)
        )
        run_concurrently(load.spark, rebuild_kpis, partial(quarantine, load, validated))


def split_raw_rows(
    raw: Mapping[Feed, DataFrame], path: str, strict: bool = False
) -> DataFrame:
    """Partition raw rows into ``outcome=accepted`` and ``outcome=quarantined`` under a new path.

    Both partitions are written in one pass and keep their payloads. Returns the quarantined rows
    with their ``reasons``. With ``strict``, a rejected row fails the job before any write.
    """
    feed_results = []
    for feed, rows in raw.items():
        report_rows = parse_raw_rows(rows, feed).withColumn("archived", col("payload"))
        validated = validate_report_rows(report_rows, feed)
        if strict:
            require_all_accepted(validated)
        with_raw_payload = validated.withColumn("payload", col("archived"))
        feed_results.append(
            with_raw_payload.select("feed", *feed.raw.columns, "reasons")
        )
    outcome = expr("if(reasons IS NULL, 'accepted', 'quarantined')")
    classified = reduce(DataFrame.union, feed_results).withColumn("outcome", outcome)
    classified.write.partitionBy("outcome").parquet(path)
    written = classified.sparkSession.read.schema(classified.schema).parquet(path)
    return written.filter("outcome = 'quarantined'").drop("outcome")
