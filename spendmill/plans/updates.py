"""Jobs that merge already normalised data: updates, JSON batches and the alert log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from spendmill.operators.alerts import current_alerts
from spendmill.operators.groups import join_aggregates
from spendmill.operators.key_filter import KeyFilter
from spendmill.operators.merge import upsert_facts
from spendmill.operators.normalize import fill_optional_key_columns
from spendmill.operators.validate import (
    filter_accepted,
    validate_updates,
    find_rejected_batches,
)
from spendmill.plans import steps
from spendmill.session import run_concurrently, materialize
from spendmill.settings import DEFAULTS, Settings
from spendmill.sources.json_batches import expand_batches
from spendmill.sources.reports import with_origin
from spendmill.sources.warehouse import Load, Warehouse
from spendmill.tables import (
    ALERTS,
    MERGED_ALERT_IDS,
    RETRACTED_UPLOADS,
    UPLOAD_KEY,
    Feed,
)


def merge_updates(
    warehouse: Warehouse,
    updates: Mapping[Feed, DataFrame],
    *,
    refresh: bool = True,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> steps.ChangeScope:
    """Upsert updates into the fact tables; if ``refresh``, recompute affected KPIs and scores."""
    with warehouse.begin() as load:
        scope = store_updates(load, updates)
        if refresh:
            steps.refresh_affected_days(load, scope, now, settings)
        else:
            steps.mark_dates_stale(load, scope.dates)
    return scope


def store_updates(load: Load, updates: Mapping[Feed, DataFrame]) -> steps.ChangeScope:
    """Validate and merge each feed's updates, excluding rows from retracted uploads."""
    validated = {
        feed: validate_updates(steps.exclude_retracted(load, df), feed)
        for feed, df in updates.items()
    }
    return steps.store_validated_rows(load, validated)


def unpack_batches(warehouse: Warehouse, batches: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's JSON batches into typed rows, quarantining batches with malformed bodies."""
    records = materialize(expand_batches(batches, feed))
    malformed = records.filter("unreadable").selectExpr(
        "batch_id", "'unreadable_body' reasons"
    )
    with warehouse.begin() as load:
        _quarantine_batches(load, batches, malformed)
    return records.filter("NOT unreadable").drop("unreadable")


def apply_batches(
    warehouse: Warehouse,
    batches: DataFrame,
    feed: Feed,
    *,
    refresh: bool = True,
    settings: Settings = DEFAULTS,
) -> steps.ChangeScope:
    """Merge each JSON batch atomically; one invalid row quarantines the whole batch."""
    records = materialize(expand_batches(batches, feed))
    rejections = materialize(find_rejected_batches(records, feed))
    valid_records = join_aggregates(records, rejections, ["batch_id"], "left_anti")
    updates = with_origin(
        fill_optional_key_columns(valid_records, feed), "batch", "batch_id", "row_seq"
    )
    updates = updates.withColumnRenamed("sent_at", "uploaded_at")
    with warehouse.begin() as load:
        scope, _ = run_concurrently(
            load.spark,
            lambda: steps.merge_feed(load, feed, updates),
            lambda: _quarantine_batches(load, batches, rejections),
        )
        if refresh:
            steps.refresh_affected_days(load, scope, settings=settings)
        else:
            steps.mark_dates_stale(load, scope.dates)
    return scope


def merge_alert_log(warehouse: Warehouse, alert_log: DataFrame, loads: int = 1) -> None:
    """Upsert unprocessed alert log entries into the alerts table.

    Merged alert IDs are persisted, so subsets of the log can be supplied or replayed in any order
    and each entry is counted exactly once. Use ``loads`` to split a large backlog across commits.
    """
    for bucket in range(loads):
        with warehouse.begin() as load:
            bucket_entries = alert_log.filter(
                pmod(F.hash("alert_id"), lit(loads)) == bucket
            )
            merged_ids = steps.get_change_scope(bucket_entries, "date").around(
                load, MERGED_ALERT_IDS
            )
            new_entries = bucket_entries.join(merged_ids, "alert_id", "left_anti")
            run_concurrently(
                load.spark,
                partial(
                    steps.merge_keys,
                    load,
                    ALERTS,
                    new_entries,
                    partial(current_alerts, new_entries),
                ),
                partial(steps.upsert_rows, load, MERGED_ALERT_IDS, new_entries),
            )


def retract_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    original_facts: Mapping[Feed, DataFrame],
    updates: Mapping[Feed, DataFrame],
    *,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> steps.ChangeScope:
    """Roll back ``uploads``, identified by shop and upload ID, and recompute KPIs and scores.

    ``updates`` holds all merged updates, and ``original_facts`` the facts before they were applied.
    Each affected key reverts to its latest remaining update, falls back to its original row, or is
    deleted if neither exists. Keys since overwritten by a file or batch are unchanged. Retractions
    are persisted, so they still apply after later retractions or if the rows are redelivered.
    """
    uploads = materialize(uploads.select(*UPLOAD_KEY).distinct())
    upload_filter = KeyFilter.of(RETRACTED_UPLOADS.conform(uploads))
    with warehouse.begin() as load:
        load.replace(
            RETRACTED_UPLOADS, load.read(RETRACTED_UPLOADS).union(uploads).distinct()
        )

        def roll_back_feed(feed: Feed) -> steps.ChangeScope:
            key_columns = feed.facts.key
            valid_updates = filter_accepted(validate_updates(updates[feed], feed))
            retracted_updates = upload_filter(valid_updates).join(
                uploads, UPLOAD_KEY, "left_semi"
            )
            affected_keys = materialize(
                retracted_updates.select(*key_columns).distinct()
            )
            key_filter = KeyFilter.of(affected_keys)
            updated_rows = load.look_up(feed.facts, key_filter).filter(
                "source = 'update'"
            )
            rows_to_revert = materialize(
                updated_rows.join(affected_keys, key_columns, "left_semi")
            )
            remaining = steps.exclude_retracted(load, key_filter(valid_updates)).join(
                rows_to_revert, key_columns, "left_semi"
            )
            original_rows = key_filter(original_facts[feed]).join(
                rows_to_revert, key_columns, "left_semi"
            )
            restored_rows = materialize(upsert_facts(original_rows, remaining, feed))
            scope = steps.get_change_scope(
                rows_to_revert.unionByName(restored_rows), feed.day
            )
            load.patch(feed.facts, restored_rows, scope.dates, removed=rows_to_revert)
            return scope

        feed_scopes = run_concurrently(
            load.spark, *(partial(roll_back_feed, feed) for feed in updates)
        )
        scope = reduce(steps.ChangeScope.__or__, feed_scopes)
        steps.refresh_affected_days(load, scope, now, settings)
    return scope


def _quarantine_batches(load: Load, batches: DataFrame, rejections: DataFrame) -> None:
    rejected_batches = with_origin(
        batches.join(rejections, "batch_id"), "batch", "batch_id"
    )
    quarantine_columns = {
        "upload_id": lit(None),
        "uploaded_at": col("sent_at"),
        "payload": col("body"),
    }
    steps.quarantine(load, [rejected_batches.withColumns(quarantine_columns)])
