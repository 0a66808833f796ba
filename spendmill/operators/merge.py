"""Keyed upserts that merge restated rows into stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lit,
    max_by,
    min_by,
    struct,
)

from spendmill.tables import ORIGIN_COLUMNS, SHOP_DAY, Feed

_KEEP_STORED_CONDITION = """new IS NULL OR source IS NOT NULL AND if(source = new.source,
    (source_id, source_row) > (new.source_id, new.source_row),
    (updated_at, source) > (new.updated_at, new.source))"""


def upsert_facts(
    stored: DataFrame, changes: DataFrame, feed: Feed, *, only_changed: bool = False
) -> DataFrame:
    """Upsert a feed's accepted rows into its stored facts.

    The latest row per key overwrites all values, including with nulls, and sets ``updated_at`` even
    if nothing changed. ``inserted_at`` is set once, by the key's first row. Stored rows track their
    lineage and are never overwritten by older rows, so loads are idempotent and order-independent.
    Recency is determined by ID within a source and by upload time across sources. Rows without
    lineage, such as adopted rows, are always overwritten.

    With ``only_changed``, unchanged rows are omitted, and the remaining rows include ``left_date``,
    the date they were previously stored under, if any.
    """
    latest = _get_latest_changes(changes, feed)
    if not only_changed:
        return _resolve_conflicts(stored.join(latest, feed.facts.key, "full"), feed)
    joined = latest.join(
        stored.withColumn("left_date", col(feed.day)), feed.facts.key, "left"
    )
    changed = joined.filter(
        f"({_KEEP_STORED_CONDITION}) IS NOT TRUE OR inserted_at IS NULL"
    )
    return _resolve_conflicts(changed, feed, "left_date")


def upsert_in_steps(
    stored: DataFrame, changes: DataFrame, feed: Feed, step_col: str
) -> DataFrame:
    """Return the rows ``upsert_facts`` would write if run once per ``step_col`` value, in order.

    Each window partition holds one row per step that changes the key.
    """
    window = Window.partitionBy(*feed.facts.key).orderBy(step_col)
    cumulative = _get_latest_changes(changes, feed, step_col).withColumns(
        {
            "new": max_by("new", struct("new.source_id", "new.source_row")).over(
                window
            ),
            "first_upload": first("first_upload").over(window),
        }
    )
    return _resolve_conflicts(
        cumulative.join(stored, feed.facts.key, "left"), feed, step_col
    )


def with_audit_timestamps(df: DataFrame, stored: DataFrame, now: datetime) -> DataFrame:
    """Set audit timestamps to ``now``, preserving ``inserted_at`` for shop days in ``stored``."""
    joined = df.drop("inserted_at").join(
        stored.select(*SHOP_DAY, "inserted_at"), SHOP_DAY, "left"
    )
    audit_cols = {
        "inserted_at": coalesce("inserted_at", lit(now)),
        "updated_at": lit(now),
    }
    return joined.withColumns(audit_cols)


def _update_columns(feed: Feed) -> list[str]:
    return [*feed.values, "updated_at", *ORIGIN_COLUMNS]


def _get_latest_changes(changes: DataFrame, feed: Feed, *step_cols: str) -> DataFrame:
    source_position = struct("source_id", "source_row")
    timestamped = changes.withColumn("updated_at", col("uploaded_at"))
    return timestamped.groupBy(*feed.facts.key, *step_cols).agg(
        max_by(struct(*_update_columns(feed)), source_position).alias("new"),
        min_by("uploaded_at", source_position).alias("first_upload"),
    )


def _resolve_conflicts(
    joined: DataFrame, feed: Feed, *passthrough_cols: str
) -> DataFrame:
    return joined.withColumn("keeps_stored", expr(_KEEP_STORED_CONDITION)).selectExpr(
        *feed.facts.key,
        *passthrough_cols,
        *(
            f"if(keeps_stored, {name}, new.{name}) AS {name}"
            for name in _update_columns(feed)
        ),
        "coalesce(inserted_at, first_upload) AS inserted_at",
    )
