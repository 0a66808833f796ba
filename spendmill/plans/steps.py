"""Load steps shared across jobs. Each writes only the rows that it changes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from spendmill.functions.dates import format_date_ranges, parse_date_ranges, date_filter
from spendmill.operators.groups import join_aggregates
from spendmill.operators.key_filter import KeyFilter
from spendmill.operators.kpis import get_kpi_dates, kpi_days
from spendmill.operators.merge import upsert_facts, with_audit_timestamps
from spendmill.operators.scores import with_score
from spendmill.operators.validate import filter_accepted, refused
from spendmill.session import run_concurrently, materialize
from spendmill.settings import DEFAULTS, Settings
from spendmill.sources.warehouse import Load
from spendmill.tables import (
    ADS,
    KPIS,
    ORDERS,
    QUARANTINE,
    RETRACTED_UPLOADS,
    SCORES,
    SHOP_DAY,
    UPLOAD_KEY,
    Feed,
    Table,
)

# Progress key for the dates whose KPIs lag behind the facts. If it is absent, all dates are stale.
STALE_DATES = "stale_kpi_dates"
# Maximum number of shop id ranges pushed down to a scan. The filter is exact for a few shops.
_SHOP_RANGES = 32


@dataclass(frozen=True)
class ChangeScope:
    """The ``shop_id`` and ``date`` pairs affected by a change, with bounds for pruning scans.

    ``shops`` is a SQL predicate that matches all affected shops and possibly others. ``count`` is
    the number of rows in ``shop_days``, including duplicates.
    """

    shop_days: DataFrame
    dates: set[date]
    shops: str
    count: int

    def __or__(self, other: ChangeScope) -> ChangeScope:
        shop_days = self.shop_days.union(other.shop_days)
        shops = f"{self.shops} OR {other.shops}"
        return ChangeScope(
            shop_days, self.dates | other.dates, shops, self.count + other.count
        )

    def around(self, load: Load, table: Table) -> DataFrame:
        """Read a table's rows within the date and shop bounds, without a join."""
        return load.read(table, self.dates).filter(self.shops)

    def near(self, load: Load, table: Table) -> DataFrame:
        """Read the affected shop days plus a few false positives. No other rows are shuffled."""
        key_filter = KeyFilter(self.shop_days.toDF("shop_id", table.day), self.count)
        return load.look_up(table, key_filter, self.dates).filter(self.shops)

    def rows(self, load: Load, table: Table) -> DataFrame:
        """Read a table's rows for exactly the affected shop days."""
        key = ["shop_id", table.day]
        return self.around(load, table).join(
            self.shop_days.toDF(*key).distinct(), key, "left_semi"
        )


def get_change_scope(rows: DataFrame, date_column: str) -> ChangeScope:
    """Return the shops and dates in ``rows``. Driver memory scales with dates, not row count."""
    shop_days = rows.select("shop_id", col(date_column).alias("date"))
    buckets = shop_days.groupBy(pmod(F.hash("shop_id"), lit(_SHOP_RANGES)))
    aggregates = [F.min("shop_id"), F.max("shop_id"), collect_set("date"), F.count("*")]
    bucket_stats = buckets.agg(*aggregates).collect()
    ranges: list[list[int]] = []
    for min_id, max_id in sorted(
        row[1:3] for row in bucket_stats if row[1] is not None
    ):
        if ranges and min_id <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], max_id)
        else:
            ranges.append([min_id, max_id])
    predicate = " OR ".join(
        f"shop_id >= {low} AND shop_id <= {high}" for low, high in ranges
    )
    dates = {day for row in bucket_stats for day in row[3]}
    return ChangeScope(
        shop_days, dates, predicate or "false", sum(row[4] for row in bucket_stats)
    )


def upsert_rows(load: Load, table: Table, rows: DataFrame) -> ChangeScope:
    """Upsert complete rows, one per key, replacing existing rows with the same key and date."""
    scope = get_change_scope(rows, table.day)
    load.patch(table, rows, scope.dates)
    return scope


def merge_keys(
    load: Load,
    table: Table,
    changes: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> ChangeScope:
    """Apply ``merge`` to the existing rows matching the keys in ``changes`` and upsert the result.

    If the date is not part of the key, a row whose date changes also affects its old partition.
    """
    scope = get_change_scope(changes, table.day)
    keys = changes.select(*table.key)
    candidates = _read_merge_candidates(load, table, changes, scope)
    existing = join_aggregates(candidates, keys.distinct(), table.key, "left_semi")
    if table.day in table.key:
        load.patch(table, merge(existing), scope.dates)
        return scope
    existing = materialize(existing, load.spark)
    scope |= get_change_scope(existing, table.day)
    load.patch(table, merge(existing), scope.dates, removed=existing)
    return scope


def merge_feed(load: Load, feed: Feed, changes: DataFrame) -> ChangeScope:
    """Upsert accepted rows into the feed's facts, shuffling them and the matching rows once."""
    table = feed.facts
    scope = get_change_scope(changes, feed.day)
    existing = _read_merge_candidates(load, table, changes, scope)
    merged = upsert_facts(existing, changes, feed, only_changed=True)
    deletes = None
    if scope.dates and table.day not in table.key:
        merged = materialize(merged, load.spark)
        moved = merged.filter(col("left_date") != col(table.day))
        deletes = moved.select(*table.key, col("left_date").alias(table.day))
        scope |= get_change_scope(deletes, table.day)
    load.patch(table, merged, scope.dates, removed=deletes)
    return scope


def exclude_retracted(load: Load, updates: DataFrame) -> DataFrame:
    """Filter out updates that belong to a retracted upload."""
    return updates.join(load.read(RETRACTED_UPLOADS), UPLOAD_KEY, "left_anti")


def quarantine(load: Load, checked: Iterable[DataFrame]) -> None:
    """Deduplicate and quarantine the rejected rows, with their reasons and payloads."""
    rows = reduce(DataFrame.union, map(refused, checked))
    upsert_rows(
        load,
        QUARANTINE,
        rows.dropDuplicates([*QUARANTINE.key, "shop_id", QUARANTINE.day]),
    )


def store_validated_rows(
    load: Load, checked: Mapping[Feed, DataFrame], *extra_rejected: DataFrame
) -> ChangeScope:
    """Merge each feed's accepted rows. Quarantine the rest, along with ``extra_rejected``."""
    merge_tasks = [
        partial(merge_feed, load, feed, filter_accepted(rows))
        for feed, rows in checked.items()
    ]
    quarantine_task = partial(quarantine, load, [*checked.values(), *extra_rejected])
    *scopes, _ = run_concurrently(load.spark, *merge_tasks, quarantine_task)
    return reduce(ChangeScope.__or__, scopes)


def recompute_kpis(
    load: Load,
    dates: Collection[date] | None = None,
    *,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Recompute every shop's KPIs from the facts for ``dates`` (default: all).

    KPI rows are deleted for days that no longer have any facts.
    """
    kpis = kpi_days(load.read(ADS, dates), load.read(ORDERS, dates), settings)
    load.replace(
        KPIS,
        with_audit_timestamps(kpis, load.read(KPIS, dates), _resolve_now(now)),
        dates,
    )
    if (stale := set() if dates is None else get_stale_dates(load)) is not None:
        load.progress[STALE_DATES] = format_date_ranges(stale.difference(dates or ()))


def get_stale_dates(load: Load) -> set[date] | None:
    """Return the dates with stale KPIs, or None if the KPI table has not been fully built yet."""
    serialized = load.progress.get(STALE_DATES)
    return None if serialized is None else set(parse_date_ranges(serialized))


def mark_dates_stale(load: Load, dates: Iterable[date]) -> None:
    """Record that the facts for ``dates`` have changed and their KPIs need recomputing."""
    if (stale := get_stale_dates(load)) is not None:
        load.progress[STALE_DATES] = format_date_ranges(stale.union(dates))


def read_kpi_dates(load: Load) -> DataFrame:
    """Read all KPI shop days from the small KPI table, scanning the facts only for stale dates."""
    stale = get_stale_dates(load)
    shop_days = get_kpi_dates(load.read(ADS, stale), load.read(ORDERS, stale))
    if stale is None:
        return shop_days
    return shop_days.union(
        load.read(KPIS).filter(~date_filter("date", stale)).select(*SHOP_DAY)
    )


def rescore(
    load: Load,
    dates: Collection[date] | None = None,
    *,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Recompute the scores from the KPI table for ``dates`` (default: all)."""
    scores = with_score(load.read(KPIS, dates), settings)
    load.replace(
        SCORES,
        with_audit_timestamps(scores, load.read(SCORES, dates), _resolve_now(now)),
        dates,
    )


def refresh_affected_days(
    load: Load,
    scope: ChangeScope,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Recompute and score the affected shop days from only their facts; delete days with none."""
    if not scope.dates:
        return
    shop_days = materialize(scope.shop_days.distinct(), load.spark)
    scope, now = ChangeScope(
        shop_days, scope.dates, scope.shops, shop_days.count()
    ), _resolve_now(now)
    kpis = kpi_days(scope.near(load, ADS), scope.near(load, ORDERS), settings)
    scored_kpis = materialize(
        with_score(kpis.join(shop_days, SHOP_DAY, "left_semi"), settings)
    )

    def write_table(table: Table) -> None:
        rows = with_audit_timestamps(scored_kpis, scope.around(load, table), now)
        load.patch(table, rows, scope.dates, removed=shop_days)

    run_concurrently(
        load.spark, partial(write_table, KPIS), partial(write_table, SCORES)
    )


def _read_merge_candidates(
    load: Load, table: Table, changes: DataFrame, scope: ChangeScope
) -> DataFrame:
    """Read the existing rows matching the keys in ``changes``, plus a few false positives."""
    key_filter = KeyFilter(changes.select(*table.key), scope.count)
    dates = scope.dates if table.day in table.key else None
    return load.look_up(table, key_filter, dates).filter(scope.shops)


def _resolve_now(now: datetime | None) -> datetime:
    return now or datetime.now(UTC)
