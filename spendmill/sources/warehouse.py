"""Parquet tables under a root directory, updated atomically one load at a time.

Overwriting Parquet in place is not atomic, cannot clear a date and loses data if the job fails.
Instead, a load writes its changes to new directories and then publishes a small commit file that
lists each table's directories. Readers use the latest commit, so they never see a partial load,
and a failed load has no effect.

A load either overwrites entire dates or writes only its changed rows as a patch, which is merged
by key on read. Patches are compacted once their number exceeds a threshold.

Files are never overwritten or deleted. A warehouse should have only one writer at a time.
"""

from __future__ import annotations

import json
import math
import secrets
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, rank, row_number

from spendmill.functions.dates import (
    date_filter_sql,
    format_date_ranges,
    parse_date_ranges,
)
from spendmill.operators.groups import join_aggregates, top_per_group
from spendmill.operators.key_filter import KeyFilter
from spendmill.session import get_parallelism
from spendmill.sources.folders import Folder
from spendmill.tables import Table

COMMITS = "_commits"
MAX_PATCHES = 32
# A load spanning about this many days uses all tasks and limits each file to a few days.
_TASKS_PER_SHOP_GROUP = 16
# Sorted rows compress so well that default-sized row groups would prevent splitting and skipping.
_ROWS_PER_GROUP = 150_000


class ConcurrentLoadError(RuntimeError):
    """Another load was committed after this one began. The job is safe to retry."""


@dataclass(frozen=True)
class Part:
    """A table's data directory, with the dates it contains (if known) and those since overwritten.

    Rows store their ``part_id`` so that a single scan can read all parts. External data registered
    with ``Load.adopt`` has no ``part_id``.
    """

    path: str
    part_id: int | None = None
    days: frozenset[date] | None = None
    rewritten: frozenset[date] = frozenset()
    is_patch: bool = False

    def current_days(
        self, requested_days: Collection[date] | None
    ) -> frozenset[date] | None:
        """Return the requested dates that may have current rows here. None means any date."""
        day_sets = [
            frozenset(days) for days in (self.days, requested_days) if days is not None
        ]
        return frozenset.intersection(*day_sets) - self.rewritten if day_sets else None

    def serves(self, requested_days: Collection[date] | None) -> bool:
        """Return whether this part must be scanned for ``requested_days``."""
        return self.current_days(requested_days) != frozenset()

    def condition(self, date_col: str, requested_days: Collection[date] | None) -> str:
        """Build a SQL predicate matching this part's current rows for ``requested_days``."""
        days = self.current_days(requested_days)
        not_rewritten = f"NOT {date_filter_sql(date_col, self.rewritten)}"
        predicate = not_rewritten if days is None else date_filter_sql(date_col, days)
        return (
            predicate
            if self.part_id is None
            else f"part_id = {self.part_id} AND {predicate}"
        )

    def without(self, days: frozenset[date]) -> Part:
        """Return a copy that excludes ``days``, which were rewritten to another part."""
        if self.days is None:
            return replace(self, rewritten=self.rewritten | days)
        return replace(self, days=self.days - days)

    def to_json(self) -> dict[str, Any]:
        """Serialize this part as a commit file entry."""
        days = None if self.days is None else format_date_ranges(self.days)
        return asdict(self) | {
            "days": days,
            "rewritten": format_date_ranges(self.rewritten),
        }

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> Part:
        """Deserialize a part from a commit file entry."""
        days = None if entry["days"] is None else parse_date_ranges(entry["days"])
        return cls(
            **entry | {"days": days, "rewritten": parse_date_ranges(entry["rewritten"])}
        )


class Warehouse:
    """The tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._commits = Folder(spark, f"{root}/{COMMITS}")
        self.root = self._commits.uri.removesuffix(f"/{COMMITS}")
        self._version = 0

    def begin(self) -> Load:
        """Start a load from the latest commit. As a context manager, it commits on success."""
        version = self._newest_version()
        commit = (
            json.loads(self._commits.read_text(_commit_name(version)))
            if version
            else {}
        )
        parts = {
            name: [Part.from_json(entry) for entry in entries]
            for name, entries in commit.get("tables", {}).items()
        }
        return Load(self, version + 1, parts, commit.get("progress", {}))

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a table as of the latest commit, optionally filtered to ``days``."""
        return self.begin().read(table, days)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest commit, for retention cleanup."""
        referenced = {
            part.path for parts in self.begin().parts.values() for part in parts
        }
        return [
            path
            for table in Folder(self.spark, self.root).names()
            for name in Folder(self.spark, f"{self.root}/{table}").names()
            if name.startswith("load-")
            and (path := f"{self.root}/{table}/{name}") not in referenced
        ]

    def commit(self, load: Load) -> None:
        """Atomically publish a load's writes and progress metadata."""
        tables = {
            name: [part.to_json() for part in parts]
            for name, parts in load.parts.items()
        }
        commit_json = json.dumps({"tables": tables, "progress": load.progress})
        try:
            self._commits.publish_text(_commit_name(load.version), commit_json)
        except FileExistsError as error:
            raise ConcurrentLoadError(f"{self.root} changed during the load") from error

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are consecutive, so there is no need to list all commits.
        """
        step = 1
        while step:
            if self._commits.has(_commit_name(self._version + step)):
                self._version += step
                step *= 2
            else:
                step //= 2
        return self._version


@dataclass
class Load:
    """An atomic multi-table transaction that can read its own writes.

    ``progress`` holds small JSON values that jobs use as checkpoints. Different tables may be
    written from different threads.
    """

    warehouse: Warehouse
    version: int
    parts: dict[str, list[Part]]
    progress: dict[str, Any]

    def __enter__(self) -> Load:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self.warehouse.commit(self)

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``days``. An unwritten table reads as empty."""
        parts = [part for part in self.parts.get(table.name, []) if part.serves(days)]
        df = self._scan(table, [part for part in parts if not part.is_patch], days)
        if patches := [part for part in parts if part.is_patch]:
            patch_df = self._scan(table, patches, days)
            df = join_aggregates(
                df, patch_df.select(*table.placed_key), table.placed_key, "left_anti"
            )
            if len(patches) > 1:
                patch_df = _get_latest_patch_entries(table, patch_df, patches)
            df = df.unionByName(
                patch_df.filter("NOT is_removal"), allowMissingColumns=True
            )
        return df.selectExpr(*table.columns)

    def look_up(
        self, table: Table, key_filter: KeyFilter, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the rows of ``read`` that match a filter on any of the key and date columns.

        Only matching rows are shuffled, once and by the table's key, so a subsequent join on that
        key does not shuffle them again.
        """
        parts = [part for part in self.parts.get(table.name, []) if part.serves(days)]
        df = key_filter(self._scan(table, parts, days))
        if patches := [part for part in parts if part.is_patch]:
            versions_df = df.withColumn("turn", _patch_sequence(patches)).repartition(
                *table.key
            )
            version_window = Window.partitionBy(*table.placed_key).orderBy(desc("turn"))
            is_current = rank().over(version_window) == 1
            if len(patches) > 1:
                is_current &= (col("turn") == 0) | (
                    row_number().over(version_window) == 1
                )
            flagged_df = versions_df.withColumn("is_current", is_current)
            df = flagged_df.filter("is_current AND is_removal IS NOT TRUE")
        return df.selectExpr(*table.columns)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as the table's contents without copying or changing it."""
        self.parts[table.name] = [Part(Folder(self.spark, path).uri)]

    def append(
        self, table: Table, df: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Append to a table that is never patched. If given, ``days`` must cover every row."""
        self._add(table, self._write(table, _cluster(table, table.conform(df)), days))

    def patch(
        self,
        table: Table,
        df: DataFrame,
        days: Collection[date],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key and date, and delete the ``removed`` rows that are not upserted.

        ``days`` must cover the dates in both inputs. No other rows are read or written.
        """
        if not days:
            return
        patch_df = table.conform(df).selectExpr("*", "false AS is_removal")
        if removed is not None:
            tombstones_df = removed.selectExpr(*table.placed_key, "true AS is_removal")
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add(table, replace(self._write(table, patch_df, days), is_patch=True))
        if sum(part.is_patch for part in self.parts[table.name]) > MAX_PATCHES:
            self.fold_patches(table)

    def fold_patches(self, table: Table) -> None:
        """Compact patches by rewriting the affected dates, so that reads no longer need a join."""
        patches = [part for part in self.parts.get(table.name, []) if part.is_patch]
        if days := frozenset().union(*(part.days for part in patches)):
            self.replace(table, self.read(table, days), days)

    def replace(
        self, table: Table, df: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Overwrite ``days`` with ``df``, or the entire table if ``days`` is None."""
        df = _cluster(table, table.conform(df))
        if days is None:
            self.parts[table.name] = [self._write(table, df, None)]
        elif days:
            new_part = self._write(
                table, df.filter(date_filter_sql(table.day, days)), days
            )
            old_parts = (
                part.without(new_part.days) for part in self.parts.get(table.name, [])
            )
            self.parts[table.name] = [
                *(part for part in old_parts if part.serves(None)),
                new_part,
            ]

    def _add(self, table: Table, part: Part) -> None:
        self.parts[table.name] = [*self.parts.get(table.name, []), part]

    def _scan(
        self, table: Table, parts: list[Part], days: Collection[date] | None
    ) -> DataFrame:
        if not parts:
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) {name}" for name, dtype in table.columns.items()
            )
            return self.spark.sql(f"SELECT {nulls} LIMIT 0")

        def scan_group(group: list[Part]) -> DataFrame:
            reader = self.spark.read.schema(
                f"{table.schema}, part_id bigint, is_removal boolean"
            )
            predicate = " OR ".join(part.condition(table.day, days) for part in group)
            return reader.parquet(*(part.path for part in group)).filter(predicate)

        parts_by_origin = groupby(parts, key=lambda part: part.part_id is None)
        return reduce(
            DataFrame.union, (scan_group(list(group)) for _, group in parts_by_origin)
        )

    def _write(
        self, table: Table, df: DataFrame, days: Collection[date] | None
    ) -> Part:
        part_id = secrets.randbits(63)
        path = f"{self.warehouse.root}/{table.name}/load-{self.version}-{part_id}"
        sorted_df = df.sortWithinPartitions(*filter(None, [table.day, "shop_id"]))
        output_df = sorted_df.selectExpr("*", f"{part_id}L AS part_id")
        output_df.write.option(
            "parquet.block.row.count.limit", _ROWS_PER_GROUP
        ).parquet(path)
        return Part(path, part_id, None if days is None else frozenset(days))


def _patch_sequence(patches: list[Part]) -> Column:
    """Return a sequence number ordered by patch, then deletes before upserts. Base rows get 0."""
    part_ids = ", ".join(f"{part.part_id}L" for part in patches)
    return expr(
        f"coalesce(2 * array_position(array({part_ids}), part_id) - int(is_removal), 0)"
    )


def _get_latest_patch_entries(
    table: Table, patch_df: DataFrame, patches: list[Part]
) -> DataFrame:
    """Return the latest patch entry per key and date. Within a patch, upserts override deletes."""
    sequenced_df = patch_df.withColumn("turn", _patch_sequence(patches))
    return top_per_group(sequenced_df, table.placed_key, [desc("turn")], 1)


def _cluster(table: Table, df: DataFrame) -> DataFrame:
    """Cluster rows by date and shop for data skipping on date and partial aggregation by shop.

    Rebalancing splits high-volume dates across files and coalesces low-volume ones.
    """
    num_groups = math.ceil(get_parallelism(df.sparkSession) / _TASKS_PER_SHOP_GROUP)
    bucketed_df = df.selectExpr("*", f"pmod(hash(shop_id), {num_groups}) AS shop_group")
    return bucketed_df.hint("rebalance", *filter(None, [table.day, "shop_group"])).drop(
        "shop_group"
    )


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"
