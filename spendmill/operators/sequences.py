"""Skew-resistant lag, lead and running totals over ordered groups of any size.

A window sorts each group in a single task. That is fine for a shop's daily rows, but updates per
order and orders per conversation are unbounded. ``apply_ordered_window`` therefore detects hot keys
first. Other keys use a plain window. Hot groups are range-partitioned into consecutive slices,
which are processed independently and then combined using one summary row per slice. Both paths
process every row and produce the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from spendmill.operators.groups import join_aggregates
from spendmill.session import materialize, get_parallelism

# Session config key for the row count above which a group is split into slices.
HOT_GROUP_SETTING = "spark.spendmill.hotGroupRows"
HOT_GROUP_ROWS = 30_000
ROWS_PER_SLICE = 2_000_000
# Expected sample size for a group at the threshold. Approximate group sizes are sufficient.
_SAMPLES_PER_HOT_GROUP = 100


@dataclass(frozen=True)
class OrderedWindow:
    """Window operations partitioned by ``key`` and sorted by ``order``."""

    key: Sequence[str]
    order: Sequence[str]

    def previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the preceding row; null on a group's first row."""
        return df.withColumn("previous", lag(struct(*columns)).over(self._window))

    def following(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``following``, a struct of the next row; null on a group's last row."""
        return df.withColumn("following", lead(struct(*columns)).over(self._window))

    def running_total(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the group's cumulative sum through the current row. ``value`` must not be null."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(name, F.sum(value).over(running_window))

    def mark_changes(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``changed``: true if a row is first in its group or differs from the previous row."""
        changed = ~struct(*columns).eqNullSafe(col("previous"))
        return (
            self.previous(df, *columns).withColumn("changed", changed).drop("previous")
        )

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows on the key and ordering columns."""
        return self.mark_changes(df, *self.order).filter("changed").drop("changed")

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(*self.order)


class SlicedWindow(OrderedWindow):
    """An ``OrderedWindow`` for rows whose ``slice`` ID is non-decreasing in each group's order."""

    def previous(self, df: DataFrame, *columns: str) -> DataFrame:
        last_row = max_by(struct(*columns), struct(*self.order))
        df = self._carry(df, last_row, lag("summary").over(self._across))
        df = self._within.previous(df, *columns)
        return df.withColumn("previous", coalesce("previous", "carried")).drop(
            "carried"
        )

    def following(self, df: DataFrame, *columns: str) -> DataFrame:
        first_row = min_by(struct(*columns), struct(*self.order))
        df = self._carry(df, first_row, lead("summary").over(self._across))
        df = self._within.following(df, *columns)
        return df.withColumn("following", coalesce("following", "carried")).drop(
            "carried"
        )

    def running_total(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        prior_total = F.sum("summary").over(self._across) - col("summary")
        df = self._within.running_total(
            self._carry(df, F.sum(value), prior_total), name, value
        )
        return df.withColumn(name, col(name) + col("carried")).drop("carried")

    @property
    def _within(self) -> OrderedWindow:
        return OrderedWindow([*self.key, "slice"], self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy("slice")

    def _carry(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        """Add ``carried``, computed for each slice from the other slices' ``summary`` aggregates."""
        df, keys = materialize(df), self._within.key
        summaries = df.groupBy(*keys).agg(summary_expr.alias("summary"))
        return df.join(summaries.select(*keys, carry_expr.alias("carried")), keys)


def apply_ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, OrderedWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``df``, passing it an ``OrderedWindow`` over each key's rows.

    Keys must not be null. Rows with equal ``keys`` and ``order_by`` values must be exact duplicates
    and are deduplicated first. The transform may add columns and drop rows, but must preserve its
    input columns. Detecting hot keys triggers a Spark job.
    """
    window = OrderedWindow(keys, order_by)
    hot_keys = _find_hot_groups(df, keys)
    (hot_row_count,) = hot_keys.agg(F.sum("size")).first()
    if not hot_row_count:
        return transform(window.without_copies(df), window)
    # Materialize so that both branches see the same hot keys, even if a task is retried.
    hot_keys = materialize(hot_keys.select(*keys))
    num_slices = max(
        get_parallelism(df.sparkSession), math.ceil(hot_row_count / ROWS_PER_SLICE)
    )
    partitioned = (
        join_aggregates(df, hot_keys, keys, "left_semi")
        .distinct()
        .repartitionByRange(num_slices, *keys, *order_by)
    )
    hot_df = transform(
        partitioned.withColumn("slice", spark_partition_id()),
        SlicedWindow(keys, order_by),
    )
    regular_df = transform(
        window.without_copies(join_aggregates(df, hot_keys, keys, "left_anti")), window
    )
    return regular_df.unionByName(hot_df.drop("slice"))


def _find_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return hot keys with an estimated ``size``. Sampling error affects only performance."""
    threshold = int(df.sparkSession.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / threshold)
    sampled = df.select(*keys).sample(fraction, seed=0).groupBy(*keys)
    return sampled.agg((count("*") / fraction).alias("size")).filter(
        col("size") > threshold
    )
