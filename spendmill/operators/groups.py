"""Skew-resistant grouping, join and window helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    expr,
    lead,
    lit,
    max_by,
    row_number,
    stack,
    struct,
    unix_date,
)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_cols: Sequence[str],
    *aggs: Column,
) -> DataFrame:
    """Return ``order_by`` and ``value_cols`` from the latest row per key, plus ``aggs``.

    All values come from the row with the greatest ``order_by``, so a later null replaces an earlier
    value. Using an aggregate instead of a window reduces each task to one row per key before the
    shuffle.
    """
    latest = max_by(struct(order_by, *value_cols), order_by).alias("latest")
    grouped = df.groupBy(*keys).agg(latest, *aggs)
    return grouped.select(*keys, "latest.*", *grouped.columns[len(keys) + 1 :])


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back to ``df`` using null-safe equality on ``keys``.

    AQE only splits a skewed join key if both sides come directly from a shuffle, which an aggregate
    on the join key does not. Null-safe equality forces a separate shuffle of the aggregate.
    For the same reason, avoid chaining two of these joins directly on the same key.
    """
    renamed = agg_df.withColumnsRenamed({name: f"_{name}" for name in keys})
    join_condition = expr(" AND ".join(f"{name} <=> _{name}" for name in keys))
    return df.join(renamed, join_condition, how).drop(*(f"_{name}" for name in keys))


def with_group_totals(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add group-level aggregates to each row without shuffling an entire group to one task."""
    return join_aggregates(df, df.groupBy(*keys).agg(*aggs), keys)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their row number in ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the per-group
    limit within each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def calendar_window(keys: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a per-key range window from ``start`` to ``end`` days relative to the current row.

    Negative offsets are earlier dates. The input should have one row per key and ``date``, so that
    the number of dates bounds the partition size.
    """
    return Window.partitionBy(*keys).orderBy(unix_date("date")).rangeBetween(start, end)


def fill_calendar(
    daily_df: DataFrame, keys: Sequence[str], value_col: str, extra: Column | int = 0
) -> DataFrame:
    """Fill date gaps per key, from its first date until ``extra`` days after its last.

    Requires one row per key and ``date``. Missing dates get 0 in ``value_col``.
    """
    next_date = lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    gaps = daily_df.withColumn(
        "gap", coalesce(datediff(next_date, "date") - 1, lit(extra))
    )
    return gaps.withColumn("step", expr("explode(sequence(0, gap))")).selectExpr(
        *keys, "date + step AS date", f"if(step = 0, {value_col}, 0) AS {value_col}"
    )


def stack_columns(
    label_col: str, value_col: str, columns: Mapping[str, Column]
) -> Column:
    """Stack ``columns`` into one row per entry. Unlike ``unpivot``, this preserves partitioning."""
    stack_args = (
        arg for name, column in columns.items() for arg in (lit(name), column)
    )
    return stack(lit(len(columns)), *stack_args).alias(label_col, value_col)


def consecutive_dates_group_id(keys: Sequence[str]) -> Column:
    """Return a group ID for each run of consecutive dates within a key (gaps and islands).

    Requires one row per key and ``date``.
    """
    return date_sub(
        "date", row_number().over(Window.partitionBy(*keys).orderBy("date"))
    )
