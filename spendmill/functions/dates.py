"""Report date parsing and calendar helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    regexp_replace,
    substring,
    trunc,
    unix_seconds,
    when,
)

# Spreadsheets store dates as the number of days since this epoch.
SERIAL_EPOCH = date(1899, 12, 30)
SECONDS_PER_DAY = 86_400

_RANGES_PER_FILTER = 8


def parse_report_date(text: Column) -> Column:
    """Parse ``2024-03-01`` (ignoring any time suffix), ``3/1/2024`` or the serial date ``45352``.

    Return null for other formats and for invalid dates, including those in year 0.
    """
    iso_pattern = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"
    month_first_pattern = r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
    return (
        when(text.rlike(iso_pattern), substring(text, 1, 10).try_cast("date"))
        .when(
            text.rlike(month_first_pattern),
            regexp_replace(text, month_first_pattern, "$3-$1-$2").try_cast("date"),
        )
        .when(
            text.rlike(r"^\d{5}\z"),
            date_add(date_literal(SERIAL_EPOCH), text.try_cast("int")),
        )
    )


def date_literal(day: date) -> Column:
    """Return a date literal column, avoiding the JVM time zone conversion that ``lit`` performs."""
    return expr(f"DATE '{day.isoformat()}'")


def group_consecutive_dates(days: Iterable[date]) -> list[list[date]]:
    """Deduplicate and sort dates, then group them into runs of consecutive days."""
    indexed_days = enumerate(sorted(set(days)))
    runs = groupby(indexed_days, key=lambda entry: entry[1].toordinal() - entry[0])
    return [[day for _, day in run] for _, run in runs]


def format_date_ranges(days: Iterable[date]) -> list[str]:
    """Format dates as ISO strings, collapsing consecutive days into ``first/last`` ranges."""
    return [
        f"{run[0]}/{run[-1]}" if len(run) > 1 else str(run[0])
        for run in group_consecutive_dates(days)
    ]


def parse_date_ranges(intervals: Iterable[str]) -> frozenset[date]:
    """Expand the output of ``format_date_ranges`` into a set of dates."""
    endpoints = (
        [date.fromisoformat(part) for part in interval.split("/")]
        for interval in intervals
    )
    return frozenset(
        day for bounds in endpoints for day in date_range(bounds[0], bounds[-1])
    )


def date_filter_sql(column: str, days: Iterable[date]) -> str:
    """Build a SQL predicate matching ``days`` that can be pushed down to the Parquet scan."""
    runs = sorted(group_consecutive_dates(days), key=len, reverse=True)
    ranges = [run for run in runs[:_RANGES_PER_FILTER] if len(run) > 2]
    predicates = [
        f"{column} >= DATE '{run[0]}' AND {column} <= DATE '{run[-1]}'"
        for run in ranges
    ]
    if in_list := ", ".join(
        f"DATE '{day}'" for run in runs[len(ranges) :] for day in run
    ):
        predicates.append(f"{column} IN ({in_list})")
    return f"({' OR '.join(predicates)})" if predicates else "false"


def date_filter(column: str, days: Iterable[date]) -> Column:
    """Return the ``date_filter_sql`` predicate as a column."""
    return expr(date_filter_sql(column, days))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's week, aliased as ``week_start``."""
    return trunc(day, "week").alias("week_start")


def days_spanned(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return (datediff(end, start) + 1).cast("bigint")


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]
