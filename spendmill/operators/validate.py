"""Row-level validation. An invalid row is quarantined without blocking the other rows.

A validated row has a ``reasons`` column, which is null if the row is accepted. A rejected row also
keeps its ``payload``, so that it can be corrected and resubmitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from spendmill.functions.cells import is_non_empty, json_object
from spendmill.functions.dates import utc_date
from spendmill.functions.numbers import is_whole
from spendmill.operators.normalize import (
    convert_to_bdt,
    fill_optional_key_columns,
    with_campaign_level_metrics,
    parse_ads,
    parse_orders,
)
from spendmill.settings import DEFAULTS, Settings
from spendmill.sources.reports import build_payload_column, with_origin
from spendmill.tables import (
    ADS_FEED,
    FEEDS,
    ORIGIN_COLUMNS,
    QUARANTINE,
    UPLOAD_KEY,
    Feed,
)

CHECK_COLUMNS = [
    "feed",
    *UPLOAD_KEY,
    "uploaded_at",
    *ORIGIN_COLUMNS,
    "reasons",
    "payload",
]
UNREADABLE_FILE = "unreadable_file"
UNRECOGNISED_FILE = "unrecognised_file"


class RejectedRowsError(ValueError):
    """Raised when a row fails validation in strict mode."""


def validate_report_rows(
    rows: DataFrame, feed: Feed, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse a feed's report rows and annotate each with all of its rejection reasons."""
    parsed = parse_ads(rows, settings) if feed is ADS_FEED else parse_orders(rows)
    checks = {
        "missing_key": ~is_non_empty(feed.identity),
        "missing_date": isnull("date_text"),
        "bad_date": isnotnull("date_text") & isnull(feed.day),
    }
    if feed is ADS_FEED:
        checks["bad_impressions"] = ~is_whole(col("impressions"))
    is_unreadable = isnotnull("error")
    reasons = when(is_unreadable, UNREADABLE_FILE).otherwise(
        concat_rejection_reasons(checks)
    )
    payload = when(is_unreadable, json_object("error")).otherwise(
        build_payload_column(rows)
    )
    return _with_validation_result(parsed, feed, reasons, payload)


def reject_unreadable_files(rows: DataFrame) -> DataFrame:
    """Return one rejected row for each file that has an ``error`` in a reader's output."""
    files = with_origin(rows.filter("error IS NOT NULL"), "file", "file_id")
    return files.withColumns(
        {"reasons": lit(UNREADABLE_FILE), "payload": json_object("error")}
    )


def reject_unrecognised_files(files: DataFrame) -> DataFrame:
    """Return one rejected row for each file that matches no feed, including misnamed files."""
    is_known_feed = coalesce("feed", lit("")).isin([feed.name for feed in FEEDS])
    unrecognised = with_origin(files.filter(~is_known_feed), "file", "file_id")
    rejection_columns = {
        "reasons": lit(UNRECOGNISED_FILE),
        "payload": json_object("source_file"),
    }
    return unrecognised.withColumns(rejection_columns)


def prepare_report_rows(
    rows: DataFrame, feed: Feed, shops: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate a feed's report rows and select the columns needed for facts and receipts."""
    validated = validate_report_rows(rows, feed, settings)
    if feed is ADS_FEED:
        validated = with_campaign_level_metrics(
            convert_to_bdt(validated, shops, settings)
        )
    casts = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in feed.fields.items()
    )
    return validated.selectExpr(*CHECK_COLUMNS, "date_text", *casts)


def validate_updates(updates: DataFrame, feed: Feed) -> DataFrame:
    """Validate already normalised updates, which are sequenced by ``row_id``."""
    reasons = concat_rejection_reasons(missing_field_checks(feed))
    validated = _with_validation_result(
        updates, feed, reasons, json_object(*feed.fields)
    )
    return with_origin(fill_optional_key_columns(validated, feed), "update", "row_id")


def filter_valid_updates(updates: DataFrame, feed: Feed) -> DataFrame:
    """Return the updates that ``validate_updates`` accepts, using predicate pushdown."""
    valid = updates.filter((col(feed.identity) != "") & isnotnull(feed.day))
    return fill_optional_key_columns(valid, feed)


def find_rejected_batches(elements: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``batch_id`` and all ``reasons`` for each invalid exploded JSON batch."""
    checks = {
        "missing_key": ~is_non_empty(feed.identity),
        "missing_date": isnull(feed.day) & ~array_contains("failed_columns", feed.day),
    }
    row_errors = concat(
        array(*(when(condition, reason) for reason, condition in checks.items())),
        expr("transform(failed_columns, name -> 'bad_' || name)"),
    )
    errors = when(col("unreadable"), array(lit("unreadable_body"))).otherwise(
        row_errors
    )
    reasons = elements.select(
        "batch_id", explode_outer(errors).alias("reason")
    ).dropna()
    joined_reasons = array_join(array_sort(collect_set("reason")), ",")
    return reasons.groupBy("batch_id").agg(joined_reasons.alias("reasons"))


def missing_field_checks(feed: Feed) -> dict[str, Column]:
    """Return the required-field checks for normalised rows, keyed by rejection reason."""
    return {
        "missing_key": ~is_non_empty(feed.identity),
        "missing_date": isnull(feed.day),
    }


def concat_rejection_reasons(checks: dict[str, Column]) -> Column:
    """Return the comma-separated names of the failed checks, or null if none failed."""
    reasons = (when(condition, reason) for reason, condition in checks.items())
    return nullif(concat_ws(",", *reasons), lit(""))


def filter_accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return checked.filter("reasons IS NULL")


def refused(checked: DataFrame) -> DataFrame:
    """Return the rows that failed validation, conformed to the quarantine schema."""
    rows = checked.filter("reasons IS NOT NULL").withColumn(
        "upload_date", utc_date("uploaded_at")
    )
    return QUARANTINE.conform(rows)


def require_all_accepted(checked: DataFrame) -> None:
    """Raise ``RejectedRowsError``, identifying one invalid row, if any row is rejected."""
    row = refused(checked).select("feed", *ORIGIN_COLUMNS, "reasons").first()
    if row:
        location = f"{row.source} {row.source_id}, row {row.source_row}"
        raise RejectedRowsError(
            f"The {row.feed} feed has bad rows; {location}: {row.reasons}"
        )


def _with_validation_result(
    rows: DataFrame, feed: Feed, reasons: Column, payload: Column
) -> DataFrame:
    validated = rows.withColumns({"feed": lit(feed.name), "reasons": reasons})
    return validated.withColumn("payload", when(isnotnull("reasons"), payload))
