"""Shared table definitions: schemas, primary keys and date partition columns.

Tables hold data for all shops, so names and order ids are scoped to a ``shop_id``. Dates are the
shops' own report dates and are never converted between time zones; timestamps are instants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendmill.headers import AD_HEADERS, ORDER_HEADERS, all_headers

MONEY = "decimal(18,4)"
TOTAL = "decimal(28,4)"

SHOP_DAY = ["shop_id", "date"]
SHOP_WEEK = ["shop_id", "week_start"]
CAMPAIGN = ["shop_id", "campaign_name"]
AD = [*CAMPAIGN, "adset_name", "ad_name"]
AD_KEY = ["shop_id", "date", "campaign_name", "adset_name", "ad_name", "delivery_level"]
ORDER_KEY = ["shop_id", "order_id"]
UPLOAD_KEY = ["shop_id", "upload_id"]
ALERT_KEY = [*SHOP_DAY, "entity_level", "entity_id", "rule_id"]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered column types, primary key and date partition column."""

    name: str
    columns: dict[str, str]
    key: list[str]
    day: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def placed_key(self) -> list[str]:
        """The primary key columns plus the partition column, if not already included."""
        return self.key if self.day in (None, *self.key) else [*self.key, self.day]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


_SHOP_DAY_COLUMNS = {"shop_id": "bigint", "date": "date"}
_UPLOAD_COLUMNS = {
    "upload_id": "bigint",
    "shop_id": "bigint",
    "uploaded_at": "timestamp",
}
_FILE_COLUMN_TYPES = {
    "file_id": "bigint",
    **_UPLOAD_COLUMNS,
    "feed": "string",
    "source_file": "string",
}
_AUDIT_COLUMNS = {"inserted_at": "timestamp", "updated_at": "timestamp"}
_AD_NAME_COLUMNS = dict.fromkeys(AD_KEY[2:], "string")

# Row lineage: the input type, the id of the file, batch or update, and the row within it.
ORIGIN_COLUMNS = {"source": "string", "source_id": "bigint", "source_row": "bigint"}
AD_VALUES = {
    "is_prospecting": "boolean",
    "spend_bdt": MONEY,
    "impressions": "bigint",
    "ctr_all": "double",
    "frequency": "double",
    "conversations": MONEY,
}
ORDER_VALUES = {
    "order_date": "date",
    "order_status": "string",
    "paid_amount_bdt": MONEY,
    "due_amount_bdt": MONEY,
    "conversation_id": "string",
}
AD_FIELDS = {"date": "date", **_AD_NAME_COLUMNS, **AD_VALUES}
ORDER_FIELDS = {"order_id": "string", **ORDER_VALUES}

HEADLINE_KPIS = {
    "revenue_bdt": TOTAL,
    "orders": "bigint",
    "ad_spend_bdt": TOTAL,
    "blended_cpa": "double",
    "roas": "double",
    "conv_to_order_pct": "double",
    "aov": "double",
}
CLASS_KPIS = {
    "mco_orders": "bigint",
    "pcmo_orders": "bigint",
    "mco_revenue": TOTAL,
    "pcmo_revenue": TOTAL,
}
MEASURES = HEADLINE_KPIS | CLASS_KPIS
TARGET_FLAGS = ["revenue_hit", "orders_hit", "spend_hit", "roas_hit", "cpa_green"]
ALERT_VALUES = ["severity", "finding", "evidence", "recommendation", "confidence"]
FILE_COLUMNS = list(_FILE_COLUMN_TYPES)
ROW_COUNTS = ["ads_rows", "orders_rows", "campaign_rows", "refused_rows"]

_ALERT_COLUMNS = {
    **_SHOP_DAY_COLUMNS,
    **dict.fromkeys(ALERT_KEY[2:] + ALERT_VALUES, "string"),
    "inserted_at": "timestamp",
}
_RAW_COLUMNS = {
    "id": "bigint",
    **_UPLOAD_COLUMNS,
    "source_file": "string",
    "payload": "string",
}
_ARCHIVE_COLUMNS = {
    **_FILE_COLUMN_TYPES,
    "row_seq": "bigint",
    "payload": "string",
    "upload_date": "date",
}

# Input tables.

SHOPS = Table(
    "shops",
    {"shop_id": "bigint", "shop_name": "string", "fx_sgd_to_bdt": MONEY},
    ["shop_id"],
)
REPORT_FILES = Table(
    "report_files",
    {**_FILE_COLUMN_TYPES, "mime_type": "string", "content": "binary"},
    ["file_id"],
)
RAW_ADS = Table("raw_ads", _RAW_COLUMNS, ["id"])
RAW_ORDERS = Table("raw_orders", _RAW_COLUMNS, ["id"])
JSON_BATCHES = Table(
    "json_batches",
    {
        "batch_id": "bigint",
        "shop_id": "bigint",
        "sent_at": "timestamp",
        "feed": "string",
        "body": "string",
    },
    ["batch_id"],
)
AD_UPDATES = Table(
    "ad_updates", {"row_id": "bigint", **_UPLOAD_COLUMNS, **AD_FIELDS}, ["row_id"]
)
ORDER_UPDATES = Table(
    "order_updates", {"row_id": "bigint", **_UPLOAD_COLUMNS, **ORDER_FIELDS}, ["row_id"]
)
ALERT_LOG = Table("alert_log", {"alert_id": "bigint", **_ALERT_COLUMNS}, ["alert_id"])

# Fact tables and derived tables.

ADS = Table(
    "ads_norm",
    {"shop_id": "bigint", **AD_FIELDS, **_AUDIT_COLUMNS, **ORIGIN_COLUMNS},
    AD_KEY,
    "date",
)
ORDERS = Table(
    "orders_norm",
    {"shop_id": "bigint", **ORDER_FIELDS, **_AUDIT_COLUMNS, **ORIGIN_COLUMNS},
    ORDER_KEY,
    "order_date",
)
KPIS = Table(
    "daily_kpis",
    {
        **_SHOP_DAY_COLUMNS,
        "scope": "string",
        "scope_keys": "string",
        **MEASURES,
        **_AUDIT_COLUMNS,
    },
    SHOP_DAY,
    "date",
)
SCORES = Table(
    "north_star",
    {
        **_SHOP_DAY_COLUMNS,
        **dict.fromkeys(TARGET_FLAGS, "boolean"),
        "points": "int",
        "color": "string",
        "inserted_at": "timestamp",
    },
    SHOP_DAY,
    "date",
)
TARGET_ALERTS = Table(
    "target_alerts", {**_ALERT_COLUMNS, "observed": "double"}, ALERT_KEY, "date"
)
RULE_ALERTS = Table(
    "rule_alerts", {**_ALERT_COLUMNS, "observed": "double"}, ALERT_KEY, "date"
)
# Backs the alert page: aggregated log entries (count and latest id) and raised alerts.
ALERTS = Table(
    "alerts",
    {
        **_ALERT_COLUMNS,
        "times_raised": "bigint",
        "alert_id": "bigint",
        "is_raised": "boolean",
    },
    ALERT_KEY,
    "date",
)
ORDER_HISTORY = Table(
    "order_history",
    {
        "shop_id": "bigint",
        "order_id": "string",
        "version_no": "int",
        **ORDER_VALUES,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    [*ORDER_KEY, "version_no"],
    "order_date",
)

# Ingestion audit and archive tables.

QUARANTINE = Table(
    "quarantine",
    {
        "feed": "string",
        **ORIGIN_COLUMNS,
        **_UPLOAD_COLUMNS,
        "reasons": "string",
        "payload": "string",
        "upload_date": "date",
    },
    ["feed", *ORIGIN_COLUMNS],
    "upload_date",
)
INGESTED_FILES = Table(
    "ingested_files",
    {
        **_FILE_COLUMN_TYPES,
        **dict.fromkeys(ROW_COUNTS, "bigint"),
        "first_date": "string",
        "upload_date": "date",
    },
    ["file_id"],
    "upload_date",
)
RETRACTED_UPLOADS = Table(
    "retracted_uploads", dict.fromkeys(UPLOAD_KEY, "bigint"), UPLOAD_KEY
)
MERGED_ALERT_IDS = Table(
    "merged_alert_ids",
    {"alert_id": "bigint", **_SHOP_DAY_COLUMNS},
    ["alert_id"],
    "date",
)
ARCHIVED_FILES = Table(
    "archived_files",
    {
        **_FILE_COLUMN_TYPES,
        "row_count": "bigint",
        "error": "string",
        "upload_date": "date",
    },
    ["file_id"],
    "upload_date",
)
ADS_ARCHIVE = Table(
    "ads_archive", _ARCHIVE_COLUMNS, ["file_id", "row_seq"], "upload_date"
)
ORDERS_ARCHIVE = Table(
    "orders_archive", _ARCHIVE_COLUMNS, ["file_id", "row_seq"], "upload_date"
)
UNKNOWN_FEED_ARCHIVE = Table(
    "stray_archive", _ARCHIVE_COLUMNS, ["file_id", "row_seq"], "upload_date"
)
# One row per loaded update: its order id (null if rejected) and whether the order already existed.
ORDER_LEDGER = Table(
    "order_ledger",
    {
        "shop_id": "bigint",
        "load_date": "date",
        "row_id": "bigint",
        "order_id": "string",
        "was_stored": "boolean",
    },
    ["row_id"],
    "load_date",
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A report feed (ads or orders) and the tables in its pipeline.

    ``identity`` is the required identifier column, ``fields`` are the columns that a report
    provides, and ``values`` are the subset of fields that a later report may overwrite.
    """

    name: str
    synonyms: dict[str, list[str]]
    identity: str
    fields: dict[str, str]
    values: dict[str, str]
    facts: Table
    updates: Table
    raw: Table
    archive: Table

    @property
    def day(self) -> str:
        """The name of the report date column."""
        return self.facts.day

    @property
    def headers(self) -> list[str]:
        """The recognized report headers. All other columns are ignored."""
        return all_headers(self.synonyms)


ADS_FEED = Feed(
    name="ads",
    synonyms=AD_HEADERS,
    identity="campaign_name",
    fields=AD_FIELDS,
    values=AD_VALUES,
    facts=ADS,
    updates=AD_UPDATES,
    raw=RAW_ADS,
    archive=ADS_ARCHIVE,
)
ORDERS_FEED = Feed(
    name="orders",
    synonyms=ORDER_HEADERS,
    identity="order_id",
    fields=ORDER_FIELDS,
    values=ORDER_VALUES,
    facts=ORDERS,
    updates=ORDER_UPDATES,
    raw=RAW_ORDERS,
    archive=ORDERS_ARCHIVE,
)
FEEDS = (ADS_FEED, ORDERS_FEED)
