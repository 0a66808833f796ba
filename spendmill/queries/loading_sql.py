"""Reference SQL for the loading queries that do not read report files."""

from __future__ import annotations

from spendmill.queries.cleaning_sql import (
    NORMALIZE_ADS_SQL,
    PARSED_ORDERS,
    VALIDATE_ROWS_SQL,
)
from spendmill.queries.reading_sql import EXPAND_AD_BATCHES_SQL, EXPAND_JSON_BATCHES_SQL
from spendmill.queries.shared_sql import (
    AD_KEY,
    AD_VALUES,
    ALL_UPDATES,
    VALID_AD_UPDATES,
    VALID_ORDER_UPDATES,
    MEASURES,
    MERGED_ADS,
    MERGED_ORDERS,
    ORDER_DERIVED,
    ORDER_VALUES,
    UPDATED_DAYS,
    upsert_sql,
    scored_days_sql,
    utc_date,
)
from spendmill.tables import ADS_FEED, ORDERS_FEED, Feed

UPSERT_ADS_SQL = (
    f"SELECT {AD_KEY}, {AD_VALUES}, inserted_at, updated_at FROM {MERGED_ADS}"
)

UPSERT_ORDERS_SQL = f"""
SELECT shop_id, order_id, {ORDER_VALUES}, {ORDER_DERIVED}, inserted_at, updated_at
FROM {MERGED_ORDERS}
"""

AUDIT_TIMESTAMPS_SQL = f"""
SELECT shop_id, order_id, inserted_at, updated_at, row_id AS last_row_id FROM {MERGED_ORDERS}
"""


def _apply_batches_sql(batch_rows_sql: str, feed: Feed) -> str:
    key_columns = ", ".join(feed.facts.key)
    string_keys = [name for name in feed.facts.key if feed.fields.get(name) == "string"]
    return f"""
    WITH keyed AS (
        SELECT * REPLACE ({", ".join(f"coalesce({name}, '') AS {name}" for name in string_keys)})
        FROM ({batch_rows_sql})
    ), sound AS (
        FROM keyed QUALIFY NOT bool_or(cast_failed OR {feed.day} IS NULL OR {feed.identity} = '')
            OVER (PARTITION BY batch_id)
    )
    SELECT shop_id, {", ".join(feed.fields)}, batch_id AS last_batch_id
    FROM (FROM sound UNION ALL BY NAME FROM {feed.facts.name})
    QUALIFY 1 = row_number()
        OVER (PARTITION BY {key_columns} ORDER BY batch_id DESC NULLS LAST, row_seq DESC)
    """


APPLY_ORDER_BATCHES_SQL = _apply_batches_sql(EXPAND_JSON_BATCHES_SQL, ORDERS_FEED)
APPLY_AD_BATCHES_SQL = _apply_batches_sql(EXPAND_AD_BATCHES_SQL, ADS_FEED)

RESUME_ORDER_MERGE_SQL = f"""
WITH updates AS (
    SELECT DISTINCT row_id, shop_id, {utc_date("uploaded_at")} AS load_date,
        if(order_date IS NOT NULL, nullif(order_id, ''), NULL) AS order_id
    FROM order_updates
), judged AS (
    SELECT updates.*, inserted_at IS NULL
        AND load_date = min(load_date) OVER (PARTITION BY shop_id, order_id) AS is_new
    FROM updates LEFT JOIN orders_norm USING (shop_id, order_id)
)
SELECT shop_id, load_date, count(*) AS rows_read, count(*) - count(order_id) AS rows_refused,
    count(DISTINCT order_id) FILTER (is_new) AS orders_inserted,
    count(DISTINCT order_id) FILTER (NOT is_new) AS orders_updated
FROM judged GROUP BY ALL
"""


def _latest_accepted_sql(relation: str, feed_name: str, key_columns: str) -> str:
    return f"""(
    FROM {relation} WHERE id NOT IN (SELECT id FROM ({VALIDATE_ROWS_SQL}) WHERE feed = '{feed_name}')
    QUALIFY id = max(id) OVER (PARTITION BY {key_columns}))"""


_REBUILT_DAYS = scored_days_sql(
    _latest_accepted_sql(f"({NORMALIZE_ADS_SQL})", "ads", AD_KEY),
    _latest_accepted_sql(PARSED_ORDERS, "orders", "shop_id, order_id"),
)

REBUILD_FROM_RAW_SQL = f"SELECT shop_id, date, {MEASURES} FROM {_REBUILT_DAYS}"


def _exclude_retracted_sql(updates: str) -> str:
    retracted = f"FROM {ALL_UPDATES} WHERE {utc_date('uploaded_at')} IN ('2024-03-02', '2024-03-14')"
    return f"(FROM {updates} ANTI JOIN ({retracted}) USING (shop_id, upload_id))"


_REPAIRED_DAYS = scored_days_sql(
    upsert_sql("ads_norm", _exclude_retracted_sql(VALID_AD_UPDATES), AD_KEY, AD_VALUES),
    upsert_sql(
        "orders_norm",
        _exclude_retracted_sql(VALID_ORDER_UPDATES),
        "shop_id, order_id",
        ORDER_VALUES,
    ),
)

RETRACT_UPLOADS_SQL = f"""
SELECT shop_id, date,
    CASE WHEN new.orders IS NULL THEN 'removed' WHEN old.orders IS NULL THEN 'restored'
        ELSE 'changed' END AS action,
    old.revenue_bdt AS revenue_before, new.revenue_bdt AS revenue_after,
    old.orders AS orders_before, new.orders AS orders_after,
    old.ad_spend_bdt AS spend_before, new.ad_spend_bdt AS spend_after,
    old.points AS points_before, new.points AS points_after
FROM {UPDATED_DAYS} AS old FULL JOIN {_REPAIRED_DAYS} AS new USING (shop_id, date)
WHERE [revenue_before, orders_before, spend_before]
    IS DISTINCT FROM [revenue_after, orders_after, spend_after]
"""
