"""Reference SQL for the streaming queries' final results, computed in batch over all updates."""

from __future__ import annotations

from spendmill.queries.shared_sql import (
    AD_KEY,
    ALL_UPDATES,
    VALID_AD_UPDATES,
    VALID_ORDER_UPDATES,
    MEASURES,
    ORDER_DERIVED,
    ORDER_VALUES,
    STATUS,
    UPDATED_DAYS,
    utc_date,
)

STREAM_DAILY_KPIS_SQL = f"SELECT shop_id, date, {MEASURES} FROM {UPDATED_DAYS}"

STREAM_UPSERT_ORDERS_SQL = f"""
SELECT shop_id, order_id, {ORDER_VALUES}, {ORDER_DERIVED}, row_id AS last_row_id,
    min(uploaded_at) OVER same AS first_seen
FROM {VALID_ORDER_UPDATES} WINDOW same AS (PARTITION BY shop_id, order_id)
QUALIFY row_id = max(row_id) OVER same
"""

STREAM_OVERSPEND_ALERTS_SQL = f"""
WITH latest AS (
    FROM {VALID_AD_UPDATES} WHERE lower(delivery_level) = 'campaign'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY {AD_KEY})
), campaigns AS (
    SELECT shop_id, date, campaign_name, coalesce(sum(spend_bdt), 0) AS spent
    FROM latest GROUP BY ALL
)
SELECT shop_id, date, sum(spent) AS ad_spend_bdt, sum(spent) - 12500 AS excess_bdt,
    first(campaign_name ORDER BY spent DESC, campaign_name) AS top_campaign
FROM campaigns GROUP BY ALL HAVING sum(spent) > 12500
"""

STREAM_STUCK_ORDERS_SQL = f"""
WITH reports AS (SELECT *, {STATUS} AS status FROM {VALID_ORDER_UPDATES}), final_runs AS (
    FROM reports WINDOW onward AS (PARTITION BY shop_id, order_id ORDER BY row_id DESC)
    QUALIFY min(status) OVER onward = max(status) OVER onward
), orders AS (
    SELECT shop_id, order_id, status, arg_min(uploaded_at, row_id) AS status_since,
        last(due_amount_bdt ORDER BY row_id) AS due_amount_bdt
    FROM final_runs GROUP BY ALL
)
FROM orders WHERE due_amount_bdt > 0 AND status NOT LIKE '%cancelled%' AND status != 'returned'
    AND status_since <= (SELECT max(uploaded_at) FROM reports) - INTERVAL 72 HOUR
"""

STREAM_FEED_HEALTH_SQL = f"""
SELECT feed, shop_id, to_timestamp(floor(epoch(uploaded_at) / 3600) * 3600) AS window_start,
    count(*) AS row_count, count(*) - count(lag) AS refused_rows,
    count(*) FILTER (lag > 1) AS late_rows, max(lag) AS max_lag_days
FROM (SELECT *, if(name != '', {utc_date("uploaded_at")} - date, NULL) AS lag FROM {ALL_UPDATES})
GROUP BY ALL
"""

STREAM_UPLOAD_PAIRS_SQL = f"""
SELECT shop_id, upload_id, count(*) FILTER (feed = 'ads') AS ads_rows,
    count(*) FILTER (feed = 'orders') AS orders_rows, min(uploaded_at) AS first_seen,
    if(min(feed) = max(feed), min(feed) || '_only', 'complete') AS pairing
FROM {ALL_UPDATES} GROUP BY ALL
"""
