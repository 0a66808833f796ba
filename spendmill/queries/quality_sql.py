"""Reference SQL for the data quality queries."""

from __future__ import annotations

from spendmill.queries.cleaning_sql import PARSED_ORDERS
from spendmill.queries.shared_sql import ALL_UPDATES, CAMPAIGN_ROWS, raw
from spendmill.tables import FEEDS

HEADER_DRIFT_SQL = "UNION ALL".join(f"""
    SELECT '{feed.name}' AS feed, shop_id, header, count(*) AS row_count,
        count(nullif((payload::JSON::MAP(VARCHAR, VARCHAR))[header], '')) AS filled_rows,
        count(DISTINCT upload_id) AS uploads, min(uploaded_at) AS first_seen,
        max(uploaded_at) AS last_seen, header IN {feed.headers} AS is_known
    FROM (SELECT *, unnest(list_distinct(json_keys(payload))) AS header FROM {raw(feed.raw.name)})
    GROUP BY ALL
    """ for feed in FEEDS)

EXPORT_TOTAL_CHECK_SQL = f"""
SELECT shop_id, upload_id, count(order_id) AS order_rows,
    sum(if(order_id IS NULL, 0, paid_amount_bdt)) AS paid_sum,
    sum(if(order_id IS NULL, 0, due_amount_bdt)) AS due_sum,
    arg_max(paid_amount_bdt, id) FILTER (order_id IS NULL AND order_date IS NULL) AS stated_paid,
    arg_max(due_amount_bdt, id) FILTER (order_id IS NULL AND order_date IS NULL) AS stated_due,
    CASE WHEN stated_paid IS NULL THEN 'no_total'
        WHEN stated_paid = paid_sum AND stated_due = due_sum THEN 'match'
        ELSE 'mismatch' END AS verdict
FROM {PARSED_ORDERS} GROUP BY shop_id, upload_id
"""

HIERARCHY_RECONCILIATION_SQL = """
SELECT shop_id, date, campaign_name,
    (sum(shown) FILTER (level = 'campaign'))::BIGINT AS campaign_impressions,
    (sum(shown) FILTER (level IN ('ad set', 'adset')))::BIGINT AS adset_impressions,
    (sum(shown) FILTER (level = 'ad'))::BIGINT AS ad_impressions,
    CASE WHEN campaign_impressions IS NULL THEN 'no_campaign_row'
        WHEN adset_impressions + ad_impressions IS NULL THEN 'missing_level'
        WHEN campaign_impressions != adset_impressions OR adset_impressions != ad_impressions
            THEN 'mismatch' END AS problem
FROM (SELECT *, lower(delivery_level) AS level, coalesce(impressions, 0) AS shown FROM ads_norm)
GROUP BY shop_id, date, campaign_name HAVING problem IS NOT NULL
"""

DOUBLE_COUNTED_SPEND_SQL = f"""
SELECT shop_id, date, lower(trim(campaign_name, ' ')) AS campaign_key, count(*) AS row_count,
    sum(spend_bdt) AS counted_bdt, last(spend_bdt ORDER BY updated_at, spend_bdt) AS kept_bdt,
    counted_bdt - kept_bdt AS excess_bdt
FROM {CAMPAIGN_ROWS} GROUP BY shop_id, date, campaign_key HAVING row_count > 1
"""

FEED_GAPS_SQL = f"""
WITH calendar AS (
    SELECT shop_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT shop_id, date FROM ads_norm UNION SELECT shop_id, order_date FROM orders_norm)
    GROUP BY shop_id
), absent AS (
    SELECT *, 'ads' AS feed FROM (FROM calendar EXCEPT SELECT shop_id, date FROM {CAMPAIGN_ROWS})
    UNION ALL SELECT *, 'orders'
    FROM (FROM calendar EXCEPT SELECT shop_id, order_date FROM orders_norm)
), runs AS (
    SELECT *, date - (rank() OVER (PARTITION BY shop_id, feed ORDER BY date))::INT AS run
    FROM absent
)
SELECT shop_id, feed, min(date) AS gap_start, max(date) AS gap_end, count(*) AS days
FROM runs GROUP BY shop_id, feed, run
"""

STALE_KPI_DAYS_SQL = f"""
WITH uploads AS (
    SELECT shop_id, upload_id, max(uploaded_at) AS sent, coalesce(
            first(date ORDER BY row_id) FILTER (feed = 'orders'),
            first(date ORDER BY row_id) FILTER (feed = 'ads')) AS run_date,
        list_distinct(list(date) FILTER (name != '')) AS dates
    FROM {ALL_UPDATES} GROUP BY ALL
), recomputed AS (
    SELECT shop_id, run_date AS date, max(sent) AS last_recomputed_at FROM uploads GROUP BY ALL
)
SELECT shop_id, date, max(sent) AS last_touched_at, last_recomputed_at, count(*) AS pending_uploads
FROM (SELECT shop_id, sent, unnest(dates) AS date FROM uploads)
    LEFT JOIN recomputed USING (shop_id, date)
WHERE coalesce(sent > last_recomputed_at, true) GROUP BY ALL
"""
