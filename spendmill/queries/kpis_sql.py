"""Reference SQL for the KPI queries."""

from __future__ import annotations

from spendmill.queries.shared_sql import (
    FLAGS,
    VALID_AD_UPDATES,
    VALID_ORDER_UPDATES,
    HEADLINE_COLUMNS,
    MEASURES,
    STORED_DAYS,
    UPDATED_DAYS,
)

BLEND_DAILY_SQL = f"""
SELECT shop_id, date, has_orders, has_ads, revenue_bdt, orders, cancelled_orders, ad_spend_bdt,
    nullif(conversations, 0) AS conversations
FROM {STORED_DAYS}
"""

DAILY_KPIS_SQL = f"""
SELECT shop_id, date, 'account' AS scope, '{{}}' AS scope_keys, {MEASURES} FROM {STORED_DAYS}
"""

NORTH_STAR_SCORE_SQL = (
    f"SELECT shop_id, date, {FLAGS}, points, color FROM {STORED_DAYS}"
)

KPIS_WITH_SCORE_SQL = f"""
SELECT shop_id, date, {HEADLINE_COLUMNS}, points AS north_star_points, color AS north_star_color
FROM {STORED_DAYS}
"""

LATEST_KPIS_SQL = (
    f"{KPIS_WITH_SCORE_SQL} QUALIFY date = max(date) OVER (PARTITION BY shop_id)"
)

KPI_REPORT_SQL = f"""
WITH tiles AS (
    SELECT shop_id, date, unnest(range(1, 8)) AS position,
        unnest(['Revenue', 'Orders', 'Ad Spend', 'Blended CPA', 'ROAS', 'Conv→Order %', 'AOV'])
            AS label,
        unnest([revenue_bdt, orders, ad_spend_bdt, ad_spend_bdt, 100 * revenue_bdt,
            10000 * orders, revenue_bdt]) AS top,
        unnest([1, 1, 1, orders, ad_spend_bdt, conversations, orders]) AS bottom
    FROM {STORED_DAYS}
), sized AS (
    SELECT *, if(bottom > 0,
        (abs(top) * 20000 + bottom * 10000)::HUGEINT // (bottom * 20000)::HUGEINT, NULL) AS units
    FROM tiles
)
SELECT shop_id, date, position, label, coalesce(if(top < 0 AND units > 0, '-', '') || CASE
    WHEN position IN (1, 3) THEN format('{{:,}}', units)
    WHEN position IN (5, 6) THEN format('{{}}.{{:02d}}', units // 100, units % 100)
    ELSE units::VARCHAR END, '—') AS display
FROM sized
"""

DAILY_RECOMPUTE_SQL = f"""
SELECT shop_id, date, {MEASURES}, points, color, history_days, alert_count
FROM {STORED_DAYS} WHERE date = DATE '2024-02-29'
"""

BACKFILL_KPIS_SQL = f"""
SELECT shop_id, date, {HEADLINE_COLUMNS}, points, color, alert_count
FROM {STORED_DAYS} WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
"""

UPSERT_DAILY_KPIS_SQL = f"""
WITH touched AS (
    SELECT shop_id, date FROM {VALID_AD_UPDATES}
    UNION SELECT shop_id, order_date FROM {VALID_ORDER_UPDATES}
    UNION SELECT shop_id, order_date
    FROM orders_norm SEMI JOIN {VALID_ORDER_UPDATES} USING (shop_id, order_id)
), stored AS (SELECT shop_id, date FROM {STORED_DAYS})
SELECT shop_id, date, 'account' AS scope, '{{}}' AS scope_keys, {MEASURES},
    if(stored.date IS NULL, '2024-03-15 07:00:00Z', '2024-03-01 07:00:00Z')::TIMESTAMPTZ
        AS inserted_at,
    if(touched.date IS NULL, '2024-03-01 07:00:00Z', '2024-03-15 07:00:00Z')::TIMESTAMPTZ
        AS updated_at
FROM {UPDATED_DAYS} LEFT JOIN stored USING (shop_id, date) LEFT JOIN touched USING (shop_id, date)
"""

UPSERT_SCORES_SQL = f"""
WITH stored AS (SELECT shop_id, date, points, [{FLAGS}] AS flags FROM {STORED_DAYS}),
    updated AS (SELECT shop_id, date, points, [{FLAGS}] AS flags FROM {UPDATED_DAYS})
SELECT shop_id, date,
    CASE WHEN stored.flags IS NULL THEN 'insert' WHEN updated.flags IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    stored.points AS old_points, updated.points AS new_points,
    list_sum([(stored.flags[n] != updated.flags[n])::INT FOR n IN range(1, 6)])::INT
        AS flags_changed
FROM stored FULL JOIN updated USING (shop_id, date)
WHERE stored.flags IS DISTINCT FROM updated.flags
"""
