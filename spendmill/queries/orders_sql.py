"""Reference SQL for the order queries, except the two sketch-based approximations."""

from __future__ import annotations

from spendmill.queries.shared_sql import (
    AMOUNT,
    CANCELLED,
    CLASS,
    VALID_ORDER_UPDATES,
    MERGED_ORDERS,
    ORDER_VALUES,
    STATUS,
    week_start,
    ratio,
)


def _order_timeline_sql(timestamp_column: str) -> str:
    return f"""(
    SELECT shop_id, order_id, {ORDER_VALUES}, NULL AS row_id, {timestamp_column} AS seen FROM orders_norm
    UNION ALL SELECT shop_id, order_id, {ORDER_VALUES}, row_id, uploaded_at
    FROM {VALID_ORDER_UPDATES})"""


_ORDER_WINDOW = (
    "WINDOW line AS (PARTITION BY shop_id, order_id ORDER BY row_id NULLS FIRST)"
)

ORDER_HISTORY_SQL = f"""
WITH starts AS (
    FROM {_order_timeline_sql("updated_at")} {_ORDER_WINDOW}
    QUALIFY ({ORDER_VALUES}) IS DISTINCT FROM lag(({ORDER_VALUES})) OVER line
)
SELECT shop_id, order_id, row_number() OVER line AS version_no, {ORDER_VALUES},
    seen AS valid_from, lead(seen) OVER line AS valid_to
FROM starts {_ORDER_WINDOW}
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH spells AS (
    SELECT *, {STATUS} AS status FROM {_order_timeline_sql("updated_at")} {_ORDER_WINDOW}
    QUALIFY status IS DISTINCT FROM lag(status) OVER line
), moves AS (
    SELECT shop_id, order_id, status AS from_status, lead(status) OVER line AS to_status,
        (epoch_us(lead(seen) OVER line) - epoch_us(seen)) / 3.6e9 AS hours
    FROM spells {_ORDER_WINDOW}
)
SELECT shop_id, from_status, to_status, count(*) AS moves, count(DISTINCT order_id) AS order_count,
    avg(hours) AS mean_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH states AS {_order_timeline_sql("inserted_at")}, next_morning AS (
    SELECT states.*, day
    FROM states JOIN (SELECT DISTINCT shop_id, order_id, order_date AS day FROM states)
        USING (shop_id, order_id)
    WHERE epoch_us(seen) <= epoch_us(day + INTERVAL 25 HOUR)
    QUALIFY 1 = row_number()
        OVER (PARTITION BY shop_id, order_id, day ORDER BY row_id DESC NULLS LAST)
), counted AS (
    SELECT *, true AS is_first FROM next_morning WHERE day = order_date
    UNION ALL BY NAME SELECT *, false AS is_first FROM {MERGED_ORDERS}
)
SELECT shop_id, order_date AS date, count(*) FILTER (is_first) AS first_orders,
    sum(if(is_first, {AMOUNT}, 0)) AS first_revenue,
    count(*) FILTER (NOT is_first) AS final_orders,
    sum(if(is_first, 0, {AMOUNT})) AS final_revenue,
    final_revenue - first_revenue AS revenue_change
FROM counted WHERE NOT {CANCELLED} GROUP BY shop_id, order_date
"""

CLASS_CANCELLATIONS_SQL = f"""
SELECT shop_id, {week_start("order_date")} AS week_start, {CLASS} AS classification,
    count(*) AS placed_orders, count(*) FILTER {CANCELLED} AS cancelled_orders,
    avg({CANCELLED}::INT) AS cancel_rate, sum(if({CANCELLED}, 0, {AMOUNT})) AS revenue_bdt,
    sum(if({CANCELLED}, {AMOUNT}, 0)) AS lost_bdt
FROM orders_norm GROUP BY ALL
"""

RECEIVABLES_AGING_SQL = f"""
WITH unpaid AS (
    SELECT *, DATE '2024-03-01' - order_date AS age
    FROM orders_norm WHERE due_amount_bdt > 0 AND age >= 0 AND NOT {CANCELLED}
)
SELECT shop_id, CASE WHEN age > 60 THEN '61+' WHEN age > 30 THEN '31-60' WHEN age > 14 THEN '15-30'
        WHEN age > 7 THEN '8-14' ELSE '0-7' END AS bucket,
    count(*) AS open_orders, sum(due_amount_bdt) AS due_bdt, min(order_date) AS oldest_date,
    {ratio("due_bdt", "sum(due_bdt) OVER (PARTITION BY shop_id)")} AS due_share
FROM unpaid GROUP BY shop_id, bucket
"""

DUPLICATE_ORDERS_SQL = f"""
SELECT shop_id, order_id, lag(order_id) OVER alike AS previous_order_id, conversation_id,
    {AMOUNT} AS order_amount_bdt, order_date - lag(order_date) OVER alike AS days_apart,
    NOT ({CANCELLED} OR lag({CANCELLED}) OVER alike) AS counted_twice
FROM orders_norm WHERE conversation_id != '' AND {AMOUNT} > 0
WINDOW alike AS (PARTITION BY shop_id, conversation_id, {AMOUNT} ORDER BY order_date, order_id)
QUALIFY days_apart <= 1
"""

REPEAT_BUYER_COHORTS_SQL = f"""
WITH bought AS (
    SELECT *, min({week_start("order_date")}) OVER (PARTITION BY shop_id, conversation_id)
        AS cohort_week
    FROM orders_norm WHERE conversation_id != '' AND NOT {CANCELLED}
), cohorts AS (
    SELECT shop_id, cohort_week, count(DISTINCT conversation_id) AS size FROM bought GROUP BY ALL
)
SELECT shop_id, cohort_week, (order_date - cohort_week) // 7 AS week_no,
    count(DISTINCT conversation_id) AS buyers, count(*) AS order_count,
    sum({AMOUNT}) AS revenue_bdt, count(DISTINCT conversation_id) / max(size) AS retention
FROM bought JOIN cohorts USING (shop_id, cohort_week) GROUP BY ALL
"""
