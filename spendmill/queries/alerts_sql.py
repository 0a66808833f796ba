"""Reference SQL for the alert queries, except those that generate free-text alert messages."""

from __future__ import annotations

from spendmill.queries.shared_sql import CAMPAIGN_ROWS, STORED_DAYS, ratio

_ENTITY_COLUMNS = "entity_level, entity_id, rule_id"
_MESSAGE_COLUMNS = "severity, finding, evidence, recommendation"
_CURRENT_ALERTS = f"""(
SELECT *, min(inserted_at) OVER same AS first_raised, count(*) OVER same AS times_raised
FROM alert_log WINDOW same AS (PARTITION BY shop_id, date, {_ENTITY_COLUMNS})
QUALIFY alert_id = max(alert_id) OVER same)"""

ALERT_HISTORY_GATE_SQL = f"""
SELECT shop_id, date, history_days, history_days >= 7 AS gets_alerts FROM {STORED_DAYS}
"""

UPSERT_ALERTS_SQL = f"""
SELECT shop_id, date, {_ENTITY_COLUMNS}, {_MESSAGE_COLUMNS}, coalesce(confidence, 'normal') AS confidence,
    first_raised AS inserted_at, times_raised
FROM {_CURRENT_ALERTS}
"""

RECENT_ALERTS_SQL = f"""
SELECT shop_id, row_number() OVER (
        PARTITION BY shop_id ORDER BY date DESC, entity_level, entity_id NULLS FIRST, rule_id
    ) AS position, date, {_ENTITY_COLUMNS}, {_MESSAGE_COLUMNS}
FROM {_CURRENT_ALERTS} QUALIFY position <= 200
"""

ALERT_REPORT_SQL = f"""
SELECT alert_id, shop_id, date, rule_id,
    entity_level || ' — ' || coalesce(entity_id, '—') AS entity_label, severity,
    CASE severity WHEN 'high' THEN 'red' WHEN 'medium' THEN 'yellow' ELSE 'gray' END AS tone,
    finding, coalesce(recommendation, 'null') AS recommendation_text
FROM {_CURRENT_ALERTS}
"""

ALERT_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, lag(date) OVER (PARTITION BY shop_id, {_ENTITY_COLUMNS} ORDER BY date) AS previous
    FROM {_CURRENT_ALERTS}
), started AS (
    SELECT *, max(if(previous = date - 1, NULL, date))
        OVER (PARTITION BY shop_id, {_ENTITY_COLUMNS} ORDER BY date) AS start_date
    FROM marked
)
SELECT shop_id, {_ENTITY_COLUMNS}, start_date, max(date) AS end_date, count(*) AS days,
    arg_min(severity, list_position(['high', 'medium', 'low'], severity)) AS worst_severity
FROM started GROUP BY ALL
"""

ALERT_IMPACT_SQL = f"""
WITH alerts AS (
    SELECT DISTINCT shop_id, date, entity_id AS campaign_name, rule_id
    FROM alert_log WHERE entity_level = 'campaign' AND entity_id IS NOT NULL
), paired AS (
    SELECT alerts.*, ads.date - alerts.date AS lag, spend_bdt, conversations
    FROM alerts LEFT JOIN {CAMPAIGN_ROWS} AS ads USING (shop_id, campaign_name)
)
SELECT shop_id, date, campaign_name, rule_id,
    sum(if(lag BETWEEN -7 AND -1, spend_bdt, 0)) AS spend_before,
    sum(if(lag BETWEEN 1 AND 7, spend_bdt, 0)) AS spend_after,
    sum(if(lag BETWEEN -7 AND -1, conversations, 0)) AS conversations_before,
    sum(if(lag BETWEEN 1 AND 7, conversations, 0)) AS conversations_after,
    {ratio("spend_before", "conversations_before")} AS cost_before,
    {ratio("spend_after", "conversations_after")} AS cost_after
FROM paired GROUP BY shop_id, date, campaign_name, rule_id
"""
