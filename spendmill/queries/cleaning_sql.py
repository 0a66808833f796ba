"""Reference SQL for the cleaning queries."""

from __future__ import annotations

from spendmill.queries.shared_sql import cell, digits, raw, report_date

_RESOLVED_AD_FIELDS = f"""(
SELECT id, shop_id, upload_id,
    {cell("Reporting ends", "Date")} AS date_text,
    {cell("Campaign name", "Campaign")} AS campaign_name,
    {cell("Ad Set Name", "Ad set name")} AS adset_name,
    {cell("Ad name")} AS ad_name,
    {cell("Delivery level", "Delivery Level")} AS delivery_level,
    {cell("Account ID")} AS account_id,
    {cell("Ad ID")} AS ids,
    {cell("Objective")} AS objective,
    coalesce(payload ->> 'Amount spent (SGD)', payload ->> 'Amount Spent (SGD)') AS sgd_text,
    {cell("Amount spent (BDT)")} AS bdt_text,
    {cell("Impressions")} AS impressions_text,
    {cell("Clicks (all)", "Link clicks")} AS clicks_text,
    {cell("CTR (all)")} AS ctr_text,
    {cell("Frequency")} AS frequency_text,
    {cell("CPM (cost per 1,000 impressions)")} AS cpm_text,
    {cell("Messaging conversations started")} AS started_text,
    {cell("Results")} AS results_text,
    {cell("Cost per messaging conversation started")} AS cost_text
FROM {raw("raw_ads")})"""

RESOLVE_HEADERS_SQL = (
    f"SELECT * EXCLUDE (shop_id, upload_id) FROM {_RESOLVED_AD_FIELDS}"
)

CLEAN_NUMBERS_SQL = rf"""
WITH headers AS (
    SELECT id, payload, unnest([
        'Amount spent (SGD)', 'Amount Spent (SGD)', 'Amount spent (BDT)', 'Impressions',
        'Clicks (all)', 'Link clicks', 'CTR (all)', 'Frequency', 'CPM (cost per 1,000 impressions)',
        'Messaging conversations started', 'Results', 'Cost per messaging conversation started'
    ]) AS header FROM {raw("raw_ads")}
), cells AS (
    SELECT id, header, payload ->> header AS cell, {digits("cell")} AS digits FROM headers
)
SELECT id, header, digits::DOUBLE AS number,
    CASE WHEN digits IS NULL THEN 'unreadable'
        WHEN digits = regexp_replace(replace(cell, ',', ''), '^[\s\pZ]+', '') THEN 'whole'
        ELSE 'partial' END AS outcome
FROM cells WHERE cell != ''
"""

TAG_PROSPECTING_SQL = f"""
SELECT id, regexp_matches(names, 'prospecting|cold|broad') AS has_cold_word,
    regexp_matches(names, 'remarketing|retarget|retargeting|rmk|rm') AS has_warm_word,
    has_cold_word AND NOT has_warm_word AS is_prospecting
FROM (
    SELECT id, lower(concat(payload ->> 'Campaign name', ' ', payload ->> 'Ad Set Name')) AS names
    FROM {raw("raw_ads")})
"""

PARSED_ADS = f"""(
WITH named AS (
    SELECT texts.* REPLACE (
            coalesce(adset_name, '') AS adset_name, coalesce(ad_name, '') AS ad_name,
            coalesce(delivery_level, '') AS delivery_level),
        coalesce(fx_sgd_to_bdt, 95) AS rate, is_prospecting, {digits("sgd_text")} AS sgd
    FROM {_RESOLVED_AD_FIELDS} AS texts JOIN ({TAG_PROSPECTING_SQL}) USING (id) LEFT JOIN shops USING (shop_id)
)
SELECT *, {report_date("date_text")} AS date,
    if(sgd IS NULL, try_cast({digits("bdt_text")} AS DECIMAL(18,4)),
        try_cast(try_cast(sgd AS DECIMAL(28,14)) * rate AS DECIMAL(18,4))) AS reported_spend_bdt,
    try_cast(coalesce({digits("started_text")}, {digits("results_text")}) AS DECIMAL(18,4))
        AS reported_conversations,
    if(lower(delivery_level) = 'campaign', reported_spend_bdt, 0) AS spend_bdt,
    if(lower(delivery_level) = 'campaign', reported_conversations, 0) AS conversations,
    try_cast({digits("impressions_text")} AS DECIMAL(18,4)) AS impressions,
    try_cast({digits("clicks_text")} AS DECIMAL(18,4)) AS clicks_all,
    {digits("ctr_text")}::DOUBLE AS ctr_all,
    {digits("frequency_text")}::DOUBLE AS frequency,
    nullif({digits("cpm_text")}::DOUBLE, 0) * rate AS cpm_bdt,
    {digits("cost_text")}::DOUBLE * rate AS cost_per_conversation_bdt
FROM named)"""

CONVERT_SPEND_SQL = f"""
SELECT id, shop_id, sgd_text, bdt_text, rate, reported_spend_bdt FROM {PARSED_ADS}
"""

CONVERT_UNIT_COSTS_SQL = f"""
SELECT id, shop_id, cpm_text, cost_text, rate, cpm_bdt, cost_per_conversation_bdt FROM {PARSED_ADS}
"""

RESOLVE_CONVERSATIONS_SQL = f"""
SELECT id, started_text, results_text, reported_conversations FROM {PARSED_ADS}
"""

GATE_CAMPAIGN_METRICS_SQL = f"""
SELECT id, delivery_level, reported_spend_bdt, reported_conversations, spend_bdt, conversations
FROM {PARSED_ADS}
"""

NORMALIZE_ADS_SQL = f"""
SELECT id, shop_id, date, account_id, campaign_name, adset_name, ad_name, ids, objective,
    is_prospecting, delivery_level, spend_bdt, impressions, clicks_all, ctr_all, cpm_bdt, frequency,
    conversations, cost_per_conversation_bdt
FROM {PARSED_ADS}
"""

PARSED_ORDERS = f"""(
SELECT id, shop_id, upload_id, date_text,
    {cell("Invoice Number", "Order ID")} AS order_id,
    {report_date("date_text")} AS order_date,
    {cell("Order Status", "Status")} AS order_status,
    coalesce(try_cast({digits("paid")} AS DECIMAL(18,4)), 0) AS paid_amount_bdt,
    coalesce(try_cast({digits("due")} AS DECIMAL(18,4)), 0) AS due_amount_bdt,
    {cell("Conversation ID")} AS conversation_id
FROM (
    SELECT *, {cell("Creation Date", "Order Date")} AS date_text,
        {cell("Paid Amount", "Paid Amount (BDT)")} AS paid,
        {cell("Due Amount", "Due Amount (BDT)")} AS due
    FROM {raw("raw_orders")}))"""

NORMALIZE_ORDERS_SQL = f"SELECT * EXCLUDE (upload_id, date_text) FROM {PARSED_ORDERS}"

VALIDATE_ROWS_SQL = f"""
SELECT feed, id, shop_id, upload_id, concat_ws(',',
    if(name IS NULL, 'missing_key', NULL),
    CASE WHEN date_text IS NULL THEN 'missing_date' WHEN date IS NULL THEN 'bad_date' END,
    if(impressions != floor(impressions), 'bad_impressions', NULL)) AS reasons
FROM (
    SELECT 'ads' AS feed, id, shop_id, upload_id, campaign_name AS name, date_text, date,
        impressions
    FROM {PARSED_ADS}
    UNION ALL SELECT 'orders', id, shop_id, upload_id, order_id, date_text, order_date, NULL
    FROM {PARSED_ORDERS})
WHERE reasons != ''
"""
