"""Reference SQL for the campaign queries."""

from __future__ import annotations

from spendmill.queries.cleaning_sql import PARSED_ADS, VALIDATE_ROWS_SQL
from spendmill.queries.shared_sql import (
    AD_KEY,
    CAMPAIGN_ROWS,
    VALID_AD_UPDATES,
    MEASURED_ADS,
    STORED_DAYS,
    cell,
    week_start,
    ratio,
    raw,
    utc_date,
)

_NAME_COLUMNS = "campaign_name, adset_name, ad_name"

CAMPAIGN_SCORECARD_SQL = f"""
WITH weeks AS (
    SELECT shop_id, {week_start("date")} AS week_start, campaign_name,
        count(DISTINCT date) AS active_days, sum(spend_bdt) AS spend_bdt,
        sum(ads.impressions)::BIGINT AS impressions, sum(conversations) AS conversations,
        sum(ads.impressions * ctr_all) FILTER (ads.impressions > 0 AND isfinite(ctr_all))
            / sum(ads.impressions) FILTER (ads.impressions > 0 AND isfinite(ctr_all)) AS ctr
    FROM {CAMPAIGN_ROWS} AS ads GROUP BY ALL
)
SELECT * EXCLUDE (ctr), {ratio("spend_bdt", "conversations")} AS cost_per_conversation,
    {ratio("1000 * spend_bdt", "impressions")} AS cpm_bdt,
    {ratio("spend_bdt", "sum(spend_bdt) OVER (PARTITION BY shop_id, week_start)")} AS spend_share,
    ctr AS ctr_all
FROM weeks
"""

PROSPECTING_SPLIT_SQL = f"""
SELECT shop_id, {week_start("date")} AS week_start,
    sum(if(is_prospecting, spend_bdt, 0)) AS prospecting_spend,
    sum(if(is_prospecting, 0, spend_bdt)) AS other_spend,
    sum(if(is_prospecting, conversations, 0)) AS prospecting_conversations,
    sum(if(is_prospecting, 0, conversations)) AS other_conversations,
    {ratio("prospecting_spend", "prospecting_conversations")} AS prospecting_cost,
    {ratio("other_spend", "other_conversations")} AS other_cost,
    {ratio("prospecting_spend", "sum(spend_bdt)")} AS prospecting_share
FROM {CAMPAIGN_ROWS} GROUP BY shop_id, week_start
"""

TOP_ADS_SQL = f"""
WITH weeks AS (
    SELECT shop_id, {week_start("date")} AS week_start, {_NAME_COLUMNS},
        sum(round(impressions * ctr_all / 100))::BIGINT AS click_count,
        sum(impressions)::BIGINT AS shown
    FROM ads_norm
    WHERE lower(delivery_level) = 'ad' AND impressions > 0 AND ctr_all BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT shop_id, week_start, row_number()
    OVER (PARTITION BY shop_id, week_start ORDER BY click_count DESC, shown, {_NAME_COLUMNS}) AS position,
    {_NAME_COLUMNS}, click_count, shown AS impressions, 100 * click_count / shown AS ctr_all
FROM weeks QUALIFY position <= 5
"""


def _weighted_mean_sql(metric_column: str, rank_column: str) -> str:
    filter_clause = f"FILTER ({rank_column} <= 3)"
    return f"sum({metric_column} * impressions) {filter_clause} / sum(impressions) {filter_clause}"


AD_FATIGUE_SQL = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY shop_id, {_NAME_COLUMNS} ORDER BY date) AS from_start,
        dense_rank() OVER (PARTITION BY shop_id, {_NAME_COLUMNS} ORDER BY date DESC) AS from_end
    FROM {MEASURED_ADS}
)
SELECT shop_id, {_NAME_COLUMNS}, count(DISTINCT date) AS active_days, max(date) AS last_date,
    {_weighted_mean_sql("ctr_all", "from_start")} AS early_ctr,
    {_weighted_mean_sql("ctr_all", "from_end")} AS recent_ctr,
    {_weighted_mean_sql("frequency", "from_start")} AS early_frequency,
    {_weighted_mean_sql("frequency", "from_end")} AS recent_frequency,
    {ratio("recent_ctr", "early_ctr")} AS ctr_ratio
FROM ranked GROUP BY shop_id, {_NAME_COLUMNS} HAVING active_days >= 7
"""

ALLOCATE_REVENUE_SQL = f"""
WITH days AS {STORED_DAYS}, campaigns AS (
    SELECT shop_id, date, campaign_name, sum(spend_bdt) AS spend_bdt,
        greatest(sum(conversations), 0) AS started
    FROM {CAMPAIGN_ROWS} GROUP BY ALL
), shares AS (
    SELECT shop_id, date, campaign_name, spend_bdt,
        coalesce({ratio("started", "sum(started) OVER (PARTITION BY shop_id, date)")}, 0) AS share
    FROM campaigns
    UNION ALL SELECT shop_id, date, NULL, 0, 1
    FROM days ANTI JOIN (FROM campaigns WHERE started > 0) USING (shop_id, date)
)
SELECT shares.*, revenue_bdt * share AS allocated_revenue, orders * share AS allocated_orders,
    {ratio("allocated_revenue", "spend_bdt")} AS allocated_roas
FROM shares JOIN days USING (shop_id, date)
"""

SPEND_CARRYOVER_SQL = f"""
WITH calendar AS (
    SELECT shop_id, campaign_name,
        unnest(generate_series(min(date), max(date) + 7, INTERVAL 1 DAY))::DATE AS today
    FROM {CAMPAIGN_ROWS} GROUP BY shop_id, campaign_name
)
SELECT shop_id, campaign_name, today AS date,
    sum(if(ads.date = today, ads.spend_bdt, 0)) AS spend_bdt,
    sum(ads.spend_bdt * pow(0.5, today - ads.date)) AS carried_bdt
FROM calendar JOIN {CAMPAIGN_ROWS} AS ads USING (shop_id, campaign_name)
WHERE ads.date <= today GROUP BY ALL
"""

SPEND_RESTATEMENTS_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER line = 1 OR spend_bdt IS DISTINCT FROM lag(spend_bdt) OVER line
        AS is_news
    FROM {VALID_AD_UPDATES} WHERE lower(delivery_level) = 'campaign'
    WINDOW line AS (PARTITION BY {AD_KEY} ORDER BY row_id)
)
SELECT {AD_KEY}, count(*) AS reports, first(spend_bdt ORDER BY row_id) AS first_spend,
    last(spend_bdt ORDER BY row_id) AS last_spend, count(*) FILTER (is_news) - 1 AS changes,
    last({utc_date("uploaded_at")} - date ORDER BY is_news, row_id) AS settled_after_days
FROM marked GROUP BY {AD_KEY}
"""

CAMPAIGN_RENAME_LINEAGE_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT shop_id, {cell("Campaign name", "Campaign")} AS name, {cell("Ad ID")} AS ad,
        max(id) AS id
    FROM {raw("raw_ads")} WHERE name IS NOT NULL GROUP BY ALL
), reach (shop_id, campaign_name, name) AS (
    SELECT shop_id, name, name FROM uses
    UNION SELECT shop_id, campaign_name, other.name
    FROM reach JOIN uses USING (shop_id, name) JOIN uses AS other USING (shop_id, ad)
)
SELECT shop_id, campaign_name, min(name) AS family_name, count(DISTINCT name) AS family_size,
    arg_max(name, id) AS current_name
FROM reach JOIN uses USING (shop_id, name) GROUP BY ALL
"""

CREATIVE_TESTS_SQL = f"""
WITH latest AS (
    SELECT shop_id, campaign_name, adset_name, ad_name, date, reported_spend_bdt AS spend,
        greatest(coalesce(reported_conversations, 0), 0) AS started
    FROM {PARSED_ADS}
    WHERE lower(delivery_level) = 'ad'
        AND id NOT IN (SELECT id FROM ({VALIDATE_ROWS_SQL}) WHERE feed = 'ads')
    QUALIFY id = max(id) OVER (PARTITION BY shop_id, campaign_name, adset_name, ad_name, date)
), shared AS (
    SELECT *, sum(started) OVER rivals AS n, spend / sum(spend) OVER rivals AS p,
        (sum(spend) OVER rivals - spend) / sum(spend) OVER rivals AS q
    FROM latest WHERE spend > 0
    WINDOW rivals AS (PARTITION BY shop_id, campaign_name, adset_name, date)
)
SELECT shop_id, campaign_name, adset_name, ad_name, count(*) AS days, sum(spend) AS spend_bdt,
    sum(started) AS conversations, {ratio("sum(spend)", "sum(started)")} AS cost_per_conversation,
    sum(n * p) AS expected_conversations, sqrt(sum(n * p * q)) AS std_error,
    CASE WHEN std_error = 0 THEN 'untested'
        WHEN conversations > expected_conversations + 1.96 * std_error THEN 'cheaper'
        WHEN conversations < expected_conversations - 1.96 * std_error THEN 'dearer'
        ELSE 'unclear' END AS verdict
FROM shared GROUP BY shop_id, campaign_name, adset_name, ad_name
"""
