"""SQL equivalents of the trend queries."""

from __future__ import annotations

from spendmill.queries.shared_sql import (
    CAMPAIGN_ROWS,
    FLAGS,
    RATIOS,
    STORED_DAYS,
    week_start,
    ratio,
)

PERIOD_KPIS_SQL = f"""
WITH days AS (
    SELECT *, unnest(['week', 'month', 'all']) AS grain,
        unnest([{week_start("date")}, date_trunc('month', date)::DATE, NULL]) AS period_start
    FROM {STORED_DAYS}
), periods AS (
    SELECT grain, period_start, shop_id, count(*) AS kpi_days, sum(conversations) AS conversations,
        sum(revenue_bdt) AS revenue_bdt, sum(orders)::BIGINT AS orders,
        sum(ad_spend_bdt) AS ad_spend_bdt
    FROM days GROUP BY grain, period_start, ROLLUP (shop_id)
)
SELECT *, {RATIOS} FROM periods
"""

ROLLING_KPIS_SQL = f"""
WITH days AS {STORED_DAYS}, paired AS (
    SELECT shop_id, today.date, today.date - other.date < 7 AS recent,
        other.revenue_bdt, other.orders, other.ad_spend_bdt
    FROM days AS today JOIN days AS other USING (shop_id)
    WHERE today.date - other.date BETWEEN 0 AND 13
)
SELECT shop_id, date, count(*) FILTER (recent) AS days_7d,
    sum(revenue_bdt) FILTER (recent) AS revenue_7d,
    (sum(orders) FILTER (recent))::BIGINT AS orders_7d,
    sum(ad_spend_bdt) FILTER (recent) AS spend_7d,
    {ratio("revenue_7d", "spend_7d")} AS roas_7d, {ratio("spend_7d", "orders_7d")} AS cpa_7d,
    sum(revenue_bdt) FILTER (NOT recent) AS revenue_prior_7d,
    {ratio("revenue_7d", "revenue_prior_7d")} AS revenue_ratio
FROM paired GROUP BY shop_id, date
"""

SHOP_BENCHMARKS_SQL = f"""
WITH weeks AS (
    SELECT shop_id, {week_start("date")} AS week_start, sum(days.revenue_bdt) AS revenue_bdt,
        sum(days.ad_spend_bdt) AS ad_spend_bdt,
        {ratio("sum(days.revenue_bdt)", "sum(days.ad_spend_bdt)")} AS roas
    FROM {STORED_DAYS} AS days GROUP BY ALL
)
SELECT *, count(*) OVER week AS peers, rank() OVER (week ORDER BY roas DESC) AS roas_rank,
    median(roas) OVER week AS median_roas
FROM weeks WHERE ad_spend_bdt > 0 WINDOW week AS (PARTITION BY week_start)
"""

ROAS_BREAKDOWN_SQL = f"""
WITH weeks AS (
    SELECT shop_id, {week_start("date")} AS week_start, sum(revenue_bdt) / sum(ad_spend_bdt) AS roas,
        sum(ad_spend_bdt) / sum(conversations) AS cost, sum(orders) / sum(conversations) AS rate,
        sum(revenue_bdt) / sum(orders) AS aov
    FROM {STORED_DAYS} WHERE has_ads AND has_orders GROUP BY ALL
    HAVING least(sum(revenue_bdt), sum(ad_spend_bdt), sum(conversations), sum(orders)) > 0
), paired AS (
    SELECT this.*, prior, if(abs(this.roas / prior.roas - 1) < 1e-12, this.roas,
        (this.roas - prior.roas) / ln(this.roas / prior.roas)) AS mean
    FROM weeks AS this JOIN weeks AS prior
        ON this.shop_id = prior.shop_id AND this.week_start = prior.week_start + 7
)
SELECT shop_id, week_start, prior.roas AS previous_roas, roas,
    mean * ln(prior.cost / cost) AS conversation_cost_effect,
    mean * ln(rate / prior.rate) AS conversion_effect,
    mean * ln(aov / prior.aov) AS order_value_effect
FROM paired
"""

SPEND_PACING_SQL = f"""
WITH daily AS (SELECT shop_id, date, sum(spend_bdt) AS spent FROM {CAMPAIGN_ROWS} GROUP BY ALL),
calendar AS (
    SELECT shop_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily GROUP BY shop_id
)
SELECT shop_id, date, coalesce(spent, 0) AS spend_bdt,
    sum(spend_bdt) OVER (PARTITION BY shop_id, last_day(date) ORDER BY date) AS mtd_spend_bdt,
    CASE WHEN mtd_spend_bdt < 9500 * day(date) THEN 'under'
        WHEN mtd_spend_bdt > 12500 * day(date) THEN 'over' ELSE 'on' END AS pace,
    mtd_spend_bdt::DOUBLE / day(date) * day(last_day(date)) AS projected_bdt
FROM calendar LEFT JOIN daily USING (shop_id, date)
"""

KPI_ANOMALIES_SQL = f"""
WITH figures AS (
    SELECT shop_id, date, unnest(['revenue_bdt', 'orders', 'ad_spend_bdt']) AS metric,
        unnest([revenue_bdt, orders, ad_spend_bdt])::DECIMAL(30,6) AS figure
    FROM {STORED_DAYS}
), paired AS (
    SELECT today.*, other.figure AS past,
        median(other.figure) OVER (PARTITION BY shop_id, today.date, metric) AS middle
    FROM figures AS today JOIN figures AS other USING (shop_id, metric)
    WHERE today.date - other.date BETWEEN 1 AND 28
), baselines AS (
    SELECT shop_id, date, metric, figure, middle, count(*) AS days,
        median(abs(past - middle)) AS mad
    FROM paired GROUP BY ALL
)
SELECT shop_id, date, metric, figure::DOUBLE AS observed, days AS baseline_days,
    middle::DOUBLE AS baseline_median, mad::DOUBLE AS baseline_mad,
    if(figure > middle, 'high', 'low') AS direction
FROM baselines WHERE days >= 7 AND mad > 0 AND abs(figure - middle) > 5 * mad
"""

TARGET_STREAKS_SQL = f"""
WITH flags AS (
    UNPIVOT (SELECT shop_id, date, {FLAGS} FROM {STORED_DAYS}) ON {FLAGS} INTO NAME target VALUE hit
), marked AS (
    SELECT *, lag(date) OVER line = date - 1 AND lag(hit) OVER line = hit AS goes_on,
        lead(date) OVER line IS NULL AS is_last
    FROM flags WINDOW line AS (PARTITION BY shop_id, target ORDER BY date)
), started AS (
    SELECT *, max(if(goes_on, NULL, date))
        OVER (PARTITION BY shop_id, target ORDER BY date) AS start_date
    FROM marked
)
SELECT shop_id, target, start_date, max(date) AS end_date, count(*) AS days, hit,
    bool_or(is_last) AS is_current
FROM started GROUP BY ALL
"""
