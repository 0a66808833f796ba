"""SQL fragments shared by the reference queries."""

from __future__ import annotations

AMOUNT = "(coalesce(paid_amount_bdt, 0)::DECIMAL(28,4) + coalesce(due_amount_bdt, 0))"
CANCELLED = "(lower(coalesce(order_status, '')) LIKE '%cancelled%')"
CLASS = f"if({AMOUNT} < 2000, 'MCO', 'PCMO')"
STATUS = "lower(trim(coalesce(order_status, ''), ' '))"

AD_KEY = "shop_id, date, campaign_name, adset_name, ad_name, delivery_level"
AD_VALUES = "is_prospecting, spend_bdt, impressions, ctr_all, frequency, conversations"
ORDER_VALUES = (
    "order_date, order_status, paid_amount_bdt, due_amount_bdt, conversation_id"
)
ORDER_DERIVED = f"""
    {AMOUNT} AS order_amount_bdt, NOT {CANCELLED} AS successful_order_flag,
    {CLASS} AS classification"""
HEADLINE_COLUMNS = (
    "revenue_bdt, orders, ad_spend_bdt, blended_cpa, roas, conv_to_order_pct, aov"
)
MEASURES = f"{HEADLINE_COLUMNS}, mco_orders, pcmo_orders, mco_revenue, pcmo_revenue"
FLAGS = "revenue_hit, orders_hit, spend_hit, roas_hit, cpa_green"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that is null unless its denominator is positive."""
    return (
        f"if({denominator} > 0, ({numerator})::DOUBLE / ({denominator})::DOUBLE, NULL)"
    )


def week_start(date_expr: str) -> str:
    """Return SQL that truncates a date to the start of its week."""
    return f"date_trunc('week', {date_expr})::DATE"


def utc_date(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def raw(table: str) -> str:
    """Return a raw table subquery that replaces payloads other than JSON objects with ``{}``."""
    is_object = "json_type(try_cast(payload AS JSON)) = 'OBJECT'"
    return (
        f"(SELECT * REPLACE (if({is_object}, payload, '{{}}') AS payload) FROM {table})"
    )


def cell(*headers: str) -> str:
    """Return SQL for the first non-empty ``payload`` value among the given headers."""
    candidates = ", ".join(
        f"""nullif(payload ->> '$."{header}"', '')""" for header in headers
    )
    return f"coalesce({candidates})"


def digits(text: str) -> str:
    """Return SQL that strips commas and extracts the leading number as a string."""
    pattern = rf"^[\s\pZ]*({NUMBER_PATTERN}(?:[eE][+-]?[0-9]+)?)"
    extracted = f"nullif(regexp_extract(replace({text}, ',', ''), '{pattern}', 1), '')"
    return f"if(isfinite(try_cast({extracted} AS DOUBLE)), {extracted}, NULL)"


def report_date(text: str) -> str:
    """Return SQL that parses a report date in ISO, M/D/YYYY or Excel serial format."""
    return f"""CASE
        WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]([ T]|$)')
            THEN try_cast({text}[:10] AS DATE)
        WHEN regexp_full_match({text}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
            THEN try_strptime({text}, '%m/%d/%Y')::DATE
        WHEN regexp_full_match({text}, '[0-9]{{5}}') THEN DATE '1899-12-30' + {text}::INT END"""


RATIOS = f"""
    {ratio("ad_spend_bdt", "orders")} AS blended_cpa,
    {ratio("revenue_bdt", "ad_spend_bdt")} AS roas,
    {ratio("100 * orders", "conversations")} AS conv_to_order_pct,
    {ratio("revenue_bdt", "orders")} AS aov"""


def scored_days_sql(ads: str, orders: str) -> str:
    """Return a subquery of KPI totals, ratios, score and history length per shop and date."""
    return f"""(
    WITH sales AS (
        SELECT shop_id, order_date AS date, NOT {CANCELLED} AS ok, {AMOUNT} AS amount FROM {orders}
    ), spend AS (
        SELECT shop_id, date, spend_bdt, conversations AS started
        FROM {ads} WHERE lower(delivery_level) = 'campaign'
    ), totals AS (
        SELECT shop_id, date, count(ok) > 0 AS has_orders, count(ok) < count(*) AS has_ads,
            coalesce(sum(amount) FILTER (ok), 0) AS revenue_bdt,
            count(*) FILTER (ok) AS orders,
            count(*) FILTER (NOT ok) AS cancelled_orders,
            coalesce(sum(spend_bdt), 0) AS ad_spend_bdt,
            coalesce(sum(started), 0) AS conversations,
            count(*) FILTER (ok AND amount < 2000) AS mco_orders,
            count(*) FILTER (ok AND amount >= 2000) AS pcmo_orders,
            coalesce(sum(amount) FILTER (ok AND amount < 2000), 0) AS mco_revenue,
            coalesce(sum(amount) FILTER (ok AND amount >= 2000), 0) AS pcmo_revenue
        FROM (FROM sales UNION ALL BY NAME FROM spend) GROUP BY shop_id, date
    ), judged AS (
        SELECT *, {RATIOS},
            revenue_bdt >= 35000 AS revenue_hit,
            orders BETWEEN 30 AND 35 AS orders_hit,
            ad_spend_bdt BETWEEN 9500 AND 12500 AS spend_hit,
            ad_spend_bdt > 0 AND revenue_bdt >= 5 * ad_spend_bdt AS roas_hit,
            orders > 0 AND ad_spend_bdt <= 300 * orders AS cpa_green,
            count(*) OVER (PARTITION BY shop_id ORDER BY date) AS history_days
        FROM totals
    )
    SELECT *, list_sum([{FLAGS}]::INT[])::INT AS points,
        CASE WHEN points >= 4 THEN 'Green' WHEN points >= 2 THEN 'Yellow' ELSE 'Red' END AS color,
        if(history_days >= 7, 5 - points, 0) AS alert_count
    FROM judged)"""


def upsert_sql(target: str, updates: str, key_columns: str, value_columns: str) -> str:
    """Return a subquery of the upserted fact table, with each key's latest ``row_id``, if any."""
    return f"""(
    SELECT {key_columns}, {value_columns}, row_id, updated_at,
        first(first_at) OVER (PARTITION BY {key_columns} ORDER BY row_id NULLS FIRST) AS inserted_at
    FROM (
        SELECT {key_columns}, {value_columns}, NULL AS row_id, inserted_at AS first_at, updated_at FROM {target}
        UNION ALL SELECT {key_columns}, {value_columns}, row_id, uploaded_at, uploaded_at FROM {updates})
    QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY row_id DESC NULLS LAST) = 1)"""


CAMPAIGN_ROWS = """(
    SELECT * REPLACE (
        coalesce(spend_bdt, 0) AS spend_bdt, coalesce(conversations, 0) AS conversations,
        coalesce(impressions, 0) AS impressions)
    FROM ads_norm WHERE lower(delivery_level) = 'campaign')"""
MEASURED_ADS = """(
    FROM ads_norm WHERE lower(delivery_level) = 'ad' AND impressions > 0
        AND isfinite(ctr_all) AND isfinite(frequency))"""
VALID_AD_UPDATES = """(
    SELECT DISTINCT * REPLACE (
        coalesce(adset_name, '') AS adset_name, coalesce(ad_name, '') AS ad_name,
        coalesce(delivery_level, '') AS delivery_level)
    FROM ad_updates WHERE date IS NOT NULL AND campaign_name != '')"""
VALID_ORDER_UPDATES = """(
    SELECT DISTINCT * FROM order_updates WHERE order_date IS NOT NULL AND order_id != '')"""
ALL_UPDATES = """(
    SELECT 'ads' AS feed, row_id, shop_id, upload_id, uploaded_at, date, campaign_name AS name
    FROM ad_updates
    UNION SELECT 'orders', row_id, shop_id, upload_id, uploaded_at, order_date, order_id
    FROM order_updates)"""
MERGED_ADS = upsert_sql("ads_norm", VALID_AD_UPDATES, AD_KEY, AD_VALUES)
MERGED_ORDERS = upsert_sql(
    "orders_norm", VALID_ORDER_UPDATES, "shop_id, order_id", ORDER_VALUES
)
STORED_DAYS = scored_days_sql("ads_norm", "orders_norm")
UPDATED_DAYS = scored_days_sql(MERGED_ADS, MERGED_ORDERS)
