"""Reference SQL for the drill-down queries."""

from __future__ import annotations

from spendmill.queries.shared_sql import (
    AD_KEY,
    AD_VALUES,
    AMOUNT,
    CAMPAIGN_ROWS,
    CANCELLED,
    FLAGS,
    ORDER_DERIVED,
    STORED_DAYS,
)


def _select_orders_sql(columns: str) -> str:
    orders = f"(SELECT *, {ORDER_DERIVED} FROM orders_norm)"
    return f"SELECT shop_id, order_id, order_date, {columns} FROM {orders}"


def _select_kpis_sql(columns: str, condition: str = "true") -> str:
    return f"SELECT shop_id, date, {columns} FROM {STORED_DAYS} WHERE {condition}"


ORDER_AMOUNT_SQL = _select_orders_sql(
    "paid_amount_bdt, due_amount_bdt, order_amount_bdt"
)
FLAG_SUCCESSFUL_ORDERS_SQL = _select_orders_sql("order_status, successful_order_flag")
CLASSIFY_ORDERS_SQL = _select_orders_sql("order_amount_bdt, classification")

FILTER_CAMPAIGN_LEVEL_SQL = f"""
SELECT {AD_KEY}, {AD_VALUES} FROM ads_norm WHERE delivery_level ILIKE 'campaign'
"""

FILTER_RUN_DATE_SQL = f"""
FROM (
    SELECT shop_id, date, 'ads' AS feed, campaign_name AS item, spend_bdt AS counted_bdt
    FROM {CAMPAIGN_ROWS}
    UNION ALL SELECT shop_id, order_date, 'orders', order_id, if({CANCELLED}, 0, {AMOUNT})
    FROM orders_norm)
WHERE date = DATE '2024-02-29'
"""

DAILY_ORDER_TOTALS_SQL = _select_kpis_sql("revenue_bdt, orders", "has_orders")
DAILY_CLASS_SPLIT_SQL = _select_kpis_sql(
    "mco_orders, pcmo_orders, mco_revenue, pcmo_revenue", "has_orders"
)
DAILY_AD_TOTALS_SQL = _select_kpis_sql("ad_spend_bdt, conversations", "has_ads")
BLENDED_CPA_SQL = _select_kpis_sql("ad_spend_bdt, orders, blended_cpa")
ROAS_SQL = _select_kpis_sql("revenue_bdt, ad_spend_bdt, roas")
CONV_TO_ORDER_PCT_SQL = _select_kpis_sql("orders, conversations, conv_to_order_pct")
AOV_SQL = _select_kpis_sql("revenue_bdt, orders, aov")
TARGET_FLAGS_SQL = _select_kpis_sql(
    f"revenue_bdt, orders, ad_spend_bdt, roas, blended_cpa, {FLAGS}"
)
