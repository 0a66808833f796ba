"""Accepted report headers for each field, in priority order. Headers are matched exactly."""

from __future__ import annotations

AD_TEXT_HEADERS = {
    "date_text": ["Reporting ends", "Date"],
    "campaign_name": ["Campaign name", "Campaign"],
    "adset_name": ["Ad Set Name", "Ad set name"],
    "ad_name": ["Ad name"],
    "delivery_level": ["Delivery level", "Delivery Level"],
    "account_id": ["Account ID"],
    "ids": ["Ad ID"],
    "objective": ["Objective"],
}
AD_NUMBER_HEADERS = {
    "sgd_text": ["Amount spent (SGD)", "Amount Spent (SGD)"],
    "bdt_text": ["Amount spent (BDT)"],
    "impressions_text": ["Impressions"],
    "clicks_text": ["Clicks (all)", "Link clicks"],
    "ctr_text": ["CTR (all)"],
    "frequency_text": ["Frequency"],
    "cpm_text": ["CPM (cost per 1,000 impressions)"],
    "started_text": ["Messaging conversations started"],
    "results_text": ["Results"],
    "cost_text": ["Cost per messaging conversation started"],
}
AD_HEADERS = AD_TEXT_HEADERS | AD_NUMBER_HEADERS
ORDER_HEADERS = {
    "order_id": ["Invoice Number", "Order ID"],
    "date_text": ["Creation Date", "Order Date"],
    "order_status": ["Order Status", "Status"],
    "paid_text": ["Paid Amount", "Paid Amount (BDT)"],
    "due_text": ["Due Amount", "Due Amount (BDT)"],
    "conversation_id": ["Conversation ID"],
}


def all_headers(aliases: dict[str, list[str]]) -> list[str]:
    """Flatten a mapping of header aliases into a single list."""
    return [header for headers in aliases.values() for header in headers]
