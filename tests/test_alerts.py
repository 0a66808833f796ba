"""Test target alerts against SQL and trend rules against a Python reference implementation."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import groupby

import pytest

from spendmill.operators.kpis import get_kpi_dates
from spendmill.operators.rules import build_trend_alerts
from spendmill.queries.shared_sql import CAMPAIGN_ROWS, MEASURED_ADS, STORED_DAYS
from spendmill.tables import ADS, ALERT_KEY, ORDERS
from tests.builders import ad, utc_timestamp, day, make_df, order
from tests.compare import connect, rows_of

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "sample"])


def trends(database, entity_sql: str, aggregates_sql: str, source_sql: str):
    """Yield ((shop_id, date), recent totals, baseline totals) for each entity and date.

    The recent window covers the last 3 days and the baseline the 7 days before that.
    Each list of totals holds the number of days with data, followed by the summed aggregates.
    """
    series = defaultdict(dict)
    columns = f"[shop_id::VARCHAR, {entity_sql}], date, [1, {aggregates_sql}]::DOUBLE[]"
    sql = f"SELECT {columns} FROM {source_sql} GROUP BY ALL"
    for entity_key, row_date, values in database.sql(sql).fetchall():
        series[tuple(entity_key)][row_date] = values
    for entity_key, daily_metrics in series.items():
        for row_date, metrics in daily_metrics.items():
            windows = (
                [
                    [0] * len(metrics),
                    *(
                        v
                        for d, v in daily_metrics.items()
                        if (row_date - d).days in lags
                    ),
                ]
                for lags in (range(3), range(3, 10))
            )
            yield (int(entity_key[0]), row_date), *(
                list(map(sum, zip(*window))) for window in windows
            )


def reference_rule_alerts(database):
    campaign_aggs = "sum(spend_bdt), sum(conversations)"
    campaigns = trends(database, "campaign_name", campaign_aggs, CAMPAIGN_ROWS)
    for (
        key,
        (_, spend, conversations),
        (_, prior_spend, prior_conversations),
    ) in campaigns:
        cost = spend / max(conversations, 1)
        if prior_conversations >= 30 and prior_spend > 0:
            if cost / (prior_spend / prior_conversations) >= 1.3:
                yield *key, "R1", cost

    ad_aggs = (
        "sum(impressions), sum(impressions * ctr_all), sum(impressions * frequency)"
    )
    ads = trends(database, "campaign_name, adset_name, ad_name", ad_aggs, MEASURED_ADS)
    for (
        key,
        (_, impressions, clicks, weighted_frequency),
        (_, prior_impressions, prior_clicks, _),
    ) in ads:
        if (
            prior_impressions >= 3000
            and prior_clicks > 0
            and weighted_frequency / impressions >= 2.5
        ):
            if clicks / impressions / (prior_clicks / prior_impressions) <= 0.85:
                yield *key, "R2", clicks / impressions

    adset_source = "ads_norm WHERE lower(delivery_level) IN ('ad set', 'adset') AND impressions NOT NULL"
    adsets = trends(
        database, "campaign_name, adset_name", "sum(impressions)", adset_source
    )
    for key, (days, impressions), (prior_days, prior_impressions) in adsets:
        if (
            prior_impressions >= 3000
            and not 0.5 <= impressions / days / (prior_impressions / prior_days) <= 2
        ):
            yield *key, "R3", impressions / days

    account_aggs = (
        "sum(orders), sum(conversations), sum(revenue_bdt), sum(ad_spend_bdt)"
    )
    accounts = trends(
        database, "''", account_aggs, f"{STORED_DAYS} WHERE has_ads AND has_orders"
    )
    for (
        key,
        (days, orders, conversations, revenue, spend),
        (_, prior_orders, prior_conversations, _, _),
    ) in accounts:
        if min(conversations, prior_conversations) >= 30 and prior_orders > 0:
            if (
                orders
                / conversations
                * 100
                / (prior_orders / prior_conversations * 100)
                <= 0.7
            ):
                yield *key, "R4", orders / conversations * 100
        if 0 < spend < 9500 * days and revenue >= 5 * spend and spend <= 300 * orders:
            yield *key, "R5", spend / days


def test_stable_shop_alerts_only_when_cost_per_conversation_rises(spark):
    ads_df = make_df(
        spark, ADS, [ad(n, 10_000, 100 if n < 15 else 10) for n in range(1, 16)]
    )
    orders_df = make_df(spark, ORDERS, [order(str(n), n, 900) for n in range(1, 16)])
    alerts_df = build_trend_alerts(ads_df, orders_df, get_kpi_dates(ads_df, orders_df))
    assert rows_of(alerts_df, *ALERT_KEY) == [(1, day(15), "campaign", "Lamps", "R1")]
