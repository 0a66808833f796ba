"""Boundary and edge case tests for the analytics functions."""

from __future__ import annotations

import json

import pytest

from spendmill import tables
from spendmill.analytics import campaigns, history, monitoring, orders, periods, quality
from spendmill.operators.kpis import join_daily_totals
from spendmill.sources.reports import parse_raw_rows
from spendmill.tables import ADS, ADS_FEED, ORDER_UPDATES, ORDERS, ORDERS_FEED
from tests.builders import ad, utc_timestamp, day, make_df, order
from tests.compare import rows_of


def make_daily_kpis(spark, ad_rows, order_rows):
    return join_daily_totals(
        make_df(spark, ADS, ad_rows), make_df(spark, ORDERS, order_rows)
    )


def test_initial_revenue_includes_updates_at_cutoff_and_excludes_later_ones(spark):
    rows = [
        order("on time", 1, 100, row_id=1, uploaded_at=utc_timestamp(2, 1)),
        order("late", 1, 20, row_id=2, uploaded_at=utc_timestamp(2, 1.0001)),
        order("on time", 1, 100, "Cancelled", row_id=3, uploaded_at=utc_timestamp(5)),
    ]
    stored_df = make_df(spark, ORDERS, [])
    updates_df = make_df(spark, ORDER_UPDATES, rows)
    comparison_df = history.compare_initial_and_final_revenue(stored_df, updates_df)
    assert rows_of(comparison_df) == [(1, day(1), 1, 100, 1, 20, -80)]


def test_reverted_values_create_new_version_but_unchanged_values_do_not(spark):
    statuses = enumerate(["New", None, None, "New"], start=1)
    updates = [
        order("a", 1, 0, status, row_id=n, uploaded_at=utc_timestamp(n))
        for n, status in statuses
    ]
    stored_df = make_df(spark, ORDERS, [order("a", 1)])
    versions_df = history.build_order_versions(
        stored_df, make_df(spark, ORDER_UPDATES, updates)
    )
    assert rows_of(
        versions_df, "version_no", "order_status", "valid_from", "valid_to"
    ) == [
        (1, "New", utc_timestamp(0), utc_timestamp(2)),
        (2, None, utc_timestamp(2), utc_timestamp(4)),
        (3, "New", utc_timestamp(4), None),
    ]


def test_anomaly_threshold_of_five_deviations_is_exclusive(spark):
    baseline = [99, 101] * 4
    rows = [
        order(str(day_number), day_number, paid, shop_id=shop_id)
        for shop_id, last_paid in [(1, 105), (2, "105.0001")]
        for day_number, paid in enumerate([*baseline, last_paid], start=1)
    ]
    anomalies_df = monitoring.detect_kpi_anomalies(make_daily_kpis(spark, [], rows))
    assert rows_of(anomalies_df) == [
        (2, day(9), "revenue_bdt", 105.0001, 8, 100, 1, "high")
    ]


def test_tied_shops_share_rank_and_median_is_interpolated(spark):
    revenue = {1: 900, 2: 900, 3: 500, 4: 100}
    ad_rows = [ad(4, 100, shop_id=shop_id) for shop_id in revenue] + [
        ad(4, 0, shop_id=5)
    ]
    order_rows = [
        order("a", 10, paid, shop_id=shop_id) for shop_id, paid in revenue.items()
    ]
    ranking_df = periods.rank_shops_by_weekly_roas(
        make_daily_kpis(spark, ad_rows, order_rows)
    )
    ranks = rows_of(ranking_df, "shop_id", "roas_rank", "peers", "median_roas")
    assert ranks == [(1, 1, 4, 7), (2, 1, 4, 7), (3, 3, 4, 7), (4, 4, 4, 7)]


def test_roas_change_is_split_evenly_between_equal_factors(spark):
    ad_rows = [ad(4, 100, 10), ad(11, 50, 10)]
    order_rows = [order("a", 4, 200), order("b", 11, 400)]
    (week,) = rows_of(
        periods.decompose_weekly_roas_changes(
            make_daily_kpis(spark, ad_rows, order_rows)
        )
    )
    assert week[:2] == (1, day(11)) and week[2:] == pytest.approx((2, 8, 3, 0, 3))


def test_receivables_aging_buckets_include_upper_bound(spark):
    rows = [order(str(age), 1 - age, due_amount_bdt=1) for age in (-1, 0, 7, 8, 60, 61)]
    receivables_df = orders.compute_aged_receivables(
        make_df(spark, ORDERS, rows), day(1)
    )
    buckets = dict(rows_of(receivables_df, "bucket", "due_share"))
    assert buckets == {"0-7": 0.4, "8-14": 0.2, "31-60": 0.2, "61+": 0.2}


def test_date_gaps_include_leading_and_trailing_gaps(spark):
    ads_df = make_df(
        spark, ADS, [ad(1, delivery_level="Ad"), ad(9, delivery_level="Ad")]
    )
    gaps_df = quality.find_date_gaps(
        ads_df, make_df(spark, ORDERS, [order("a", 3), order("b", 4)])
    )
    assert rows_of(gaps_df, "feed", "gap_start", "gap_end") == [
        ("ads", day(1), day(9)),
        ("orders", day(1), day(2)),
        ("orders", day(5), day(9)),
    ]


def test_stale_days_assume_only_first_date_of_upload_is_recomputed(spark):
    uploads = {5: [1, 2], 6: [3, 1]}
    rows = [
        order(
            "a",
            day_number,
            row_id=10 * upload_id + i,
            upload_id=upload_id,
            uploaded_at=utc_timestamp(upload_id),
        )
        for upload_id, day_numbers in uploads.items()
        for i, day_number in enumerate(day_numbers)
    ]
    stale_df = quality.find_stale_days(
        {ORDERS_FEED: make_df(spark, ORDER_UPDATES, rows)}
    )
    assert rows_of(stale_df) == [
        (1, day(1), utc_timestamp(6), utc_timestamp(5), 1),
        (1, day(2), utc_timestamp(5), None, 1),
    ]


def test_clusters_campaign_names_transitively_by_shared_ad_id(spark):
    name_ad_pairs = [
        ("C", "1"),
        ("A", "1"),
        ("A", "2"),
        ("B", "2"),
        ("D", ""),
        ("E", ""),
        ("", "1"),
    ]
    payloads = (
        json.dumps({"Campaign": name, "Ad ID": ad_id}) for name, ad_id in name_ad_pairs
    )
    raw_df = make_df(
        spark, tables.RAW_ADS, [{"id": n, "payload": p} for n, p in enumerate(payloads)]
    )
    clusters_df = campaigns.cluster_campaign_names(
        parse_raw_rows(raw_df, ADS_FEED)
    ).drop("shop_id")
    renamed = [(name, "A", 3, "B") for name in "ABC"]
    assert rows_of(clusters_df) == [*renamed, ("D", "D", 1, "D"), ("E", "E", 1, "E")]
