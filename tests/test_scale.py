"""Scalability tests for large and skewed data: hot-key handling and query plans."""

from __future__ import annotations

import re
from contextlib import contextmanager
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, spark_partition_id

from spendmill.analytics.campaigns import compute_adstock
from spendmill.operators.components import find_connected_components
from spendmill.operators.groups import with_group_totals
from spendmill.operators.kpis import kpi_days
from spendmill.operators.sequences import apply_ordered_window
from spendmill.plans.upkeep import import_tables
from spendmill.tables import ADS, ORDERS
from tests.builders import ad, day, make_df
from tests.compare import connect, rows_of


@contextmanager
def configured(spark, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_ordered_window_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id < 80000, -1, id) AS key", "id DIV 2 AS place"
    )

    def add_window_columns(ordered_df, window):
        numbered_df = window.running_total(ordered_df, "position", lit(1))
        return window.following(window.previous(numbered_df, "place"), "place")

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        windowed_df = apply_ordered_window(
            skewed_df, ["key"], ["place"], add_window_columns
        )
        columns = ["place", "position", "previous.place", "following.place"]
        actual = windowed_df.select(
            "key", spark_partition_id(), array(*columns)
        ).collect()
    hot_key_rows = sorted(
        (values, partition_id) for key, partition_id, values in actual if key == -1
    )
    places = [None, *range(40_000), None]
    assert [v for v, _ in hot_key_rows] == [
        [n, n + 1, places[n], places[n + 2]] for n in range(40_000)
    ]
    assert (
        len({partition_id for _, partition_id in hot_key_rows}) > 1
        and len(actual) == 50_000
    )
    unskewed_df = apply_ordered_window(
        skewed_df.filter("place < 2"), ["key"], ["place"], add_window_columns
    )
    assert rows_of(unskewed_df, "place", "position") == [(0, 1), (1, 2)]


def test_group_totals_join_supports_adaptive_skew_handling(spark, plan_of):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 9 > 0, 0, id) AS key", "hash(id) AS n"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with configured(spark, skew_join_settings):
        joined_df = with_group_totals(skewed_df, ["key"], F.sum("n").alias("all"))
        assert len(joined_df.collect()) == 200_000
    assert "skew=true" in plan_of(joined_df)


def test_connected_components_resolve_long_chains_within_each_scope(spark):
    node_ids = Random(1).sample(range(1, 300), 299)
    edges = [(1, a, b) for a, b in zip(node_ids, node_ids[1:])] + [
        (2, n, 7) for n in range(5, 50)
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "shop int, node int, other int"), ["shop"]
    )
    assert rows_of(roots_df) == [(1, n, 1) for n in range(2, 300)] + [
        (2, n, 5) for n in range(6, 50)
    ]


def test_adstock_is_numerically_stable_over_many_years(spark):
    spend_by_day = {0: 10**13, 900: 3, **{n: n % 7 - 2 for n in range(2500, 3700)}}
    adstock, expected = 0.0, []
    for day_number in range(3707):
        adstock = spend_by_day.get(day_number, 0) + adstock / 2
        expected.append(adstock)
    adstock_df = compute_adstock(
        make_df(spark, ADS, [ad(n, amount) for n, amount in spend_by_day.items()])
    )
    actual = [value for _, value in rows_of(adstock_df, "date", "carried_bdt")]
    assert actual == pytest.approx(expected, rel=1e-12, abs=1e-300)


def test_daily_recompute_uses_predicate_pushdown_and_column_pruning(
    warehouse, data_dirs, plan_of
):
    import_tables(warehouse, data_dirs["awkward"], [ADS, ORDERS])
    kpis_df = kpi_days(warehouse.read(ADS, [day(1)]), warehouse.read(ORDERS, [day(1)]))
    plan = plan_of(kpis_df, "formatted")
    assert (
        "EqualTo(date,2024-03-01)" in plan and "EqualTo(order_date,2024-03-01)" in plan
    )
    assert "campaign_name" not in plan and "order_id" not in plan
    assert plan_of(kpis_df).count("Exchange") == 2
