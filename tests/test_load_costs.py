"""Tests that loads shuffle and write only the affected rows, regardless of table size."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, input_file_name

from spendmill import tables
from spendmill.operators import key_filter
from spendmill.operators.key_filter import KeyFilter
from spendmill.plans import order_loads, updates
from spendmill.sources.uploads import store_uploads, stream_uploads
from spendmill.streaming import facts
from spendmill.tables import ORDER_KEY, ORDERS, ORDERS_FEED
from tests.builders import day, make_df, order, make_report_file
from tests.compare import rows_of
from tests.test_scale import configured

STORED_ORDERS = 50_000
# Each synthetic order ID holds 16 random bytes, so it cannot be compressed below that size.
ALL_IDS_BYTES = 16 * STORED_ORDERS


@pytest.fixture
def stocked(spark, warehouse):
    """A warehouse with many orders on one date; auto-broadcast is off to simulate large loads."""
    orders_df = make_df(spark, ORDERS, [order("a", 1, 5)]).crossJoin(
        spark.range(STORED_ORDERS)
    )
    with warehouse.begin() as load:
        load.replace(ORDERS, orders_df.withColumn("order_id", expr("md5(string(id))")))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield warehouse


def measure_shuffle_bytes(spark, job) -> int:
    """Return the shuffle bytes written by ``job``, polling the files before Spark deletes them."""

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    initial_sizes, observed_sizes = get_file_sizes(), {}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.05).not_done:
            observed_sizes |= get_file_sizes()
        future.result()
    return sum(
        size
        for path, size in (observed_sizes | get_file_sizes()).items()
        if path not in initial_sizes
    )


@pytest.mark.parametrize(
    "max_blocks, most_others", [(key_filter.MAX_BLOCKS, 180), (1, 9_000)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks, most_others
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    df = spark.range(10_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, string(id)) AS name"
    )
    matched_ids = {row.id for row in KeyFilter.of(df.filter("id < 1000"))(df).collect()}
    assert matched_ids >= set(range(1000)) and len(matched_ids) <= 1000 + most_others


def test_key_lookup_matches_full_read(spark, warehouse):
    order_filter = KeyFilter.of(
        make_df(spark, ORDERS, [order(n, 1) for n in "abc"]).select(*ORDER_KEY)
    )
    load = warehouse.begin()
    load.replace(
        ORDERS, make_df(spark, ORDERS, [order(order_id, 1) for order_id in "abcc"])
    )
    for added_rows, removed_rows in [
        ([order("a", 2, 5), order("b", 1, 6)] * 2, [order("a", 1), order("b", 1)]),
        ([order("a", 1, 7)], [order("a", 2)]),
    ]:
        added_df = make_df(spark, ORDERS, added_rows)
        removed_df = make_df(spark, ORDERS, removed_rows)
        load.patch(ORDERS, added_df, [day(1), day(2)], removed_df)
        assert rows_of(load.look_up(ORDERS, order_filter)) == rows_of(load.read(ORDERS))


def test_merges_do_not_shuffle_unaffected_orders(spark, stocked):
    def merge_twice() -> None:
        for n in (2, 3):
            updates_df = make_df(
                spark, tables.ORDER_UPDATES, [order("a", n, 9, row_id=n)]
            )
            updates.merge_updates(stocked, {ORDERS_FEED: updates_df})

    assert measure_shuffle_bytes(spark, merge_twice) < ALL_IDS_BYTES / 10
    assert rows_of(stocked.read(tables.KPIS), "date", "revenue_bdt") == [(day(3), 9)]


def test_late_arriving_row_does_not_rewrite_newer_row(spark, warehouse):
    for row_id in (2, 1):
        updates_df = make_df(
            spark, tables.ORDER_UPDATES, [order("a", 1, row_id, row_id=row_id)]
        )
        updates.merge_updates(warehouse, {ORDERS_FEED: updates_df}, refresh=False)
    written_df = spark.read.parquet(*warehouse.read(ORDERS).inputFiles())
    assert rows_of(written_df, "order_id", "paid_amount_bdt") == [("a", 2)]


def test_retraction_does_not_shuffle_unaffected_orders(spark, stocked):
    original_facts = {ORDERS_FEED: stocked.read(ORDERS)}
    updates_by_feed = {
        ORDERS_FEED: make_df(spark, tables.ORDER_UPDATES, [order("a", 2, 9, row_id=1)])
    }
    updates.merge_updates(stocked, updates_by_feed, refresh=False)

    def retract() -> None:
        updates.retract_uploads(
            stocked, updates_by_feed[ORDERS_FEED], original_facts, updates_by_feed
        )

    assert measure_shuffle_bytes(spark, retract) < ALL_IDS_BYTES / 10
    assert stocked.read(ORDERS).count() == STORED_ORDERS


def test_large_report_batch_is_compacted_into_balanced_files(
    spark, warehouse, tmp_path, monkeypatch
):
    def record_file_counts(load, batch_df, settings) -> None:
        large_report_paths_df = (
            batch_df.filter("size > 100").select(input_file_name()).distinct()
        )
        file_counts.append((len(batch_df.inputFiles()), large_report_paths_df.count()))

    file_counts = []
    upload_dir = str(tmp_path / "uploads")
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(facts, "load_files", record_file_counts)
    files = [
        make_report_file(n, "orders", "Order ID\n" * (99 if n < 30 else 1))
        for n in range(300)
    ]
    store_uploads(make_df(spark, tables.REPORT_FILES, files), upload_dir)
    facts.follow_uploads(
        warehouse, stream_uploads(spark, upload_dir, len(files))
    ).awaitTermination()
    assert file_counts == [(parallelism, parallelism)]


def test_daily_loads_do_not_shuffle_unaffected_orders(spark, stocked):
    updates_df = make_df(spark, tables.ORDER_UPDATES, [order("a", 2, 9, row_id=1)])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: order_loads.run_loads(stocked, updates_df)
    )
    assert shuffle_bytes < ALL_IDS_BYTES / 10
    assert rows_of(order_loads.summarize_loads(stocked)) == [(1, day(10), 1, 0, 1, 0)]
