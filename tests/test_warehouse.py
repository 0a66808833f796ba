"""Tests that warehouse loads are atomic and write only the changed date partitions or rows."""

from __future__ import annotations

import pytest

from spendmill.plans.upkeep import import_tables, compact
from spendmill.sources import warehouse as storage
from spendmill.sources.datasets import read_table
from spendmill.sources.warehouse import ConcurrentLoadError
from spendmill.tables import ADS, ORDERS
from tests.builders import ad, day, make_df, order, write_tables
from tests.compare import rows_of


def read_order_ids(warehouse, days=None) -> str:
    return "".join(row[0] for row in rows_of(warehouse.read(ORDERS, days), "order_id"))


@pytest.fixture
def stocked(warehouse, tmp_path):
    rows = [order("a", 1), order("b", 2), order("c", 3)]
    import_tables(warehouse, write_tables(tmp_path / "data", {ORDERS: rows}), [ORDERS])
    return warehouse


def test_replace_overwrites_or_clears_only_specified_partitions(spark, stocked):
    with stocked.begin() as load:
        load.replace(ORDERS, make_df(spark, ORDERS, [order("x", 1)]), [day(1), day(2)])
    with stocked.begin() as load:
        load.replace(ORDERS, make_df(spark, ORDERS, [order("y", 2)]), [day(2)])
    assert read_order_ids(stocked) == "cxy"
    assert read_order_ids(stocked, [day(1), day(3)]) == "cx"
    assert all("/data/" in path for path in stocked.read(ORDERS, [day(3)]).inputFiles())


def test_patches_upsert_move_and_delete_rows_and_trigger_compaction(
    spark, stocked, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PATCHES", 2)
    patches = [
        (
            [order("a", 2, 5), order("b", 2, 6)],
            [order("a", 1), order("b", 2)],
            "",
            "ab",
        ),
        (
            [order("a", 1, 7), order("b", 2, 8)],
            [order("a", 2), order("b", 2)],
            "a",
            "b",
        ),
        ([order("d", 1, 9)], [order("b", 2)], "ad", ""),
    ]
    for upserts, deletes, *expected in patches:
        with stocked.begin() as load:
            upsert_df, delete_df = make_df(spark, ORDERS, upserts), make_df(
                spark, ORDERS, deletes
            )
            load.patch(ORDERS, upsert_df, [day(1), day(2)], delete_df)
        assert [read_order_ids(stocked, [day(n)]) for n in (1, 2)] == expected
    assert not any(part.is_patch for part in stocked.begin().parts[ORDERS.name])
    assert rows_of(stocked.read(ORDERS), "paid_amount_bdt") == [(0,), (7,), (9,)]


def test_consecutive_dates_are_stored_and_read_as_ranges(spark, stocked):
    days = [day(n) for n in [*range(-40_000, 2), 3]]
    with stocked.begin() as load:
        load.replace(
            ORDERS, make_df(spark, ORDERS, [order("x", -999), order("y", 3)]), days
        )
    assert len(stocked.begin().parts[ORDERS.name][-1].to_json()["days"]) == 2
    assert read_order_ids(stocked) == "bxy"


def test_failed_load_is_not_visible_to_readers(spark, stocked):
    with pytest.raises(ZeroDivisionError), stocked.begin() as load:
        load.replace(ORDERS, make_df(spark, ORDERS, [order("x", 1)]))
        load.append(ADS, make_df(spark, ADS, [ad(1)]))
        load.progress["done"] = True
        assert read_order_ids(load) == "x" and read_order_ids(stocked) == "abc"
        raise ZeroDivisionError
    assert read_order_ids(stocked) == "abc"
    assert stocked.read(ADS).isEmpty() and "done" not in stocked.begin().progress


def test_second_concurrent_commit_is_rejected(stocked):
    first, second = stocked.begin(), stocked.begin()
    stocked.commit(first)
    with pytest.raises(ConcurrentLoadError):
        stocked.commit(second)


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, stocked):
    with stocked.begin() as load:
        load.append(ORDERS, make_df(spark, ORDERS, [order("d", 1)]))
    assert stocked.unused_folders() == []
    compact(stocked, ORDERS)
    assert read_order_ids(stocked) == "abcd" and len(stocked.unused_folders()) == 1


def test_read_table_accepts_warehouse_root(spark, stocked):
    assert read_table(spark, stocked.root, ORDERS).count() == 3
    with pytest.raises(FileNotFoundError):
        read_table(spark, stocked.root, ADS)
