"""Streaming job tests with late, duplicate and out-of-order rows across micro-batches."""

from __future__ import annotations

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendmill.plans.ingest import read_upload_receipts
from spendmill.session import STREAM_CONFIG
from spendmill.sources.uploads import store_uploads, stream_uploads
from spendmill.sources.warehouse import Warehouse
from spendmill.streaming import facts, monitors, watchlists
from spendmill.streaming.runner import stream_updates
from spendmill.tables import (
    ADS_FEED,
    FEEDS,
    KPIS,
    ORDERS_FEED,
    QUARANTINE,
    REPORT_FILES,
    SCORES,
)
from tests.builders import (
    ad,
    make_arrow_table,
    utc_timestamp,
    day,
    make_df,
    order,
    make_report_file,
)
from tests.compare import rows_of


class Inbox:
    """Per-feed source directories. Each delivery writes update files and reruns the job."""

    def __init__(self, warehouse: Warehouse, base_dir) -> None:
        self.warehouse, self._numbers = warehouse, count()
        self._folders = {feed: base_dir / feed.name for feed in FEEDS}
        for path in self._folders.values():
            path.mkdir()

    def deliver(self, job, ads=(), orders=(), only=None):
        for feed, rows in zip(FEEDS, (ads, orders)):
            path = self._folders[feed] / f"{next(self._numbers)}.parquet"
            pq.write_table(make_arrow_table(feed.updates, rows), path)
        spark = self.warehouse.spark
        streams = {
            f: stream_updates(spark, str(path), f, 9)
            for f, path in self._folders.items()
        }
        query = job(self.warehouse, streams[only] if only else streams)
        query.awaitTermination()
        return query


@pytest.fixture
def inbox(warehouse, tmp_path) -> Inbox:
    return Inbox(warehouse, tmp_path)


def test_out_of_order_file_does_not_overwrite_newer_data(spark, warehouse, tmp_path):
    upload_dir = str(tmp_path / "uploads")
    for file_id, rows in [
        (2, "a,3/2/2024,20"),
        (1, "a,3/1/2024,10\nb,3/3/2024,30\nc,never,1"),
    ]:
        file = make_report_file(
            file_id, "orders", f"Order ID,Order Date,Paid Amount\n{rows}"
        )
        store_uploads(make_df(spark, REPORT_FILES, [file]), upload_dir)
        query = facts.follow_uploads(warehouse, stream_uploads(spark, upload_dir, 9))
        query.awaitTermination()
        assert [batch.numInputRows for batch in query.recentProgress] == [1]
    assert rows_of(warehouse.read(KPIS), "date", "revenue_bdt") == [
        (day(2), 20),
        (day(3), 30),
    ]
    assert rows_of(warehouse.read(QUARANTINE), "reasons") == [("bad_date",)]
    assert rows_of(read_upload_receipts(warehouse), "orders_rows", "run_date") == [
        (4, "3/1/2024")
    ]


def test_superseded_rows_are_retracted_and_empty_dates_are_deleted(warehouse, inbox):
    inbox.deliver(
        facts.follow_updates, [ad(2, 80, row_id=5)], [order("a", 1, 10, row_id=1)]
    )
    kpi_columns = ["date", "revenue_bdt", "ad_spend_bdt"]
    assert rows_of(warehouse.read(KPIS), *kpi_columns) == [
        (day(1), 10, 0),
        (day(2), 0, 80),
    ]
    inbox.deliver(
        facts.follow_updates, [ad(2, 70, row_id=4)], [order("a", 2, 15, row_id=2)]
    )
    assert rows_of(warehouse.read(KPIS), *kpi_columns) == [(day(2), 15, 80)]
    assert rows_of(warehouse.read(SCORES), "date") == [(day(2),)]


def test_batch_replayed_after_commit_is_applied_exactly_once(spark, warehouse, inbox):
    class CrashAfterCommitWarehouse(Warehouse):
        def commit(self, load) -> None:
            super().commit(load)
            raise ConnectionError

    rows = [
        order("a", 1, 20, row_id=7, uploaded_at=utc_timestamp(5)),
        order(None, 1, row_id=8),
    ]
    inbox.warehouse = CrashAfterCommitWarehouse(spark, warehouse.root)
    with pytest.raises(StreamingQueryException):
        inbox.deliver(facts.follow_orders, orders=rows, only=ORDERS_FEED)
    inbox.warehouse = warehouse
    older_rows = [order("a", 2, 10, row_id=3, uploaded_at=utc_timestamp(4))]
    inbox.deliver(facts.follow_orders, orders=older_rows, only=ORDERS_FEED)
    state = rows_of(
        warehouse.read(facts.LIVE_ORDERS), "order_date", "last_row_id", "first_seen"
    )
    assert state == [(day(1), 7, utc_timestamp(4))]
    assert warehouse.read(QUARANTINE).count() == 1


def test_overspend_alert_is_raised_updated_and_cleared(warehouse, inbox):
    batches = [
        (
            [ad(1, 7000, name="B", row_id=1), ad(1, 7000, name="A", row_id=2)],
            [(1500, "A")],
        ),
        (
            [ad(1, 8000, name="B", row_id=3), ad(1, 0, name="A", row_id=0)],
            [(2500, "B")],
        ),
        ([ad(1, 5500, name="B", row_id=4)], []),
    ]
    for rows, expected in batches:
        inbox.deliver(watchlists.watch_spend, ads=rows, only=ADS_FEED)
        alerts_df = warehouse.read(watchlists.OVERSPEND_ALERTS)
        assert rows_of(alerts_df, "excess_bdt", "top_campaign") == expected


def test_stuck_orders_are_flagged_by_event_time_and_cleared_by_late_rows(
    warehouse, inbox
):
    def make_status_update(order_id: str, status: str, day_number: int) -> dict:
        metadata = {"row_id": day_number, "uploaded_at": utc_timestamp(day_number)}
        return order(order_id, 1, 0, status, due_amount_bdt=5, **metadata)

    batches = [
        ([], []),
        ([make_status_update("a", "New", 1), make_status_update("a", " new", 3)], []),
        ([make_status_update("b", "New", 4)], [("a", utc_timestamp(1))]),
        ([make_status_update("a", "Packed", 2)], []),
        ([make_status_update("b", "Returned", 9)], [("a", utc_timestamp(3))]),
    ]
    for rows, expected in batches:
        inbox.deliver(watchlists.watch_unpaid_orders, orders=rows, only=ORDERS_FEED)
        assert (
            rows_of(watchlists.find_stuck_orders(warehouse), "order_id", "status_since")
            == expected
        )
    assert rows_of(warehouse.read(watchlists.STATUS_REPORTS), "row_id") == [
        (2,),
        (3,),
        (4,),
        (9,),
    ]


def test_feed_monitor_deduplicates_arbitrarily_late_rows(spark, warehouse, inbox):
    original_row = order("a", 1, row_id=63, uploaded_at=utc_timestamp(4, 5.5))
    much_later_row = order("b", 300, row_id=10**12, uploaded_at=utc_timestamp(300, 0))
    inbox.deliver(monitors.monitor_feeds, orders=[original_row, much_later_row])
    invalid_row = order("", 1, row_id=64, uploaded_at=utc_timestamp(4, 5))
    query = inbox.deliver(monitors.monitor_feeds, orders=[original_row, invalid_row])
    assert rows_of(monitors.compute_feed_health(warehouse)) == [
        ("orders", 1, utc_timestamp(4, 5), 2, 1, 1, 3),
        ("orders", 1, utc_timestamp(300, 0), 1, 0, 0, 0),
    ]
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert not any(spark.conf.get(name, None) for name in STREAM_CONFIG)


def test_adjacent_ids_share_state_rows_and_plan_avoids_python_workers(
    warehouse, inbox, capsys
):
    rows = [order("a", 1, row_id=n) for n in range(-64, 128)]
    query = inbox.deliver(monitors.monitor_feeds, orders=rows * 2)
    assert rows_of(monitors.compute_feed_health(warehouse), "row_count") == [(192,)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    query.explain()
    assert "Arrow" not in capsys.readouterr().out


def test_late_arriving_feed_completes_upload_pair(warehouse, inbox):
    def read_upload_pairs() -> list[tuple]:
        return rows_of(monitors.compute_upload_pairs(warehouse))

    inbox.deliver(
        monitors.monitor_uploads, ads=[ad(1, row_id=1, uploaded_at=utc_timestamp(90))]
    )
    assert read_upload_pairs() == [(1, 1, 1, 0, utc_timestamp(90), "ads_only")]
    inbox.deliver(
        monitors.monitor_uploads,
        orders=[order(None, 1, row_id=1, uploaded_at=utc_timestamp(2))],
    )
    assert read_upload_pairs() == [(1, 1, 1, 1, utc_timestamp(2), "complete")]
