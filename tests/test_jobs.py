"""Batch job tests: resulting warehouse state, idempotency and crash recovery."""

from __future__ import annotations

import json
from itertools import count
from zoneinfo import ZoneInfo

import pytest

from spendmill import tables
from spendmill.operators.validate import RejectedRowsError
from spendmill.plans import archive, order_loads, recompute, updates
from spendmill.plans.ingest import ingest_uploads, read_upload_receipts
from spendmill.plans.steps import read_kpi_dates, get_stale_dates
from spendmill.plans.upkeep import import_tables, build_kpis, refresh_stale_kpis
from spendmill.queries import alerts_sql, kpis_sql, loading_sql
from spendmill.sources.datasets import read_table, read_updates
from spendmill.sources.uploads import read_uploads, store_uploads
from spendmill.sources.warehouse import ConcurrentLoadError, Warehouse
from spendmill.tables import (
    ADS,
    FEEDS,
    KPIS,
    ORDERS,
    ORDERS_FEED,
    QUARANTINE,
    SCORES,
    SHOPS,
)
from tests.builders import (
    ad,
    utc_timestamp,
    day,
    make_df,
    order,
    make_report_file,
    to_sheet_xml,
    workbook,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows_equal, connect, rows_of


class SimulatedCrash(Exception):
    """Simulates a crash of the process running a job."""


class CrashingWarehouse(Warehouse):
    """A warehouse over the same tables that crashes just before the Nth commit."""

    def __init__(self, warehouse: Warehouse, crash_on_commit: int) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self._commits_left = count(crash_on_commit - 1, -1)

    def commit(self, load) -> None:
        if next(self._commits_left) == 0:
            raise SimulatedCrash
        super().commit(load)


@pytest.fixture
def shop(warehouse, tmp_path) -> Warehouse:
    rows = {
        SHOPS: [{"fx_sgd_to_bdt": 100}],
        ADS: [ad(1, 50)],
        ORDERS: [order("stays", 1, 500), order("moves", 2, 700)],
    }
    import_tables(warehouse, write_tables(tmp_path / "data", rows), rows)
    build_kpis(warehouse, utc_timestamp(3))
    return warehouse


@pytest.fixture
def uploads(spark, tmp_path) -> str:
    """One upload: a workbook, a CSV file with a total row, and a synthetic corrupt workbook."""
    header = [
        "Campaign name",
        "Date",
        "Delivery level",
        "Amount spent (SGD)",
        "Impressions",
    ]
    ad_rows = [header, ["Lamps", 45355, "Campaign", 2], ["Odd", "soon", "Ad", 1, 0.5]]
    orders_csv = (
        "Order ID,Order Date,Paid Amount\nmoves,3/3/2024,1\nmoves,3/4/2024,900\n,,901"
    )
    files = [
        make_report_file(1, "ads", workbook({"Sheet": to_sheet_xml(ad_rows)})),
        make_report_file(2, "orders", orders_csv),
        make_report_file(3, "ads", b"PK cut short"),
    ]
    store_uploads(make_df(spark, tables.REPORT_FILES, files), str(tmp_path / "uploads"))
    return str(tmp_path / "uploads")


def test_ingest_refreshes_affected_dates_and_is_idempotent(shop, uploads):
    for _ in range(2):
        ingest_uploads(shop, uploads, now=utc_timestamp(11))
        assert rows_of(
            shop.read(KPIS), "date", "revenue_bdt", "ad_spend_bdt", "updated_at"
        ) == [
            (day(1), 500, 50, utc_timestamp(3)),
            (day(4), 900, 200, utc_timestamp(11)),
        ]
        assert rows_of(shop.read(SCORES), "date") == [(day(1),), (day(4),)]
        assert rows_of(shop.read(ORDERS), "order_id", "inserted_at", "updated_at") == [
            ("moves", utc_timestamp(0), utc_timestamp(10)),
            ("stays", utc_timestamp(0), utc_timestamp(0)),
        ]
        assert rows_of(shop.read(QUARANTINE), "source_id", "source_row", "reasons") == [
            (1, 2, "bad_date,bad_impressions"),
            (2, 3, "missing_key,missing_date"),
            (3, 0, "unreadable_file"),
        ]
        assert rows_of(read_upload_receipts(shop)) == [
            (1, 1, 2, 3, 1, 2, "3/3/2024", day(10))
        ]


def test_rerun_skips_processed_files_and_preserves_newer_rows(
    spark, shop, uploads, tmp_path
):
    def upsert_order(row_id: int, paid_amount: int, sent_day: int) -> None:
        rows = [
            order(
                "moves",
                4,
                paid_amount,
                row_id=row_id,
                uploaded_at=utc_timestamp(sent_day),
            )
        ]
        updates.merge_updates(
            shop, {ORDERS_FEED: make_df(spark, tables.ORDER_UPDATES, rows)}
        )

    def read_state() -> list[tuple]:
        orders_df = shop.read(ORDERS).filter("order_id = 'moves'")
        return rows_of(orders_df, "updated_at") + rows_of(
            shop.read(KPIS, [day(4)]), "revenue_bdt"
        )

    ingest_uploads(shop, uploads)
    upsert_order(1, 55, sent_day=14)
    for path in (tmp_path / "uploads").glob("feed=orders/*/*"):
        path.write_text("Order ID,Order Date,Paid Amount\nreread,3/4/2024,1")
    assert ingest_uploads(shop, uploads).files.isEmpty()
    assert read_state() == [(utc_timestamp(14),), (55,)]

    body = json.dumps([order("moves", 4, 66)], default=str)
    for batch_id, sent_day, expected in [
        (1, 13, [(utc_timestamp(14),), (55,)]),
        (2, 15, [(utc_timestamp(15),), (66,)]),
    ]:
        batch = {
            "batch_id": batch_id,
            "feed": "orders",
            "body": body,
            "sent_at": utc_timestamp(sent_day),
        }
        updates.apply_batches(
            shop, make_df(spark, tables.JSON_BATCHES, [batch]), ORDERS_FEED
        )
        assert read_state() == expected
    upsert_order(1, 55, sent_day=14)
    assert read_state() == [(utc_timestamp(15),), (66,)]


def test_empty_and_misnamed_files_are_quarantined_and_late_file_updates_receipt(
    spark, shop, tmp_path
):
    upload_dir = tmp_path / "uploads"
    excel_kwargs = {"mime_type": "excel"}
    initial_files = [
        make_report_file(5, "ads", b"", **excel_kwargs),
        make_report_file(6, "stock", "a\n1", upload_id=2),
    ]
    store_uploads(make_df(spark, tables.REPORT_FILES, initial_files), str(upload_dir))
    (upload_dir / "feed=ads/mime_type=excel/7_3_1_0_by hand.xlsx").touch()
    (upload_dir / "orders.csv").write_text("Order ID,Order Date\nlost,3/4/2024")
    ingest_uploads(shop, str(upload_dir))
    late_files = [make_report_file(4, "orders", "Order ID,Order Date\nlate,3/4/2024")]
    store_uploads(make_df(spark, tables.REPORT_FILES, late_files), str(upload_dir))
    assert rows_of(ingest_uploads(shop, str(upload_dir)).files, "file_id") == [(4,)]

    quarantined_rows = rows_of(shop.read(QUARANTINE), "upload_id", "reasons", "payload")
    assert [row[:2] for row in quarantined_rows] == [
        (None, "unrecognised_file"),
        (1, "unreadable_file"),
        (2, "unrecognised_file"),
        (3, "unreadable_file"),
    ]
    assert "orders.csv" in quarantined_rows[0][2]
    assert rows_of(read_upload_receipts(shop), "upload_id", "orders_rows") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_shop_update_does_not_rewrite_or_reaggregate_other_shops(
    spark, warehouse, tmp_path
):
    def import_orders(dir_name: str, paid_amount: int) -> None:
        rows = [
            order(order_id, 1, paid_amount, shop_id=shop_id)
            for shop_id in (1, 2)
            for order_id in "ab"
        ]
        import_tables(
            warehouse, write_tables(tmp_path / dir_name, {ORDERS: rows}), [ORDERS]
        )

    import_orders("first", 10)
    build_kpis(warehouse)
    import_orders("changed behind the KPIs", 20)
    existing_files = set(
        warehouse.read(ORDERS).inputFiles() + warehouse.read(KPIS).inputFiles()
    )
    updates_df = make_df(spark, tables.ORDER_UPDATES, [order("a", 1, 5, row_id=1)])
    affected = updates.merge_updates(warehouse, {ORDERS_FEED: updates_df})
    assert rows_of(warehouse.read(KPIS), "shop_id", "revenue_bdt") == [(1, 25), (2, 20)]
    assert set(rows_of(affected.around(warehouse.begin(), ORDERS), "shop_id")) == {(1,)}
    for table, expected_key in [(ORDERS, (1, "a")), (KPIS, (1, day(1)))]:
        written_df = spark.read.parquet(
            *set(warehouse.read(table).inputFiles()) - existing_files
        )
        assert set(rows_of(written_df, *table.key)) == {expected_key}


def test_successive_retractions_revert_uploads_and_survive_replay(
    spark, shop, tmp_path
):
    update_rows = {
        tables.AD_UPDATES: [ad(1, 99, row_id=1, upload_id=2)],
        tables.ORDER_UPDATES: [
            order("moves", 5, 1, row_id=1, upload_id=1),
            order("new", 6, 2, row_id=2, upload_id=1),
            order("moves", 7, 3, row_id=3, upload_id=2),
            order("stays", 1, 4, row_id=4, upload_id=2),
            order("stays", 1, 5, row_id=5, upload_id=3),
        ],
    }
    updates_by_feed = read_updates(spark, write_tables(tmp_path / "sent", update_rows))
    original_facts = {feed: shop.read(feed.facts) for feed in FEEDS}
    updates.merge_updates(shop, updates_by_feed)
    for upload_id in (1, 2):
        retracted_df = make_df(
            spark, tables.RETRACTED_UPLOADS, [{"upload_id": upload_id}]
        )
        updates.retract_uploads(shop, retracted_df, original_facts, updates_by_feed)
    updates.merge_updates(shop, updates_by_feed)
    assert rows_of(shop.read(ORDERS), "order_id", "order_date", "updated_at") == [
        ("moves", day(2), utc_timestamp(0)),
        ("stays", day(1), utc_timestamp(10)),
    ]
    kpi_rows = rows_of(shop.read(KPIS), "date", "revenue_bdt", "ad_spend_bdt")
    assert kpi_rows == [(day(1), 5, 50), (day(2), 700, 0)]
    assert rows_of(shop.read(SCORES), "date") == [(day(1),), (day(2),)]


def test_strict_ingest_fails_before_any_table_is_written(shop, uploads):
    version = shop.begin().version
    with pytest.raises(RejectedRowsError):
        ingest_uploads(shop, uploads, strict=True)
    assert shop.begin().version == version and shop.unused_folders() == []


def test_archive_is_idempotent_and_rebuild_uses_new_fx_rate(
    spark, shop, uploads, tmp_path
):
    for _ in range(2):
        archive.archive_files(shop, read_uploads(spark, uploads))
    archived_df = shop.read(tables.ARCHIVED_FILES).selectExpr(
        "file_id", "row_count", "error IS NULL"
    )
    assert rows_of(archived_df) == [(1, 2, True), (2, 3, True), (3, 0, False)]
    assert shop.read(tables.ORDERS_ARCHIVE).count() == 3
    import_tables(
        shop,
        write_tables(tmp_path / "rates", {SHOPS: [{"fx_sgd_to_bdt": 80}]}),
        [SHOPS],
    )
    archive.rebuild(shop)
    assert rows_of(shop.read(KPIS), "date", "revenue_bdt", "ad_spend_bdt") == [
        (day(4), 900, 160)
    ]


def test_split_raw_rows_is_lossless_and_strict_failure_writes_nothing(
    spark, data_dirs, tmp_path
):
    raw_df = read_table(spark, data_dirs["awkward"], tables.RAW_ORDERS)
    with pytest.raises(RejectedRowsError):
        archive.split_raw_rows(
            {ORDERS_FEED: raw_df}, str(tmp_path / "split"), strict=True
        )
    assert not (tmp_path / "split").exists()
    archive.split_raw_rows({ORDERS_FEED: raw_df}, str(tmp_path / "split"))
    assert rows_of(
        spark.read.parquet(str(tmp_path / "split")), *raw_df.columns
    ) == rows_of(raw_df)


def test_one_invalid_record_quarantines_entire_batch(spark, shop):
    valid_record = {
        "order_id": "new",
        "order_date": "2024-03-05",
        "paid_amount_bdt": 40,
    }
    bodies = [
        [valid_record],
        [valid_record | {"paid_amount_bdt": 1}, {"due_amount_bdt": "1,0"}],
        valid_record,
    ]
    rows = [
        {"batch_id": n, "feed": "orders", "body": json.dumps(b)}
        for n, b in enumerate(bodies)
    ]
    updates.apply_batches(shop, make_df(spark, tables.JSON_BATCHES, rows), ORDERS_FEED)
    assert rows_of(shop.read(KPIS, [day(5)]), "revenue_bdt") == [(40,)]
    assert rows_of(shop.read(QUARANTINE), "source_id", "reasons", "payload") == [
        (1, "bad_due_amount_bdt,missing_date,missing_key", rows[1]["body"]),
        (2, "unreadable_body", rows[2]["body"]),
    ]


def test_morning_job_overwrites_only_previous_day(spark, warehouse, tmp_path):
    rows = {ORDERS: [order(str(n), n, 100) for n in range(1, 10)], ADS: []}
    import_tables(warehouse, write_tables(tmp_path / "data", rows), rows)
    build_kpis(warehouse, utc_timestamp(0))
    assert recompute.recompute_yesterday(
        warehouse, utc_timestamp(7, 20)
    ).run_date == day(6)
    assert warehouse.read(tables.TARGET_ALERTS).isEmpty()
    recompute.recompute_yesterday(
        warehouse, utc_timestamp(7, 20), ZoneInfo("Asia/Dhaka")
    )
    assert rows_of(warehouse.read(tables.TARGET_ALERTS), "date") == [(day(7),)] * 4

    restated_df = make_df(
        spark, tables.ORDER_UPDATES, [order("7", 7, 35_000, row_id=1)]
    )
    updates.merge_updates(warehouse, {ORDERS_FEED: restated_df}, refresh=False)
    recompute.recompute_yesterday(warehouse, utc_timestamp(8, 1))
    alerts = rows_of(warehouse.read(tables.TARGET_ALERTS), "rule_id")
    assert alerts == [("orders_miss",), ("roas_miss",), ("spend_miss",)]
    timestamps = rows_of(
        warehouse.read(KPIS, [day(7), day(8)]), "date", "inserted_at", "updated_at"
    )
    assert timestamps == [
        (day(7), utc_timestamp(0), utc_timestamp(8, 1)),
        (day(8), utc_timestamp(0), utc_timestamp(0)),
    ]


def test_stale_dates_are_reflected_in_kpi_history_and_refreshed_later(spark, shop):
    updates_df = make_df(spark, tables.ORDER_UPDATES, [order("moves", 5, 9, row_id=1)])
    updates.merge_updates(shop, {ORDERS_FEED: updates_df}, refresh=False)
    assert get_stale_dates(shop.begin()) == {day(2), day(5)}
    assert rows_of(read_kpi_dates(shop.begin())) == [(1, day(1)), (1, day(5))]
    refresh_stale_kpis(shop)
    assert get_stale_dates(shop.begin()) == set()
    assert rows_of(shop.read(KPIS), "date", "revenue_bdt") == [
        (day(1), 500),
        (day(5), 9),
    ]


def test_backfill_resumes_after_crash_and_skips_completed_dates(warehouse, data_dirs):
    import_tables(warehouse, data_dirs["awkward"], [ADS, ORDERS])
    dates = [day(n) for n in range(-59, 1)]
    with pytest.raises(SimulatedCrash):
        recompute.backfill(
            CrashingWarehouse(warehouse, 2), dates[0], dates[-1], days_per_step=18
        )
    assert recompute.backfill(warehouse, dates[0], dates[-1]) == dates[18:]
    assert recompute.backfill(warehouse, dates[0], dates[-1]) == []
    expected = connect(data_dirs["awkward"]).sql(kpis_sql.BACKFILL_KPIS_SQL)
    report_df = recompute.read_run_report(warehouse, dates)
    assert_rows_equal(rows_of(report_df, *expected.columns), expected.fetchall())


def test_daily_loads_resume_after_crash_and_match_uninterrupted_run(
    spark, warehouse, data_dirs
):
    import_tables(warehouse, data_dirs["awkward"], [ORDERS])
    updates_df = read_table(spark, data_dirs["awkward"], tables.ORDER_UPDATES)
    with pytest.raises(SimulatedCrash):
        order_loads.run_loads(CrashingWarehouse(warehouse, 4), updates_df)
    assert order_loads.run_loads(warehouse, updates_df, before=day(6)) == [
        day(3),
        day(4),
        day(5),
    ]
    assert order_loads.run_loads(warehouse, updates_df) == [day(6)]
    assert_matches_uninterrupted_load(warehouse, data_dirs["awkward"])


def assert_matches_uninterrupted_load(warehouse: Warehouse, data_dir: str) -> None:
    connection = connect(data_dir)
    load_summary = order_loads.summarize_loads(warehouse).toArrow()
    assert_matches_sql(load_summary, connection, loading_sql.RESUME_ORDER_MERGE_SQL)
    expected_orders = connection.sql(loading_sql.UPSERT_ORDERS_SQL).to_arrow_table()
    columns = ["shop_id", *tables.ORDER_FIELDS, "updated_at"]
    assert rows_of(warehouse.read(ORDERS), *columns) == rows_of(
        expected_orders, *columns
    )


def test_late_arriving_rows_reprocess_their_load_date_once(spark, warehouse, data_dirs):
    import_tables(warehouse, data_dirs["awkward"], [ORDERS])
    updates_df = read_table(spark, data_dirs["awkward"], tables.ORDER_UPDATES)
    on_time_df = updates_df.filter("pmod(hash(row_id), 3) > 0")
    loaded_dates = order_loads.run_loads(warehouse, on_time_df, since=day(3))
    assert loaded_dates == [day(n) for n in range(3, 7)]
    assert set(order_loads.run_loads(warehouse, updates_df)) > set(loaded_dates)
    assert order_loads.run_loads(warehouse, updates_df) == []
    assert_matches_uninterrupted_load(warehouse, data_dirs["awkward"])


def test_uncommitted_load_is_not_visible_to_readers(spark, shop):
    original_rows = rows_of(shop.read(ORDERS))
    updates_df = make_df(spark, tables.ORDER_UPDATES, [order("moves", 5, 9, row_id=1)])
    (daily_load,) = order_loads.prepare_pending_loads(shop, updates_df)
    daily_load.write(shop.begin())
    assert (
        rows_of(shop.read(ORDERS)) == original_rows
        and shop.read(tables.ORDER_LEDGER).isEmpty()
    )
    assert order_loads.run_loads(shop, updates_df) == [day(10)]
    assert rows_of(shop.read(ORDERS), "order_date") == [(day(1),), (day(5),)]
    with pytest.raises(ConcurrentLoadError):
        daily_load.write(shop.begin())


@pytest.mark.parametrize(
    "first", ["alert_id < 500", "alert_id > 500", "shop_id = 1", "date < '2024-02-01'"]
)
def test_overlapping_alert_log_merges_count_each_entry_once(
    spark, warehouse, data_dirs, first
):
    log_df = read_table(spark, data_dirs["awkward"], tables.ALERT_LOG)
    for batch_df in (log_df.filter(first), log_df):
        updates.merge_alert_log(warehouse, batch_df)
    alerts = warehouse.read(tables.ALERTS).drop("alert_id", "is_raised").toArrow()
    assert_matches_sql(
        alerts, connect(data_dirs["awkward"]), alerts_sql.UPSERT_ALERTS_SQL
    )


def test_raised_and_logged_alerts_are_merged_idempotently(spark, warehouse, tmp_path):
    alert = {
        "date": day(7),
        "entity_level": "account",
        "severity": "odd",
        "finding": "logged",
    }
    log_rows = [
        alert | {"alert_id": n, "rule_id": rule}
        for n, rule in enumerate(["R9", "roas_miss"])
    ]
    rows = {
        ORDERS: [order(str(n), n, 35_000) for n in range(1, 8)]
        + [order("a", 7, shop_id=2)]
    }
    import_tables(warehouse, write_tables(tmp_path / "data", rows), rows)
    for hour in (1, 2):
        updates.merge_alert_log(warehouse, make_df(spark, tables.ALERT_LOG, log_rows))
        recompute.run_morning_job(warehouse, utc_timestamp(8, hour))
        page_df = recompute.read_alert_page(warehouse)
        assert rows_of(
            page_df, "position", "rule_id", "origin", "severity", "inserted_at"
        ) == [
            (1, "R9", "logged", "odd", utc_timestamp(0)),
            (2, "orders_miss", "raised", "low", utc_timestamp(8, 1)),
            (3, "roas_miss", "both", "high", utc_timestamp(0)),
            (4, "spend_miss", "raised", "low", utc_timestamp(8, 1)),
        ]
