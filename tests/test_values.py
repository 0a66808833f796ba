"""Tests for value parsing and metrics. Expectations are hand-computed; bad inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from spendmill.functions.cells import payload_cells, payload_values
from spendmill.functions.dates import parse_report_date
from spendmill.functions.numbers import leading_number, to_decimal, to_double
from spendmill.operators import normalize
from spendmill.operators.display import format_kpi_tiles
from spendmill.operators.kpis import join_daily_totals, kpi_days
from spendmill.operators.scores import with_score
from spendmill.settings import Settings
from spendmill.sources.reports import parse_raw_rows
from spendmill.tables import (
    ADS,
    ADS_FEED,
    HEADLINE_KPIS,
    ORDERS,
    RAW_ADS,
    SHOPS,
    TARGET_FLAGS,
)
from tests.builders import ad, day, make_df, order
from tests.compare import rows_of


def assert_parses(spark, parser, expected: dict) -> None:
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parser(col("text"))).collect()) == expected


def normalize_ad_rows(spark, rows: list[dict], *columns: str, rate=None) -> list[tuple]:
    payloads = (json.dumps({"Delivery level": "campaign"} | cells) for cells in rows)
    raw = make_df(
        spark, RAW_ADS, [{"id": n, "payload": text} for n, text in enumerate(payloads)]
    )
    shops = make_df(spark, SHOPS, [{"fx_sgd_to_bdt": rate}])
    ads = normalize.convert_to_bdt(
        normalize.parse_ads(parse_raw_rows(raw, ADS_FEED)), shops
    )
    return [
        row[1:]
        for row in rows_of(normalize.with_campaign_level_metrics(ads), "id", *columns)
    ]


def test_leading_number_parses_numeric_prefix(spark):
    numbers = {
        "1,23,456": 123456,
        "1,5": 15,
        "12.5%": 12.5,
        "\t\xa0-3": -3,
        "1e3": 1000,
        "1e": 1,
    }
    numbers |= {".5": 0.5, "5.": 5, "1.2.3": 1.2, "0x1A": 0, "2d": 2}
    invalid = ["SGD 5", "(100)", "", "-", ".", "Infinity", "NaN", "1e999", "১২", None]
    null_cases = dict.fromkeys(invalid)
    assert_parses(
        spark, lambda cell: to_double(leading_number(cell)), numbers | null_cases
    )


def test_to_decimal_rounds_half_away_from_zero_and_overflows_to_null(spark):
    amounts = {
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049999999999999999999": "0",
    }
    amounts |= {"1e-999999999": "0", "99999999999999.99994": "99999999999999.9999"}
    overflow_cases = dict.fromkeys(["99999999999999.99995", "7e30", "1e999999999"])
    assert_parses(
        spark, to_decimal, {k: Decimal(v) for k, v in amounts.items()} | overflow_cases
    )


def test_parses_iso_us_and_excel_serial_dates_without_timezone_conversion(spark):
    valid = [
        "2024-03-01",
        "2024-03-01T23:59:00-11:00",
        "2024-03-01 x",
        "3/1/2024",
        "03/01/2024",
    ]
    invalid = [
        "2024-02-30",
        "2024-3-1",
        "2024-03-01x",
        "13/1/2024",
        "3/1/24",
        "4535",
        "45352\n",
        "",
    ]
    expected = dict.fromkeys([*valid, "45352"], date(2024, 3, 1)) | dict.fromkeys(
        invalid
    )
    assert_parses(spark, parse_report_date, expected)


def test_payload_parsing_preserves_numeric_text_and_requires_single_json_object(spark):
    objects = {
        '{"a": 12.50, "b": "c: 1.50", "d": null}': {
            "a": "12.50",
            "b": "c: 1.50",
            "d": None,
        }
    }
    objects['{"a": "1", "A": "3", "a": "2"}'] = {"a": "2", "A": "3"}
    invalid = ["", "null", '[{"a": "1"}]', '{"a": "1"} x', '{"a": "1"},{}', "{'a': 1}"]
    cases = objects | dict.fromkeys(invalid)
    assert_parses(spark, payload_cells, cases)
    expected = {
        text: [(cells or {}).get(name) for name in "aAb"]
        for text, cells in cases.items()
    }
    assert_parses(spark, lambda payload: payload_values(payload, "aAb"), expected)


def test_spend_prefers_sgd_and_is_zero_for_non_campaign_rows(spark):
    sgd = "Amount spent (SGD)"
    sgd_alias = "Amount Spent (SGD)"
    bdt = "Amount spent (BDT)"
    cases = [
        ({sgd: "10", bdt: "1"}, 950),
        ({sgd: "0", bdt: "500"}, 0),
        ({sgd: "", sgd_alias: "10", bdt: "500"}, 500),
        ({sgd: None, sgd_alias: "10", bdt: "500"}, 950),
        ({sgd: "7e30", bdt: "500"}, None),
        ({}, None),
        ({sgd: "10", "Delivery level": "Campaign "}, 0),
    ]
    spend = normalize_ad_rows(spark, [cells for cells, _ in cases], "spend_bdt")
    assert spend == [(expected,) for _, expected in cases]


def test_spend_is_rounded_once_after_currency_conversion(spark):
    rows = [
        {"Amount spent (SGD)": text} for text in ("0.000099999999", "0.0001", "-1.0001")
    ]
    expected = [(0,), (Decimal("0.0001"),), (Decimal("-0.5001"),)]
    assert normalize_ad_rows(spark, rows, "spend_bdt", rate="0.5") == expected


def test_zero_is_treated_as_null_only_for_cpm(spark):
    headers = ["Messaging conversations started", "CPM (cost per 1,000 impressions)"]
    zeros = dict.fromkeys([*headers, "Cost per messaging conversation started"], "0")
    rows = [
        zeros | {"Results": "9"},
        dict(zip(headers, ["n/a", "2"])) | {"Results": "9"},
    ]
    columns = ["conversations", "cpm_bdt", "cost_per_conversation_bdt"]
    assert normalize_ad_rows(spark, rows, *columns) == [(0, None, 0), (9, 190, None)]


def test_prospecting_keywords_match_substrings_in_primary_name_columns_only(spark):
    rows = [
        {"Ad Set Name": "ABROAD"},
        {"Campaign name": "Cold Performance"},
        {"Campaign": "Cold"},
    ]
    assert normalize_ad_rows(spark, rows, "is_prospecting") == [
        (True,),
        (False,),
        (False,),
    ]


def test_daily_kpis_handle_missing_ads_or_orders(spark):
    ads = [ad(1, 950, 8), ad(3, 190, 4), ad(5, -95), ad(6, 70, 1, delivery_level="Ad")]
    orders = [
        order("a", 1, 1800),
        order("b", 1, 2000, "Canceled"),
        order("c", 2, 700, None),
    ]
    orders += [order("d", 4, 900, "CANCELLED by buyer"), order("e", 5, 700)]
    daily_kpis = kpi_days(make_df(spark, ADS, ads), make_df(spark, ORDERS, orders))
    assert rows_of(
        daily_kpis, "date", *HEADLINE_KPIS, "mco_orders", "pcmo_revenue"
    ) == [
        (day(1), 3800, 2, 950, 475, 4, 25, 1900, 1, 2000),
        (day(2), 700, 1, 0, 0, None, None, 700, 1, 0),
        (day(3), 0, 0, 190, None, 0, 0, None, 0, 0),
        (day(4), 0, 0, 0, None, None, None, None, 0, 0),
        (day(5), 700, 1, -95, -95, None, None, 700, 1, 0),
    ]


def test_target_thresholds_are_inclusive_and_exact(spark):
    ads = make_df(spark, ADS, [ad(1, 10_500), ad(2, "10500.0001")])
    orders = make_df(
        spark, ORDERS, [order(f"{d}-{n}", d, 1500) for d in (1, 2) for n in range(35)]
    )
    assert rows_of(
        with_score(join_daily_totals(ads, orders)), "date", *TARGET_FLAGS, "color"
    ) == [
        (day(1), True, True, True, True, True, "Green"),
        (day(2), True, True, True, False, False, "Yellow"),
    ]


def test_kpi_tiles_round_from_exact_values(spark):
    ads = make_df(spark, ADS, [ad(1, 1000, 800), ad(2, "-0.4")])
    orders = make_df(spark, ORDERS, [order("a", 1, 1005), order("b", 2, "-1234.5")])
    tiles = rows_of(
        format_kpi_tiles(join_daily_totals(ads, orders)), "date", "position", "display"
    )
    assert [text for *_, text in tiles] == [
        *("1,005", "1", "1,000", "1000", "1.01", "0.13", "1005"),
        *("-1,235", "1", "0", "0", "—", "—", "-1235"),
    ]


def test_settings_file_overrides_default_rules(spark, tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text(
        'cancelled_word = "Void"\nclass_threshold = 99.5\n[targets]\nmin_revenue = 100'
    )
    settings = Settings.from_toml(path)
    orders = make_df(
        spark, ORDERS, [order("a", 1, 100, "Cancelled"), order("b", 1, 7, "voided")]
    )
    scores = with_score(
        join_daily_totals(make_df(spark, ADS, []), orders, settings), settings
    )
    assert rows_of(scores, "revenue_bdt", "pcmo_orders", "revenue_hit") == [
        (100, 1, True)
    ]
