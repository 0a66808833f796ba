"""Small random edge-case tables with ties, nulls, duplicates, boundary values and malformed text.

All data is synthetic, including the corrupt files.
"""

from __future__ import annotations

import json
import math
from random import Random

from spendmill import tables
from spendmill.headers import AD_HEADERS, ORDER_HEADERS
from tests.builders import (
    utc_timestamp,
    to_csv_text,
    day,
    make_report_file,
    to_sheet_xml,
    workbook,
)

SHOP_IDS = [1, 1, 1, 2, 3, -4]
# The last two sort differently by code point and by UTF-16 code unit.
CAMPAIGNS = [
    "Cold lamps",
    "cold lamps ",
    "Broad Performance",
    'a,"b"\nc',
    "\uff21",
    "\U0001f381",
]
LEVELS = [
    "Campaign",
    "Campaign",
    "campaign",
    "Campaign ",
    "Ad set",
    "adset",
    "Ad",
    "Ad",
    "AD",
    "",
]
STATUSES = ["New", " new ", "Packed", "Delivered", "Returned"]
STATUSES += ["auto-CANCELLED", "Canceled", "", None]
AMOUNTS = [None, 0, -50, 500, 500, 1500, "1999.9999", 2000, "0.5", 35_000]
RATES = [
    None,
    math.nan,
    math.inf,
    -1.0,
    0.0,
    0.5,
    1.25,
    1.25,
    2.5,
    2.5,
    4.0,
    100.0,
    101.0,
]
NUMBER_CELLS = [
    *(
        "12",
        "7",
        "0",
        "1,234.50",
        "1,02,300",
        "2.5%",
        " 890 Tk",
        "2e2",
        "1e",
        ".75",
        "-3.",
        "+4",
    ),
    *(
        "0.00005",
        "-0.00005",
        "SGD 5",
        "(12)",
        "n/a",
        "১২",
        "Infinity",
        "7e30",
        "1e999",
        " ",
        "",
    ),
]
DATE_CELLS = [
    *(
        "2024-02-28",
        "2024-03-01",
        "2024-03-02T23:30:00-06:00",
        "2024-03-03 late",
        "3/4/2024",
    ),
    *(
        "02/27/2024",
        "45352",
        "2024-02-30",
        "13/1/2024",
        "2024-3-1",
        " 2024-03-01",
        "soon",
        "",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[tables.Table, list[dict]]:
    """Generate rows for every input table that respect table keys but few other constraints."""
    rng = Random(seed)
    ads = [_random_ad(rng, -45, 2) | _random_audit_fields(rng) for _ in range(3_000)]
    orders = [
        _random_order(rng, 400, -45, 2) | _random_audit_fields(rng) for _ in range(900)
    ]
    ads.append(_random_ad(rng, 0, 0) | {"shop_id": 5})
    orders.append(_random_order(rng, 1, 0, 0) | {"shop_id": 6})
    return {
        tables.SHOPS: [{"shop_id": 1, "fx_sgd_to_bdt": "91.3333"}, {"shop_id": 2}],
        tables.ADS: _deduplicate_by_key(ads, tables.ADS),
        tables.ORDERS: _deduplicate_by_key(orders, tables.ORDERS),
        tables.AD_UPDATES: _random_updates(
            rng, [_random_ad(rng, 0, 4) for _ in range(900)]
        ),
        tables.ORDER_UPDATES: _random_updates(
            rng, [_random_order(rng, 70, -2, 8) for _ in range(700)]
        ),
        tables.ALERT_LOG: [_random_alert(rng) | {"alert_id": n} for n in range(1_200)],
        tables.RAW_ADS: _random_raw_rows(rng, AD_HEADERS),
        tables.RAW_ORDERS: _random_raw_rows(rng, ORDER_HEADERS),
        tables.JSON_BATCHES: [
            _random_json_batch(rng) | {"batch_id": n} for n in range(120)
        ],
        tables.REPORT_FILES: [_random_report_file(rng, n) for n in range(40)],
    }


def _deduplicate_by_key(rows: list[dict], table: tables.Table) -> list[dict]:
    return list({tuple(row[name] for name in table.key): row for row in rows}.values())


def _random_timestamp(rng: Random):
    return utc_timestamp(rng.randint(1, 6), rng.choice([0, 1, 1.0001, 18.5, 23.9999]))


def _random_audit_fields(rng: Random) -> dict:
    return {
        "inserted_at": utc_timestamp(rng.randint(-3, 3), 1),
        "updated_at": _random_timestamp(rng),
    }


def _random_upload_fields(rng: Random) -> dict:
    ids = {"shop_id": rng.choice(SHOP_IDS), "upload_id": rng.randint(1, 9)}
    return ids | {"uploaded_at": _random_timestamp(rng)}


def _random_ad(rng: Random, first_day: int, last_day: int) -> dict:
    return {
        "shop_id": rng.choice(SHOP_IDS),
        "date": day(rng.randint(first_day, last_day)),
        "campaign_name": rng.choice([*CAMPAIGNS, ""]),
        "adset_name": rng.choice(["All", "All", ""]),
        "ad_name": "All",
        "delivery_level": rng.choice(LEVELS),
        "is_prospecting": rng.choice([True, False, None]),
        "spend_bdt": rng.choice([None, 0, -95, "0.5", 300, 3000, 6250, 9500, 12_500]),
        "impressions": rng.choice([None, 0, -5, 40, 100, 100, 1000, 4000]),
        "ctr_all": rng.choice(RATES),
        "frequency": rng.choice(RATES),
        "conversations": rng.choice([None, 0, 0, -2, 2, "7.5", 16]),
    }


def _random_order(
    rng: Random, max_order_id: int, first_day: int, last_day: int
) -> dict:
    return {
        "shop_id": rng.choice(SHOP_IDS),
        "order_id": str(rng.randint(0, max_order_id) or ""),
        "order_date": day(rng.randint(first_day, last_day)),
        "order_status": rng.choice(STATUSES),
        "paid_amount_bdt": rng.choice(AMOUNTS),
        "due_amount_bdt": rng.choice(AMOUNTS[:6]),
        "conversation_id": rng.choice(
            [None, "", "a", "a", "a", "A", str(rng.randint(1, 40))]
        ),
    }


def _random_updates(rng: Random, rows: list[dict]) -> list[dict]:
    """Generate updates with nulls, resent values, duplicates and ids unrelated to upload time."""
    updates = []
    for index, row in enumerate(rows + rng.sample(rows, 150)):
        values = {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }
        ids = {"shop_id": row["shop_id"], "row_id": 3 * index - 99}
        updates.append(values | _random_upload_fields(rng) | ids)
    updates += rng.sample(updates, 80)
    rng.shuffle(updates)
    return updates


def _random_alert(rng: Random) -> dict:
    return {
        "shop_id": rng.choice(SHOP_IDS),
        "date": day(rng.randint(-12, 5)),
        "entity_level": rng.choice(["account", "campaign", "Campaign"]),
        "entity_id": rng.choice([None, "", *CAMPAIGNS[-3:]]),
        "rule_id": rng.choice(["R1", "R2"]),
        "severity": rng.choice(["high", "High", "medium", "low", ""]),
        "finding": rng.choice(["", "Costs rose"]),
        "evidence": rng.choice([None, '{"a": 1}']),
        "recommendation": rng.choice([None, "[]"]),
        "confidence": rng.choice([None, "", "low"]),
        "inserted_at": _random_timestamp(rng),
    }


def _random_report(
    rng: Random, synonyms: dict[str, list[str]], num_records: int
) -> list[list[str]]:
    """Generate a header row of known and unknown columns, followed by data records."""
    value_pools = {
        "date_text": DATE_CELLS,
        "campaign_name": [*CAMPAIGNS, "", *(f"Push {n}" for n in range(12))],
        "adset_name": ["All", "Abroad", "RMK", ""],
        "ad_name": ["All", ""],
        "delivery_level": LEVELS,
        "ids": ["", *map(str, range(150))],
        "order_id": ["", "", " 1", *map(str, range(1, 20))],
        "order_status": STATUSES[:-1],
    }
    columns = [
        (header, name) for name, headers in synonyms.items() for header in headers
    ]
    columns += [("Notes", ""), ("date", ""), (" Status", "")]
    columns = rng.sample(columns, len(columns) - rng.randint(1, 5))
    records = [
        [rng.choice(value_pools.get(name, NUMBER_CELLS)) for _, name in columns]
        for _ in range(num_records)
    ]
    return [[header for header, _ in columns], *records]


def _random_raw_rows(rng: Random, synonyms: dict[str, list[str]]) -> list[dict]:
    payloads = ["{}", "[]", '[{"Date": "45352"}]', "null", ""]
    payloads += ['{"Date": "45352"', '{"Date": 45352}']
    for _ in range(400):
        header, record = _random_report(rng, synonyms, 1)
        cells = {
            name: None if rng.random() < 0.05 else cell
            for name, cell in zip(header, record)
        }
        payloads.append(json.dumps(cells))
    return [
        _random_upload_fields(rng) | {"id": n, "payload": text}
        for n, text in enumerate(payloads)
    ]


def _random_json_batch(rng: Random) -> dict:
    feed = rng.choice(tables.FEEDS)
    edge_values = [
        None,
        "",
        "12",
        "1,200",
        "1e3",
        " 5",
        "true",
        True,
        3.0,
        2.5,
        1e15,
        45352,
        [1],
    ]
    elements = []
    for _ in range(rng.randint(0, 4)):
        row = (
            _random_ad(rng, 0, 4)
            if feed is tables.ADS_FEED
            else _random_order(rng, 20, 0, 4)
        )
        row |= {"ctr_all": 1.5, "frequency": "2."}
        elements.append(
            {k: rng.choice(edge_values) if rng.random() < 0.08 else row[k] for k in row}
        )
    body = json.dumps(elements, default=str)
    body = rng.choice(
        [body] * 12 + [body[:-1], body[1:-1], body + "x", body[:-1] + ", 7]"]
    )
    return {"shop_id": rng.choice(SHOP_IDS), "feed": feed.name, "body": body}


def _random_report_file(rng: Random, file_id: int) -> dict:
    feed = rng.choice(["ads", "orders"]) + ("?" if file_id == 30 else "")
    header, *records = _random_report(
        rng, AD_HEADERS if feed == "ads" else ORDER_HEADERS, file_id % 25
    )
    records = [rng.choice([r, r, r, r[:3], [], [*r, "x", "y", "z"]]) for r in records]
    rows = [[*header, "", header[0]], *records]
    if feed == "ads" and file_id % 2:
        title_rows = rng.choice([[], [["Report"], []], [["By campaign name"]]])
        content = workbook({"Sheet": to_sheet_xml([*title_rows, *rows])})
        content = content[:200] if file_id % 7 == 0 else content
    else:
        content = rng.choice(["", "\ufeff"]) + to_csv_text(
            rows, rng.choice(["\n", "\r\n"])
        )
    filename = rng.choice([None, "report.csv", "মার্চ 100% + more/1.xlsx"])
    return make_report_file(
        file_id, feed, content, source_file=filename, **_random_upload_fields(rng)
    )
