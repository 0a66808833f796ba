"""Reference SQL for the JSON batch queries. Report files cannot be parsed in SQL."""

from __future__ import annotations

from spendmill.queries.shared_sql import NUMBER_PATTERN, report_date
from spendmill.tables import ADS_FEED, ORDERS_FEED, Feed


def _cast_field_sql(name: str, dtype: str) -> str:
    text = f"(element ->> '{name}')"
    json_type = f"json_type(element -> '{name}')"
    numeric_text = f"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR {json_type} = 'VARCHAR' AND regexp_full_match({text}, '{NUMBER_PATTERN}') THEN {text} END"""
    casts_by_type = {
        "string": text,
        "date": report_date(text),
        "boolean": f"if({json_type} = 'BOOLEAN', {text} = 'true', NULL)",
        "bigint": f"if(try_cast({numeric_text} AS DOUBLE) % 1 = 0, try_cast({numeric_text} AS BIGINT), NULL)",
    }
    return casts_by_type.get(dtype, f"try_cast({numeric_text} AS {dtype})")


def _expand_batches_sql(feed: Feed) -> str:
    columns = ", ".join(
        f"{_cast_field_sql(name, dtype)} AS {name}"
        for name, dtype in feed.fields.items()
    )
    cast_failed = " OR ".join(
        f"{n} IS NULL AND (element ->> '{n}') IS NOT NULL" for n in feed.fields
    )
    return f"""
    WITH arrays AS (
        SELECT batch_id, shop_id, if(json_valid(body), body, '[]') -> '$[*]' AS elements
        FROM json_batches WHERE feed = '{feed.name}'
    ), numbered AS (
        SELECT batch_id, generate_subscripts(elements, 1) AS row_seq, shop_id,
            unnest(elements) AS element
        FROM arrays WHERE list_bool_and([json_type(e) = 'OBJECT' FOR e IN elements])
    )
    SELECT * EXCLUDE (element), {cast_failed} AS cast_failed FROM (SELECT *, {columns} FROM numbered)
    """


EXPAND_AD_BATCHES_SQL = _expand_batches_sql(ADS_FEED)
EXPAND_JSON_BATCHES_SQL = _expand_batches_sql(ORDERS_FEED)
