"""Parser for batches of pre-normalised rows sent as JSON arrays, with strict type checking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, expr, lit, regexp_replace, when

from spendmill.functions.cells import parse_json
from spendmill.functions.dates import parse_report_date
from spendmill.functions.numbers import (
    NUMBER,
    PLAIN_NUMBER,
    WIDE_DECIMAL,
    is_whole,
    to_decimal,
    to_double,
)
from spendmill.tables import MONEY, Feed


def expand_batches(batches_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode a feed's batches into one typed row per array element, numbered by ``row_seq``.

    Missing keys become null and extra keys are ignored. A value that fails type conversion becomes
    null, and its column is listed in ``failed_columns``. A body that is not a well-formed array of
    objects produces a single row flagged as ``unreadable``.
    """
    # Values are read as text, which would make 1e3 and "1e3", or true and "true", look identical.
    # To distinguish them, strings in numeric or boolean fields keep their opening quote.
    strict_fields = "|".join(
        name for name, dtype in feed.fields.items() if dtype not in ("string", "date")
    )
    body = regexp_replace(
        "body", rf'[{{,]\s*+"(?:{strict_fields})"\s*+:\s*+"', r'$0\\"'
    )
    element_schema = ", ".join(f"{name}: string" for name in feed.fields)
    batch_cols = ["batch_id", "shop_id", "sent_at"]
    parsed_df = batches_df.filter(col("feed") == feed.name).select(
        *batch_cols,
        parse_json(body, f"array<struct<{element_schema}>>").alias("elements"),
    )
    flagged_df = parsed_df.withColumn(
        "unreadable", expr("coalesce(exists(elements, e -> e IS NULL), true)")
    )
    elements_df = flagged_df.selectExpr(
        *batch_cols,
        "unreadable",
        "posexplode_outer(if(unreadable, NULL, elements)) AS (index, element)",
    ).filter("unreadable OR index IS NOT NULL")
    # Type conversion costs more than parsing, so rebalance first to avoid skew from large batches.
    text_df = elements_df.hint("rebalance").selectExpr(
        *batch_cols,
        "unreadable",
        "bigint(index + 1) AS row_seq",
        *(f"element.{name} AS {name}_text" for name in feed.fields),
    )
    typed_df = text_df.withColumns(
        {
            name: _PARSERS_BY_TYPE[dtype](col(f"{name}_text"))
            for name, dtype in feed.fields.items()
        }
    )
    failure_exprs = ", ".join(
        f"if({name}_text IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in feed.fields
    )
    return typed_df.selectExpr(
        *batch_cols,
        "row_seq",
        *feed.fields,
        f"array_compact(array({failure_exprs})) AS failed_columns",
        "unreadable",
    )


def _digits(json_text: Column) -> Column:
    """Return the numeric text of a JSON number or plain decimal string, otherwise null."""
    is_number = json_text.rlike(rf'^(?:{NUMBER}|"{PLAIN_NUMBER})\z')
    return when(is_number, btrim(json_text, lit('"')))


def _parse_integer(json_text: Column) -> Column:
    number = to_decimal(_digits(json_text), WIDE_DECIMAL)
    return when(is_whole(number), number.try_cast("bigint"))


_PARSERS_BY_TYPE = {
    "string": lambda text: text,
    "date": parse_report_date,
    "boolean": lambda text: when(text.isin("true", "false"), text == "true"),
    "bigint": _parse_integer,
    "double": lambda text: to_double(_digits(text)),
    MONEY: lambda text: to_decimal(_digits(text)),
}
