"""Normalize report rows with any of the known headers into typed columns.

Each function adds columns and keeps all rows, even invalid ones; ``validate`` decides what to store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    nullifzero,
    transform,
    when,
    zeroifnull,
)

from spendmill.functions import numbers
from spendmill.functions.business import (
    is_at_level,
    is_cancelled,
    order_amount,
    order_class,
)
from spendmill.functions.cells import contains_any
from spendmill.functions.dates import parse_report_date
from spendmill.headers import AD_NUMBER_HEADERS, all_headers
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import ADS_FEED, MONEY, ORDERS_FEED, Feed

DERIVED_ORDER_COLUMNS = ["order_amount_bdt", "successful_order_flag", "classification"]


def resolve_headers(df: DataFrame, feed: Feed) -> DataFrame:
    """Add one text column per field, using the first non-empty cell among its header synonyms.

    For SGD spend, an empty cell stops the lookup so that the BDT column is used instead.
    """

    def coalesce_synonyms(name: str) -> Column:
        cells = [_cell_sql(feed, header) for header in feed.synonyms[name]]
        candidates = (
            cells if name == "sgd_text" else [f"nullif({cell}, '')" for cell in cells]
        )
        return expr(f"coalesce({', '.join(candidates)})")

    return df.withColumns({name: coalesce_synonyms(name) for name in feed.synonyms})


def tag_prospecting(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag prospecting ads, whose names have a cold-audience keyword and no warm-audience keyword.

    Only the names under the preferred campaign and ad-set headers are checked.
    """
    headers = (ADS_FEED.synonyms[name][0] for name in ("campaign_name", "adset_name"))
    names = concat_ws(" ", *(expr(_cell_sql(ADS_FEED, header)) for header in headers))
    keyword_flags = {
        "has_cold_word": contains_any(names, settings.cold_words),
        "has_warm_word": contains_any(names, settings.warm_words),
    }
    is_prospecting = expr("has_cold_word AND NOT has_warm_word")
    return df.withColumns(keyword_flags).withColumn("is_prospecting", is_prospecting)


def parse_numeric_cells(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot non-empty numeric ad cells into rows with the ``number`` and parse ``outcome``."""
    pairs = [
        f"'{header}', {_cell_sql(ADS_FEED, header)}"
        for header in all_headers(AD_NUMBER_HEADERS)
    ]
    parsed = (
        df.selectExpr(
            *columns, f"stack({len(pairs)}, {', '.join(pairs)}) AS (header, cell)"
        )
        .filter("cell != ''")
        .withColumn("digits", numbers.leading_number(col("cell")))
        .withColumn("number", numbers.to_double(col("digits")))
    )
    outcome = (
        when(isnull("number"), "unreadable")
        .when(numbers.is_strictly_numeric(col("cell")), "whole")
        .otherwise("partial")
    )
    return parsed.select(*columns, "header", "number", outcome.alias("outcome"))


def parse_ads(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse ad rows into typed columns, except monetary ones, which need the shop's exchange rate.

    ``reported_conversations`` uses conversations started (even if zero), falling back to results.
    """
    digit_cols = {
        name.replace("_text", "_digits"): expr(f"digits[{index}]")
        for index, name in enumerate(AD_NUMBER_HEADERS)
    }
    # Parse all numbers in one array transform: ten copies would be too large for the JVM to compile.
    resolved = (
        resolve_headers(tag_prospecting(df, settings), ADS_FEED)
        .withColumn(
            "digits", transform(array(*AD_NUMBER_HEADERS), numbers.leading_number)
        )
        .withColumns(digit_cols)
    )
    started = col("started_digits")
    results = col("results_digits")
    conversations = when(numbers.to_double(started).isNotNull(), started).otherwise(
        results
    )
    return fill_optional_key_columns(resolved, ADS_FEED).withColumns(
        {
            "date": parse_report_date(col("date_text")),
            "impressions": numbers.to_decimal(col("impressions_digits")),
            "clicks_all": numbers.to_decimal(col("clicks_digits")),
            "ctr_all": numbers.to_double(col("ctr_digits")),
            "frequency": numbers.to_double(col("frequency_digits")),
            "reported_conversations": numbers.to_decimal(conversations),
        }
    )


def convert_to_bdt(
    ads: DataFrame, shops: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add BDT spend and unit costs to ``parse_ads`` output, using each shop's exchange ``rate``.

    ``reported_spend_bdt`` uses the SGD amount if present (even if zero), falling back to the BDT
    amount. Unit costs are always assumed to be in SGD, and a zero CPM is treated as missing.
    """
    rate = coalesce("fx_sgd_to_bdt", lit(settings.default_rate)).cast(MONEY)
    with_rate = ads.join(
        shops.select("shop_id", "fx_sgd_to_bdt"), "shop_id", "left"
    ).withColumns(
        {
            "rate": rate,
            "sgd": numbers.to_decimal(col("sgd_digits"), numbers.WIDE_DECIMAL),
        }
    )
    spend = when(
        numbers.to_double(col("sgd_digits")).isNotNull(),
        numbers.exact_product(col("sgd"), col("rate")),
    ).otherwise(numbers.to_decimal(col("bdt_digits")))
    cpm = nullifzero(numbers.to_double(col("cpm_digits")))
    cost = numbers.to_double(col("cost_digits"))
    return with_rate.withColumns(
        {
            "reported_spend_bdt": spend,
            "cpm_bdt": numbers.finite_or_null(cpm * col("rate")),
            "cost_per_conversation_bdt": numbers.finite_or_null(cost * col("rate")),
        }
    )


def with_campaign_level_metrics(ads: DataFrame) -> DataFrame:
    """Add spend and conversations, set to 0 on non-campaign rows to avoid double counting."""
    return ads.withColumns(
        {
            name: when(is_at_level("campaign"), col(f"reported_{name}")).otherwise(0)
            for name in ("spend_bdt", "conversations")
        }
    )


def fill_optional_key_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Default a null ad-set name, ad name or level to an empty string. Other keys are required."""
    optional_cols = set(feed.facts.key) - {"shop_id", feed.identity, feed.day}
    return df.withColumns({name: coalesce(name, lit("")) for name in optional_cols})


def parse_orders(df: DataFrame) -> DataFrame:
    """Parse the six order fields into typed columns. Unparseable amounts default to 0."""
    prefixes = ("paid", "due")
    digit_cols = {
        f"{p}_digits": numbers.leading_number(col(f"{p}_text")) for p in prefixes
    }
    amount_cols = {
        f"{p}_amount_bdt": zeroifnull(numbers.to_decimal(col(f"{p}_digits")))
        for p in prefixes
    }
    typed_cols = {"order_date": parse_report_date(col("date_text")), **amount_cols}
    return (
        resolve_headers(df, ORDERS_FEED).withColumns(digit_cols).withColumns(typed_cols)
    )


def classify_orders(orders: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the order amount, success flag and value class.

    These are derived on read rather than stored, so they reflect restatements and current settings.
    """
    derived = [
        order_amount().try_cast(MONEY),
        ~is_cancelled(settings),
        order_class(settings),
    ]
    return orders.withColumns(dict(zip(DERIVED_ORDER_COLUMNS, derived)))


def _cell_sql(feed: Feed, header: str) -> str:
    """Return the SQL expression that selects a report row's cell for the given feed header."""
    return f"known[{feed.headers.index(header)}]"
