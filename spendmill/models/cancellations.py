"""Predict order cancellation risk from features available when the order is placed."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    ln,
    nullif,
    zeroifnull,
)

from spendmill.functions.business import is_cancelled, order_amount
from spendmill.functions.dates import date_literal
from spendmill.functions.numbers import clamp
from spendmill.operators.groups import join_aggregates
from spendmill.session import materialize
from spendmill.settings import DEFAULTS, Settings
from spendmill.tables import ORDER_KEY

# Smoothing pseudo-counts: orders needed for a shop's or buyer's history to get half the weight.
SHOP_PRIOR_ORDERS = 50
BUYER_PRIOR_ORDERS = 3
# Keeps predicted probabilities away from exactly 0 and 1.
MIN_RISK = 1e-4

_BUYER_KEY = ["shop_id", "buyer"]
_FEATURES = ["log_amount", "no_amount", "has_chat", "shop_effect", "buyer_effect"]


def score_cancellation_risk(
    orders: DataFrame, cutoff_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict ``risk`` for orders dated on or after ``cutoff_date``, training on earlier orders.

    The logistic regression uses the amount, whether the order came through a chat, and historical
    shop and buyer cancellation rates. Training orders are pre-aggregated by buyer, outcome and
    amount bucket, so the regression is fitted on a small table of weighted rows.
    """
    is_train = col("order_date") < date_literal(cutoff_date)
    train_df = _extract_order_features(orders.filter(is_train), settings)
    scoring_df = _extract_order_features(orders.filter(~is_train), settings)
    counts = materialize(
        train_df.groupBy(*_BUYER_KEY, "cancelled", _round_feature("log_amount")).count()
    )
    shop_stats = materialize(counts.groupBy("shop_id").agg(*_outcome_counts("shop")))
    buyer_stats = (
        counts.filter("buyer IS NOT NULL")
        .groupBy(*_BUYER_KEY)
        .agg(*_outcome_counts("buyer"))
    )
    n_placed, n_cancelled = counts.agg(*_outcome_counts("all")).fillna(0).first()
    base_rate = (n_cancelled + 1) / (n_placed + 2)
    risk = (
        _fit_risk_model(counts, shop_stats, base_rate)
        if 0 < n_cancelled < n_placed
        else lit(base_rate)
    )

    # Orders without a chat have no buyer to look up. Bypass the join to avoid null-key skew.
    enriched = join_aggregates(
        scoring_df.filter("buyer IS NOT NULL"), buyer_stats, _BUYER_KEY, "left"
    ).unionByName(scoring_df.filter("buyer IS NULL"), allowMissingColumns=True)
    clamped_risk = clamp(risk, MIN_RISK, 1 - MIN_RISK).alias("risk")
    features_df = _with_features(enriched, shop_stats, base_rate, own_orders=0)
    return features_df.select(*ORDER_KEY, "cancelled", clamped_risk)


def _extract_order_features(orders: DataFrame, settings: Settings) -> DataFrame:
    return orders.select(
        *ORDER_KEY,
        nullif("conversation_id", lit("")).alias("buyer"),
        is_cancelled(settings).alias("cancelled"),
        ln(greatest(order_amount().cast("double"), lit(1.0))).alias("log_amount"),
    )


def _round_feature(feature: str) -> Column:
    return expr(f"rint(double({feature}) * 10) / 10 AS {feature}")


def _outcome_counts(prefix: str, window: WindowSpec | None = None) -> list[Column]:
    """Return aggregate expressions for placed and cancelled order counts in a group or window."""
    n_placed = F.sum("count")
    n_cancelled = F.sum(col("count") * col("cancelled").cast("int"))
    if window is not None:
        n_placed = n_placed.over(window)
        n_cancelled = n_cancelled.over(window)
    return [n_placed.alias(f"{prefix}_placed"), n_cancelled.alias(f"{prefix}_lost")]


def _with_features(
    df: DataFrame, shop_stats: DataFrame, base_rate: float, own_orders: int
) -> DataFrame:
    """Add features. Training uses leave-one-out rates (``own_orders=1``) to avoid label leakage."""

    def smoothed_rate(prefix: str, prior: Column, prior_orders: int) -> Column:
        n_cancelled = expr(f"zeroifnull({prefix}_lost) - {own_orders} * int(cancelled)")
        n_placed = zeroifnull(f"{prefix}_placed") - own_orders
        return (n_cancelled + prior * prior_orders) / (n_placed + prior_orders)

    rates_df = (
        df.join(shop_stats, "shop_id", "left")
        .withColumn(
            "shop_rate", smoothed_rate("shop", lit(base_rate), SHOP_PRIOR_ORDERS)
        )
        .withColumn(
            "buyer_rate", smoothed_rate("buyer", col("shop_rate"), BUYER_PRIOR_ORDERS)
        )
    )
    shop_logit, buyer_logit = (
        expr(f"ln({r} / (1 - {r}))") for r in ("shop_rate", "buyer_rate")
    )
    return rates_df.withColumns(
        {
            "no_amount": col("log_amount") == 0,
            "has_chat": isnotnull("buyer"),
            "shop_effect": shop_logit,
            "buyer_effect": buyer_logit - shop_logit,
        }
    )


def _fit_risk_model(
    counts: DataFrame, shop_stats: DataFrame, base_rate: float
) -> Column:
    """Fit a risk expression. Buyer windows hold at most one row per outcome and amount bucket."""
    with_buyer_stats = counts.select(
        "*", *_outcome_counts("buyer", Window.partitionBy(*_BUYER_KEY))
    )
    weighted_df = (
        _with_features(with_buyer_stats, shop_stats, base_rate, own_orders=1)
        .groupBy(
            col("cancelled").cast("double").alias("label"),
            *map(_round_feature, _FEATURES),
        )
        .agg(F.sum("count").alias("orders"))
    )
    examples = materialize(weighted_df).withColumn(
        "features", array_to_vector(array(*_FEATURES))
    )
    options = {"regParam": 1e-3, "standardization": False, "tol": 1e-5}
    model = LogisticRegression(weightCol="orders", **options).fit(examples)
    terms = (
        col(n).cast("double") * float(w) for n, w in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
