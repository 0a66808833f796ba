"""Business rules shared by all metrics: which ad rows to include and how to value an order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, when

from spendmill.functions.cells import contains_any
from spendmill.settings import DEFAULTS, Settings

# Lowercase spellings that reports use for each level of the ads hierarchy.
LEVEL_ALIASES = {"campaign": ["campaign"], "adset": ["ad set", "adset"], "ad": ["ad"]}


def is_at_level(level: str) -> Column:
    """Check whether an ads row is at the given level, ignoring case but without trimming.

    Reports repeat their metrics at every level, so sum only one level to avoid double counting.
    Spend and conversations are stored on ``campaign`` rows only.
    """
    return lower("delivery_level").isin(LEVEL_ALIASES[level])


def order_amount() -> Column:
    """Return the paid plus due amount, treating nulls as 0. Unpaid amounts count as revenue."""
    return expr("coalesce(paid_amount_bdt, 0) + coalesce(due_amount_bdt, 0)")


def is_cancelled(
    settings: Settings = DEFAULTS, status: Column | str = "order_status"
) -> Column:
    """Check whether an order is cancelled. Never null: a missing status counts as successful."""
    return contains_any(status, [settings.cancelled_word])


def order_revenue(settings: Settings = DEFAULTS) -> Column:
    """Return the order amount, or null if the order is cancelled."""
    return when(~is_cancelled(settings), order_amount())


def is_small_order(settings: Settings = DEFAULTS) -> Column:
    """Check whether the order amount is below the class threshold."""
    return order_amount() < settings.class_threshold


def order_class(settings: Settings = DEFAULTS) -> Column:
    """Classify small orders as ``MCO`` and all others as ``PCMO``, regardless of cancellation."""
    return when(is_small_order(settings), "MCO").otherwise("PCMO")


def normalized_status() -> Column:
    """Return the trimmed, lowercase order status, or an empty string if it is null."""
    return expr("lower(trim(coalesce(order_status, '')))")
