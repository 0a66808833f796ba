"""Numeric parsing for report text, and exact arithmetic on monetary amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    nullif,
    regexp_extract,
    replace,
    when,
)

from spendmill.tables import MONEY, TOTAL

PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
NUMBER = rf"{PLAIN_NUMBER}(?:[eE][+-]?\d++)?"
_LEADING_NUMBER = rf"^[\s\p{{Z}}\uFEFF]*+({NUMBER})"

# Fits any bigint, with more decimal places than a spreadsheet stores.
WIDE_DECIMAL = "decimal(37,18)"


def leading_number(cell: Column) -> Column:
    """Extract a cell's leading number as a string without commas; null if there is none.

    ``1,234.5 Tk`` gives ``1234.5`` and ``2.5%`` gives ``2.5``, while ``SGD 5`` gives null.
    """
    digits = regexp_extract(replace(cell, lit(",")), _LEADING_NUMBER, 1)
    return nullif(digits, lit(""))


def is_strictly_numeric(cell: Column) -> Column:
    """Return whether a cell is a number with no trailing characters."""
    return replace(cell, lit(",")).rlike(rf"{_LEADING_NUMBER}\z")


def is_finite(value: Column | str) -> Column:
    """Return whether a double is neither infinite nor NaN (which Spark orders above infinity)."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN doubles with null."""
    return when(is_finite(value), value)


def is_whole(amount: Column) -> Column:
    """Return whether a decimal has no fractional part."""
    return amount == floor(amount)


def to_double(digits: Column) -> Column:
    """Cast a numeric string to a double; null on overflow."""
    return finite_or_null(digits.try_cast("double"))


def to_decimal(digits: Column, decimal_type: str = MONEY) -> Column:
    """Cast a numeric string to a decimal, rounding half away from zero; null on overflow.

    The magnitude is checked first, because rescaling ``1e-999999999`` exactly would stall a task.
    """
    magnitude = F.abs(digits.try_cast("double"))
    return (
        when(magnitude < 1e-30, "0")
        .when(magnitude < 1e30, digits)
        .try_cast(decimal_type)
    )


def exact_product(amount: Column, rate: Column) -> Column:
    """Multiply a ``WIDE_DECIMAL`` amount by a ``MONEY`` rate, rounding once to ``MONEY``.

    Return null on overflow. Spark rounds a product of more than 38 digits before it can be cast,
    and double rounding can change the last digit. The integer and fractional parts are multiplied
    separately to stay within that limit.
    """
    integer_part = amount.try_cast("bigint").cast("decimal(19,0)")
    fractional_part = (amount - integer_part).cast("decimal(18,18)")
    product = integer_part * rate + F.round(fractional_part * rate, 4)
    return when(rate == 0, rate).otherwise(product.try_cast(MONEY))


def sum_or_zero(value: Column | str) -> Column:
    """Return the exact sum of an amount over a group, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0)).cast(TOTAL)


def sum_columns(*names: str) -> list[Column]:
    """Aggregate each column with ``sum_or_zero``, preserving its name."""
    return [sum_or_zero(name).alias(name) for name in names]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null unless the denominator is positive."""
    dividend, divisor = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return when(divisor > 0, dividend.cast("double") / divisor.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Round the exact quotient half away from zero; null unless the denominator is positive.

    Neither double nor decimal division is precise enough to resolve a near tie, so rounding uses
    the remainder instead.
    """
    divisor = denominator * 2
    dividend = F.abs(numerator) * (2 * 10**places) + denominator
    unscaled = ((dividend - dividend % divisor) / divisor).cast("decimal(32,0)")
    signed = when(numerator < 0, -unscaled).otherwise(unscaled)
    return when(denominator > 0, (signed / 10**places).cast(f"decimal(38,{places})"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range from ``low`` to ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
