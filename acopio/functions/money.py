"""Exact money arithmetic.

Prices arrive as doubles, whose sums depend on the order of addition. They are rounded to whole
cents once, summed and compared as decimals, and cast back to doubles only for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def to_money(price: Column) -> Column:
    """Round a price half up to cents, returning null if it is not finite."""
    return F.when(is_finite(price), price.cast(MONEY_TYPE))


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to a whole number of cents."""
    return (amount * 100).cast("decimal(38,0)")


def average_money(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to cents, or null if ``count`` is 0.

    The quotient is computed in whole cents to avoid double rounding: decimal division rounds to
    six places first, so 0.0049998 would end up as one cent.
    """
    divisor = F.nullif(count, F.lit(0)) * 2
    dividend = F.abs(to_cents(total)) * 2 + count
    magnitude = ((dividend - dividend % divisor) / divisor / 100).cast(MONEY_TYPE)
    return F.when(total < 0, -magnitude).otherwise(magnitude)
