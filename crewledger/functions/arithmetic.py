"""Exact arithmetic for report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_and_round(dividend: Column, divisor: Column) -> Column:
    """Divide by a count and round to the nearest integer, with ties rounded away from zero.

    A decimal ``avg`` is already rounded to six places, which can cause double-rounding errors.
    Integer division avoids this. Returns null if the count is zero.
    """
    magnitude = F.call_function("div", 2 * F.abs(dividend) + divisor, 2 * divisor)
    return F.when(divisor > 0, F.when(dividend < 0, -magnitude).otherwise(magnitude))


def or_zero(value: Column | str) -> Column:
    """Replace a null count or sum with zero."""
    return F.coalesce(value, F.lit(0))
