"""Null-safe sums and integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down. The result is exact for all 64-bit values."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
