"""Exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide an integer by a positive divisor, rounding down."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer by a positive divisor, rounding up."""
    return trunc_div(dividend + (divisor - 1), divisor)


def fits_int32(value: Column) -> Column:
    """Check whether `value` fits in a signed 32-bit integer. False for null, e.g. after a `try_multiply` overflow."""
    return coalesce(value.between(INT_MIN, INT_MAX), lit(False))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))
