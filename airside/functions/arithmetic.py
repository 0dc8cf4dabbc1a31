"""Arithmetic that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide

from airside.functions.columns import as_column


def quotient(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient as a bigint, truncated towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def varies(value: Column | str) -> Column:
    """Return whether a group has more than one distinct value. Unlike variance, this is exact."""
    return F.min(value) < F.max(value)
