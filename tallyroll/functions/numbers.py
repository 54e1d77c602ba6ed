"""Exact integer arithmetic and shared column expressions for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def truncating_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero, without the precision loss of a cast to double."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def floor_to(value: Column | str, step: int) -> Column:
    """Round the value down to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return truncating_div(floor_to(value, divisor), divisor)


def positive_part(value: Column | str) -> Column:
    """Return the value if positive, otherwise zero (including for null)."""
    return F.greatest(value, F.lit(0))


def negative_part(value: Column | str) -> Column:
    """Return the absolute value if negative, otherwise zero (including for null)."""
    return positive_part(-as_column(value))


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum the value over rows matching the condition, returning zero if none match."""
    return or_zero(F.sum(F.when(condition, as_column(value))))


def null_if_non_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)
