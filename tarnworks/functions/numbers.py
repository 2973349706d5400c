"""Arithmetic helpers that handle nulls, zeros and NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1 << 20
GIB = 1 << 30


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide by a positive integer and round down, without converting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide by a positive integer and round up."""
    return floor_div(value.cast("long") + (divisor - 1), divisor)


def is_finite(value: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    return F.when(is_finite(column), F.col(column))


def all_positive(*names: str) -> Column:
    """Check whether all the named columns are positive and finite."""
    return F.expr(
        " AND ".join(f"{name} > 0 AND {name} < double('inf')" for name in names)
    )
