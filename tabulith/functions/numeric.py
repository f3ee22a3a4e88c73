"""Arithmetic that safely handles nulls, NaN, infinities and division by zero."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    call_function,
    coalesce,
    lit,
    log1p,
    try_divide,
    when,
)

from tabulith.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so one range check excludes both."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null, so that aggregations skip them."""
    return when(is_finite(value), as_column(value))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0, removing floating-point cancellation error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 where it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def log1p_or_zero(value: ColumnOrName) -> Column:
    """Return ``ln(value + 1)``, or 0 where it is undefined."""
    return coalesce(log1p(value), lit(0.0))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integers and round half up, with no intermediate rounding error."""
    dividend = numerator.cast("decimal(35,0)")
    divisor = denominator.cast("decimal(35,0)")
    return when(divisor > 0, call_function("div", 2 * dividend + divisor, 2 * divisor))


def truncate(value: Column) -> Column:
    """Truncate towards zero. Unlike a cast to integer, this cannot overflow."""
    return value - value % 1


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the index of the value's right-closed bin, i.e. the number of edges below the value."""
    return sum(((value > edge).cast("int") for edge in edges), lit(0))


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale ``min_value`` to 0 and ``max_value`` to 1 without clipping; a constant column maps to 0."""
    return when(max_value == min_value, 0.0).otherwise(
        (value - min_value) / (max_value - min_value)
    )


def argmax(values: ColumnOrName) -> Column:
    """Return the 0-based index of an array's maximum, taking the first in case of ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")
