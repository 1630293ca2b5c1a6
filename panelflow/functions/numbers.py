"""Column expressions for parsing numbers and detecting missing values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelflow.conventions import ZERO_TOLERANCE

_DECIMAL_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def as_number(text: Column) -> Column:
    """Parse ``text`` in decimal notation as a finite double, or return null if it is invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal forms.
    """
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_NUMBER) & (F.abs(number) <= sys.float_info.max), number
    )


def is_missing(value: Column, zero_is_missing: bool = True) -> Column:
    """Return whether a value is null or, by default, the zero sentinel for missing data."""
    if not zero_is_missing:
        return value.isNull()
    return value.isNull() | (F.abs(value) <= ZERO_TOLERANCE)


def values_differ(left: Column, right: Column, tolerance: float = 1e-9) -> Column:
    """Return whether exactly one value is null or the two differ by more than ``tolerance``."""
    return F.coalesce(F.abs(left - right) > tolerance, left.isNull() != right.isNull())


def first_non_null(value: Column, position: Column) -> Column:
    """Aggregate to the non-null value with the lowest position, regardless of row order or partitioning."""
    return F.min_by(value, F.when(value.isNotNull(), position))


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array without nulls, or null if the array is empty."""
    count = F.size(values)
    return (
        F.get(values, F.shiftright(count - 1, 1))
        + F.get(values, F.shiftright(count, 1))
    ) / 2


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value between ``low`` and ``high``. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
