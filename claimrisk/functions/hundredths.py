"""Exact fixed-point arithmetic for values with two decimal places, such as amounts and risk scores.

Doubles represent integers exactly up to 2**53, so sums computed in hundredths are independent of
partitioning and row order. Larger sums lose precision instead of overflowing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, try_divide

from claimrisk.functions.numbers import total


def to_hundredths(value: Column) -> Column:
    """Convert the value to a whole number of hundredths (cents, for monetary amounts)."""
    return rint(value * 100.0)


def exact_sum(value: Column, where: Column | None = None) -> Column:
    """Return the exact two-decimal sum over the rows matching ``where``, or 0 if there are no values."""
    return total(to_hundredths(value), where) / 100.0


def exact_mean(value: Column) -> Column:
    """Return the mean, using a single division so that mathematically equal means compare equal."""
    return try_divide(F.sum(to_hundredths(value)), count(value) * 100.0)


def rounded_mean(value: Column) -> Column:
    """Return the mean rounded half to even to two decimal places."""
    return rint(try_divide(F.sum(to_hundredths(value)), count(value))) / 100.0
