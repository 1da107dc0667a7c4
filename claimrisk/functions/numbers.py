"""Numeric helpers for flags, ratios and rounding that handle nulls and division by zero safely."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    lit,
    nanvl,
    percentile,
    rint,
    stddev_samp,
    transform,
    try_divide,
    when,
)


def number(value: float | None) -> Column:
    """Return a double literal, or a null cast to double if ``value`` is None."""
    return lit(None).cast("double") if value is None else lit(float(value))


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    # Use NaN as a null sentinel, since it compares greater than any number. A CASE would reference the value
    # three times, making the generated code for a filter on nested clamps too large for the JVM to compile.
    lower_bounded = greatest(coalesce(value, number(math.nan)), number(lower))
    return nanvl(-greatest(-lower_bounded, number(-upper)), number(None))


def round_to(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places as NumPy does: scale, round half to even, then scale back."""
    scale = 10.0**digits
    return rint(value * scale) / scale


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the ratio of two integers, rounded half to even based on its exact value.

    Scaling before dividing keeps ties at exactly ``.5``, so 13/160 rounds to 0.0812.
    """
    scale = 10.0**digits
    return rint(try_divide(numerator * scale, denominator)) / scale


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column, where: Column | None = None) -> Column:
    """Return the sum over the rows matching ``where``, or 0 if there are none."""
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation, which is exactly 0 when all values are equal.

    Merging partial aggregates can leave a small floating-point error that would inflate z-scores.
    """
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def integer_quantiles(
    value: Column, probabilities: Sequence[float], frequency: Column
) -> Column:
    """Return an array of exact, linearly interpolated quantiles for a low-cardinality integer column.

    Each exact quantile is a multiple of 1/d, where d is the denominator of its probability. Rounding to
    such a multiple removes floating-point error that could push a cutoff just above the values tied with it.
    """
    scale = float(math.lcm(*(Fraction(str(p)).denominator for p in probabilities)))
    return transform(
        percentile(value, list(probabilities), frequency),
        lambda q: rint(q * scale) / scale,
    )
