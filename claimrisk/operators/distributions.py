"""Chart statistics: histograms, a density curve, box plots and correlations.

Amounts repeat heavily, so claims are first pre-aggregated to a count per distinct amount. The
histogram, density and box plots can all reuse the same counts.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    covar_pop,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    rint,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import materialize
from claimrisk.distributed.windows import group_sum, over_slices, running_sum
from claimrisk.functions.hundredths import to_hundredths
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import number, total
from claimrisk.sources.literals import create_literal_df

OVERVIEW_BINS = 60
PROFILE_BINS = 50
WHISKER_IQR_MULTIPLIER = 1.5

_FENCE_TOLERANCE = 1e-9
# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
_NEGLIGIBLE_DENSITY = 1e-15


def count_by_amount(claims: DataFrame, *group_cols: str) -> DataFrame:
    """Materialise the ``claim_count`` for each combination of ``group_cols`` and non-null amount."""
    with_amount = claims.where(present("claim_amount"))
    return materialize(
        with_amount.groupBy(*group_cols, "claim_amount").agg(
            F.count("*").alias("claim_count")
        )
    )


@dataclass(frozen=True)
class AmountRange:
    """Count, minimum, maximum, mean and sample standard deviation of claim amounts; None where undefined."""

    count: int
    low: float | None
    high: float | None
    mean: float | None
    deviation: float | None

    @classmethod
    def of(cls, amount_counts: DataFrame) -> "AmountRange":
        """Compute the statistics from per-amount counts. Moments are summed exactly, in cents."""
        amount = col("claim_amount")
        claim_count = col("claim_count")
        cents = to_hundredths(amount).cast("decimal(38,0)")
        sums = (
            F.sum(claim_count),
            F.sum(cents * claim_count),
            F.sum(cents * cents * claim_count),
        )
        low, high, *moments = (
            amount_counts.where(amount.isNotNull())
            .agg(F.min(amount), F.max(amount), *sums)
            .first()
        )
        n, sum_cents, sum_squares = (int(value or 0) for value in moments)
        stddev = (
            math.sqrt((n * sum_squares - sum_cents**2) / (n * (n - 1))) / 100
            if n > 1
            else None
        )
        return cls(n, low, high, sum_cents / (100 * n) if n else None, stddev)


def amount_histogram(
    amount_counts: DataFrame,
    bins: int = OVERVIEW_BINS,
    known: AmountRange | None = None,
) -> DataFrame:
    """Bucket amounts into equal-width bins from minimum to maximum, with the mean amount on every row."""
    _, low, high, mean, _ = astuple(known or AmountRange.of(amount_counts))
    bounds = (
        None if low is None else (low, high) if low < high else (low - 0.5, high + 0.5)
    )
    histogram = _histogram(
        amount_counts, col("claim_amount"), col("claim_count"), bounds, bins
    )
    return histogram.withColumn("mean_amount", number(mean))


def risk_score_histogram(
    score_counts: DataFrame, threshold: float | None, bins: int = OVERVIEW_BINS
) -> DataFrame:
    """Bucket risk scores into equal-width bins from 0 to 100, with the review threshold on every row."""
    bounds = None if threshold is None else (0.0, 100.0)
    histogram = _histogram(
        score_counts, col("risk_score"), col("claim_count"), bounds, bins
    )
    return histogram.withColumn("threshold", number(threshold))


def amount_density(
    amount_counts: DataFrame,
    num_points: int = 200,
    bins: int = PROFILE_BINS,
    known: AmountRange | None = None,
) -> DataFrame:
    """Estimate the Gaussian kernel density of amounts at evenly spaced points, using Scott's bandwidth.

    ``scaled_count`` is the density scaled to match a histogram with ``bins`` bins. The result is
    empty if there are fewer than two distinct amounts.
    """
    amount = col("claim_amount")
    index = col("index")
    count, low, high, _, stddev = astuple(known or AmountRange.of(amount_counts))
    if low == high:
        return create_literal_df(
            amount_counts.sparkSession,
            [],
            "point int, amount double, density double, scaled_count double",
        )
    bandwidth = stddev * count**-0.2
    step = (high - low) / (num_points - 1)
    nearest = rint((amount - low) / step).cast("int")
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step)
    support = sequence(
        greatest(nearest - radius, lit(0)), least(nearest + radius, lit(num_points - 1))
    )
    point = when(index == num_points - 1, high).otherwise(index * step + low)
    distance = (point - amount) / bandwidth
    kernels = (
        amount_counts.where(amount.isNotNull())
        .groupBy(amount)
        .agg(F.sum("claim_count").alias("count"))
        .withColumn("index", explode(support))
        .select(index, (col("count") * exp(distance * distance * -0.5)).alias("weight"))
    )
    raw_density = col("weight") / (count * bandwidth * math.sqrt(math.tau))
    density = when(raw_density < _NEGLIGIBLE_DENSITY, 0.0).otherwise(raw_density)
    return _sum_per_index(kernels, num_points).select(
        (index + 1).alias("point"),
        point.alias("amount"),
        density.alias("density"),
        (density * (count * (high - low) / bins)).alias("scaled_count"),
    )


def amount_box_stats(
    amount_counts: DataFrame, iqr_factor: float = WHISKER_IQR_MULTIPLIER
) -> DataFrame:
    """Compute exact quartiles, whisker ends and outlier counts from amount counts by category."""
    counts = amount_counts.where(present("provider_category"))
    amount = col("claim_amount")
    count = col("claim_count")
    return (
        _compute_iqr_fences(counts, iqr_factor)
        .attach(counts)
        .groupBy("provider_category", "q1", "median", "q3")
        .agg(
            F.sum(count).alias("amount_count"),
            least(F.min(when(~_below_fence(), amount)), col("q1")).alias("whisker_low"),
            greatest(F.max(when(~_above_fence(), amount)), col("q3")).alias(
                "whisker_high"
            ),
            total(count, where=_below_fence()).alias("low_outliers"),
            total(count, where=_above_fence()).alias("high_outliers"),
        )
        .select(
            "provider_category",
            "amount_count",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "low_outliers",
            "high_outliers",
        )
    )


def find_amount_outliers(
    claims: DataFrame, iqr_factor: float = WHISKER_IQR_MULTIPLIER
) -> DataFrame:
    """Return the claims whose amount is outside their category's IQR fences, with the fence crossed."""
    return (
        _compute_iqr_fences(
            count_by_amount(
                claims.where(present("provider_category")), "provider_category"
            ),
            iqr_factor,
        )
        .attach(claims.select("claim_id", "provider_category", "claim_amount"), "inner")
        .where(_below_fence() | _above_fence())
        .select(
            "claim_id",
            "provider_category",
            "claim_amount",
            when(_below_fence(), "low").otherwise("high").alias("side"),
            when(_below_fence(), col("low_fence"))
            .otherwise(col("high_fence"))
            .alias("fence"),
        )
    )


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str] = ("claim_amount", "submission_count", "is_flagged"),
) -> DataFrame:
    """Compute Pearson correlations in one scan. Each pair uses all rows where both values are non-null."""
    pairs = list(combinations_with_replacement(sorted(columns), 2))
    correlations = df.agg(
        *(_correlation(*pair).alias(f"pair{index}") for index, pair in enumerate(pairs))
    )

    def build_row(variable: str) -> Column:
        indexes = (pairs.index(tuple(sorted((variable, other)))) for other in columns)
        values = (
            col(f"pair{index}").alias(other)
            for index, other in zip(indexes, columns, strict=True)
        )
        return struct(lit(variable).alias("variable"), *values)

    return correlations.select(inline(array(*map(build_row, columns))))


def _histogram(
    df: DataFrame,
    value: Column,
    weight: Column,
    bounds: tuple[float, float] | None,
    bins: int,
) -> DataFrame:
    """Build a weighted histogram, which is empty if ``bounds`` is None.

    Bins include their lower edge, and the last bin also includes its upper edge. Values are binned
    in whole hundredths, so floating-point error cannot push a value on an edge into the bin below.
    """
    low, high = (float(round(edge * 100)) for edge in bounds or (0, 1))
    bin_index = least(
        floor((to_hundredths(value) - low) * bins / (high - low)), lit(bins - 1)
    )
    binned = df.where(value.isNotNull()).select(
        bin_index.cast("int").alias("index"), weight.alias("weight")
    )
    index = col("index")
    return _sum_per_index(binned, bins if bounds else 0).select(
        (index + 1).alias("bin"),
        ((index * (high - low) / bins + low) / 100).alias("bin_low"),
        (((index + 1) * (high - low) / bins + low) / 100).alias("bin_high"),
        col("weight").alias("claim_count"),
    )


def _sum_per_index(weights: DataFrame, size: int) -> DataFrame:
    """Sum ``weight`` for every ``index`` below ``size``, filling missing indexes with 0."""
    zeros = weights.sparkSession.range(0, size, numPartitions=1).selectExpr(
        "int(id) AS index", "0 AS weight"
    )
    return (
        weights.unionByName(zeros).groupBy("index").agg(F.sum("weight").alias("weight"))
    )


def _compute_iqr_fences(amount_counts: DataFrame, iqr_factor: float) -> Lookup:
    measures = {"so_far": running_sum("claim_count"), "n": group_sum("claim_count")}
    cumulative_counts = over_slices(
        amount_counts, ["provider_category"], ["claim_amount"], **measures
    )
    quartiles = cumulative_counts.groupBy("provider_category").agg(
        _quantile(0.25).alias("q1"),
        _quantile(0.5).alias("median"),
        _quantile(0.75).alias("q3"),
    )
    q1, q3 = col("q1"), col("q3")
    fences = {
        "low_fence": q1 - (q3 - q1) * iqr_factor,
        "high_fence": q3 + (q3 - q1) * iqr_factor,
    }
    return Lookup.of(quartiles.withColumns(fences), "provider_category")


def _quantile(probability: float) -> Column:
    """Return an aggregate over cumulative counts that linearly interpolates the given amount quantile."""
    amount = col("claim_amount")
    position = (col("n") - 1) * probability
    lower = F.min(when(col("so_far") > floor(position), amount))
    upper = F.min(when(col("so_far") > ceil(position), amount))
    return lower + (upper - lower) * F.max(position - floor(position))


def _below_fence() -> Column:
    return expr(f"claim_amount < low_fence - {_FENCE_TOLERANCE}")


def _above_fence() -> Column:
    return expr(f"claim_amount > high_fence + {_FENCE_TOLERANCE}")


def _correlation(x_col: str, y_col: str) -> Column:
    """Return a Pearson correlation aggregate that is null unless both columns vary.

    The built-in ``corr`` would divide by zero on a constant column.
    """
    x, y = col(x_col), col(y_col)
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    if x_col == y_col:
        return when(both_vary, 1.0)
    return when(
        both_vary,
        try_divide(covar_pop(x, y), stddev_pop(paired_x) * stddev_pop(paired_y)),
    )
