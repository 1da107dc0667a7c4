"""Point-in-time fraud indicators, computed as of each claim's date to avoid data leakage in validation.

A claim's history is every claim with an earlier date. Claims are aggregated to daily totals per category
and per provider, and running sums over those give each day's statistics. Each key then has at most one
row per calendar day, so even a hot key fits in a single window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    nullifzero,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.lookup import CalendarLookup, Lookup
from claimrisk.distributed.windows import over_slices, running_sum
from claimrisk.functions.hundredths import to_hundredths
from claimrisk.functions.nulls import present
from claimrisk.operators.indicators import (
    amount_zscore,
    duplicate_flag,
    high_amount_flag,
)
from claimrisk.schemas import SCORE_COLUMNS

_INTEGRAL_DECIMAL_TYPE = "decimal(38,0)"


def with_point_in_time_indicators(claims: DataFrame) -> DataFrame:
    """Add the indicators and their statistics, computed over each claim's history. Undated claims have no history."""
    dated_claims = claims.where(present("claim_date"))
    category_history, provider_history = run_concurrently(
        claims.sparkSession,
        lambda: _build_category_history(dated_claims),
        lambda: _build_provider_history(dated_claims),
    )
    # A struct makes the join key null-safe, so claims with a null category still get their day's volume statistics.
    category_key = struct("provider_category")
    daily_stats = (
        _build_volume_history(provider_history.rows)
        .attach(category_history.rows)
        .withColumn("_category", category_key)
    )
    daily_lookup = CalendarLookup.of(
        daily_stats.drop("provider_category"), "_category", "claim_date"
    )
    joined = daily_lookup.attach(
        provider_history.attach(claims).withColumn("_category", category_key)
    )
    volume = expr("if(provider_id IS NULL, NULL, coalesce(provider_volume, 0))")
    indicators = {
        "duplicate_flag": duplicate_flag(),
        "amount_zscore": amount_zscore(),
        "high_amount_flag": high_amount_flag(),
        "provider_volume": volume,
        "provider_volume_zscore": (volume - col("volume_mean"))
        / expr("if(volume_std > 0, volume_std, 1)"),
    }
    return joined.withColumns(indicators).select(
        *claims.columns, *SCORE_COLUMNS[: SCORE_COLUMNS.index("risk_score")]
    )


def _build_category_history(dated_claims: DataFrame) -> Lookup:
    """Build prior-day amount statistics per category and date. A null category gets rows but no statistics."""
    amount = when(present("provider_category"), col("claim_amount"))
    cents = to_hundredths(amount).cast("long").cast(_INTEGRAL_DECIMAL_TYPE)
    daily_totals = dated_claims.groupBy("provider_category", "claim_date").agg(
        count(cents).alias("n"),
        F.sum(cents).alias("total"),
        F.sum(cents * cents).alias("squares"),
    )
    n, total, sum_sq = (
        _sum_over_prior_days(name, "provider_category")
        for name in ("n", "total", "squares")
    )
    statistics = daily_totals.select(
        "provider_category",
        "claim_date",
        n.alias("amount_count"),
        total.cast("double").alias("amount_cents"),
        try_divide(total.cast("double"), n * 100.0).alias("cat_mean"),
        (_sample_stddev(n, total, sum_sq) / 100).alias("cat_std"),
    )
    return Lookup.of(statistics, "provider_category", "claim_date")


def _build_provider_history(dated_claims: DataFrame) -> Lookup:
    daily_counts = (
        dated_claims.where(present("provider_id"))
        .groupBy("provider_id", "claim_date")
        .agg(count("*").alias("added"))
    )
    return Lookup.of(
        daily_counts.withColumn(
            "provider_volume", _sum_over_prior_days("added", "provider_id")
        ),
        *daily_counts.columns[:2],
    )


def _build_volume_history(provider_history: DataFrame) -> Lookup:
    """Build the claim-weighted mean and standard deviation of provider volume per date, over all earlier claims.

    A provider with v claims contributes v, v**2 and v**3 to the count, sum and sum of squares, so each day
    adds the increase in those powers.
    """
    volume_before = zeroifnull("provider_volume").cast(_INTEGRAL_DECIMAL_TYPE)
    volume_after = volume_before + col("added")
    deltas = {
        "n": col("added"),
        "total": volume_after * volume_after - volume_before * volume_before,
        "squares": volume_after * volume_after * volume_after
        - volume_before * volume_before * volume_before,
    }
    daily_deltas = provider_history.groupBy("claim_date").agg(
        *(F.sum(value).alias(name) for name, value in deltas.items())
    )
    running_totals = over_slices(
        daily_deltas,
        [],
        ["claim_date"],
        **{f"{name}_so_far": running_sum(name) for name in deltas},
    )
    n, total, sum_sq = (col(f"{name}_so_far") - col(name) for name in deltas)
    mean = try_divide(total.cast("double"), n)
    stddev = _sample_stddev(n, total, sum_sq)
    statistics = running_totals.select(
        "claim_date", mean.alias("volume_mean"), stddev.alias("volume_std")
    )
    return Lookup.of(statistics, "claim_date")


def _sum_over_prior_days(column: str, partition_key: str) -> Column:
    return F.sum(column).over(
        Window.partitionBy(partition_key)
        .orderBy("claim_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sample_stddev(n: Column, total: Column, sum_sq: Column) -> Column:
    """Compute the sample standard deviation from integer sums.

    Centring on the integer part of the mean ensures that identical values give exactly 0.
    """
    integer_mean = call_function("div", total, nullifzero(n))
    remainder = total - integer_mean * n.cast(_INTEGRAL_DECIMAL_TYPE)
    centred_sum_sq = (sum_sq - integer_mean * (total + remainder)).cast("double")
    return sqrt(try_divide(centred_sum_sq - try_divide(F.pow(remainder, 2), n), n - 1))
