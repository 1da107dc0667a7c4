"""Detection of claims repeated within a short time window.

A series is one patient's claims for one drug, across all providers, ordered by date and then id.
Placeholder patient ids cause heavy skew, so hot series never go through a plain window function.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lead,
    least,
    trunc,
    when,
)

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.skew import HotKeys, get_shuffle_partitions
from claimrisk.distributed.windows import with_group_measures, lag_struct
from claimrisk.functions.hundredths import exact_sum, to_hundredths
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import as_flag

REPEAT_DAYS = 7
NEAR_REPEAT_DAYS = 9
SERIES = ("patient_id", "drug_code")
SERIES_ORDER = ("claim_date", "claim_id")
# Larger inputs get more tasks rather than larger tasks. This only affects partitioning, never the resulting episodes.
CLAIMS_PER_TASK = 500_000


def has_series_keys() -> Column:
    """Return whether a claim has the non-null patient, drug and date needed to place it in a series."""
    return present(*SERIES, "claim_date")


def with_previous_claim(
    claims: DataFrame, also: Sequence[str] = (), days: int = REPEAT_DAYS
) -> DataFrame:
    """Add columns from the previous claim in each claim's series, if there is one.

    Adds ``previous_claim_id``, ``previous_claim_date``, a ``previous_`` column for each name in
    ``also``, ``days_since``, and ``repeat_flag`` for a gap of at most ``days``.
    """
    # Salt claims that have null series keys with their id so they don't all land in one partition.
    hashed = claims.withColumn(
        "_hash", _sort_hash(*SERIES, when(~has_series_keys(), col("claim_id")))
    )
    lag_cols = ("claim_id", "claim_date", *also)
    lagged = with_group_measures(
        hashed,
        HotKeys.find(hashed, ("_hash", *SERIES)),
        SERIES_ORDER,
        _before=lag_struct(*lag_cols),
    )
    previous = when(
        has_series_keys() & col("_before.claim_date").isNotNull(), col("_before")
    )
    gap_days = datediff("claim_date", previous["claim_date"])
    return lagged.select(
        *claims.columns,
        *(previous[name].alias(f"previous_{name}") for name in lag_cols),
        gap_days.alias("days_since"),
        as_flag(gap_days <= days).alias("repeat_flag"),
    )


def repeat_episodes(claims: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Sessionize each series and return one row per episode: two or more claims with gaps of at most ``days``."""
    shuffle_partitions = get_shuffle_partitions(claims.sparkSession)
    num_cores = claims.sparkSession.sparkContext.defaultParallelism
    # By default Spark sizes tasks by compressed bytes, which is a poor estimate of their memory use.
    num_tasks = max(
        ceil(claims.count() / CLAIMS_PER_TASK), min(shuffle_partitions, num_cores)
    )

    def sessionize_claims(rows: DataFrame) -> DataFrame:
        return _aggregate_episodes(
            _with_episode_start_date(
                _filter_claims_with_neighbors(
                    rows.repartition(num_tasks, *SERIES), days
                ),
                days,
            )
        )

    def sessionize_distinct_dates(rows: DataFrame) -> DataFrame:
        episode_dates = _with_episode_start_date(
            rows.select(*SERIES, "claim_date").distinct(), days
        )
        return _aggregate_episodes(
            Lookup.of(episode_dates, *SERIES, "claim_date").attach(rows)
        )

    series_claims = claims.where(has_series_keys()).select(
        *SERIES, *SERIES_ORDER, "provider_id", "claim_amount"
    )
    hot_keys = HotKeys.find(series_claims, SERIES, max(num_tasks, shuffle_partitions))
    return hot_keys.route(
        series_claims, ordinary=sessionize_claims, hot=sessionize_distinct_dates
    )


def double_billed_claims(claims: DataFrame) -> DataFrame:
    """Return services billed under more than one claim id, with the amount paid beyond the first claim."""
    service_keys = ["provider_id", *SERIES, "claim_date", "claim_amount"]
    service_counts = (
        claims.where(present(*service_keys))
        .groupBy(_sort_hash(*SERIES, "claim_date").alias("_hash"), *service_keys)
        .agg(F.min("claim_id").alias("first_claim_id"), count("*").alias("claim_count"))
    )
    excess_amount = to_hundredths(col("claim_amount")) * (col("claim_count") - 1) / 100
    return (
        service_counts.where(col("claim_count") > 1)
        .drop("_hash")
        .withColumn("excess_amount", excess_amount)
    )


def detect_provider_shopping(claims: DataFrame, min_providers: int = 3) -> DataFrame:
    """Find patients who received the same drug from at least ``min_providers`` providers in one calendar quarter.

    Claims spread across providers and weeks evade both the repeat rule and detection by any single provider.
    """
    quarterly_totals = (
        claims.where(has_series_keys())
        .groupBy(*SERIES, trunc("claim_date", "quarter").alias("quarter_start"))
        .agg(
            count_distinct("provider_id").alias("provider_count"),
            count("*").alias("claim_count"),
            exact_sum(col("claim_amount")).alias("total_amount"),
        )
    )
    return quarterly_totals.where(col("provider_count") >= min_providers)


def _sort_hash(*keys: Column | str) -> Column:
    """Return a hash to use as the leading sort key.

    Ids share a common prefix, so sorting by them alone always falls back to full row comparisons.
    """
    return F.hash(*keys)


def _filter_claims_with_neighbors(rows: DataFrame, days: int) -> DataFrame:
    """Keep claims within ``days`` of another claim in their series, to avoid aggregating single-row groups."""
    series_window = Window.partitionBy(*SERIES).orderBy("claim_date")
    date = col("claim_date")
    min_gap = least(
        datediff(date, lag(date).over(series_window)),
        datediff(lead(date).over(series_window), date),
    )
    return rows.withColumn("_gap", min_gap).where(col("_gap") <= days).drop("_gap")


def _with_episode_start_date(rows: DataFrame, days: int) -> DataFrame:
    """Add each row's episode start date as ``first_date``. A gap longer than ``days`` starts a new episode."""
    series_window = Window.partitionBy(*SERIES).orderBy("claim_date")
    continues_episode = (
        datediff("claim_date", lag("claim_date").over(series_window)) <= days
    )
    with_starts = rows.withColumn(
        "first_date", when(continues_episode, None).otherwise(col("claim_date"))
    )
    return with_starts.withColumn("first_date", F.max("first_date").over(series_window))


def _aggregate_episodes(sessionized_claims: DataFrame) -> DataFrame:
    episodes = sessionized_claims.groupBy(*SERIES, "first_date").agg(
        F.max("claim_date").alias("last_date"),
        count("*").alias("claim_count"),
        count_distinct("provider_id").alias("provider_count"),
        exact_sum(col("claim_amount")).alias("total_amount"),
    )
    return episodes.where(col("claim_count") > 1)
