"""The four fraud indicators and the category and provider statistics used to compute them."""

import math
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.lookup import Lookup, size_in_bytes
from claimrisk.distributed.scratch import materialize
from claimrisk.functions.hundredths import exact_mean, to_hundredths
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import as_flag, clip, number, sample_stddev

INDICATORS = (
    "duplicate_flag",
    "high_amount_flag",
    "amount_zscore",
    "provider_volume_zscore",
)

# Multiples of the category mean above which an amount is flagged as high or labelled as upcoding fraud.
HIGH_AMOUNT_MULTIPLE = 2.5
UPCODING_MULTIPLE = 3.0


def duplicate_flag() -> Column:
    """Return 1 for a claim that was submitted more than once."""
    return as_flag(col("submission_count") > 1)


def exceeds_category_mean(multiple: float) -> Column:
    """Return whether the amount is strictly above ``multiple`` times the category mean, compared in whole cents."""
    return (
        to_hundredths(col("claim_amount")) * col("amount_count")
        > col("amount_cents") * multiple
    )


def high_amount_flag(multiple: float = HIGH_AMOUNT_MULTIPLE) -> Column:
    """Return 1 for a claim whose amount is strictly above ``multiple`` times its category mean."""
    return as_flag(exceeds_category_mean(multiple))


def amount_zscore() -> Column:
    """Return the amount's z-score within its category. A standard deviation of 0 is treated as 1."""
    return expr("(claim_amount - cat_mean) / if(cat_std = 0, 1, cat_std)")


def compute_category_amount_stats(claims: DataFrame) -> DataFrame:
    """Compute the count, sum in cents, mean and sample standard deviation of amounts per category."""
    amount = col("claim_amount")
    return (
        claims.where(present("provider_category"))
        .groupBy("provider_category")
        .agg(
            count(amount).alias("amount_count"),
            F.sum(to_hundredths(amount)).alias("amount_cents"),
            exact_mean(amount).alias("cat_mean"),
            sample_stddev(amount).alias("cat_std"),
        )
    )


def build_category_lookup(claims: DataFrame) -> Lookup:
    """Build a lookup of category statistics that can be joined to any claims DataFrame."""
    return Lookup.of(compute_category_amount_stats(claims), "provider_category")


def with_category_stats(claims: DataFrame) -> DataFrame:
    """Join each claim to the statistics of its category."""
    return build_category_lookup(claims).attach(claims)


def provider_volume(claims: DataFrame) -> DataFrame:
    """Count claims per provider."""
    return (
        claims.where(present("provider_id"))
        .groupBy("provider_id")
        .agg(count("*").alias("provider_volume"))
    )


@dataclass(frozen=True)
class ProviderVolumes:
    """Claim counts per provider, with the mean and scale used to standardise them.

    The mean and scale are claim-weighted: a provider with v claims has weight v.
    """

    counts: Lookup
    mean: float | None
    scale: float

    @classmethod
    def of(cls, claims: DataFrame) -> "ProviderVolumes":
        """Count claims per provider and derive the claim-weighted moments from those counts alone."""
        counts = materialize(provider_volume(claims))
        volume = col("provider_volume").cast("decimal(38,0)")
        power_sums = (
            F.sum(volume),
            F.sum(volume * volume),
            F.sum(volume * volume * volume),
        )
        size_bytes, n, total, sum_sq = (
            int(value or 0)
            for value in counts.agg(size_in_bytes(counts), *power_sums).first()
        )
        variance = Fraction(n * sum_sq - total**2, n * (n - 1)) if n > 1 else 0
        return cls(
            Lookup(counts, ("provider_id",), size_bytes),
            total / n if n else None,
            math.sqrt(variance) or 1.0,
        )

    def zscore(self) -> Column:
        """Return the z-score of ``provider_volume``."""
        return (col("provider_volume") - number(self.mean)) / self.scale

    def attach(self, claims: DataFrame) -> DataFrame:
        """Add ``provider_volume`` (0 for an unseen provider) and its z-score."""
        volume = expr("if(provider_id IS NULL, NULL, coalesce(provider_volume, 0))")
        with_volume = self.counts.attach(claims).withColumn("provider_volume", volume)
        return with_volume.withColumn("provider_volume_zscore", self.zscore())

    def above_mean(self) -> "ProviderVolumes":
        """Keep only providers with a positive z-score. The more skewed the data, the fewer remain."""
        return replace(
            self, counts=self.counts.where(col("provider_volume") > number(self.mean))
        )


@dataclass(frozen=True)
class PeerStatistics:
    """Baseline statistics for category amounts and provider volumes."""

    categories: Lookup
    volumes: ProviderVolumes

    @classmethod
    def of(cls, claims: DataFrame) -> "PeerStatistics":
        """Compute the statistics from ``claims`` in two concurrent, column-pruned scans."""
        spark = claims.sparkSession
        return cls(
            *run_concurrently(
                spark,
                lambda: build_category_lookup(claims),
                lambda: ProviderVolumes.of(claims),
            )
        )

    def with_indicators(
        self, claims: DataFrame, high_amount_multiple: float = HIGH_AMOUNT_MULTIPLE
    ) -> DataFrame:
        """Add the statistics and the four indicators to any claims DataFrame."""
        return self.categories.attach(self.volumes.attach(claims)).withColumns(
            {
                "duplicate_flag": duplicate_flag(),
                "high_amount_flag": high_amount_flag(high_amount_multiple),
                "amount_zscore": amount_zscore(),
            }
        )


def with_indicators(claims: DataFrame) -> DataFrame:
    """Add the four indicators, using statistics computed from ``claims`` itself."""
    return PeerStatistics.of(claims).with_indicators(claims)


def standardize_indicators(
    claims: DataFrame, lower_bound: float = -3.0, upper_bound: float = 10.0
) -> DataFrame:
    """Put the indicators on comparable scales: convert flags to population z-scores and clip existing z-scores."""
    peer_stats = PeerStatistics.of(claims)
    flag_rates = peer_stats.categories.attach(claims).agg(
        avg(duplicate_flag()), avg(high_amount_flag())
    )
    duplicate_rate, high_amount_rate = flag_rates.first()
    return peer_stats.with_indicators(claims).select(
        "claim_id",
        _flag_zscore("duplicate_flag", duplicate_rate).alias("duplicate_z"),
        _flag_zscore("high_amount_flag", high_amount_rate).alias("high_amount_z"),
        clip(col("amount_zscore"), lower_bound, upper_bound).alias("amount_z_clipped"),
        clip(col("provider_volume_zscore"), lower_bound, upper_bound).alias(
            "volume_z_clipped"
        ),
    )


def _flag_zscore(flag_col: str, rate: float | None) -> Column:
    if rate in (None, 0, 1):
        return number(None)
    return (col(flag_col) - rate) / math.sqrt(rate * (1 - rate))
