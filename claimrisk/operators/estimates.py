"""Sketch-based approximations for aggregates that are too expensive to compute exactly.

Each task partially aggregates its rows into a fixed-size sketch per group before the shuffle, so a
skewed key holding a third of all claims is no harder to process than a small one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    try_divide,
)

from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import number
from claimrisk.operators.scoring import DEFAULT_RULES

_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}


def estimate_amount_quartiles(claims: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quartiles and the 99th percentile per category and drug, within ``1 / accuracy`` in rank."""
    group_cols = ["provider_category", "drug_code"]
    aggregated = (
        claims.where(present(*group_cols, "claim_amount"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("amount_count"),
            percentile_approx(
                "claim_amount", list(_QUANTILES.values()), accuracy
            ).alias("estimates"),
        )
    )
    estimates = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    )
    return aggregated.selectExpr(*group_cols, "amount_count", *estimates)


def estimate_review_cutoff(
    scored: DataFrame,
    quantile: float = DEFAULT_RULES.review_quantile,
    rank_error: float = 0.00025,
) -> DataFrame:
    """Return an approximate quantile of unrounded risk scores, and the exact row count at or above it."""
    estimates = scored.approxQuantile("risk_score", [quantile], rank_error)
    threshold = number(estimates[0] if estimates else None)
    return scored.agg(
        count("risk_score").alias("scored_rows"),
        threshold.alias("threshold"),
        count_if(col("risk_score") >= threshold).alias("flagged_rows"),
    )


def estimate_patients_per_provider(
    claims: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the distinct patient count and claims per patient for each provider.

    The HyperLogLog sketch is close to exact for small practices, and within about 1% for large ones.
    """
    aggregated = (
        claims.where(present("provider_id"))
        .groupBy("provider_id")
        .agg(
            count("patient_id").alias("claim_count"),
            hll_sketch_estimate(hll_sketch_agg("patient_id", precision_bits)).alias(
                "patient_estimate"
            ),
        )
    )
    return aggregated.withColumn(
        "claims_per_patient", try_divide("claim_count", "patient_estimate")
    )
