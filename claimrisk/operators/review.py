"""Tiered review: a priority queue of flagged claims and a stratified audit sample of unflagged claims."""

from fractions import Fraction
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, desc, expr, greatest, lit, sqrt

from claimrisk.distributed.sampling import RandomOrder
from claimrisk.distributed.scratch import stash
from claimrisk.distributed.windows import with_global_row_number
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.functions.numbers import as_flag, clip, number, total
from claimrisk.operators.scoring import POINTS_COLUMN_BY_INDICATOR
from claimrisk.schemas import LABEL

AUDIT_SAMPLE_FRACTION = 0.01


def summarize_review_workload(
    score_counts: DataFrame, threshold: float | None
) -> DataFrame:
    """Summarize claim counts per score into one row with the flagged count and the reduction in manual review."""
    claim_count = col("claim_count")
    counts = score_counts.agg(
        total(claim_count).alias("total_claims"),
        total(claim_count, where=col("risk_score").isNull()).alias("unscored_claims"),
        number(threshold).alias("threshold"),
        total(claim_count, where=col("high_risk") == 1).alias("flagged_claims"),
    )
    flagged_pct = expr("try_divide(100 * flagged_claims, total_claims)")
    return counts.withColumns(
        {"flagged_pct": flagged_pct, "review_reduction_pct": 100 - flagged_pct}
    )


def build_deep_review_queue(assessed_claims: DataFrame) -> DataFrame:
    """Return the flagged claims, numbered by descending risk score, with the points each indicator contributed."""
    columns = (
        "claim_id",
        "provider_id",
        "claim_amount",
        "risk_score",
        *POINTS_COLUMN_BY_INDICATOR.values(),
    )
    flagged = stash(assessed_claims.where(col("high_risk") == 1).select(*columns))
    queue = with_global_row_number(
        flagged, [desc("risk_score"), "claim_id"], "queue_position"
    )
    return queue.select("queue_position", *columns)


def draw_audit_sample(
    scored_claims: DataFrame,
    *extra_cols: str,
    share: float = AUDIT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the unflagged claims, with a random ``share`` of each category (including null) marked as ``sampled``.

    ``stratum_claims`` is the category's unflagged claim count, and ``stratum_sample`` is its sample size, rounded up.
    Columns named in ``extra_cols`` are passed through.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie above 0 and at most at 1, not {share}")
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    sample_size = ceil(col("stratum_size") * numerator / denominator)
    unflagged = stash(
        scored_claims.where(col("high_risk") == 0).select(
            "claim_id", "provider_category", *extra_cols
        )
    )
    split = RandomOrder(
        unflagged, "claim_id", "provider_category", "audit sample", seed
    ).divide(lambda *_: [sample_size])
    return split.attach(unflagged).select(
        *unflagged.columns,
        col("stratum_size").alias("stratum_claims"),
        sample_size.alias("stratum_sample"),
        as_flag(col("part") == 0).alias("sampled"),
    )


def estimate_missed_fraud(sample: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Estimate the fraud count among each category's unflagged claims, using only the sampled claims' labels.

    The bounds are a Wilson score interval, which remains meaningful when the sample contains no fraud. A finite
    population correction narrows them to the estimate as the sample approaches the whole category.
    """
    stratum_counts = (
        sample.where(col("sampled") == 1)
        .groupBy("provider_category", "stratum_claims", "stratum_sample")
        .agg(total(col(LABEL)).alias("sampled_frauds"))
    )
    stratum_size = col("stratum_claims")
    sample_size = col("stratum_sample")
    rate = col("sampled_frauds") / sample_size
    population_correction = (stratum_size - sample_size) / greatest(
        stratum_size - 1, lit(1)
    )
    z_sq_over_n = (
        population_correction
        * NormalDist().inv_cdf((1 + confidence) / 2) ** 2
        / sample_size
    )
    centre = (rate + z_sq_over_n / 2) / (1 + z_sq_over_n)
    margin = sqrt(z_sq_over_n * (rate * (1 - rate) + z_sq_over_n / 4)) / (
        1 + z_sq_over_n
    )
    return stratum_counts.withColumns(
        {
            "estimated_frauds": stratum_size * rate,
            "lower_bound": stratum_size * clip(centre - margin, 0, 1),
            "upper_bound": stratum_size * clip(centre + margin, 0, 1),
        }
    )
