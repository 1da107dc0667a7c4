"""Fraud labels for unaudited claims, generated from three rules plus random sampling up to a target rate."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, when

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.sampling import RandomOrder
from claimrisk.distributed.scratch import stash
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.functions.numbers import as_flag, safe_ratio, total
from claimrisk.operators.indicators import (
    UPCODING_MULTIPLE,
    exceeds_category_mean,
    build_category_lookup,
    duplicate_flag,
)
from claimrisk.operators.repeats import with_previous_claim
from claimrisk.schemas import LABEL, UNLABELLED_CLAIMS

LABEL_RULE_COLUMNS = ("duplicate_rule", "upcoding_rule", "repeat_rule")
FRAUD_RATE = 0.08


def with_label_rules(claims: DataFrame) -> DataFrame:
    """Add a flag per rule: duplicate submission, amount above three times the category mean, and repeat claim."""
    category_lookup, with_previous = run_concurrently(
        claims.sparkSession,
        lambda: build_category_lookup(claims),
        lambda: with_previous_claim(claims),
    )
    return category_lookup.attach(with_previous).select(
        *claims.columns,
        duplicate_flag().alias("duplicate_rule"),
        as_flag(exceeds_category_mean(UPCODING_MULTIPLE)).alias("upcoding_rule"),
        col("repeat_flag").alias("repeat_rule"),
    )


def add_labels_at_target_rate(
    claims: DataFrame, target_rate: float = FRAUD_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the label from ``rule_label``, then label random claims as fraud to reach ``target_rate``.

    The target count is rounded down. The sampled claims simulate fraud that the rules cannot detect.
    Positive rule labels are never removed.
    """
    if not 0 <= target_rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {target_rate}")
    random_order = RandomOrder(claims, "claim_id", "rule_label", "label top-up", seed)
    negative_count, positive_count = random_order.sizes(0, 1)
    shortfall = (
        int((negative_count + positive_count) * Fraction(str(target_rate)))
        - positive_count
    )
    if shortfall <= 0:
        return claims.withColumn(LABEL, col("rule_label"))
    split = random_order.divide(
        lambda rule_label, size: [when(rule_label == 1, size).otherwise(shortfall)]
    )
    return split.attach(claims).select(
        *claims.columns, as_flag(col("part") == 0).alias(LABEL)
    )


def label_claims(
    claims: DataFrame, target_rate: float = FRAUD_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the nine claim columns, the label, and ``rule_label``, which is 1 if any rule matches."""
    rule_labelled = with_label_rules(claims).select(
        *UNLABELLED_CLAIMS.names, greatest(*LABEL_RULE_COLUMNS).alias("rule_label")
    )
    return add_labels_at_target_rate(stash(rule_labelled), target_rate, seed).select(
        *UNLABELLED_CLAIMS.names, LABEL, "rule_label"
    )


def summarize_labels(claims: DataFrame) -> DataFrame:
    """Return one row with the claim count, fraud count and fraud percentage."""
    counts = claims.agg(
        count("*").alias("claim_count"), total(col(LABEL)).alias("fraud_count")
    )
    return counts.withColumn(
        "fraud_pct", safe_ratio(col("fraud_count") * 100, col("claim_count"))
    )


def summarize_rule_overlap(claims: DataFrame) -> DataFrame:
    """Compute the fraud rate for each combination of rules that occurs among audited claims."""
    return (
        with_label_rules(claims)
        .groupBy(*LABEL_RULE_COLUMNS)
        .agg(
            count("*").alias("claim_count"),
            F.sum(LABEL).alias("fraud_count"),
            avg(LABEL).alias("fraud_rate"),
        )
    )
