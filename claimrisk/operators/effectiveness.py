"""Evaluation of the rule-based score against audited claims, and what-if analysis of rule changes.

Most functions take claim counts by score and label, as returned by
``fit_baseline_and_count_scores(claims, LABEL)``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
)

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.scratch import materialize
from claimrisk.functions.hundredths import exact_sum
from claimrisk.functions.numbers import number, safe_ratio, total
from claimrisk.operators.indicators import PeerStatistics
from claimrisk.operators.metrics import compute_confusion_counts
from claimrisk.operators.scoring import (
    DEFAULT_RULES,
    POINTS_COLUMN_BY_INDICATOR,
    ScoreScale,
    ScoringRules,
    assess_with_repeats,
    compute_risk_thresholds,
    with_raw_score,
)
from claimrisk.schemas import LABEL
from claimrisk.sources.literals import create_literal_df

REVIEW_BUDGETS = range(1, 101)


def compute_rule_metrics(score_counts: DataFrame) -> DataFrame:
    """Return a single row with the totals, recall and precision of the ``high_risk`` flag."""
    claims, fraud, flagged, true_positives = map(
        expr, ("tn + fp + fn + tp", "fn + tp", "fp + tp", "tp")
    )
    return compute_confusion_counts(score_counts, "high_risk").select(
        claims.alias("total_claims"),
        fraud.alias("total_fraud"),
        safe_ratio(fraud * 100, claims).alias("fraud_pct"),
        flagged.alias("total_flagged"),
        true_positives.alias("fraud_in_flag"),
        safe_ratio(true_positives, fraud).alias("rule_recall"),
        safe_ratio(true_positives, flagged).alias("rule_precision"),
    )


def count_frauds_by_score(score_counts: DataFrame) -> DataFrame:
    """Return the ``claim_count`` and ``fraud_count`` for each ``risk_score``."""
    return score_counts.groupBy("risk_score").agg(
        F.sum("claim_count").alias("claim_count"),
        total(_fraud_count()).alias("fraud_count"),
    )


def compute_capacity_curve(score_counts: DataFrame) -> DataFrame:
    """Compute the threshold and fraud caught for each review budget from 1% to 100% of scored claims."""
    thresholds = compute_risk_thresholds(
        score_counts, [(100 - budget) / 100 for budget in REVIEW_BUDGETS]
    )
    score = col("risk_score")
    thresholds_above = array_size(
        F.filter(array(*map(number, thresholds)), lambda threshold: threshold > score)
    )
    # Group scores by the smallest budget that flags them, then explode each group to all larger budgets too.
    flagged = (
        count_frauds_by_score(score_counts.where(score.isNotNull()))
        .groupBy((thresholds_above + 1).alias("smallest_budget"))
        .agg(F.sum("claim_count").alias("claims"), F.sum("fraud_count").alias("frauds"))
        .withColumn(
            "review_pct", explode(sequence("smallest_budget", lit(REVIEW_BUDGETS[-1])))
        )
        .groupBy("review_pct")
        .agg(
            F.sum("claims").alias("flagged_claims"),
            F.sum("frauds").alias("fraud_caught"),
        )
    )
    rows = list(zip(REVIEW_BUDGETS, thresholds, strict=True))
    budgets = create_literal_df(
        score_counts.sparkSession, rows, "review_pct int, threshold double"
    )
    curve = budgets.join(flagged, "review_pct", "left").fillna(
        0, ["flagged_claims", "fraud_caught"]
    )
    return _add_recall_and_precision(curve, score_counts)


def compute_signal_ablation(
    claims: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Rescore without each indicator in turn, and compare the flags with those of the full score.

    Claims are aggregated once to a count per combination of points. All five variants, each with
    its own range and threshold, are derived from those counts.
    """
    raw = with_raw_score(claims, PeerStatistics.of(claims), rules)
    counts = materialize(
        raw.groupBy("raw_score", *POINTS_COLUMN_BY_INDICATOR.values(), LABEL).agg(
            count("*").alias("claim_count")
        )
    )

    def flag_without(dropped: str) -> Column:
        raw_score = _raw_score_without(dropped)
        scale = ScoreScale.of(
            counts.withColumn("raw_score", raw_score), rules.review_quantile
        )
        return scale.high_risk(scale.risk_score(raw_score)).alias(dropped)

    variants = ["none", *POINTS_COLUMN_BY_INDICATOR]
    flags = run_concurrently(
        claims.sparkSession, *(partial(flag_without, dropped) for dropped in variants)
    )
    variants_df = create_literal_df(
        claims.sparkSession, [(name,) for name in variants], "dropped_signal string"
    )
    claim_count = col("claim_count")
    is_flagged = col("high_risk") == 1
    comparison = (
        counts.select("claim_count", LABEL, *flags)
        .unpivot(
            ["claim_count", LABEL, col("none").alias("usual_flag")],
            variants,
            "dropped_signal",
            "high_risk",
        )
        .unionByName(variants_df, allowMissingColumns=True)
        .groupBy("dropped_signal")
        .agg(
            total(claim_count, where=is_flagged).alias("flagged_claims"),
            total(_fraud_count(), where=is_flagged).alias("fraud_caught"),
            total(claim_count, where=col("high_risk") != col("usual_flag")).alias(
                "changed_claims"
            ),
        )
    )
    return _add_recall_and_precision(comparison, counts)


def summarize_missed_fraud(
    claims: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise unflagged fraud, its cost and its causes per category, including the null category."""
    is_missed = col("high_risk") == 0
    return (
        assess_with_repeats(claims, LABEL, rules=rules)
        .where(col(LABEL) == 1)
        .groupBy("provider_category")
        .agg(
            count("*").alias("fraud_claims"),
            count_if(is_missed).alias("missed_claims"),
            (count_if(is_missed) / count("*")).alias("miss_rate"),
            exact_sum(col("claim_amount"), where=is_missed).alias("missed_amount"),
            count_if(is_missed & col("risk_score").isNull()).alias("missed_unscored"),
            count_if(is_missed & (col("repeat_flag") == 1)).alias("missed_repeats"),
        )
    )


def _fraud_count() -> Column:
    return col("claim_count") * col(LABEL)


def _raw_score_without(dropped: str) -> Column:
    """Return the raw score excluding the ``dropped`` indicator.

    Claims with a null full score stay null, so all variants rank the same claims.
    """
    sum_expr = " + ".join(
        points
        for indicator, points in POINTS_COLUMN_BY_INDICATOR.items()
        if indicator != dropped
    )
    return expr(f"if(raw_score IS NULL, NULL, {sum_expr})")


def _add_recall_and_precision(flagged: DataFrame, score_counts: DataFrame) -> DataFrame:
    all_frauds = score_counts.agg(F.sum(_fraud_count())).scalar()
    caught = col("fraud_caught")
    return flagged.withColumns(
        {
            "fraud_recall": safe_ratio(caught, all_frauds),
            "fraud_precision": safe_ratio(caught, col("flagged_claims")),
        }
    )
