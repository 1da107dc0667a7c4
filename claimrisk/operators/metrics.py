"""Metrics that evaluate a flag or score against the audit label. Fraud is the positive class.

The input is weighted: each row has the label and represents ``claim_count`` claims. Use
``with_unit_claim_count`` to convert claim-level rows. Scores are first aggregated to cumulative counts
per distinct score, from which every ranking metric is computed exactly, without pairwise comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack, struct, try_divide

from claimrisk.distributed.scratch import stash
from claimrisk.distributed.windows import over_slices, lag_struct, running_sum
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import safe_ratio, total
from claimrisk.schemas import LABEL
from claimrisk.sources.literals import create_literal_df

ROC_SCHEMA = "threshold double, false_positives long, true_positives long, fpr double, tpr double, roc_auc double"
_REPORT_COLUMNS = ("label", "precision", "recall", "f1_score", "support")


def with_unit_claim_count(claims: DataFrame) -> DataFrame:
    """Set ``claim_count`` to 1 on every row."""
    return claims.withColumn("claim_count", lit(1))


def label_count_columns() -> tuple[Column, Column]:
    """Return the legitimate and fraudulent claim counts that a weighted row represents."""
    return expr(f"claim_count * (1 - {LABEL})"), expr(f"claim_count * {LABEL}")


def compute_confusion_counts(
    weighted_claims: DataFrame, prediction_col: str
) -> DataFrame:
    """Return one row with ``tn``, ``fp``, ``fn`` and ``tp`` for the 0/1 column ``prediction_col``."""
    return weighted_claims.agg(
        *_confusion_count_columns(col(prediction_col) == 1, *label_count_columns())
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Reshape confusion counts into one row per actual class and one column per predicted class."""
    return counts.selectExpr(
        "stack(2, 'Actual Legit', tn, fp, 'Actual Fraud', fn, tp) AS (actual, predicted_legit, predicted_fraud)"
    )


def with_fraud_metrics(counts: DataFrame) -> DataFrame:
    """Add fraud-class precision, recall and F1 to confusion counts. A zero denominator yields 0."""
    metric_names = ("precision_fraud", "recall_fraud", "f1_fraud")
    return counts.withColumns(
        dict(zip(metric_names, _class_metric_columns("tp", "fp", "fn"), strict=True))
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, followed by accuracy and the macro and weighted averages."""
    legit_metrics = _class_metric_columns("tn", "fn", "fp")
    fraud_metrics = _class_metric_columns("tp", "fp", "fn")
    legit_support = expr("double(tn + fp)")
    fraud_support = expr("double(fn + tp)")
    support = legit_support + fraud_support
    metric_pairs = list(zip(legit_metrics, fraud_metrics, strict=True))
    rows = [
        (lit("Legit"), *legit_metrics, legit_support),
        (lit("Fraud"), *fraud_metrics, fraud_support),
        (lit("accuracy"), *[safe_ratio(expr("tn + tp"), support)] * 4),
        (lit("macro avg"), *((a + b) / 2 for a, b in metric_pairs), support),
        (
            lit("weighted avg"),
            *(
                safe_ratio(a * legit_support + b * fraud_support, support)
                for a, b in metric_pairs
            ),
            support,
        ),
    ]
    return counts.select(
        stack(lit(len(rows)), *(cell for row in rows for cell in row)).alias(
            *_REPORT_COLUMNS
        )
    )


def compute_cumulative_score_counts(
    weighted_claims: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``legit`` and ``frauds`` counts per group and distinct score, with inclusive running totals.

    ``below`` holds the two counts of the next lower score. Rows with a null score or label are dropped.
    """
    legit_count, fraud_count = label_count_columns()
    score_counts = (
        weighted_claims.where(present(score_col, LABEL))
        .groupBy(*group_cols, col(score_col).alias("score"))
        .agg(F.sum(legit_count).alias("legit"), F.sum(fraud_count).alias("frauds"))
    )
    return over_slices(
        score_counts,
        group_cols,
        ["score"],
        legit_so_far=running_sum("legit"),
        frauds_so_far=running_sum("frauds"),
        below=lag_struct("legit", "frauds"),
    )


def roc_auc(cumulative_counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute class sizes and the exact ROC AUC per group. The AUC is null unless both classes are present."""
    return cumulative_counts.groupBy(*group_cols).agg(
        total(col("frauds")).alias("fraud_claims"),
        total(col("legit")).alias("legit_claims"),
        _roc_auc(),
    )


def roc_curve(cumulative_counts: DataFrame) -> DataFrame:
    """Return the exact ROC points, including the origin and dropping intermediate points between two equal steps."""
    cumulative_counts = stash(cumulative_counts)
    fraud_count, legit_count, auc = roc_auc(cumulative_counts).first()
    if auc is None:
        return create_literal_df(cumulative_counts.sparkSession, [], ROC_SCHEMA)
    is_max_score = expr("legit_so_far + frauds_so_far") == legit_count + fraud_count
    step_changes = ~col("below").eqNullSafe(struct("legit", "frauds"))
    false_positives = expr("legit - legit_so_far") + legit_count
    true_positives = expr("frauds - frauds_so_far") + fraud_count
    points = cumulative_counts.where(is_max_score | step_changes).select(
        "score",
        false_positives,
        true_positives,
        false_positives / legit_count,
        true_positives / fraud_count,
        lit(auc),
    )
    return create_literal_df(
        cumulative_counts.sparkSession, [(None, 0, 0, 0.0, 0.0, auc)], ROC_SCHEMA
    ).union(points)


def compute_probability_metrics(
    cumulative_counts: DataFrame, threshold: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute sizes, confusion counts, fraud metrics and ROC AUC per group, predicting fraud above ``threshold``."""
    legit_count = col("legit")
    fraud_count = col("frauds")
    metrics = cumulative_counts.groupBy(*group_cols).agg(
        total(legit_count + fraud_count).alias("n_test"),
        total(fraud_count).alias("n_fraud_test"),
        *_confusion_count_columns(col("score") > threshold, legit_count, fraud_count),
        claim_weighted_mean(col("score")).alias("mean_probability"),
        _roc_auc(),
    )
    return with_fraud_metrics(metrics)


def claim_weighted_mean(value: Column) -> Column:
    """Aggregate per-score counts into the mean of ``value``, weighting each row by its number of claims."""
    claim_count = expr("legit + frauds")
    return try_divide(F.sum(value * claim_count), F.sum(claim_count))


def _confusion_count_columns(
    predicts_fraud: Column, legit_count: Column, fraud_count: Column
) -> list[Column]:
    return [
        total(legit_count, where=~predicts_fraud).alias("tn"),
        total(legit_count, where=predicts_fraud).alias("fp"),
        total(fraud_count, where=~predicts_fraud).alias("fn"),
        total(fraud_count, where=predicts_fraud).alias("tp"),
    ]


def _class_metric_columns(tp_col: str, fp_col: str, fn_col: str) -> list[Column]:
    return [
        safe_ratio(col(tp_col), expr(f"{tp_col} + {fp_col}")),
        safe_ratio(col(tp_col), expr(f"{tp_col} + {fn_col}")),
        safe_ratio(expr(f"2 * {tp_col}"), expr(f"2 * {tp_col} + {fp_col} + {fn_col}")),
    ]


def _roc_auc() -> Column:
    """Return the fraction of (fraud, legitimate) pairs that the score ranks correctly, counting ties as half."""
    concordant_pairs = "sum(frauds * (legit_so_far - legit / 2))"
    return expr(
        f"try_divide({concordant_pairs}, double(sum(frauds)) * sum(legit))"
    ).alias("roc_auc")
