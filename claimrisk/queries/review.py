"""Queries for the manual review workload and the effectiveness of the rule flag and external screening."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators import effectiveness, metrics, review, screening, triage
from claimrisk.operators.calibration import IsotonicCalibration, fraud_exposure
from claimrisk.operators.scoring import assess_claims, fit_baseline_and_count_scores
from claimrisk.plans import scoring
from claimrisk.queries.data_folder import DataFolder, load, load_new_claims
from claimrisk.schemas import LABEL


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review threshold and the resulting reduction in manual workload."""
    baseline, score_counts = fit_baseline_and_count_scores(
        load(spark, data_dir, "claims")
    )
    return review.summarize_review_workload(score_counts, baseline.scale.threshold)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every claim to deep review or light triage, and return the deep-review queue."""
    data = DataFolder(spark, data_dir)
    return scoring.route_claims(spark, data.path("claims"), data.output("review"))


def triage_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unflagged claims, with a 1% sample of each category marked for audit."""
    return review.draw_audit_sample(assess_claims(load(spark, data_dir, "claims")))


def estimate_missed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fraud among each category's unflagged claims, with bounds, using only the audit sample."""
    return review.estimate_missed_fraud(
        review.draw_audit_sample(assess_claims(load(spark, data_dir, "claims")), LABEL)
    )


def light_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear or escalate unflagged claims based on signals that the risk score does not use."""
    return triage.light_triage(load(spark, data_dir, "claims"))


def mark_screened_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every claim with both the external screening flag and the rule flag."""
    scored_df = assess_claims(load(spark, data_dir, "claims"))
    return screening.mark_screened(scored_df, load(spark, data_dir, "screened_claims"))


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recall and precision of the rule flag over all audited claims."""
    return effectiveness.compute_rule_metrics(_count_scores_by_label(spark, data_dir))


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the rule flag against the ground-truth label."""
    return metrics.confusion_matrix(
        metrics.compute_confusion_counts(
            _count_scores_by_label(spark, data_dir), "high_risk"
        )
    )


def risk_auc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC AUC of the risk score for each provider category."""
    group_cols = ["provider_category"]
    return metrics.roc_auc(
        metrics.compute_cumulative_score_counts(
            _count_scores_by_label(spark, data_dir, *group_cols),
            "risk_score",
            group_cols,
        ),
        group_cols,
    )


def review_capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud caught at each review budget, to validate the choice of 8%."""
    return effectiveness.compute_capacity_curve(_count_scores_by_label(spark, data_dir))


def calibrate_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each risk score to a fraud probability using isotonic calibration."""
    return IsotonicCalibration(_count_scores_by_label(spark, data_dir)).table()


def expected_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraud count and amount in each provider's new claims, calibrated on audited claims."""
    baseline, score_counts = fit_baseline_and_count_scores(
        load(spark, data_dir, "claims"), LABEL
    )
    return fraud_exposure(
        IsotonicCalibration(score_counts).apply(
            baseline.assess(load_new_claims(spark, data_dir))
        )
    )


def signal_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each indicator's contribution by rescoring the claims without it."""
    return effectiveness.compute_signal_ablation(load(spark, data_dir, "claims"))


def missed_fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise false negatives per category: their count, amount and the reasons they were missed."""
    return effectiveness.summarize_missed_fraud(load(spark, data_dir, "claims"))


def screening_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall and F1 for the external screening flag."""
    screening_counts = _load_screening_counts(spark, data_dir, "flagged_high_risk")
    return metrics.classification_report(
        metrics.compute_confusion_counts(screening_counts, "flagged_high_risk")
    )


def screening_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC curve of the external screening score."""
    return metrics.roc_curve(
        metrics.compute_cumulative_score_counts(
            _load_screening_counts(spark, data_dir, "risk_score"), "risk_score"
        )
    )


def _count_scores_by_label(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return fit_baseline_and_count_scores(load(spark, data_dir, "claims"), LABEL, *by)[1]


def _load_screening_counts(
    spark: SparkSession, data_dir: str, opinion: str
) -> DataFrame:
    screened_df = load(spark, data_dir, "screened_claims")
    return screening.count_screening_results_by_label(
        screened_df, load(spark, data_dir, "claims"), opinion
    )
