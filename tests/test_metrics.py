"""Tests for classification metrics and chart statistics against known values."""

import pytest

from claimrisk.operators import distributions, metrics
from claimrisk.schemas import LABEL, PROCESSED_CLAIMS
from claimrisk.sources.literals import create_literal_df
from tests.support import amounts, assert_same_rows, column, table


def tally(spark, *rows):
    return create_literal_df(
        spark, rows, f"score double, {LABEL} int, claim_count long"
    )


def test_classification_report_from_known_confusion_counts(spark):
    counts_df = metrics.compute_confusion_counts(
        tally(spark, (0, 0, 9137), (1, 0, 63), (0, 1, 51), (1, 1, 749)), "score"
    )
    assert metrics.confusion_matrix(counts_df).collect() == [
        ("Actual Legit", 9137, 63),
        ("Actual Fraud", 51, 749),
    ]
    report = {
        row.label: row for row in metrics.classification_report(counts_df).collect()
    }
    assert report["Fraud"][1:] == pytest.approx(
        (0.922414, 0.93625, 0.929280, 800), abs=1e-6
    )
    assert report["accuracy"][1:] == (0.9886,) * 4
    assert report["macro avg"].f1_score == pytest.approx(0.961540, abs=1e-6)
    assert report["weighted avg"].f1_score == pytest.approx(0.988639, abs=1e-6)


def test_fraud_metrics_are_zero_without_positive_predictions(spark):
    counts_df = metrics.compute_confusion_counts(
        tally(spark, (0, 0, 5), (0, 1, 2)), "score"
    )
    assert metrics.with_fraud_metrics(counts_df).first()[4:] == (0, 0, 0)


@pytest.mark.parametrize("size", [1, 10**12])
def test_roc_auc_counts_ties_as_half_at_any_scale(spark, size):
    scores_df = tally(
        spark,
        (0.1, 0, size),
        (0.5, 0, size),
        (0.5, 1, size),
        (0.9, 1, size),
        (None, 1, size),
    )
    assert metrics.roc_auc(
        metrics.compute_cumulative_score_counts(scores_df, "score")
    ).first().roc_auc == pytest.approx(0.875, abs=1e-15)


def test_roc_curve_drops_intermediate_points_between_equal_steps(spark, at_either_size):
    scores_df = tally(
        spark, (6, 1, 1), (5, 1, 1), (4, 1, 1), (3, 0, 1), (2, 0, 1), (1, 0, 2)
    )
    curve_df = metrics.roc_curve(
        metrics.compute_cumulative_score_counts(scores_df, "score")
    )
    expected = [(None, 0, 0), (6.0, 0, 1), (4.0, 0, 3), (2.0, 2, 3), (1.0, 4, 3)]
    assert_same_rows(
        curve_df.select("threshold", "false_positives", "true_positives"), expected
    )


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ((0, 1, 10), [2, 0, 0, 0, 1]),
        ((0.1, 0.3, 0.6), [1, 0, 1, 0, 1]),
        ((7, 7), [0, 0, 2, 0, 0]),
        ((None,), []),
    ],
)
def test_histogram_edges(spark, values, counts):
    histogram_df = distributions.amount_histogram(
        distributions.count_by_amount(table(spark, amounts(*values))), bins=5
    )
    assert column(histogram_df, "claim_count", "bin") == counts


def test_amount_on_iqr_fence_is_not_an_outlier(spark):
    counts_df = distributions.count_by_amount(
        table(spark, amounts(-0.21, 0.1, 0.2, 0.3, 0.6)), "provider_category"
    )
    assert distributions.amount_box_stats(counts_df).first()[1:] == pytest.approx(
        (5, 0.1, 0.2, 0.3, 0.1, 0.6, 1, 0)
    )


def test_constant_column_has_null_correlation_even_with_itself(spark):
    rows = [
        {"claim_amount": amount, "is_flagged": flag}
        for amount, flag in [(1, 0), (3, 1), (9, None)]
    ]
    expected = [
        ("claim_amount", 1.0, None, 1.0),
        ("submission_count", None, None, None),
        ("is_flagged", 1.0, None, 1.0),
    ]
    assert_same_rows(
        distributions.correlation_matrix(table(spark, rows, PROCESSED_CLAIMS)), expected
    )
