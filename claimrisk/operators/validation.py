"""Evaluate the classifier on held-out claims.

Indicators are computed on the full table before splitting. They do not use labels, so there is no
label leakage, but their underlying statistics do include the test claims.
"""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, try_divide, year

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.logistic import TrainingSplit, LogisticProblem
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.functions.nulls import present
from claimrisk.operators.classifier import (
    FRAUD_THRESHOLD,
    FraudModel,
    PartProfiles,
    fit_classifier,
    fit_classifiers,
    predict_by_fold,
    materialize_features,
)
from claimrisk.operators.indicators import with_indicators
from claimrisk.operators.metrics import (
    claim_weighted_mean,
    compute_probability_metrics,
    compute_cumulative_score_counts,
)
from claimrisk.operators.splits import (
    NUM_FOLDS,
    IS_TEST,
    IS_TRAINING,
    TEST_SIZE,
    SplitAssigner,
    draw_folds,
    draw_holdout,
)
from claimrisk.schemas import LABEL
from claimrisk.sources.literals import create_literal_df


def predict_with_holdout(
    claims: DataFrame, test_size: float = TEST_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a model on the training set and return every claim with its ``split`` and prediction."""
    split_claims = _split_indicators(
        claims, partial(draw_holdout, test_size=test_size, seed=seed)
    )
    return fit_classifier(
        materialize_features(split_claims.where(IS_TRAINING))
    ).predict(split_claims)


def compute_holdout_score_counts(
    claims: DataFrame, test_size: float = TEST_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a model on the training set and return cumulative test-set counts by predicted probability."""
    features = materialize_features(
        _split_indicators(
            claims, partial(draw_holdout, test_size=test_size, seed=seed)
        ),
        "split",
    )
    return compute_probability_counts(
        fit_classifier(features.where(IS_TRAINING)), features.where(IS_TEST)
    )


def compute_probability_counts(model: FraudModel, features: DataFrame) -> DataFrame:
    """Return cumulative counts by predicted probability, for feature rows weighted by ``claim_count``."""
    return compute_cumulative_score_counts(model.predict(features), "fraud_probability")


def compute_calibration_curve(score_counts: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the mean predicted probability and observed fraud rate for each non-empty probability bin.

    Balanced class weights make the model predict as if the fraud base rate were 50%.
    ``corrected_probability`` rescales the predicted odds to the observed base rate.
    """
    prior_odds = score_counts.agg(try_divide(F.sum("frauds"), F.sum("legit"))).scalar()
    probability = col("score")
    binned = score_counts.withColumns(
        {
            "band": least(floor(probability * num_bins) + 1, lit(num_bins)).cast("int"),
            "corrected": try_divide(
                probability * prior_odds, probability * prior_odds + 1 - probability
            ),
        }
    )
    return binned.groupBy("band").agg(
        ((col("band") - 1) / num_bins).alias("band_low"),
        (col("band") / num_bins).alias("band_high"),
        expr("sum(legit + frauds)").alias("claim_count"),
        F.sum("frauds").alias("fraud_count"),
        claim_weighted_mean(probability).alias("mean_probability"),
        claim_weighted_mean(col("corrected")).alias("corrected_probability"),
        expr("sum(frauds) / sum(legit + frauds)").alias("fraud_rate"),
    )


def cross_validate(
    claims: DataFrame, folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return stratified cross-validation metrics per ``fold``, or no rows if any fold is missing a class."""
    features = materialize_features(
        _split_indicators(claims, partial(draw_folds, folds=folds, seed=seed)), "fold"
    )
    profiles = PartProfiles.of(features, col("fold"))
    test_folds = (
        range(1, folds + 1)
        if np.count_nonzero(profiles.class_sizes) == 2 * folds
        else ()
    )
    return _fit_and_evaluate_splits(
        features,
        "fold",
        {fold: profiles.problem(TrainingSplit(without=fold)) for fold in test_folds},
    )


def backtest(claims: DataFrame, min_per_label: int = 50) -> DataFrame:
    """Return metrics per calendar quarter for a model fitted on all ``n_train`` earlier claims.

    A quarter is evaluated only if the earlier claims include at least ``min_per_label`` of each label.
    """
    dated_claims = with_indicators(claims).where(present("claim_date"))
    claims_with_quarter = dated_claims.withColumn(
        "quarter", 4 * year("claim_date") + F.quarter("claim_date") - 1
    )
    features = materialize_features(claims_with_quarter, "quarter")
    profiles = PartProfiles.of(features, col("quarter"))
    train_class_counts = zip(
        profiles.numbers.tolist(),
        (profiles.class_sizes.cumsum(axis=0) - profiles.class_sizes).tolist(),
    )
    train_sizes = [
        (quarter, sum(counts))
        for quarter, counts in train_class_counts
        if min(counts) >= min_per_label
    ]
    metrics = _fit_and_evaluate_splits(
        features,
        "quarter",
        {
            quarter: profiles.problem(TrainingSplit(before=quarter))
            for quarter, _ in train_sizes
        },
    )
    metrics_with_sizes = metrics.join(
        create_literal_df(
            claims.sparkSession, train_sizes, "quarter int, n_train long"
        ),
        "quarter",
    )
    return metrics_with_sizes.withColumn(
        "quarter_start", expr("add_months(make_date(0, 1, 1), 3 * quarter)")
    ).drop("quarter")


def compute_rule_model_agreement(scored: DataFrame) -> DataFrame:
    """Cross-tabulate claim and fraud counts by the rule flag and the prediction of a model fitted on all claims."""
    features = materialize_features(scored, "high_risk")
    select_exprs = (
        "high_risk",
        "prediction",
        "claim_count",
        f"claim_count * {LABEL} AS fraud_count",
    )
    counts = fit_classifier(features).predict(features).selectExpr(*select_exprs)
    zero_counts = [
        (high_risk, prediction, 0, 0) for high_risk in (0, 1) for prediction in (0, 1)
    ]
    return (
        counts.union(create_literal_df(scored.sparkSession, zero_counts, counts.schema))
        .groupBy("high_risk", "prediction")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            F.sum("fraud_count").alias("fraud_count"),
        )
    )


def _split_indicators(
    claims: DataFrame, create_assigner: Callable[[DataFrame], SplitAssigner]
) -> DataFrame:
    indicators, assign_split = run_concurrently(
        claims.sparkSession,
        partial(with_indicators, claims),
        partial(create_assigner, claims),
    )
    return assign_split(indicators)


def _fit_and_evaluate_splits(
    features: DataFrame, split_col: str, problems: Mapping[int, LogisticProblem]
) -> DataFrame:
    """Fit one model per split and evaluate each on its held-out rows."""
    models = dict(
        zip(
            problems,
            fit_classifiers(features, col(split_col), list(problems.values())),
            strict=True,
        )
    )
    score_counts = compute_cumulative_score_counts(
        predict_by_fold(features, split_col, models), "probability", [split_col]
    )
    return compute_probability_metrics(score_counts, FRAUD_THRESHOLD, [split_col])
