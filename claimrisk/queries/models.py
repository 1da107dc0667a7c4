"""Queries that train, validate and apply the fraud classifier."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.operators import classifier, metrics, splits, validation
from claimrisk.operators.indicators import with_indicators
from claimrisk.operators.scoring import score_claims
from claimrisk.plans import scoring, training
from claimrisk.plans.publishing import run_if_stale
from claimrisk.queries.data_folder import DataFolder, load
from claimrisk.schemas import LABEL
from claimrisk.sources.literals import create_literal_df

Query = Callable[[SparkSession, str], DataFrame]

_PREDICTION = "fraud_probability double, prediction int"


def _empty_if_single_class(schema: str) -> Callable[[Query], Query]:
    """Make a query return an empty DataFrame when the claims have only one class and no model can be fitted."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except classifier.SingleClassError:
                return create_literal_df(spark, [], schema)

        return wrapper

    return decorator


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each claim to a deterministic 80/20 train/holdout split, stratified by fraud label."""
    return splits.stratified_split(
        load(spark, data_dir, "claims").select("claim_id", LABEL)
    )


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier input: standardised features, the label and a balanced class weight."""
    return classifier.build_model_input(
        with_indicators(load(spark, data_dir, "claims"))
    )


def train_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, and return holdout metrics for both the model and the rule flag."""
    data = DataFolder(spark, data_dir)
    return training.train_and_validate(
        spark, data.path("claims"), data.output("validated_model")
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model on the stored scored claims, first rebuilding either if missing or stale."""
    data = DataFolder(spark, data_dir)
    scored_path = data.output("scored_claims")
    model_path = data.output("validated_model")
    run_concurrently(
        spark,
        lambda: run_if_stale(
            scoring.score_claims, spark, data.path("claims"), scored_path
        ),
        lambda: run_if_stale(
            training.train_and_validate, spark, data.path("claims"), model_path
        ),
    )
    return training.evaluate_model(
        spark, model_path, scored_path, data.output("evaluation")
    )


@_empty_if_single_class(
    f"source string, claim_id string, split string, risk_score double, high_risk int, {_PREDICTION}"
)
def release_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify audited and new claims with one saved model bundle, training it first if missing or stale."""
    data = DataFolder(spark, data_dir)
    claims_path = data.path("claims")
    model_path = data.output("validated_model")
    run_if_stale(training.train_and_validate, spark, claims_path, model_path)
    return training.apply_bundle(
        spark,
        model_path,
        claims_path,
        data.path("new_claims"),
        data.path("providers"),
        data.output("released_predictions"),
    )


@_empty_if_single_class(classifier.TERMS_SCHEMA)
def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on all claims, and return each indicator's contribution."""
    data = DataFolder(spark, data_dir)
    return training.fit_model(spark, data.path("claims"), data.output("model"))


@_empty_if_single_class(f"claim_id string, {_PREDICTION}")
def predict_new_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new claim's fraud probability with the saved model, fitting it first if missing or stale."""
    data = DataFolder(spark, data_dir)
    model_path = data.output("model")
    run_if_stale(training.fit_model, spark, data.path("claims"), model_path)
    return training.predict_new_claims(
        spark,
        model_path,
        data.path("new_claims"),
        data.path("providers"),
        data.output("predictions"),
    )


@_empty_if_single_class(f"claim_id string, {LABEL} int, split string, {_PREDICTION}")
def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each claim's fraud probability with a model trained without the holdout labels."""
    predictions_df = validation.predict_with_holdout(load(spark, data_dir, "claims"))
    return predictions_df.select(
        "claim_id", LABEL, "split", "fraud_probability", "prediction"
    )


@_empty_if_single_class(
    "label string, precision double, recall double, f1_score double, support double"
)
def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's per-class precision, recall and F1 on the holdout set."""
    score_counts = validation.compute_holdout_score_counts(
        load(spark, data_dir, "claims")
    )
    return metrics.classification_report(
        metrics.compute_probability_metrics(score_counts, classifier.FRAUD_THRESHOLD)
    )


@_empty_if_single_class(metrics.ROC_SCHEMA)
def holdout_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's exact ROC curve on the holdout set, for choosing a threshold other than 0.5."""
    return metrics.roc_curve(
        validation.compute_holdout_score_counts(load(spark, data_dir, "claims"))
    )


@_empty_if_single_class(
    "band int, band_low double, band_high double, claim_count long, fraud_count long,"
    " mean_probability double, corrected_probability double, fraud_rate double"
)
def classifier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration curve: predicted versus observed fraud rates on the holdout set."""
    return validation.compute_calibration_curve(
        validation.compute_holdout_score_counts(load(spark, data_dir, "claims"))
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified 5-fold cross-validation to check that the metrics do not depend on a single split."""
    return validation.cross_validate(load(spark, data_dir, "claims")).select(
        "fold",
        "n_test",
        "n_fraud_test",
        "precision_fraud",
        "recall_fraud",
        "f1_fraud",
        "roc_auc",
    )


def backtest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the classifier on each quarter, training only on earlier claims."""
    return validation.backtest(load(spark, data_dir, "claims")).select(
        "quarter_start",
        "n_train",
        "n_test",
        "n_fraud_test",
        "mean_probability",
        "roc_auc",
    )


@_empty_if_single_class(
    "high_risk int, prediction int, claim_count long, fraud_count long"
)
def rule_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims and fraud cases for each combination of rule flag and classifier prediction."""
    return validation.compute_rule_model_agreement(
        score_claims(load(spark, data_dir, "claims"))
    )
