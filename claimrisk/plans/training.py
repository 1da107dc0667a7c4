"""Jobs that train the classifier, evaluate a saved model and run batch inference."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.scratch import materialize
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.operators import metrics
from claimrisk.operators.classifier import (
    FRAUD_THRESHOLD,
    fit_classifier,
    materialize_features,
)
from claimrisk.operators.effectiveness import compute_rule_metrics
from claimrisk.operators.indicators import INDICATORS, PeerStatistics
from claimrisk.operators.scoring import ScoringRules
from claimrisk.operators.splits import IS_TEST, IS_TRAINING, TEST_SIZE, draw_holdout
from claimrisk.operators.validation import compute_probability_counts
from claimrisk.plans import artifacts
from claimrisk.plans.inputs import LabelledClaims, read_new_claims
from claimrisk.plans.publishing import (
    SortedTable,
    open_output_version,
    report,
    write_parquet,
    write_tables,
)
from claimrisk.schemas import CLAIMS, LABEL
from claimrisk.sources.files import Location
from claimrisk.sources.literals import create_literal_df
from claimrisk.sources.tables import read_table, repartition_if_needed
from claimrisk.sources.versions import resolve

METRICS_FILENAME = "metrics.json"
METRIC_DECIMALS = 4

_HOLDOUT_METRICS = (
    "n_test",
    "n_fraud_test",
    "roc_auc",
    "precision_fraud",
    "recall_fraud",
    "f1_fraud",
)
_RULE_COUNT_COLUMNS = ("total_claims", "total_flagged", "total_fraud", "fraud_in_flag")
# Maps each confusion matrix column to its key in the metrics document.
_CONFUSION_MATRIX_KEYS = {
    "tn": "actual_legit_pred_legit",
    "fp": "actual_legit_pred_fraud",
    "fn": "actual_fraud_pred_legit",
    "tp": "actual_fraud_pred_fraud",
}


class TrainingDataMismatchError(ValueError):
    """Raised when the claims differ from those the model was trained and validated on."""


def train_and_validate(
    spark: SparkSession,
    claims: str,
    output: str,
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit on the training split, evaluate on the holdout, and save a model bundle with its metrics.

    The bundle contains the classifier, the scoring baseline and the holdout split, so it supports both
    evaluation and inference. The rule-based flag is evaluated on all claims. Returns the metrics as one row.
    """
    with open_output_version(spark, output, claims) as version:
        source = LabelledClaims(spark, claims)
        baseline, with_split, digest = run_concurrently(
            spark,
            source.baseline,
            lambda: draw_holdout(source.rows, test_size, seed),
            lambda: _compute_digest(source.rows),
        )
        scored_df = (
            source.rows
            if source.has_scores
            else baseline.score(repartition_if_needed(source.rows))
        )
        features_df = materialize_features(with_split(scored_df), "split", "high_risk")
        rule_metrics = _round_metrics(
            compute_rule_metrics(features_df),
            *_RULE_COUNT_COLUMNS,
            "rule_recall",
            "rule_precision",
        )
        model, rule_row, _ = run_concurrently(
            spark,
            lambda: fit_classifier(features_df.where(IS_TRAINING)),
            rule_metrics.first,
            lambda: artifacts.save_baseline(spark, baseline, version),
        )
        probability_counts = compute_probability_counts(
            model, features_df.where(IS_TEST)
        )
        holdout_metrics = _round_metrics(
            metrics.compute_probability_metrics(probability_counts, FRAUD_THRESHOLD),
            *_HOLDOUT_METRICS,
            *_CONFUSION_MATRIX_KEYS,
        )
        holdout_row = holdout_metrics.first()
        metrics_df = create_literal_df(
            spark,
            [holdout_row + rule_row],
            f"{holdout_metrics.schema.toDDL()}, {rule_metrics.schema.toDDL()}",
        )

        artifacts.save_model(spark, model, version)
        artifacts.save_holdout(spark, with_split, digest, version)
        training_params = {
            "features": INDICATORS,
            "test_size": test_size,
            "random_state": seed,
        }
        document = (
            _build_metrics_document(holdout_row, rule_row, baseline.rules)
            | training_params
        )
        Location(spark, version / METRICS_FILENAME).write_json(document)
        class_metrics = [
            row.asDict() for row in metrics.classification_report(metrics_df).collect()
        ]
        report(version, {row.pop("label"): row for row in class_metrics})
    return metrics_df


def evaluate_model(
    spark: SparkSession, model: str, claims: str, output: str
) -> DataFrame:
    """Evaluate a saved model on its holdout, and write the confusion matrix, classification report and ROC curve.

    Does not refit the model, and raises ``TrainingDataMismatchError`` if the claims have changed since
    training. Writes and returns the unrounded ``summary``.
    """
    with open_output_version(spark, output, model, claims) as version:
        bundle_dir = resolve(spark, model)
        holdout_df = _restore_training_data(spark, bundle_dir, claims).where(IS_TEST)
        probability_counts = compute_probability_counts(
            artifacts.load_model(spark, bundle_dir),
            metrics.with_unit_claim_count(holdout_df),
        )
        metrics_df, roc_df = run_concurrently(
            spark,
            lambda: materialize(
                metrics.compute_probability_metrics(probability_counts, FRAUD_THRESHOLD)
            ),
            lambda: metrics.roc_curve(probability_counts),
        )
        summary_df = metrics_df.select(
            "precision_fraud",
            "recall_fraud",
            "f1_fraud",
            "roc_auc",
            "n_test",
            "n_fraud_test",
        )
        tables = {
            "summary": SortedTable(summary_df),
            "confusion_matrix": SortedTable(metrics.confusion_matrix(metrics_df)),
            "classification_report": SortedTable(
                metrics.classification_report(metrics_df)
            ),
            "roc_curve": SortedTable(roc_df, ["false_positives", "true_positives"]),
        }
        report(version, summary_df.first().asDict())
        write_tables(spark, version, tables)
    return summary_df


def fit_model(spark: SparkSession, claims: str, output: str) -> DataFrame:
    """Fit on all claims and save the model with the peer statistics needed to compute features for new claims.

    Returns each term's scaling and coefficient.
    """
    with open_output_version(spark, output, claims) as version:
        claims_df = read_table(spark, claims, CLAIMS)
        peers = PeerStatistics.of(claims_df)
        model, _ = run_concurrently(
            spark,
            lambda: fit_classifier(
                materialize_features(peers.with_indicators(claims_df))
            ),
            lambda: artifacts.save_peer_statistics(spark, peers, version),
        )
        artifacts.save_model(spark, model, version)
    return model.terms(spark)


def predict_new_claims(
    spark: SparkSession, model: str, new_claims: str, providers: str, output: str
) -> DataFrame:
    """Apply any saved model to unlabelled claims, and write the predictions as Parquet."""
    with open_output_version(spark, output, model, new_claims, providers) as version:
        model_dir = resolve(spark, model)
        features_df = artifacts.load_peer_statistics(spark, model_dir).with_indicators(
            read_new_claims(spark, new_claims, providers)
        )
        predictions_df = artifacts.load_model(spark, model_dir).predict(features_df)
        return write_parquet(
            predictions_df.select("claim_id", "fraud_probability", "prediction"),
            version.path,
        )


def apply_bundle(
    spark: SparkSession,
    model: str,
    claims: str,
    new_claims: str,
    providers: str,
    output: str,
) -> DataFrame:
    """Use a validated model bundle to score and classify both its original claims and new claims."""
    with open_output_version(
        spark, output, model, claims, new_claims, providers
    ) as version:
        bundle_dir = resolve(spark, model)
        audited_df = _restore_training_data(spark, bundle_dir, claims).withColumn(
            "source", lit("claims")
        )
        new_scored_df = artifacts.load_baseline(spark, bundle_dir).score(
            read_new_claims(spark, new_claims, providers)
        )
        new_tagged_df = new_scored_df.withColumns(
            {"source": lit("new_claims"), "split": lit("new")}
        )
        predictions_df = artifacts.load_model(spark, bundle_dir).predict(
            audited_df.unionByName(new_tagged_df, allowMissingColumns=True)
        )
        columns = (
            "source",
            "claim_id",
            "split",
            "risk_score",
            "high_risk",
            "fraud_probability",
            "prediction",
        )
        return write_parquet(predictions_df.select(*columns), version.path)


def _restore_training_data(
    spark: SparkSession, bundle_dir: str, claims: str
) -> DataFrame:
    """Return the claims with the scores and ``split`` they had when the bundle was trained."""
    source = LabelledClaims(spark, claims)
    with_split, expected_digest = artifacts.load_holdout(spark, bundle_dir)
    if _compute_digest(source.rows) != expected_digest:
        raise TrainingDataMismatchError(
            f"The claims at {claims} have changed since {bundle_dir} was trained; train it again"
        )
    baseline = artifacts.load_baseline(spark, bundle_dir)
    if source.has_scores and source.baseline().rules == baseline.rules:
        return with_split(source.rows)
    return baseline.score(with_split(source.rows.select(*CLAIMS.names)))


def _compute_digest(claims: DataFrame) -> list[int]:
    """Return the row count and an order-independent hash of the training columns. Null and empty strings hash alike, as CSV conflates them."""
    string_exprs = (
        f"coalesce({name}, '')"
        for name in ("claim_id", "provider_id", "provider_category")
    )
    row_hash = f"xxhash64({', '.join(string_exprs)}, claim_amount, '', submission_count, '', {LABEL})"
    return list(claims.selectExpr("count(*)", f"bit_xor({row_hash})").first())


def _round_metrics(metrics_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, rounded half up to ``METRIC_DECIMALS`` places. Integer counts are unchanged."""
    return metrics_df.select(
        *(F.round(name, METRIC_DECIMALS).alias(name) for name in columns)
    )


def _build_metrics_document(
    holdout_row: Row, rule_row: Row, scoring_rules: ScoringRules
) -> dict:
    confusion_matrix = {
        key: holdout_row[column] for column, key in _CONFUSION_MATRIX_KEYS.items()
    }
    return {
        "holdout": {name: holdout_row[name] for name in _HOLDOUT_METRICS}
        | {"confusion_matrix": confusion_matrix},
        "rule_based_top_pct": {
            "flag_threshold_pct": round(
                100 * (1 - scoring_rules.review_quantile), METRIC_DECIMALS
            ),
            **{name: rule_row[name] for name in _RULE_COUNT_COLUMNS},
            "recall": rule_row.rule_recall,
            "precision": rule_row.rule_precision,
        },
    }
