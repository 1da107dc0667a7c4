"""Tests for data splits, model fitting and validation against a single-machine gradient descent reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit, make_date, monotonically_increasing_id

from claimrisk.distributed import logistic
from claimrisk.operators import splits, validation
from claimrisk.operators.classifier import (
    SingleClassError,
    fit_classifier,
    materialize_features,
)
from claimrisk.operators.indicators import INDICATORS, with_indicators
from claimrisk.plans import training
from claimrisk.queries import models
from claimrisk.queries.data_folder import load
from claimrisk.queries.scores_sql import SCORED_NEW
from claimrisk.schemas import LABEL
from tests import brute_force
from tests.event_log import recorded_stages
from tests.support import (
    assert_same_rows,
    collect_by_claim_id,
    table,
    write_table,
    read_published_csv,
)


@pytest.fixture(scope="module")
def scored(awkward_data) -> pd.DataFrame:
    return brute_force.scored_claims(awkward_data)


@pytest.fixture(scope="module")
def holdout(spark, awkward_data, scored) -> tuple[brute_force.Model, pd.DataFrame]:
    """Return the reference model fitted on the training split, along with the test split."""
    is_test = (
        collect_by_claim_id(models.stratified_split(spark, awkward_data))["split"]
        == "test"
    )
    return brute_force.Model.fit(scored[~is_test]), scored[is_test]


def assert_metrics_close(row, expected, tolerance=1e-7):
    actual = {name: value for name, value in row.asDict().items() if name in expected}
    assert len(actual) >= 4 and actual == pytest.approx(
        {name: expected[name] for name in actual}, abs=tolerance
    )


@pytest.mark.parametrize(
    ("claims", "frauds", "test_claims", "test_frauds"),
    [(100, 10, 20, 2), (101, 0, 21, 0), (8, 2, 2, 1), (1, 1, 1, 1)],
)
def test_stratified_split_has_exact_holdout_sizes(
    spark, claims, frauds, test_claims, test_frauds
):
    labelled_df = table(spark, [{LABEL: int(i < frauds)} for i in range(claims)])
    holdout_labels = [
        row[LABEL]
        for row in splits.stratified_split(labelled_df).where(splits.IS_TEST).collect()
    ]
    assert (len(holdout_labels), sum(holdout_labels)) == (test_claims, test_frauds)


def test_stratified_split_is_independent_of_partitioning_and_id_order(spark):
    claims_df = spark.range(10_000).selectExpr(
        "format_string('c%05d', id) AS claim_id", f"int(id % 9 = 0) AS {LABEL}"
    )
    split_df = splits.stratified_split(claims_df)
    assert_same_rows(splits.stratified_split(claims_df.repartition(11)), split_df)
    test_fraction_by_decile = (
        (collect_by_claim_id(split_df)["split"] == "test")
        .to_numpy()
        .reshape(10, -1)
        .mean(axis=1)
    )
    assert test_fraction_by_decile == pytest.approx(0.2, abs=0.05)


@pytest.mark.parametrize("tables", ["awkward_data", "small_data"])
def test_fitted_model_matches_reference_optimum(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force.Model.fit(brute_force.scored_claims(data_dir))
    terms, means, scales, coefficients = zip(
        *models.fit_classifier(spark, data_dir).collect(), strict=True
    )
    assert terms == (*INDICATORS, "intercept")
    assert means == pytest.approx((*expected.mean, None), abs=1e-9)
    assert scales == pytest.approx((*expected.scale, None))
    assert coefficients == pytest.approx(expected.coefficients, abs=1e-7)


def test_coefficients_match_mllib_fit_on_feature_table(spark, awkward_data, scored):
    features_df = models.model_feature_table(spark, awkward_data)
    train_df = VectorAssembler(
        inputCols=features_df.columns[1:5], outputCol="features"
    ).transform(features_df)
    mllib_model = LogisticRegression(
        labelCol=LABEL,
        weightCol="class_weight",
        regParam=1 / len(scored),
        standardization=False,
        tol=1e-12,
    ).fit(train_df)
    coefficients = [
        row.coefficient for row in models.fit_classifier(spark, awkward_data).collect()
    ]
    assert coefficients == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-5
    )


def test_constant_features_have_zero_coefficients(spark):
    model = fit_classifier(
        materialize_features(with_indicators(table(spark, [{LABEL: 1}, {}, {}])))
    )
    assert [*model.coefficients, model.intercept] == pytest.approx([0] * 5, abs=1e-12)
    assert [feature.scale for feature in model.features] == [1] * 4


def test_holdout_predictions_use_model_fitted_on_training_split_only(
    spark, awkward_data, scored, holdout, at_either_size
):
    actual = collect_by_claim_id(models.holdout_predictions(spark, awkward_data))
    assert actual.fraud_probability.to_numpy() == pytest.approx(
        holdout[0].probability(scored), abs=1e-7
    )
    assert (actual.prediction == (actual.fraud_probability > 0.5)).all()


def test_training_and_saved_model_evaluation_report_same_holdout_metrics(
    spark, awkward_data, scored, holdout
):
    model, test_claims = holdout
    training_metrics = models.train_and_validate(spark, awkward_data).first()
    assert_metrics_close(
        training_metrics, model.measure(test_claims), tolerance=0.00005
    )
    assert_metrics_close(
        models.evaluate_saved_model(spark, awkward_data).first(),
        model.measure(test_claims),
    )
    true_positives = (scored.high_risk * scored[LABEL]).sum()
    rule_metrics = {
        "total_claims": len(scored),
        "fraud_in_flag": true_positives,
        "rule_recall": round(true_positives / scored[LABEL].sum(), 4),
        "rule_precision": round(true_positives / scored.high_risk.sum(), 4),
    }
    assert_metrics_close(training_metrics, rule_metrics)


def test_holdout_classification_report_matches_reference(spark, awkward_data, holdout):
    expected = holdout[0].measure(holdout[1])
    report = {
        row.label: row[1:]
        for row in models.holdout_classification_report(spark, awkward_data).collect()
    }
    metric_names = ("precision_fraud", "recall_fraud", "f1_fraud", "n_fraud_test")
    assert report["Fraud"] == pytest.approx([expected[name] for name in metric_names])
    assert report["accuracy"][0] == pytest.approx(
        (expected["tp"] + expected["tn"]) / expected["n_test"]
    )


def test_holdout_roc_curve_matches_reference(spark, awkward_data, holdout):
    model, test_claims = holdout
    probability = model.probability(test_claims)
    labels = test_claims[LABEL].to_numpy()
    origin, *points = (
        models.holdout_roc_curve(spark, awkward_data).orderBy("fpr", "tpr").collect()
    )
    assert origin == pytest.approx(
        (None, 0, 0, 0, 0, model.measure(test_claims)["roc_auc"])
    )
    assert (points[-1].fpr, points[-1].tpr) == (1, 1)
    for point in points:
        flagged_labels = labels[probability > point.threshold - 1e-8]
        assert (point.false_positives, point.true_positives) == (
            len(flagged_labels) - flagged_labels.sum(),
            flagged_labels.sum(),
        )


def test_reliability_bands_and_class_weight_correction(spark, awkward_data, holdout):
    model, test_claims = holdout
    probability = model.probability(test_claims)
    base_rate = test_claims[LABEL].mean()
    odds = probability / (1 - probability) * base_rate / (1 - base_rate)
    bands = test_claims.assign(said=probability, corrected=odds / (1 + odds)).groupby(
        (probability * 10).astype(int) + 1
    )
    actual = (
        models.classifier_reliability(spark, awkward_data)
        .toPandas()
        .set_index("band")
        .sort_index()
    )
    assert actual.claim_count.to_dict() == bands.size().to_dict()
    rates = actual[
        ["mean_probability", "corrected_probability", "fraud_rate"]
    ].to_numpy()
    assert rates == pytest.approx(
        bands[["said", "corrected", LABEL]].mean().to_numpy(), abs=1e-7
    )


def test_cross_validation_evaluates_each_fold_with_model_trained_on_other_folds(
    spark, awkward_data, scored
):
    claims_df = load(spark, awkward_data, "claims")
    fold = collect_by_claim_id(
        splits.draw_folds(claims_df)(claims_df.select("claim_id", LABEL))
    )["fold"]
    assert np.ptp(pd.crosstab(fold, scored[LABEL]).to_numpy(), axis=0).max() <= 1
    rows = models.cross_validate_classifier(spark, awkward_data).collect()
    assert sorted(row.fold for row in rows) == [1, 2, 3, 4, 5]
    for row in rows:
        assert_metrics_close(
            row,
            brute_force.Model.fit(scored[fold != row.fold]).measure(
                scored[fold == row.fold]
            ),
        )


@pytest.mark.parametrize("models_per_pass", [logistic.MODELS_PER_PASS, 3])
def test_backtest_evaluates_each_quarter_with_model_trained_on_earlier_claims(
    spark, awkward_data, scored, monkeypatch, models_per_pass
):
    monkeypatch.setattr(logistic, "MODELS_PER_PASS", models_per_pass)
    expected = {}
    for quarter, test_claims in scored.groupby(scored.claim_date.dt.to_period("Q")):
        train_claims = scored[scored.claim_date < quarter.start_time]
        if np.bincount(train_claims[LABEL], minlength=2).min() >= 50:
            metrics = brute_force.Model.fit(train_claims).measure(test_claims)
            expected[quarter.start_time.date()] = metrics | {
                "n_train": len(train_claims)
            }
    rows = models.backtest_classifier(spark, awkward_data).collect()
    assert len(expected) > 5 and sorted(row.quarter_start for row in rows) == sorted(
        expected
    )
    for row in rows:
        assert_metrics_close(row, expected[row.quarter_start])


def test_outlier_years_add_few_passes_to_backtest(spark, medium_data):
    claims_df = load(spark, medium_data, "claims")
    outlier_date = make_date(
        monotonically_increasing_id().cast("int") + 2030, lit(1), lit(1)
    )
    outliers_df = (
        claims_df.limit(200).withColumn("claim_date", outlier_date).checkpoint()
    )
    with recorded_stages(spark) as stages:
        quarters = (
            validation.backtest(claims_df.union(outliers_df))
            .where("year(quarter_start) >= 2030")
            .collect()
        )
    assert len(quarters) == 200 and stages.passes_over(30_200) < 35


def test_model_bundle_scores_its_holdout_and_new_claims(
    spark, awkward_data, scored, holdout
):
    model, test_claims = holdout
    predictions_df = models.release_model_bundle(spark, awkward_data)
    new_claims = brute_force.load_pandas_df(SCORED_NEW, awkward_data)
    for source, expected in (("claims", scored), ("new_claims", new_claims)):
        actual = collect_by_claim_id(predictions_df.where(col("source") == source))
        assert actual.fraud_probability.to_numpy() == pytest.approx(
            model.probability(expected), abs=1e-7
        )
        assert np.array_equal(
            actual[["risk_score", "high_risk"]],
            expected[["risk_score", "high_risk"]],
            equal_nan=True,
        )
    assert set(collect_by_claim_id(predictions_df.where(splits.IS_TEST)).index) == set(
        test_claims.index
    )


def test_evaluation_writes_metric_tables_and_rejects_modified_claims(
    spark, awkward_data, holdout, tmp_path
):
    claims_path = f"{awkward_data}/claims.parquet"
    bundle_path = f"{tmp_path}/model"
    training.train_and_validate(spark, claims_path, bundle_path)
    training.evaluate_model(spark, bundle_path, claims_path, str(tmp_path))
    expected = holdout[0].measure(holdout[1])
    confusion_counts = [
        int(row[col_name])
        for row in read_published_csv(tmp_path, "confusion_matrix")
        for col_name in list(row)[1:]
    ]
    assert confusion_counts == [expected[name] for name in ("tn", "fp", "fn", "tp")]
    report = {
        row["label"]: row
        for row in read_published_csv(tmp_path, "classification_report")
    }
    assert len(report) == 5 and float(report["Fraud"]["f1_score"]) == pytest.approx(
        expected["f1_fraud"]
    )
    fpr, tpr = np.array(
        [[row["fpr"], row["tpr"]] for row in read_published_csv(tmp_path, "roc_curve")],
        float,
    ).T
    assert np.trapezoid(tpr, fpr) == pytest.approx(expected["roc_auc"])

    modified_claims = pd.read_parquet(claims_path, dtype_backend="pyarrow")
    modified_claims.loc[0, LABEL] = 1 - modified_claims.loc[0, LABEL]
    modified_claims.to_parquet(tmp_path / "edited.parquet")
    with pytest.raises(training.TrainingDataMismatchError, match="have changed"):
        training.evaluate_model(
            spark, bundle_path, f"{tmp_path}/edited.parquet", str(tmp_path)
        )


def test_new_claim_predictions_use_saved_statistics(spark, awkward_data, scored):
    expected = brute_force.Model.fit(scored).probability(
        brute_force.load_pandas_df(SCORED_NEW, awkward_data)
    )
    actual = collect_by_claim_id(models.predict_new_claims(spark, awkward_data))
    assert actual.fraud_probability.to_numpy() == pytest.approx(expected, abs=1e-7)


def test_rule_model_agreement_matches_reference(spark, awkward_data, scored):
    predicted = brute_force.Model.fit(scored).probability(scored) > 0.5
    rows = models.rule_model_agreement(spark, awkward_data).collect()
    assert len(rows) == 4
    for row in rows:
        labels = scored[LABEL][
            (scored.high_risk == row.high_risk) & (predicted == row.prediction)
        ]
        assert (row.claim_count, row.fraud_count) == (len(labels), labels.sum())


@pytest.mark.parametrize(
    "query",
    [
        models.fit_classifier,
        models.predict_new_claims,
        models.holdout_predictions,
        models.holdout_classification_report,
        models.holdout_roc_curve,
        models.classifier_reliability,
        models.release_model_bundle,
        models.cross_validate_classifier,
        models.backtest_classifier,
        models.rule_model_agreement,
    ],
)
@pytest.mark.parametrize("tables", ["single_claim_data", "empty_data"])
def test_queries_return_no_rows_without_both_classes(request, spark, tables, query):
    assert query(spark, request.getfixturevalue(tables)).collect() == []


def test_training_on_single_class_raises_clear_error(spark, tmp_path):
    write_table(tmp_path / "claims.parquet", [{}] * 10)
    with pytest.raises(SingleClassError, match="must include both labels"):
        models.train_and_validate(spark, str(tmp_path))
