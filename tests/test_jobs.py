"""End-to-end pipeline tests on synthetic claims, and tests for the outputs of the other jobs."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, count, percentile

from claimrisk.operators.indicators import INDICATORS
from claimrisk.operators.scoring import ScoringRules
from claimrisk.plans import reporting, scoring, stages, training
from claimrisk.plans.publishing import run_if_stale
from claimrisk.queries import scores
from claimrisk.schemas import CLAIMS, PROVIDERS, SCORED_CLAIMS, SchemaError
from claimrisk.sources.files import Location
from claimrisk.sources.tables import open_table
from claimrisk.sources.versions import get_current_version, resolve
from tests import invented_claims
from tests.failures import stopped_before_commit
from tests.support import (
    amounts,
    assert_same_rows,
    column,
    large_data_paths,
    write_table,
    read_published_csv,
)


@pytest.fixture(scope="module")
def run_paths(spark, tmp_path_factory) -> tuple[str, str, str]:
    """Return the input and output paths of a 50,000-claim pipeline run that was interrupted once and resumed."""
    run_dir = tmp_path_factory.mktemp("run")
    paths = (f"{run_dir}/new_claims", f"{run_dir}/providers", f"{run_dir}/output")
    invented_claims.generate_claims(spark).write.parquet(paths[0])
    invented_claims.generate_providers(spark).write.parquet(paths[1])
    with stopped_before_commit(f"{run_dir}/output/scored_claims"):
        stages.run_all_stages(spark, *paths)
    stages.run_all_stages(spark, *paths)
    return paths


@pytest.fixture
def output(run_paths) -> str:
    return run_paths[-1]


def get_stage_version_numbers(spark, output_dir):
    return {
        stage: get_current_version(spark, f"{output_dir}/{stage}").number
        for stage in stages.STAGES
    }


def test_synthetic_claims_have_expected_stats_and_are_deterministic(spark):
    claims_df = invented_claims.generate_claims(spark)
    stats_df = claims_df.selectExpr(
        *(
            f"count(DISTINCT {name})"
            for name in ("claim_id", "provider_id", "drug_code", "region", "claim_date")
        ),
        "min(claim_amount)",
        "round(avg(int(claim_amount > 500)), 2)",
        "round(avg(int(submission_count > 1)), 2)",
        "max(submission_count)",
    )
    assert stats_df.first() == (50_000, 100, 50, 4, 729, 20, 0.02, 0.05, 3)
    assert_same_rows(
        invented_claims.generate_claims(spark, 30),
        claims_df.where(col("claim_id") <= "CLM_0000030"),
    )


def test_pipeline_detects_injected_fraud(spark, output):
    metrics = json.loads(
        Path(resolve(spark, f"{output}/model/{training.METRICS_FILENAME}")).read_text()
    )
    holdout = metrics["holdout"]
    rule_based = metrics["rule_based_top_pct"]
    assert (metrics["features"], metrics["test_size"], metrics["random_state"]) == (
        list(INDICATORS),
        0.2,
        42,
    )
    assert (holdout["n_test"], holdout["n_fraud_test"]) == (10_000, 800)
    assert sum(holdout["confusion_matrix"].values()) == 10_000
    assert holdout["roc_auc"] > 0.96 and holdout["f1_fraud"] > 0.9
    assert (
        rule_based["flag_threshold_pct"],
        rule_based["total_claims"],
        rule_based["total_fraud"],
    ) == (8, 50_000, 4_000)
    assert rule_based["recall"] > 0.93 and rule_based["precision"] > 0.93
    (evaluation,) = read_published_csv(f"{output}/evaluation", "summary")
    assert all(
        float(value) == pytest.approx(holdout[name], abs=0.000051)
        for name, value in evaluation.items()
    )


def test_output_tables_reconcile(spark, output):
    summary = stages.summarize_stage_outputs(spark, output).first()
    labelled, scored = (
        read_published_csv(f"{output}/{stage}", stage)
        for stage in ("labelled_claims", "scored_claims")
    )
    assert (list(labelled[0]), list(scored[0])) == (CLAIMS.names, SCORED_CLAIMS.names)
    assert (
        summary.labelled_claims
        == summary.scored_claims
        == len(labelled)
        == len(scored)
        == 50_000
    )
    assert labelled == sorted(labelled, key=lambda row: row["claim_date"])
    assert (summary.monthly_rows, summary.provider_rows, summary.category_rows) == (
        24,
        100,
        12,
    )
    for name, flag_col in (
        (reporting.MONTHLY_TABLE, "flagged_claims"),
        (reporting.PROVIDER_TABLE, "high_risk_count"),
    ):
        rows = read_published_csv(f"{output}/dashboards", name)
        assert rows == sorted(rows, key=lambda row: list(row.values()))
        assert sum(int(row["total_claims"]) for row in rows) == 50_000
        assert sum(int(row[flag_col]) for row in rows) == summary.flagged_claims


def test_restart_skips_completed_stages_and_reruns_downstream_of_changed_stage(
    spark, run_paths, output
):
    before = get_stage_version_numbers(spark, output)
    summary = stages.summarize_stage_outputs(spark, output).collect()
    assert (before["labelled_claims"], before["scored_claims"]) == (1, 2)
    stages.run_stage(spark, "model", *run_paths)
    assert_same_rows(stages.run_all_stages(spark, *run_paths), summary)
    after = get_stage_version_numbers(spark, output)
    assert {stage for stage in stages.STAGES if after[stage] != before[stage]} == {
        "model",
        "evaluation",
    }


def test_trained_model_predicts_new_claims(spark, run_paths, output, tmp_path):
    predictions_df = training.predict_new_claims(
        spark, f"{output}/model", *run_paths[:2], str(tmp_path)
    )
    claim_count, fraud_rate = predictions_df.agg(
        count("fraud_probability"), avg("prediction")
    ).first()
    assert claim_count == 50_000 and fraud_rate == pytest.approx(0.08, abs=0.01)


def test_same_size_edit_to_any_input_file_makes_job_stale(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "scored")
    input_dir.mkdir()

    def write_claim_csv(name: str, amount: str) -> None:
        (input_dir / f"{name}.csv").write_text(
            f"{','.join(CLAIMS.names)}\n{name},p,A,d,{amount},2024-01-01,x,1,north,0"
        )

    for name in "abc":
        write_claim_csv(name, "10.00")
    assert [
        run_if_stale(scoring.score_claims, spark, str(input_dir), output_dir)
        for _ in range(2)
    ] == [True, False]
    write_claim_csv("b", "99.00")
    assert run_if_stale(scoring.score_claims, spark, str(input_dir), output_dir)
    assert column(open_table(spark, output_dir), "claim_amount") == [10, 99, 10]


def test_scored_rows_match_on_small_and_large_data_code_paths(spark, tmp_path):
    claims_path = write_table(
        tmp_path / "claims.parquet", [*amounts(1, 2, region=""), {"provider_id": ""}]
    )
    small_df = scoring.score_claims(spark, claims_path, f"{tmp_path}/small")
    with large_data_paths(spark):
        assert_same_rows(
            scoring.score_claims(spark, claims_path, f"{tmp_path}/large"), small_df
        )
    assert column(small_df, "region") == ["", "", "north"]


@pytest.mark.parametrize(("quantile", "percent"), [(0.97, 3), (0.975, 2.5)])
def test_custom_review_quantile_propagates_to_overview_and_metrics(
    spark, small_data, tmp_path, quantile, percent
):
    scored_path = f"{tmp_path}/scored"
    scoring.score_claims(
        spark,
        f"{small_data}/claims.parquet",
        scored_path,
        ScoringRules(review_quantile=quantile),
    )
    threshold = (
        open_table(spark, scored_path)
        .agg(percentile("risk_score", quantile))
        .first()[0]
    )
    overview = reporting.overview_report(
        spark, f"{scored_path}/scored_claims.csv", f"{tmp_path}/charts"
    )
    assert overview["summary"].first().threshold == pytest.approx(threshold)
    training.train_and_validate(spark, scored_path, f"{tmp_path}/model")
    metrics = Location(
        spark, resolve(spark, f"{tmp_path}/model/{training.METRICS_FILENAME}")
    ).read_json()
    assert metrics["rule_based_top_pct"]["flag_threshold_pct"] == percent


def test_published_path_contains_only_last_completed_version(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "published")
    first_path, second_path = (
        write_table(tmp_path / f"{size}.parquet", amounts(*range(size)))
        for size in (5, 3)
    )

    def count_published_rows() -> int:
        row_count = len(read_published_csv(output_dir, "scored_claims"))
        assert (
            spark.read.csv(output_dir, header=True, recursiveFileLookup=True).count()
            == row_count
        )
        return row_count

    def fail_on_staged_move(
        source: Location, target: Location, original_move=Location.move_to
    ) -> None:
        if "_staged" in source.uri:
            raise OSError("stopped for the test")
        original_move(source, target)

    scoring.score_claims(spark, first_path, output_dir)
    with stopped_before_commit(output_dir):
        scoring.score_claims(spark, second_path, output_dir)
    assert count_published_rows() == 5
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(Location, "move_to", fail_on_staged_move)
        scoring.score_claims(spark, second_path, output_dir)
    assert count_published_rows() == 5
    assert not run_if_stale(scoring.score_claims, spark, second_path, output_dir)
    assert count_published_rows() == 3


def test_pipeline_handles_edge_case_claims(spark, awkward_data):
    summary = scores.run_all_stages(spark, awkward_data).first()
    assert (summary.labelled_claims, summary.scored_claims, summary.n_test) == (
        900,
        900,
        180,
    )
    assert summary.n_fraud_test == round(summary.fraud_claims / 5)


def test_every_claim_is_routed_exactly_once(spark, awkward_data, tmp_path):
    queue_df = scoring.route_claims(
        spark, f"{awkward_data}/claims.parquet", str(tmp_path)
    )
    routed_ids = column(queue_df, "claim_id") + column(
        open_table(spark, f"{tmp_path}/light_triage"), "claim_id"
    )
    assert sorted(routed_ids) == sorted(f"c{i}" for i in range(900))


def test_profile_claims_writes_all_tables(spark, small_data, tmp_path):
    tables = reporting.profile_claims(
        spark, f"{small_data}/processed_claims.parquet", str(tmp_path)
    )
    row_counts = {name: len(read_published_csv(tmp_path, name)) for name in tables}
    assert (
        row_counts.items()
        >= {
            "correlation_matrix": 3,
            "amount_histogram": 50,
            "amount_density": 200,
        }.items()
    )
    assert row_counts["eda_monthly_summary"] and row_counts["amount_box_stats"]
    claim_counts = [
        int(row["claim_count"])
        for row in read_published_csv(tmp_path, "provider_summary")
    ]
    assert claim_counts == sorted(claim_counts, reverse=True)


@pytest.mark.parametrize(
    "job",
    [scoring.score_claims, reporting.export_bi_dashboards, reporting.profile_claims],
)
def test_job_rejects_invalid_schema_before_writing_output(spark, tmp_path, job):
    with pytest.raises(SchemaError, match="claim_amount is missing"):
        job(
            spark,
            write_table(tmp_path / "providers.parquet", [{}], PROVIDERS),
            str(tmp_path / "output"),
        )
    assert not (tmp_path / "output").exists()
