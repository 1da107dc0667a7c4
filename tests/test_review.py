"""Tests for audit sampling, triage, score calibration and rule evasion detection."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, lit, when

from claimrisk.operators.evasion import rule_evasion
from claimrisk.operators.review import draw_audit_sample, estimate_missed_fraud
from claimrisk.operators.triage import light_triage
from claimrisk.queries import investigations, review
from claimrisk.queries.data_folder import load
from claimrisk.queries.scores_sql import SCORED_NEW
from claimrisk.schemas import LABEL
from tests import brute_force
from tests.invented_claims import generate_claims, sample_uniform
from tests.support import assert_same_rows, collect_by_claim_id


def test_audit_sample_is_stratified_by_category(spark, awkward_data, at_either_size):
    sample_pdf = collect_by_claim_id(review.triage_audit_sample(spark, awkward_data))
    assert list(sample_pdf.index) == list(
        brute_force.scored_claims(awkward_data).query("high_risk == 0").index
    )
    assert sample_pdf.provider_category.isna().any()
    for _, stratum in sample_pdf.groupby("provider_category", dropna=False):
        sample_size = math.ceil(len(stratum) / 100)
        assert stratum.sampled.sum() == sample_size
        assert set(
            zip(stratum.stratum_claims, stratum.stratum_sample, strict=True)
        ) == {(len(stratum), sample_size)}


def test_missed_fraud_intervals_cover_true_count_and_are_exact_for_full_audit(spark):
    claims_df = spark.range(200_000).selectExpr(
        "string(id) AS claim_id",
        "nullif(string(id % 100), '0') AS provider_category",
        f"int(id < 20000) AS {LABEL}",
        "0 AS high_risk",
    )
    estimates_pdf = estimate_missed_fraud(
        draw_audit_sample(claims_df, LABEL, share=0.05)
    ).toPandas()
    assert estimates_pdf.estimated_frauds.mean() == pytest.approx(200, rel=0.1)
    assert (
        88
        <= (
            (estimates_pdf.lower_bound <= 200) & (estimates_pdf.upper_bound >= 200)
        ).sum()
        < 100
    )
    full_audit_df = estimate_missed_fraud(draw_audit_sample(claims_df, LABEL, share=1))
    assert_same_rows(
        full_audit_df.select("estimated_frauds", "lower_bound", "upper_bound"),
        [(200.0,) * 3] * 100,
    )


def test_triage_detects_fraud_in_holdout_claims(spark, medium_data):
    claims_df = load(spark, medium_data, "claims")
    half_audited_df = claims_df.withColumn(
        LABEL, when(sample_uniform("claim_id", "audited") < 0.5, col(LABEL))
    )
    holdout_df = claims_df.join(
        half_audited_df.where(col(LABEL).isNull()), "claim_id", "left_semi"
    ).select("claim_id", LABEL)
    triaged_pdf = collect_by_claim_id(
        light_triage(half_audited_df).join(holdout_df, "claim_id")
    )
    escalated_pdf = triaged_pdf[triaged_pdf.decision == "escalate"]
    assert len(escalated_pdf) < 0.05 * len(triaged_pdf)
    assert escalated_pdf[LABEL].mean() > 8 * triaged_pdf[LABEL].mean()
    assert escalated_pdf[LABEL].sum() > 0.2 * triaged_pdf[LABEL].sum()


def test_triage_returns_one_decision_per_unflagged_claim(
    spark, awkward_data, at_either_size
):
    triaged_pdf = collect_by_claim_id(review.light_triage(spark, awkward_data))
    assert list(triaged_pdf.index) == list(
        brute_force.scored_claims(awkward_data).query("high_risk == 0").index
    )
    assert triaged_pdf.fraud_probability.between(0, 1).all() and set(
        triaged_pdf.decision
    ) <= {"clear", "escalate"}


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_calibration_and_fraud_exposure_match_reference(
    request, spark, tables, at_either_size
):
    data_dir = request.getfixturevalue(tables)
    audited_pdf = (
        brute_force.scored_claims(data_dir)
        .groupby("risk_score")[LABEL]
        .agg(["size", "sum"])
    )
    audited_pdf["rate"] = brute_force.compute_isotonic_rates(
        audited_pdf["size"].to_numpy(), audited_pdf["sum"].to_numpy()
    )
    assert_same_rows(
        review.calibrate_risk_score(spark, data_dir), audited_pdf.itertuples(name=None)
    )

    new_pdf = brute_force.load_pandas_df(SCORED_NEW, data_dir)
    probability = np.interp(new_pdf.risk_score, audited_pdf.index, audited_pdf.rate)
    billed = new_pdf.claim_amount.clip(lower=0)
    measures = {
        "total_claims": 1,
        "rated_claims": new_pdf.risk_score.notna().astype(int),
        "billed_amount": billed,
        "expected_frauds": probability,
        "exposure": probability * billed,
        "unflagged_exposure": probability * billed * (1 - new_pdf.high_risk),
    }
    expected = new_pdf.assign(**measures).groupby("provider_id")[list(measures)].sum()
    assert_same_rows(
        review.expected_fraud_exposure(spark, data_dir), expected.itertuples(name=None)
    )


@pytest.mark.parametrize(
    "query",
    [
        review.triage_audit_sample,
        review.estimate_missed_fraud,
        review.light_triage,
        review.calibrate_risk_score,
        review.expected_fraud_exposure,
        investigations.detect_rule_evasion,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_detects_injected_evasion_without_false_positives_from_inflation(spark):
    history_df = generate_claims(spark, 60_000, providers=40, seed=1).withColumn(
        "provider_category", lit("GP")
    )
    limit = 2.5 * history_df.agg(avg("claim_amount")).first()[0]
    recent_df = generate_claims(spark, 30_000, providers=40, seed=2).withColumns(
        {
            "provider_category": lit("GP"),
            "claim_date": date_add("claim_date", 800),
            "claim_amount": F.round(col("claim_amount") * 1.2, 2),
        }
    )

    def make_evasive_claims(provider_id: str, suffix: str, **overrides: str):
        sampled_df = recent_df.where(
            (col("provider_id") == provider_id)
            & (sample_uniform("claim_id", "evasion") < 0.15)
        )
        column_exprs = {"claim_id": f"claim_id || '{suffix}'"} | overrides
        return sampled_df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        )

    injected_df = (
        recent_df.union(
            make_evasive_claims(
                "PROV_0001",
                "a",
                claim_amount=f"{limit - 5:.2f}D",
                patient_id="claim_id",
            )
        )
        .union(make_evasive_claims("PROV_0002", "a", claim_date="claim_date + 8"))
        .union(make_evasive_claims("PROV_0003", "a").where("claim_amount < 100"))
        .union(
            make_evasive_claims(
                "PROV_0004",
                "a",
                claim_amount=f"{limit * 0.6:.2f}D",
                patient_id="claim_id",
            )
        )
        .union(
            make_evasive_claims(
                "PROV_0004",
                "b",
                claim_amount=f"{limit * 0.7:.2f}D",
                patient_id="claim_id",
            )
        )
    )
    expected = [
        ("PROV_0001", "amount_just_under_limit"),
        ("PROV_0002", "repeat_just_outside_window"),
        ("PROV_0003", "rebilled_under_new_id"),
        ("PROV_0004", "amount_split_over_claims"),
    ]
    assert_same_rows(
        rule_evasion(history_df, injected_df)
        .where("suspected = 1")
        .select("provider_id", "tactic"),
        expected,
    )


def test_evasion_returns_one_row_per_active_provider_and_tactic(
    spark, awkward_data, at_either_size
):
    evasion_pdf = investigations.detect_rule_evasion(spark, awkward_data).toPandas()
    claim_counts = brute_force.load_pandas_df(
        "new_claims", awkward_data
    ).provider_id.value_counts()
    assert (
        np.isfinite(evasion_pdf.shift_zscore).all()
        and evasion_pdf.tactic.nunique() == 4
    )
    for _, tactic_pdf in evasion_pdf.groupby("tactic"):
        assert sorted(
            zip(tactic_pdf.provider_id, tactic_pdf.new_claims, strict=True)
        ) == sorted(claim_counts.items())
