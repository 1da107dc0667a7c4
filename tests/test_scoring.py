"""Tests for indicators, risk scores and labels on cases small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from claimrisk.operators import labels
from claimrisk.operators.indicators import with_indicators
from claimrisk.operators.metrics import with_unit_claim_count
from claimrisk.operators.repeats import repeat_episodes, with_previous_claim
from claimrisk.operators.scoring import (
    ScoringRules,
    assess_claims,
    fit_baseline,
    compute_risk_thresholds,
    score_claims,
)
from claimrisk.operators.upcoding import price_index, compute_trimmed_baselines
from claimrisk.queries import scores, scores_sql
from claimrisk.queries.data_folder import load
from claimrisk.schemas import LABEL, build_schema
from tests.invented_claims import generate_claims
from tests.support import (
    amounts,
    assert_matches_sql,
    assert_same_rows,
    column,
    day,
    table,
)

# Amounts vary in category A and are constant in B; C has a single amount. The providers have 5, 2 and 1 claims.
WORKED_EXAMPLE = [
    *amounts(10, 10, 10, 10, 100),
    *amounts(50, provider_id="p2", provider_category="B", submission_count=2),
    *amounts(50, provider_id="p2", provider_category="B"),
    *amounts(70, provider_id="p3", provider_category="C", submission_count=3),
]


def test_scores_match_worked_example(spark):
    rows = score_claims(table(spark, WORKED_EXAMPLE)).orderBy("claim_id").collect()
    assert [row.amount_zscore for row in rows] == pytest.approx(
        [-0.447214] * 4 + [1.788854, 0, 0, None], abs=1e-6
    )
    assert rows[0].provider_volume_zscore == pytest.approx(
        (5 - 3.75) / (21.5 / 7) ** 0.5
    )
    assert [row.risk_score for row in rows] == [
        3.57,
        3.57,
        3.57,
        3.57,
        96.45,
        100,
        0,
        None,
    ]
    assert [row.high_risk for row in rows] == [0, 0, 0, 0, 0, 1, 0, 0]


def test_scoring_rules_are_configurable(spark):
    rules = ScoringRules(
        duplicate_weight=15, amount_weight=0, volume_weight=0, review_quantile=0.8
    )
    high_risk_df = assess_claims(table(spark, WORKED_EXAMPLE), rules).where(
        "high_risk = 1"
    )
    assert_same_rows(
        high_risk_df.select("claim_id", "risk_score"),
        [("c00005", 100.0), ("c00006", 50.0)],
    )


def test_identical_claims_have_null_score_and_are_not_flagged(spark):
    scored_df = score_claims(table(spark, amounts(0.1, 0.1, 0.1)))
    assert_same_rows(
        scored_df.select("amount_zscore", "risk_score", "high_risk"),
        [(0.0, None, 0)] * 3,
    )


def test_new_claims_are_scored_against_fitted_baseline_only(spark):
    new_claims = [
        {"claim_amount": 9_999.0, "submission_count": 2},
        {"provider_id": "never seen"},
        {"provider_category": "never seen"},
        {"provider_id": None},
    ]
    scored_df = (
        fit_baseline(table(spark, WORKED_EXAMPLE))
        .score(table(spark, new_claims))
        .orderBy("claim_id")
    )
    actual = scored_df.select("provider_volume", "risk_score", "high_risk").collect()
    assert actual == [(5, 100, 1), (0, 0, 0), (5, None, 0), (None, None, 0)]


@pytest.mark.parametrize(
    ("values", "threshold"),
    [
        ((1, 2, 3, 10), 8.32),
        ((0, 100, 100, 100), 100),
        ((0.07,) * 9, 0.07),
        ((None,), None),
    ],
)
def test_threshold_is_interpolated_and_never_exceeds_tied_scores(
    spark, values, threshold
):
    counts_df = with_unit_claim_count(
        table(
            spark,
            [{"risk_score": value} for value in values],
            build_schema("risk_score"),
        )
    )
    assert compute_risk_thresholds(counts_df, [0.92]) == [threshold]


def test_amount_limits_are_exclusive_at_cent_precision(spark):
    claims_df = table(
        spark,
        [
            *amounts(0.07, 0.07, 0.07, 0.35),
            *amounts(10, 10, 10, 90, provider_category="B"),
        ],
    )
    assert column(with_indicators(claims_df), "high_amount_flag") == [0] * 7 + [1]
    assert column(labels.with_label_rules(claims_df), "upcoding_rule") == [0] * 8


def test_only_later_claim_within_seven_days_is_flagged_as_repeat(spark):
    dates = [None, None, day(0), day(0), day(7), day(15)]
    linked_df = with_previous_claim(
        table(spark, [{"patient_id": "same", "claim_date": date} for date in dates])
    )
    actual = (
        linked_df.orderBy("claim_id")
        .select("previous_claim_id", "days_since", "repeat_flag")
        .collect()
    )
    assert actual == [(None, None, 0)] * 3 + [
        ("c00003", 0, 1),
        ("c00004", 7, 1),
        ("c00005", 8, 0),
    ]


def test_episode_continues_until_gap_exceeds_repeat_window(spark, at_either_size):
    offsets = [*range(0, 140, 7), 200, 300, 300]
    episodes_df = repeat_episodes(
        table(spark, [{"patient_id": "same", "claim_date": day(n)} for n in offsets])
    )
    expected = [(day(0), day(133), 20, 200.0), (day(300), day(300), 2, 20.0)]
    assert_same_rows(
        episodes_df.select("first_date", "last_date", "claim_count", "total_amount"),
        expected,
    )


@pytest.mark.parametrize(("caught", "frauds"), [(3, 8), (12, 12)])
def test_labelling_reaches_target_rate_and_preserves_rule_labels(spark, caught, frauds):
    claims_df = table(spark, [{"submission_count": 2}] * caught + [{}] * (112 - caught))
    actual = column(labels.label_claims(claims_df), LABEL)
    assert sum(actual) == frauds and all(actual[:caught])


def test_sampled_labels_depend_on_seed_but_not_row_order(spark):
    claims_df = spark.range(500).selectExpr("string(id) AS claim_id", "0 AS rule_label")
    sampled_labels = column(labels.add_labels_at_target_rate(claims_df), LABEL)
    assert (
        column(labels.add_labels_at_target_rate(claims_df.repartition(5)), LABEL)
        == sampled_labels
    )
    assert (
        column(labels.add_labels_at_target_rate(claims_df, seed=1), LABEL)
        != sampled_labels
    )


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
def test_rule_labels_match_sql_definition(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    labelled_df = scores.label_claims(spark, data_dir)
    assert_matches_sql(labelled_df.drop(LABEL), scores_sql.RULE_LABELS, data_dir)
    rows = labelled_df.collect()
    assert sum(row[LABEL] for row in rows) == max(
        sum(row.rule_label for row in rows), len(rows) * 8 // 100
    )


def test_trimmed_baselines_match_sql_across_block_boundaries(spark, awkward_data):
    trimmed_df = compute_trimmed_baselines(
        load(spark, awkward_data, "claims"), amounts_per_block=8
    )
    assert_matches_sql(trimmed_df, scores_sql.TRIMMED_CATEGORY_BASELINES, awkward_data)


def test_price_index_detects_consistent_surcharge_but_not_single_outlier(spark):
    surcharge = when(col("provider_id") == "PROV_0007", 1.3).otherwise(1)
    amount = when(col("claim_id") == "CLM_0000001", 1e6).otherwise(
        F.round(col("claim_amount") * surcharge, 2)
    )
    claims_df = generate_claims(spark).withColumns(
        {"provider_category": lit("GP"), "claim_amount": amount}
    )
    (flagged_row,) = price_index(claims_df).where("price_zscore > 4").collect()
    assert (flagged_row.provider_id, flagged_row.price_index) == (
        "PROV_0007",
        pytest.approx(1.3, abs=0.1),
    )
