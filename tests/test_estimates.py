"""Tests that sketches stay within their error bounds on groups large enough to require approximation."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimrisk.operators import estimates
from claimrisk.queries import exploration
from claimrisk.queries.scores_sql import CLAIMS
from tests.invented_claims import generate_claims
from tests import brute_force


def assert_within_rank_error(estimate, values, quantile, rank_error):
    sorted_values = np.sort(values)
    count = len(values)
    rank_bounds = (
        math.floor((quantile - rank_error) * count),
        math.ceil((quantile + rank_error) * count + 1),
    )
    low, high = (sorted_values[min(max(rank, 1), count) - 1] for rank in rank_bounds)
    assert low <= estimate <= high


def assert_approx_quantiles(actual_df, claims_pdf):
    groups = (
        claims_pdf.dropna(subset="claim_amount")
        .groupby(["provider_category", "drug_code"])
        .claim_amount
    )
    rows = actual_df.collect()
    assert {row[:2]: row.amount_count for row in rows} == groups.size().to_dict()
    for row in rows:
        for estimate, quantile in zip(row[3:], (0.25, 0.5, 0.75, 0.99), strict=True):
            assert_within_rank_error(
                estimate, groups.get_group(row[:2]), quantile, 0.002
            )


def test_approx_quartiles_on_large_groups(spark):
    claims_df = generate_claims(spark, 200_000, drugs=2).withColumn(
        "provider_category", lit("GP")
    )
    claims_pdf = (
        claims_df.select("provider_category", "drug_code", "claim_amount")
        .toArrow()
        .to_pandas()
    )
    assert_approx_quantiles(estimates.estimate_amount_quartiles(claims_df), claims_pdf)


def test_approx_quartiles_on_edge_case_data(spark, awkward_data):
    actual_df = exploration.approx_amount_quartiles(spark, awkward_data)
    assert_approx_quantiles(actual_df, brute_force.load_pandas_df(CLAIMS, awkward_data))


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_review_cutoff_is_within_rank_error_and_counts_are_exact(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    scores = (
        brute_force.load_pandas_df("screened_claims", data_dir)
        .risk_score.dropna()
        .to_numpy()
    )
    actual = exploration.approx_review_cutoff(spark, data_dir).first()
    assert_within_rank_error(actual.threshold, scores, 0.92, 0.001)
    assert (actual.scored_rows, actual.flagged_rows) == (
        len(scores),
        (scores >= actual.threshold).sum(),
    )


def test_review_cutoff_is_null_without_scores(spark, empty_data):
    assert exploration.approx_review_cutoff(spark, empty_data).collect() == [
        (0, None, 0)
    ]


def test_approx_patient_counts_from_zero_to_high_cardinality(spark):
    patient_counts = {
        "none": 0,
        "one": 1,
        "small": 40,
        "medium": 3_000,
        "large": 50_000,
    }
    providers_df = spark.createDataFrame(
        patient_counts.items(), "provider_id string, patients int"
    )
    claims_df = providers_df.selectExpr(
        "*", "explode(sequence(1, 100000)) AS n"
    ).selectExpr("provider_id", "string(try_mod(n, patients)) AS patient_id")
    actual = {
        row.provider_id: row
        for row in estimates.estimate_patients_per_provider(
            claims_df.repartition(4)
        ).collect()
    }
    assert {
        provider_id: row.patient_estimate for provider_id, row in actual.items()
    } == pytest.approx(patient_counts, rel=0.03)
    assert actual["none"][1:] == (0, 0, None)
    assert actual["small"][1:] == (100_000, 40, 2_500)


def test_approx_patient_counts_on_edge_case_data(spark, awkward_data):
    expected = (
        brute_force.load_pandas_df(CLAIMS, awkward_data)
        .groupby("provider_id")
        .patient_id.agg(["count", "nunique"])
    )
    actual = exploration.approx_provider_patients(spark, awkward_data).collect()
    assert {row[:3] for row in actual} == set(expected.itertuples(name=None))
