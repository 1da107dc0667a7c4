"""Physical plan tests that catch performance regressions not visible on small datasets."""

import re

import pytest

from claimrisk.distributed import lookup
from claimrisk.operators import repeats
from claimrisk.operators.point_in_time import with_point_in_time_indicators
from claimrisk.operators.scoring import score_claims
from claimrisk.queries import dashboards, exploration, intake
from claimrisk.queries.data_folder import load
from tests.event_log import recorded_stages
from tests.support import (
    assert_same_rows,
    day,
    get_largest_partition_fraction,
    get_physical_plan,
    settings,
    table,
)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_scoring_avoids_shuffles_and_python_udfs(spark, small_data):
    plan = get_physical_plan(score_claims(load(spark, small_data, "claims")))
    assert count_shuffles(plan) == 0
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)


def test_reports_do_not_shuffle_claims_when_providers_exceed_broadcast_threshold(
    spark, medium_data
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert (
            count_shuffles(
                get_physical_plan(score_claims(load(spark, medium_data, "claims")))
            )
            > 0
        )
        plan = get_physical_plan(dashboards.provider_risk_scores(spark, medium_data))
    assert count_shuffles(plan) == 1
    assert get_scanned_columns(plan) == {
        "provider_id",
        "provider_category",
        "claim_amount",
        "submission_count",
    }


def test_daily_statistics_are_broadcast_unless_too_large(spark, monkeypatch):
    rows = [
        {
            "provider_id": f"p{n % 7}",
            "claim_date": day(n // 3),
            "claim_amount": float(n),
        }
        for n in range(300)
    ]
    nullable_cols = (
        "claim_id",
        "provider_id",
        "provider_category",
        "claim_date",
        "claim_amount",
    )
    edge_cases = [
        *({name: None} for name in nullable_cols),
        {"provider_category": ""},
        *[{"claim_id": "twice"}] * 2,
    ]
    claims_df = table(
        spark, [*rows, *({"claim_date": day(50)} | row for row in edge_cases)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        broadcast_df = with_point_in_time_indicators(claims_df)
        # Only the provider join shuffles: one exchange for the claims and one for the daily provider statistics.
        assert count_shuffles(get_physical_plan(broadcast_df)) == 2
        monkeypatch.setattr(lookup, "CALENDAR_BROADCAST_BYTES", 1024)
        shuffled_df = with_point_in_time_indicators(claims_df)
        assert "Broadcast" not in get_physical_plan(shuffled_df)
        actual = broadcast_df.collect()
        assert len(actual) == len(rows) + len(edge_cases)
        assert_same_rows(actual, shuffled_df)


def test_summary_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(dashboards.bi_category_anomalies(spark, small_data))
    assert get_scanned_columns(plan) == {
        "claim_id",
        "provider_category",
        "claim_amount",
        "upcoding_score",
    }
    assert "PushedFilters: [IsNotNull(provider_category)]" in plan


@pytest.mark.parametrize(
    "search",
    [
        repeats.with_previous_claim,
        repeats.repeat_episodes,
        repeats.double_billed_claims,
    ],
)
def test_repeat_detection_scans_and_shuffles_once(spark, small_data, search):
    plan = get_physical_plan(search(load(spark, small_data, "claims")))
    assert (plan.count("ReadSchema"), count_shuffles(plan)) == (1, 1)


def test_repeat_episodes_keeps_partition_size_bounded_as_claims_grow(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "CLAIMS_PER_TASK", 200, raising=False)
    patient_ids = [f"patient{i}" for i in range(2_000)]
    rows = [
        {"patient_id": patient_id, "claim_date": day(n)}
        for patient_id in patient_ids
        for n in (0, 8, 15, 23)
    ]
    episodes_df = repeats.repeat_episodes(table(spark, rows))
    assert get_largest_partition_fraction(episodes_df) * len(rows) < 2 * 200
    expected = [
        (patient_id, "d1", day(8), day(15), 2, 1, 20.0) for patient_id in patient_ids
    ]
    assert_same_rows(episodes_df, expected)


def test_filtering_validated_lines_does_not_reparse_them(spark, small_data):
    assert (
        get_physical_plan(intake.claims_csv_rejects(spark, small_data)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("query", "table", "passes"),
    [
        (dashboards.claims_overview_report, "claims", 4),
        (exploration.profile_claims, "processed_claims", 3),
    ],
)
def test_reports_scan_input_expected_number_of_times(
    spark, medium_data, query, table, passes
):
    with recorded_stages(spark) as stages:
        query(spark, medium_data).collect()
    assert stages.passes_over(load(spark, medium_data, table).count()) == passes


def test_export_assigns_row_numbers_directly_from_file_scan(spark, small_data):
    assert "region" in get_scanned_columns(
        get_physical_plan(intake.export_claims_by_date(spark, small_data))
    )
