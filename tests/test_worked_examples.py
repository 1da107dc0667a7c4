"""Edge-case tests with hand-computed results, covering ties, empty score bins, months without claims and null groups."""

import datetime
from math import log, sqrt

from claimrisk.operators import (
    drift,
    effectiveness,
    providers,
    quality,
    repeats,
    screening,
    submissions,
    summaries,
)
from claimrisk.operators.indicators import ProviderVolumes
from claimrisk.operators.metrics import with_unit_claim_count
from claimrisk.operators.point_in_time import with_point_in_time_indicators
from claimrisk.schemas import (
    CLAIMS,
    LABEL,
    PROVIDERS,
    SCORED_CLAIMS,
    SCREENED_CLAIMS,
    SUBMISSIONS,
)
from tests.support import amounts, assert_same_rows, day, table

RESUBMITTED = {"submission_count": 2}
FRAUD = {LABEL: 1}
FLAGGED = {"high_risk": 1}
UNFLAGGED = {"high_risk": 0}


def scored(spark, rows):
    return table(spark, [UNFLAGGED | row for row in rows], SCORED_CLAIMS)


def assign_provider(provider_id, *rows):
    return [{"provider_id": provider_id} | row for row in rows]


def at(hour):
    return datetime.datetime(2026, 1, 1, hour)


def create_submissions_df(spark, *rows):
    submission_rows = [
        {"submission_id": submission_id, "received_at": at(hour)} | row
        for submission_id, hour, row in rows
    ]
    return table(spark, submission_rows, SUBMISSIONS)


def test_ablation_identifies_signals_that_determine_flag(spark):
    # Raw scores are 40, 30 + 4 * 11 / sqrt(12) = 42.7 and ten zeros, and the 0.92 quantile lies between the top two.
    claims_df = table(
        spark, [RESUBMITTED | FRAUD, {"claim_amount": 1_000.0}, *[{}] * 10]
    )
    unchanged = (1, 0, 0, 0.0, 0.0)
    swapped = (1, 1, 2, 1.0, 1.0)
    expected = {
        "none": unchanged,
        "duplicate_flag": unchanged,
        "high_amount_flag": swapped,
        "amount_zscore": swapped,
        "provider_volume_zscore": unchanged,
    }
    assert_same_rows(
        effectiveness.compute_signal_ablation(claims_df),
        ((signal, *row) for signal, row in expected.items()),
    )


def test_drift_smooths_empty_bins_and_requires_scores_in_both_datasets(spark):
    old_rows = [
        {"risk_score": 0.0},
        {"risk_score": 9.99},
        {},
        {"provider_category": "B", "risk_score": 5.0},
    ]
    new_rows = [
        {"risk_score": 100.0} | FLAGGED,
        {"provider_category": "B"},
        {"provider_category": None, "risk_score": 1.0},
    ]
    bin_shares = [(2.5 / 7, 0.5 / 6), *[(0.5 / 7, 0.5 / 6)] * 8, (0.5 / 7, 1.5 / 6)]
    expected_psi = sum(
        (new_share - old_share) * log(new_share / old_share)
        for old_share, new_share in bin_shares
    )
    drift_df = drift.compute_score_drift(
        with_unit_claim_count(scored(spark, old_rows)),
        with_unit_claim_count(scored(spark, new_rows)),
    )
    assert_same_rows(drift_df, [("A", 2, 1, 0.0, 1.0, expected_psi)])


def test_spike_detection_includes_months_without_claims(spark):
    december_claim = {"claim_date": datetime.date(2024, 12, 31)}
    rows = [
        {},
        *assign_provider("burst", *[december_claim] * 12),
        *assign_provider("too few", *[december_claim] * 9),
    ]
    rows += assign_provider(None, *[{}] * 20)
    assert_same_rows(
        providers.detect_monthly_spikes(table(spark, rows)),
        [("burst", "2024-12", 12, 1.0, 11 / sqrt(12))],
    )


def test_concentration_breaks_ties_by_id_and_excludes_null_providers(spark):
    rows = [
        *assign_provider("b", FLAGGED),
        *assign_provider("a", FLAGGED, {}, {}),
        *assign_provider("c", {}),
        *assign_provider(None, FLAGGED),
    ]
    expected = [
        ("a", 1, 3, 1, 0.5, 0.6),
        ("b", 2, 1, 1, 1.0, 0.8),
        ("c", 3, 1, 0, 1.0, 1.0),
    ]
    assert_same_rows(
        providers.compute_risk_concentration(scored(spark, rows)), expected
    )


def test_capacity_curve_includes_ties_and_excludes_unscored_claims_from_review(spark):
    rows = [
        {"risk_score": 0.0},
        {"risk_score": 50.0},
        {"risk_score": 50.0} | FRAUD,
        {"risk_score": 50.0},
    ]
    curve_df = effectiveness.compute_capacity_curve(
        with_unit_claim_count(
            scored(spark, [*rows, {"risk_score": 100.0} | FRAUD, FRAUD, FRAUD])
        )
    )
    expected = [(1, 98.0, 1, 1, 0.25, 1.0), (24, 52.0, 1, 1, 0.25, 1.0)]
    expected += [(25, 50.0, 4, 2, 0.5, 0.5), (100, 0.0, 5, 2, 0.5, 0.4)]
    assert_same_rows(curve_df.where("review_pct IN (1, 24, 25, 100)"), expected)


def test_merge_can_unflag_unchanged_claim(spark):
    claims_df = table(spark, [{"claim_id": "untouched"} | RESUBMITTED, *[{}] * 10])
    large_submission = (1, 0, {"claim_id": "new", "claim_amount": 1_000.0})
    rescaled_score = round(100 * 40 / (30 + 4 * 11 / sqrt(12)), 2)
    expected = [
        ("untouched", "left", "kept", 100.0, rescaled_score),
        ("new", "entered", "inserted", None, 100.0),
    ]
    assert_same_rows(
        submissions.find_flag_changes(
            claims_df, create_submissions_df(spark, large_submission, large_submission)
        ),
        expected,
    )


def test_drilldown_distinguishes_null_region_from_subtotal(spark):
    totals_df = summaries.compute_drilldown_totals(
        scored(spark, [FLAGGED, {"region": None, "claim_amount": None}])
    )
    expected = [
        ("total", None, None, None, 2, 1, 10.0, 10.0),
        ("region", None, None, None, 1, 0, 0.0, 0.0),
        ("region", None, None, "north", 1, 1, 10.0, 10.0),
        ("month+provider_category", "2024-01", "A", None, 2, 1, 10.0, 10.0),
    ]
    assert totals_df.count() == 12
    assert_same_rows(
        totals_df.where("grouped_by IN ('total', 'region', 'month+provider_category')"),
        expected,
    )


def test_missed_fraud_summary_reports_causes_by_category(spark):
    repeat_rows = [
        {"patient_id": "same"},
        {"patient_id": "same", "claim_date": day(7)} | FRAUD,
    ]
    other_category_rows = [
        {"provider_category": None} | FRAUD,
        {"provider_category": "B"},
    ]
    claims_df = table(spark, [RESUBMITTED | FRAUD, *repeat_rows, *other_category_rows])
    assert_same_rows(
        effectiveness.summarize_missed_fraud(claims_df),
        [("A", 2, 1, 0.5, 10.0, 0, 1), (None, 1, 1, 1.0, 10.0, 1, 0)],
    )


def test_provider_shopping_requires_three_non_null_providers_in_one_quarter(spark):
    def make_patient_claims(patient_id, *visits):
        return [
            {
                "patient_id": patient_id,
                "provider_id": provider_id,
                "claim_date": day(offset),
            }
            for provider_id, offset in visits
        ]

    rows = [
        *make_patient_claims(
            "shopper", ("a", 0), ("b", 1), ("b", 2), ("c", 90), (None, 3)
        ),
        *make_patient_claims("a day late", ("a", 0), ("b", 1), ("c", 91)),
        *make_patient_claims("one unknown", ("a", 0), ("b", 1), (None, 2)),
    ]
    assert_same_rows(
        repeats.detect_provider_shopping(table(spark, rows)),
        [("shopper", "d1", day(0), 3, 5, 50.0)],
    )


def test_quality_report_includes_passing_checks(spark):
    rows = [
        {"claim_amount": 0.0, "provider_category": "a"},
        *({"provider_id": provider_id} for provider_id in ("new", None, "p2")),
    ]
    providers_df = table(
        spark, [{}, {"provider_id": "p2", "provider_category": None}], PROVIDERS
    )
    report_df = quality.build_quality_report(table(spark, rows), providers_df)
    failed_checks = (
        "amount_not_positive",
        "category_mismatch",
        "unlisted_provider",
        "missing_provider_id",
    )
    assert report_df.count() == len(CLAIMS) + 4
    assert_same_rows(
        report_df.where("failed_claims > 0"),
        [(name, 1, 0.25) for name in failed_checks],
    )


def test_duplicate_screenings_flag_claim_once_if_any_is_flagged(spark):
    claims_df = scored(
        spark,
        [
            {"claim_id": "mixed"},
            {"claim_id": "unsure"},
            {"claim_id": "unseen"} | FLAGGED,
        ],
    )
    screening_flags = [
        ("mixed", 0),
        ("mixed", 1),
        ("mixed", 1),
        ("unsure", None),
        ("foreign", 1),
        (None, 1),
    ]
    screened_df = table(
        spark,
        [
            {"claim_id": claim_id, "flagged_high_risk": flag}
            for claim_id, flag in screening_flags
        ],
        SCREENED_CLAIMS,
    )
    expected = [("mixed", 1, 1, 0, 1), ("unsure", 1, 0, 0, 0), ("unseen", 0, 0, 1, 1)]
    assert_same_rows(screening.mark_screened(claims_df, screened_df), expected)


def test_volume_outliers_include_all_providers_tied_at_cutoff(spark):
    rows = [{"provider_id": provider_id} for provider_id in [*"aaabbbcd", *[None] * 9]]
    zscore = 0.5 / sqrt(6 / 7)
    outliers_df = providers.find_volume_outliers(ProviderVolumes.of(table(spark, rows)))
    assert_same_rows(outliers_df, [("a", 3, 3.0, zscore), ("b", 3, 3.0, zscore)])


def test_top_risky_providers_breaks_mean_score_ties_by_id(spark):
    scores_by_provider = {
        "z": [0.1, 0.2],
        "y": [0.15, None],
        "x": [9.0],
        "unscored": [None],
        None: [100.0],
    }
    rows = [
        {"provider_id": provider_id, "risk_score": score}
        for provider_id, scores in scores_by_provider.items()
        for score in scores
    ]
    assert_same_rows(
        providers.get_top_risky_providers(scored(spark, rows), 2),
        [("x", 9.0, 1), ("y", 0.15, 2)],
    )


def test_rings_are_connected_components_with_two_patients_per_edge(spark):
    visit_pairs = [("b", "a", 7), ("a", "b", 0), ("b", "c", 1), ("b", "c", 1)]
    visit_pairs += [("c", "d", 1), ("c", "d", 8), ("e", "e", 1), ("e", "e", 1)]
    rows = [
        {
            "patient_id": f"patient {patient_index}",
            "provider_id": provider_id,
            "claim_date": day(offset),
        }
        for patient_index, (first_provider, second_provider, gap_days) in enumerate(
            visit_pairs
        )
        for provider_id, offset in ((first_provider, 0), (second_provider, gap_days))
    ]
    rings_df = providers.find_repeat_rings(table(spark, rows)).select(
        "provider_id", "ring_id", "ring_size", "link_count"
    )
    assert_same_rows(rings_df, [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)])


def test_history_adds_version_only_when_record_changes(spark, at_either_size):
    original_claim = {"claim_id": "c", "patient_id": "x"}
    updated_claim = original_claim | {"claim_amount": 20.0, "region": None}
    unchanged_submissions = [
        (submission_id, 1, original_claim) for submission_id in range(10, 40)
    ]
    submissions_df = create_submissions_df(
        spark,
        *unchanged_submissions,
        (2, 5, updated_claim),
        (2, 5, updated_claim),
        (3, 5, original_claim),
        (4, 6, {"claim_id": None}),
    )
    history_df = submissions.build_version_history(
        table(spark, [original_claim]), submissions_df
    )
    changed_fields = "claim_amount+region"
    expected = [
        (1, None, None, at(5), None),
        (2, 2, at(5), at(5), changed_fields),
        (3, 3, at(5), None, changed_fields),
    ]
    assert_same_rows(
        history_df.select(
            "version", "submission_id", "valid_from", "valid_to", "changed_fields"
        ),
        expected,
    )


def test_point_in_time_indicators_use_only_strictly_earlier_dates(spark):
    history_rows = [
        *assign_provider("a", *amounts(10, 20)),
        *assign_provider("b", *amounts(30)),
    ]
    later_rows = assign_provider(
        "a", {"claim_id": "later", "claim_date": day(1), "claim_amount": 50.01}
    )
    undated_rows = assign_provider("a", {"claim_id": "undated", "claim_date": None})
    indicators_df = with_point_in_time_indicators(
        table(spark, [*history_rows, *later_rows, *undated_rows])
    ).drop(*CLAIMS.names[1:])
    expected_without_history = [
        (claim_id, 0, None, None, None, 0, 0, None)
        for claim_id in ("c00001", "c00002", "c00003", "undated")
    ]
    assert_same_rows(
        indicators_df,
        [
            *expected_without_history,
            ("later", 0, 20.0, 10.0, 3.001, 1, 2, (2 - 5 / 3) / sqrt(1 / 3)),
        ],
    )
