"""Fraud investigation queries: repeat claims, suspicious providers and score drift."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.operators import drift, evasion, providers, repeats, upcoding
from claimrisk.operators.indicators import ProviderVolumes
from claimrisk.operators.metrics import with_unit_claim_count
from claimrisk.operators.scoring import assess_claims, fit_baseline_and_count_scores
from claimrisk.queries.data_folder import load, load_new_claims


def days_since_previous_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each claim with the previous one for the same patient and drug, flagging repeats within seven days."""
    claims_df = load(spark, data_dir, "claims").select(
        *repeats.SERIES, *repeats.SERIES_ORDER
    )
    return repeats.with_previous_claim(claims_df).select(
        "claim_id",
        "previous_claim_id",
        "previous_claim_date",
        "days_since",
        "repeat_flag",
    )


def repeat_claim_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive repeat claims and return one row per episode."""
    return repeats.repeat_episodes(load(spark, data_dir, "claims"))


def double_billed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services billed under multiple claim IDs, which the submission count does not capture."""
    return repeats.double_billed_claims(load(spark, data_dir, "claims"))


def provider_shopping_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients who received the same drug from three or more providers in a calendar quarter."""
    return repeats.detect_provider_shopping(load(spark, data_dir, "claims"))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resubmitted claims, upcoded claims and provider volume outliers."""
    return providers.count_anomalies(load(spark, data_dir, "claims"))


def provider_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers in the top decile by claim count."""
    return providers.find_volume_outliers(
        ProviderVolumes.of(load(spark, data_dir, "claims"))
    )


def top_risky_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 providers with the highest mean risk score."""
    return providers.get_top_risky_providers(
        assess_claims(load(spark, data_dir, "claims"))
    )


def provider_signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's claims by fraud signal, along with claims that trigger multiple signals."""
    return providers.build_signal_profile(load(spark, data_dir, "claims"))


def provider_risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by flagged claim count, with cumulative shares of flagged and total claims."""
    return providers.compute_risk_concentration(
        assess_claims(load(spark, data_dir, "claims"))
    )


def provider_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's prices with peer prices for the same drugs to detect systematic overbilling."""
    return upcoding.price_index(load(spark, data_dir, "claims"))


def provider_monthly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a provider's claim count is far above its own monthly mean."""
    return providers.detect_monthly_spikes(load(spark, data_dir, "claims"))


def provider_repeat_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings (connected components) of providers linked by shared repeat claims, for joint investigation."""
    return providers.find_repeat_rings(load(spark, data_dir, "claims"))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure risk score drift between audited and new claims per category."""
    (baseline, baseline_score_counts), new_claims_df = run_concurrently(
        spark,
        lambda: fit_baseline_and_count_scores(
            load(spark, data_dir, "claims"), "provider_category"
        ),
        lambda: load_new_claims(spark, data_dir),
    )
    return drift.compute_score_drift(
        baseline_score_counts, with_unit_claim_count(baseline.assess(new_claims_df))
    )


def detect_rule_evasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per provider and tactic, whether new claims have shifted to just below the fraud rule thresholds."""
    return evasion.rule_evasion(
        load(spark, data_dir, "claims"), load_new_claims(spark, data_dir)
    )
