"""Queries for labels, indicators and risk scores."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.distributed.scratch import new_scratch_path
from claimrisk.operators import indicators, labels, upcoding
from claimrisk.operators.point_in_time import with_point_in_time_indicators
from claimrisk.plans import scoring, stages
from claimrisk.queries.data_folder import DataFolder, load
from claimrisk.schemas import CLAIMS, LABEL


def label_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise new claims and label them with three rules, padding the fraud rate to 8%. Also writes CSV."""
    data = DataFolder(spark, data_dir)
    return scoring.label_claims(
        spark,
        data.path("new_claims"),
        data.path("providers"),
        data.output("labelled_claims"),
    )


def score_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every claim with its indicators, 0-100 risk score and high-risk flag. Also writes CSV."""
    data = DataFolder(spark, data_dir)
    return scoring.score_claims(
        spark, data.path("claims"), data.output("scored_claims")
    )


def score_new_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new claims against the stored baseline of the audited claims, so that scores stay comparable."""
    data = DataFolder(spark, data_dir)
    baseline_path = data.output("baseline")
    scoring.freeze_baseline(spark, data.path("claims"), baseline_path)
    scored_df = scoring.score_new_claims(
        spark,
        baseline_path,
        data.path("new_claims"),
        data.path("providers"),
        data.output("scored_new_claims"),
    )
    return scored_df.select(
        "claim_id",
        "provider_category",
        *indicators.INDICATORS,
        "risk_score",
        "high_risk"
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from new claims to model and dashboards, and return a one-row summary of its outputs."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "run")
    return stages.run_all_stages(
        spark, data.path("new_claims"), data.path("providers"), output_path
    )


def category_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's amount baseline: the mean and standard deviation of its claim amounts."""
    return indicators.compute_category_amount_stats(
        load(spark, data_dir, "claims")
    ).drop("amount_cents")


def provider_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count per provider, which is the input to the volume indicator."""
    return indicators.provider_volume(load(spark, data_dir, "claims"))


def trimmed_category_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category means with upcoded amounts trimmed, so that outliers do not inflate the upcoding threshold."""
    return upcoding.compute_trimmed_baselines(load(spark, data_dir, "claims"))


def upcoding_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims above 2.5 times their category mean, with the excess amount."""
    return upcoding.find_upcoding_suspects(load(spark, data_dir, "claims"))


def standardized_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's four indicators, standardised to comparable scales."""
    return indicators.standardize_indicators(load(spark, data_dir, "claims"))


def point_in_time_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's indicators from earlier claims only, to avoid leaking future data."""
    indicators_df = with_point_in_time_indicators(load(spark, data_dir, "claims"))
    return indicators_df.select(
        "claim_id", "claim_date", LABEL, *indicators_df.drop(*CLAIMS.names).columns
    )


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of audited claims and how many are labelled as fraud."""
    return labels.summarize_labels(load(spark, data_dir, "claims"))


def label_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and audited fraud rate for each combination of the three labelling rules."""
    return labels.summarize_rule_overlap(load(spark, data_dir, "claims"))
