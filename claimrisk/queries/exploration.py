"""Exploratory queries: data profiles, distributions and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.distributed.scratch import new_scratch_path
from claimrisk.operators import distributions, estimates, summaries
from claimrisk.operators.scoring import fit_baseline_and_count_scores
from claimrisk.plans import reporting
from claimrisk.queries.data_folder import DataFolder, load


def profile_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full profile of the processed claims and return its provider summary."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "profile")
    return reporting.profile_claims(spark, data.path("processed_claims"), output_path)[
        "provider_summary"
    ]


def eda_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly count, total amount and flag rate of processed claims."""
    return summaries.monthly_profile().of(load(spark, data_dir, "processed_claims"))


def monthly_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per month to show trend and seasonality without running scoring."""
    return summaries.monthly_claim_counts().of(load(spark, data_dir, "claims"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between claim amount, submission count and the back-office flag."""
    return distributions.correlation_matrix(load(spark, data_dir, "processed_claims"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of claim amounts in 60 equal-width bins, with the overall mean."""
    return distributions.amount_histogram(
        distributions.count_by_amount(load(spark, data_dir, "claims"))
    )


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of risk scores in 60 equal-width bins, with the review threshold."""
    baseline, score_counts = fit_baseline_and_count_scores(
        load(spark, data_dir, "claims")
    )
    return distributions.risk_score_histogram(score_counts, baseline.scale.threshold)


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of processed claim amounts to overlay on their histogram."""
    return distributions.amount_density(
        distributions.count_by_amount(load(spark, data_dir, "processed_claims"))
    )


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of processed claim amounts per category."""
    processed_df = load(spark, data_dir, "processed_claims")
    return distributions.amount_box_stats(
        distributions.count_by_amount(processed_df, "provider_category")
    )


def amount_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed claims with amounts outside their category's IQR fences."""
    return distributions.find_amount_outliers(load(spark, data_dir, "processed_claims"))


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of claim amounts per category and drug."""
    return estimates.estimate_amount_quartiles(load(spark, data_dir, "claims"))


def approx_review_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top-8% screening score cutoff and the resulting review volume."""
    return estimates.estimate_review_cutoff(load(spark, data_dir, "screened_claims"))


def approx_provider_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per provider to distinguish large practices from repeat billing."""
    return estimates.estimate_patients_per_provider(load(spark, data_dir, "claims"))
