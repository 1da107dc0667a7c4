"""Claim ingestion and export queries: CSV files, data quality checks and the submissions feed."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.distributed.scratch import new_scratch_path
from claimrisk.operators import quality, submissions
from claimrisk.plans import exchange, intake, scoring
from claimrisk.queries.data_folder import DataFolder, load
from claimrisk.schemas import SCORE_COLUMNS
from claimrisk.sources import csv_lines


def load_claims_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid claim CSV lines into a persisted, typed table and quarantine invalid lines."""
    data = DataFolder(spark, data_dir)
    return exchange.load_csv_lines(
        spark, data.path("claim_csv_lines"), data.output("loaded_claims")
    )


def claims_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV lines with their rejection reasons so senders can correct them."""
    return csv_lines.get_rejected_lines(
        csv_lines.validate_lines(load(spark, data_dir, "claim_csv_lines"))
    )


def score_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid lines of all submitted CSV files as one table and quarantine invalid lines."""
    data = DataFolder(spark, data_dir)
    scored_df = scoring.score_csv_lines(
        spark, data.path("claim_csv_lines"), data.output("scored_csv_files")
    )
    detail_cols = (
        "line_id",
        "file_name",
        "claim_id",
        "provider_id",
        "provider_category",
        "claim_amount",
    )
    return scored_df.select(*detail_cols, *SCORE_COLUMNS)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each CSV file."""
    return csv_lines.infer_column_types(load(spark, data_dir, "claim_csv_lines"))


def export_claims_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all claims as CSV sorted by date and read them back with their row positions."""
    data = DataFolder(spark, data_dir)
    return exchange.export_claims_by_date(
        spark, data.path("claims"), new_scratch_path(spark, "claims-by-date")
    )


def claims_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims with missing values, out-of-range values or provider registry mismatches."""
    return quality.build_quality_report(
        load(spark, data_dir, "claims"), load(spark, data_dir, "providers")
    )


def provider_category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim categories that do not match the provider registry and so select the wrong scoring baseline."""
    return quality.find_category_mismatches(
        load(spark, data_dir, "claims"), load(spark, data_dir, "providers")
    )


def upsert_claim_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert submissions into a persisted copy of the claims and return the merged table."""
    data = DataFolder(spark, data_dir)
    store_path = new_scratch_path(spark, "claim-store")
    return intake.upsert_submissions(
        spark, data.path("claims"), data.path("claim_submissions"), store_path
    )


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted monthly totals before and after upserting late-arriving and corrected claims."""
    data = DataFolder(spark, data_dir)
    store_path = new_scratch_path(spark, "claim-store")
    return intake.refresh_monthly_totals(
        spark, data.path("claims"), data.path("claim_submissions"), store_path
    )


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 claim history with changed fields per version, so amount increases stay auditable."""
    data = DataFolder(spark, data_dir)
    input_paths = (data.path("claims"), data.path("claim_submissions"))
    return intake.record_claim_history(
        spark, *input_paths, data.output("claim_history")
    )


def rescore_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that gain or lose the high-risk flag after upserting submissions."""
    return submissions.find_flag_changes(
        load(spark, data_dir, "claims"), load(spark, data_dir, "claim_submissions")
    )
