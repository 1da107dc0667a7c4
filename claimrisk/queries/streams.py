"""Queries that run each streaming job to completion over a source table and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.distributed.scratch import new_scratch_path
from claimrisk.operators.scoring import fit_baseline
from claimrisk.queries.data_folder import DataFolder, load
from claimrisk.streaming.alerts import RepeatAlerts, ReviewAlerts
from claimrisk.streaming.feed import FileStreamJob
from claimrisk.streaming.submissions import (
    CategoryStats,
    DuplicateSubmissions,
    MonthlyVolumes,
    ProviderVolume,
)


def stream_monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission count, total amount and late submission count per month of service."""
    return _run_feed_job(spark, data_dir, "claim_submissions", MonthlyVolumes)


def stream_duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims submitted more than once, ignoring redeliveries of the same submission."""
    return _run_feed_job(spark, data_dir, "claim_submissions", DuplicateSubmissions)


def stream_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's amount baseline, retracting amounts superseded by a correction."""
    return _run_feed_job(spark, data_dir, "claim_submissions", CategoryStats)


def stream_provider_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's submissions over seven-day sliding windows, to detect billing spikes."""
    return _run_feed_job(spark, data_dir, "claim_submissions", ProviderVolume)


def stream_repeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new claims that repeat the same patient and drug within seven days, regardless of arrival order."""
    return _run_feed_job(spark, data_dir, "new_claims", RepeatAlerts)


def stream_review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new claims that score as high risk against the frozen baseline of the audited claims."""
    baseline = fit_baseline(load(spark, data_dir, "claims"))
    return _run_feed_job(
        spark,
        data_dir,
        "new_claims",
        ReviewAlerts,
        baseline,
        load(spark, data_dir, "providers"),
    )


def _run_feed_job(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    job: type[FileStreamJob],
    *static_inputs: object
) -> DataFrame:
    stream = job(spark, new_scratch_path(spark, "stream"), *static_inputs)
    return stream.run(DataFolder(spark, data_dir).path(feed))
