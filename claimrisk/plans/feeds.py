"""Path-based entry points for the streaming jobs. Each resumes from the checkpoint in its output directory.

With an ``interval`` a job runs until it is stopped; without one it processes the available files and exits.
"""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.plans.artifacts import load_baseline
from claimrisk.schemas import PROVIDERS
from claimrisk.sources.tables import read_table
from claimrisk.streaming.alerts import RepeatAlerts, ReviewAlerts
from claimrisk.streaming.feed import FILES_PER_BATCH, FileStreamJob
from claimrisk.streaming.submissions import (
    CategoryStats,
    DuplicateSubmissions,
    MonthlyVolumes,
    ProviderVolume,
)

FEED_JOBS: dict[str, type[FileStreamJob]] = {
    "monthly_volumes": MonthlyVolumes,
    "duplicate_submissions": DuplicateSubmissions,
    "category_stats": CategoryStats,
    "provider_volume": ProviderVolume,
    "repeat_alerts": RepeatAlerts,
}


def follow_feed(
    spark: SparkSession,
    table: str,
    feed: str,
    output: str,
    interval: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update a table of running totals or repeat alerts from a directory of incoming files."""
    return FEED_JOBS[table](spark, output).run(feed, interval, files_per_batch)


def alert_on_new_claims(
    spark: SparkSession,
    baseline: str,
    feed: str,
    providers: str,
    output: str,
    interval: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming claims against a saved baseline and append an alert for each high-risk claim."""
    job = ReviewAlerts(
        spark,
        output,
        load_baseline(spark, baseline),
        read_table(spark, providers, PROVIDERS),
    )
    return job.run(feed, interval, files_per_batch)
