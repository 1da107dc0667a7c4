"""Jobs that ingest claims from external CSV files and export claims to CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.plans.publishing import open_output_version, report, write_parquet
from claimrisk.schemas import CLAIMS, CSV_LINES
from claimrisk.sources import csv_lines
from claimrisk.sources.csv_files import read_csv, write_csv_with_row_counts
from claimrisk.sources.tables import read_table, with_row_number_by_file
from claimrisk.sources.versions import Version, resolve


def date_sort_keys() -> list[Column]:
    """Return the sort keys for claim files: claim date with nulls last, then claim ID."""
    return [asc_nulls_last("claim_date"), asc("claim_id")]


def load_csv_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load a directory of claim CSV files into a typed ``claims`` table and a ``quarantine`` table of invalid lines."""
    with open_output_version(spark, output, files) as version:
        return load_and_quarantine_lines(
            csv_lines.read_lines(spark, resolve(spark, files)), version
        )


def load_csv_lines(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Load claims from a landing table of raw CSV lines."""
    with open_output_version(spark, output, lines) as version:
        return load_and_quarantine_lines(read_table(spark, lines, CSV_LINES), version)


def export_claims_by_date(spark: SparkSession, claims: str, output: str) -> DataFrame:
    """Write claims to ``claims.csv`` in date order, then read them back with a ``row_position`` column."""
    with open_output_version(spark, output, claims) as version:
        row_counts = write_csv_with_row_counts(
            read_table(spark, claims, CLAIMS),
            version.stage_csv("claims"),
            date_sort_keys(),
        )
    return with_row_number_by_file(
        read_csv(spark, version.published_csv("claims"), CLAIMS),
        "row_position",
        row_counts,
    )


def load_and_quarantine_lines(
    lines: DataFrame, version: Version, *kept: str
) -> DataFrame:
    """Write valid lines to ``claims`` and invalid ones to ``quarantine``. Return the claims, including the ``kept`` columns."""
    validated_df = csv_lines.validate_lines(lines)

    def write_and_report(name: str, df: DataFrame) -> DataFrame:
        written_df = write_parquet(df, version / name)
        report(version, {name: written_df.count()})
        return written_df

    accepted_df, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_and_report(
            "claims", csv_lines.get_accepted_claims(validated_df, *kept)
        ),
        lambda: write_and_report(
            "quarantine", csv_lines.get_rejected_lines(validated_df)
        ),
    )
    return accepted_df
