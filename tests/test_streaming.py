"""Test that streaming results match the batch SQL regardless of input order, file splits and restarts."""

import datetime
import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimrisk.plans import feeds, scoring
from claimrisk.queries import streams_sql
from claimrisk.schemas import NEW_CLAIMS, SchemaError
from tests.failures import stopped_before_commit
from tests.support import assert_matches_sql, assert_same_rows, day, write_table


def write_input_files(
    data_dir: str, table: str, input_dir: Path, *split_indices: int
) -> None:
    """Shuffle a table into three splits and write the selected ones as files with modification times a year apart."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    splits = np.array_split(np.random.default_rng(5).permutation(len(rows)), 3)
    input_dir.mkdir(exist_ok=True)
    for index in split_indices:
        file_path = input_dir / f"delivery{index}.parquet"
        mtime = datetime.datetime(2020 + index, 1, 1).timestamp()
        pq.write_table(rows.take(splits[index]), file_path)
        os.utime(file_path, (mtime, mtime))


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the micro-batch's rows were written."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "last_written", "definition"),
    [
        (
            "monthly_volumes",
            "claim_submissions",
            "months",
            streams_sql.STREAM_MONTHLY_VOLUMES,
        ),
        (
            "duplicate_submissions",
            "claim_submissions",
            "resubmitted_claims",
            streams_sql.STREAM_DUPLICATE_SUBMISSIONS,
        ),
        (
            "category_stats",
            "claim_submissions",
            "baselines",
            streams_sql.STREAM_CATEGORY_STATS,
        ),
        (
            "provider_volume",
            "claim_submissions",
            "periods",
            streams_sql.STREAM_PROVIDER_VOLUME,
        ),
        (
            "repeat_alerts",
            "new_claims",
            "seen_claims",
            streams_sql.STREAM_REPEAT_ALERTS,
        ),
    ],
    ids=feeds.FEED_JOBS,
)
def test_stream_resumes_without_losing_or_duplicating_rows(
    spark, awkward_data, tmp_path, job, table, last_written, definition
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    def run_stream():
        return feeds.follow_feed(
            spark, job, str(input_dir), str(output_dir), files_per_batch=1
        )

    write_input_files(awkward_data, table, input_dir, 2)
    with stopped_before_commit(f"{output_dir}/{last_written}"):
        run_stream()
    write_input_files(awkward_data, table, input_dir, 0)
    run_stream()
    uncommit_last_batch(output_dir)
    write_input_files(awkward_data, table, input_dir, 1)
    assert_matches_sql(run_stream(), definition, awkward_data)


def test_high_risk_claims_alert_exactly_once(
    spark, awkward_data, tmp_path, at_either_size
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    baseline_path = str(tmp_path / "baseline")
    scoring.freeze_baseline(spark, f"{awkward_data}/claims.parquet", baseline_path)

    def run_stream():
        return feeds.alert_on_new_claims(
            spark,
            baseline_path,
            str(input_dir),
            f"{awkward_data}/providers.parquet",
            str(output_dir),
        )

    write_input_files(awkward_data, "new_claims", input_dir, 1)
    run_stream()
    uncommit_last_batch(output_dir)
    write_input_files(awkward_data, "new_claims", input_dir, 0, 2)
    assert_matches_sql(run_stream(), streams_sql.STREAM_REVIEW_ALERTS, awkward_data)


def test_late_arriving_claims_create_and_update_repeat_alerts(
    spark, tmp_path, at_either_size
):
    def ingest_claim(claim_id: str, claim_date):
        claim = {"claim_id": claim_id, "patient_id": "same", "claim_date": claim_date}
        write_table(tmp_path / "inbox" / f"{claim_id}.parquet", [claim], NEW_CLAIMS)
        alerts_df = feeds.follow_feed(
            spark, "repeat_alerts", str(tmp_path / "inbox"), str(tmp_path / "output")
        )
        return alerts_df.select("claim_id", "previous_claim_id", "days_since")

    assert_same_rows(ingest_claim("last", day(10)), [])
    assert_same_rows(ingest_claim("undated", None), [])
    assert_same_rows(ingest_claim("placeholder", datetime.date.max), [])
    assert_same_rows(ingest_claim("first", day(3)), [("last", "first", 7)])
    assert_same_rows(
        ingest_claim("between", day(8)),
        [("last", "between", 2), ("between", "first", 5)],
    )


def test_stream_rejects_input_with_wrong_schema(spark, awkward_data, tmp_path):
    with pytest.raises(SchemaError, match="submission_id is missing"):
        feeds.follow_feed(
            spark, "monthly_volumes", f"{awkward_data}/claims.parquet", str(tmp_path)
        )


@pytest.mark.parametrize(
    "lacking",
    ["submission_id", "received_at", "claim_amount", "claim_date", "claim_id"],
)
def test_stream_fails_when_later_file_is_missing_column(
    spark, awkward_data, tmp_path, lacking
):
    input_dir = tmp_path / "inbox"
    job = "category_stats" if lacking == "claim_id" else "monthly_volumes"
    write_input_files(awkward_data, "claim_submissions", input_dir, 0)
    pq.write_table(
        pq.read_table(input_dir / "delivery0.parquet").drop_columns(lacking),
        input_dir / "spoiled.parquet",
    )
    with pytest.raises(
        StreamingQueryException, match=f"spoiled.parquet: column {lacking} is missing"
    ):
        feeds.follow_feed(spark, job, str(input_dir), str(tmp_path / "output"))


def test_running_stream_processes_new_files(spark, awkward_data, tmp_path):
    input_dir = tmp_path / "inbox"
    staging_dir = tmp_path / "staging"
    input_dir.mkdir()
    write_input_files(awkward_data, "claim_submissions", staging_dir, 0, 1, 2)
    job = feeds.FEED_JOBS["monthly_volumes"](spark, str(tmp_path / "output"))
    query = job.start(str(input_dir), interval="100 milliseconds")
    try:
        for file_path in staging_dir.iterdir():
            file_path.rename(input_dir / file_path.name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), streams_sql.STREAM_MONTHLY_VOLUMES, awkward_data)
