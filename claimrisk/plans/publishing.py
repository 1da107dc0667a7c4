"""Shared job helpers for fingerprinting inputs, writing tables and reporting metrics."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.scratch import freeing_stashes
from claimrisk.sources.csv_files import read_csv, write_csv
from claimrisk.sources.versions import (
    Version,
    get_current_version,
    publish_csv_tables,
    fingerprint,
    new_version,
)

log = logging.getLogger("claimrisk")


class SortedTable(NamedTuple):
    """A DataFrame and the sort keys to apply when writing it."""

    rows: DataFrame
    order: Sequence[Column | str] = ()


def open_output_version(
    spark: SparkSession, output: str, *input_paths: str
) -> AbstractContextManager[Version]:
    """Open a new version of ``output`` and record the fingerprints of its inputs."""
    return new_version(spark, output, inputs=_fingerprint_paths(spark, input_paths))


def run_if_stale(job: Callable[..., object], spark: SparkSession, *paths: str) -> bool:
    """Run a job unless its committed output matches the current input fingerprints. Return whether it ran."""
    *input_paths, output = paths
    version = get_current_version(spark, output)
    if version and version.notes.get("inputs") == _fingerprint_paths(
        spark, input_paths
    ):
        publish_csv_tables(spark, version)
        log.info("%s is up to date", version.path)
        return False
    with freeing_stashes(spark):
        job(spark, *paths)
    return True


def write_tables(
    spark: SparkSession, version: Version, tables: Mapping[str, SortedTable]
) -> None:
    """Stage CSV tables concurrently. They are published to their fixed paths when the version is committed."""
    write_tasks = (
        partial(write_csv, df, version.stage_csv(name), sort_keys)
        for name, (df, sort_keys) in tables.items()
    )
    run_concurrently(spark, *write_tasks)


def read_published_tables(
    spark: SparkSession, version: Version, tables: Mapping[str, SortedTable]
) -> dict[str, DataFrame]:
    """Read the CSV tables of a committed version from their published paths."""
    return {
        name: read_csv(spark, version.published_csv(name), table.rows.schema)
        for name, table in tables.items()
    }


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to ``path`` and read it back. Uses append mode because the directory may already contain hidden files."""
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report(version: Version, metrics: Mapping[str, object]) -> None:
    """Log a job's summary metrics and record them in the output version's metadata."""
    version.notes.setdefault("report", {}).update(metrics)
    for name, value in metrics.items():
        log.info("%s: %s = %s", version.path, name, value)


def _fingerprint_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    return [fingerprint(spark, path) for path in paths]
