"""Query discovery and execution by name for the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from claimrisk.plans.publishing import open_output_version, write_parquet
from claimrisk.queries import (
    dashboards,
    exploration,
    intake,
    investigations,
    models,
    review,
    scores,
    streams,
)

QUERY_MODULES = (
    scores,
    intake,
    dashboards,
    exploration,
    investigations,
    review,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str = ""
) -> DataFrame:
    """Run the named query on the tables in ``data_dir``, writing the result as Parquet if ``output`` is set."""
    result_df = all_queries()[query](spark, data_dir)
    if not output:
        return result_df
    with open_output_version(spark, output) as version:
        return write_parquet(result_df, version.path)
