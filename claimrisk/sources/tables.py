"""Read a table by path, regardless of its storage format."""

from collections.abc import Iterable, Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import stash
from claimrisk.distributed.windows import (
    over_slices,
    running_sum,
    with_row_number_by_run,
)
from claimrisk.schemas import conform_to_schema
from claimrisk.sources.csv_files import read_claims_csv
from claimrisk.sources.files import Location
from claimrisk.sources.keyed_table import KeyedTable
from claimrisk.sources.literals import create_literal_df
from claimrisk.sources.versions import resolve


class StoredTable:
    """A table stored as a Parquet or CSV file, a directory of such files, a versioned job output or a ``KeyedTable``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = resolve(spark, path)
        self._is_plain_parquet = False
        if keyed_table := KeyedTable.find(spark, path):
            self.rows = keyed_table.read()
        elif (data_file := Location(spark, self._path).first_data_file()) is None:
            raise FileNotFoundError(f"No data files at {path}")
        elif ".csv" in PurePosixPath(data_file.lower()).suffixes:
            self.rows = read_claims_csv(spark, self._path)
        else:
            self.rows = spark.read.parquet(self._path)
            self._is_plain_parquet = True

    def has_columns(self, columns: Iterable[str]) -> bool:
        """Return whether the table has all of the given columns."""
        return set(columns) <= set(self.rows.columns)

    def read(self, schema: StructType, single_pass: bool = False) -> DataFrame:
        """Select the columns of ``schema``, validating their presence and types and replacing NaN with null.

        Only plain Parquet is cheap to rescan, so other formats are first materialized as Parquet
        unless ``single_pass`` is set.
        """
        df = conform_to_schema(self.rows, schema, self._path)
        return df if self._is_plain_parquet or single_pass else stash(df)


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Return the table at ``path`` with all of its columns."""
    return StoredTable(spark, path).rows


def read_table(
    spark: SparkSession, path: str, schema: StructType, single_pass: bool = False
) -> DataFrame:
    """Read the table at ``path`` and conform it to ``schema``."""
    return StoredTable(spark, path).read(schema, single_pass)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few partitions, so that expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def with_row_number_by_file(
    df: DataFrame, output_col: str, file_row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Add a 1-based row number, ordered by file name and position in the file. Each file must be a single split.

    Counting the rows takes an extra scan, unless ``file_row_counts`` covers exactly the input files.
    """
    with_file_df = df.withColumn("_file", col("_metadata.file_name"))
    if file_row_counts and set(file_row_counts) == {
        PurePosixPath(path).name for path in df.inputFiles()
    }:
        counts_df = create_literal_df(
            df.sparkSession, list(file_row_counts.items()), "_file string, count long"
        )
    else:
        counts_df = with_file_df.groupBy("_file").count()
    cumulative_df = over_slices(counts_df, [], ["_file"], end=running_sum("count"))
    offset_lookup = Lookup.of(
        cumulative_df.selectExpr("_file", "end - count AS _before"), "_file"
    )
    with_offset_df = offset_lookup.attach(
        with_file_df.withColumn("_read", monotonically_increasing_id())
    )
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy("_before").orderBy("_read")
    )
    return with_offset_df.select(*df.columns, row_number.alias(output_col))


def with_row_number_by_split(df: DataFrame, output_col: str) -> DataFrame:
    """Add a row number like ``with_row_number_by_file``, for files of any size.

    Split boundaries depend on the cluster, so the rows are materialized.
    """
    split_columns = {
        "_file": col("_metadata.file_path"),
        "_offset": col("_metadata.file_block_start"),
    }
    return with_row_number_by_run(
        df.withColumns(split_columns), list(split_columns), output_col
    ).drop(*split_columns)
