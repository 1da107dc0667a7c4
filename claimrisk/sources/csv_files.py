"""Read and write CSV with headers, preserving leading and trailing spaces, quotes, backslashes and line breaks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    raise_error,
    regexp_replace,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from claimrisk.distributed.skew import get_shuffle_partitions
from claimrisk.schemas import COLUMN_TYPES
from claimrisk.sources.files import Location

# Strings that other tools write for missing values.
NULL_VALUES = ("", "NA", "NaN")

# RFC 4180: a quote is escaped by doubling it, no other character is special, and nothing is trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Part file numbers have five digits; beyond this limit, file name order would no longer match row order.
_MAX_ORDERED_FILES = 100_000


def write_csv(
    frame: DataFrame,
    path: str,
    order: Sequence[Column | str] = (),
    tally: Observation | None = None,
) -> None:
    """Write CSV files with headers to a new directory. Read in file name order, the rows are sorted by ``order``.

    If given, the ``tally`` observation records the number of rows written by each task.
    """
    if order and get_shuffle_partitions(frame.sparkSession) > _MAX_ORDERED_FILES:
        frame = frame.repartitionByRange(
            _MAX_ORDERED_FILES, *order
        ).sortWithinPartitions(*order)
    elif order:
        frame = frame.orderBy(*order)
    if tally is not None:
        frame = _observe_partition_row_counts(frame, tally)
    formatted_doubles = {
        name: _format_double(col(name))
        for name, dtype in frame.dtypes
        if dtype == "double"
    }
    frame.withColumns(formatted_doubles).write.options(
        **_CSV_OPTIONS, lineSep="\n"
    ).csv(path)


def write_csv_with_row_counts(
    frame: DataFrame, path: str, order: Sequence[Column | str]
) -> dict[str, int]:
    """Write like ``write_csv`` and return the row count per file name, as observed during the write.

    The result is empty unless each non-empty task wrote exactly one file, which a per-file row limit may prevent.
    """
    observation = Observation()
    write_csv(frame, path, order, observation)
    file_names = sorted(Location(frame.sparkSession, path).names("part-*"))
    row_counts = [count for _, count in sorted(observation.get["tasks"])]
    return (
        dict(zip(file_names, row_counts, strict=True))
        if len(file_names) == len(row_counts)
        else {}
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose columns match ``schema`` exactly, failing on a mismatched header or malformed value.

    Values may span lines, so each file is read by a single task. For very large files, prefer
    line-by-line ingestion with ``claimrisk.sources.csv_lines``.
    """
    strict_options = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)


def read_claims_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read claim files in any column order. Known columns are cast to their types, with ``NULL_VALUES`` as null."""
    header = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns
    raw_df = read_csv(
        spark, path, StructType([StructField(name, StringType()) for name in header])
    )
    return raw_df.withColumns(
        {name: _parsed(name) for name in header if name in COLUMN_TYPES}
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV with a header, inferring the schema at the cost of an extra pass."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, inferSchema=True).csv(
        path
    )


def _parsed(name: str) -> Column:
    raw_value = col(name)
    error_message = format_string(
        f"Cannot read '%s' as {name} in %s", raw_value, "_metadata.file_path"
    )
    return when(
        ~raw_value.isin(*NULL_VALUES),
        coalesce(raw_value.try_cast(COLUMN_TYPES[name]), raise_error(error_message)),
    )


def _observe_partition_row_counts(frame: DataFrame, tally: Observation) -> DataFrame:
    """Count rows per partition with ``approx_top_k``, since observations do not support grouping.

    The counts are exact because the sketch has a counter for every possible file.
    """
    partition_counts = expr(
        f"approx_top_k(_task, {_MAX_ORDERED_FILES}, {_MAX_ORDERED_FILES}) AS tasks"
    )
    return (
        frame.withColumn("_task", spark_partition_id())
        .observe(tally, partition_counts)
        .drop("_task")
    )


def _format_double(value: Column) -> Column:
    """Format a double as a string that round-trips, avoiding the scientific notation Spark uses from 1e7 up."""
    fixed_point = regexp_replace(
        value.try_cast("decimal(38,10)").cast("string"), "0{1,9}$", ""
    )
    return coalesce(when(F.abs(value) >= 1e7, fixed_point), value.cast("string"))
