"""Shared base for streaming jobs: the file source, checkpointing, and starting and resuming queries."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, raise_error, when
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import StreamingQuery

from claimrisk.schemas import conform_to_schema
from claimrisk.sources.files import Location

FILES_PER_BATCH = 10_000

# Per-type sentinels that never occur in real data. A column missing from a file reads as its sentinel instead of null.
_MISSING_COLUMN_SENTINELS = {
    StringType(): "'<absent column 5f0c9b1e>'",
    LongType(): "-9223372036854775807L",
    DoubleType(): "-1.5E308D",
    DateType(): "DATE '-99999-01-01'",
    TimestampNTZType(): "TIMESTAMP_NTZ '-99999-01-01 00:00:00'",
}


class FileStreamJob(ABC):
    """Base class for jobs that stream a directory of Parquet files into tables under ``output``.

    The checkpoint is also stored there, so restarting with the same ``output`` resumes the stream.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def select(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs from the input stream."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, source: str, interval: str = "", files_per_batch: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '1 minute'). If unset, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream_df = self.select(
            read_parquet_stream(self.spark, source, self.schema, files_per_batch)
        )
        writer = stream_df.writeStream.foreachBatch(lambda batch, _: self.apply(batch))
        return (
            writer.option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(
        self, source: str, interval: str = "", files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Start the query, wait for it to terminate and return the result."""
        self.start(source, interval, files_per_batch).awaitTermination()
        return self.result()


def read_parquet_stream(
    spark: SparkSession, source: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a Parquet file or directory as a stream with an explicit schema.

    A file that is missing a required column fails the query before its micro-batch is committed.
    """
    location = Location(spark, source)
    if not location.exists():
        raise FileNotFoundError(f"No feed at {source}")
    if location.first_data_file():
        conform_to_schema(spark.read.parquet(source), schema, source)
    if not location.is_folder():
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        directory, separator, file_name = str(source).rpartition("/")
        source = f"{directory}{separator}{{{file_name}}}"
    read_schema = StructType()
    for field in schema:
        read_schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]},
        )
    # Raise maxFileAge because, by default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(read_schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return conform_to_schema(
        reader.parquet(source).select(*map(_require_column, schema)), schema
    )


def _require_column(field: StructField) -> Column:
    error_message = format_string(
        f"Cannot use %s: column {field.name} is missing", "_metadata.file_path"
    )
    is_missing = col(field.name) == expr(_MISSING_COLUMN_SENTINELS[field.dataType])
    return (
        when(is_missing, raise_error(error_message))
        .otherwise(col(field.name))
        .alias(field.name)
    )
