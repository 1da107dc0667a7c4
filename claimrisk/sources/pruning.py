"""Pushdown predicates that use Parquet statistics to skip most of a large sorted table for a small batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    spark_partition_id,
    unix_date,
)

MAX_RANGES = 16


def build_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate covering all non-null ``column`` values in the batch, using a few ranges of similar row count."""
    value = col(column)
    partitioned_df = (
        batch.select(value)
        .repartitionByRange(MAX_RANGES, value)
        .withColumn("range", spark_partition_id())
    )
    bounds = (
        partitioned_df.groupBy("range")
        .agg(F.min(value).cast("string"), F.max(value).cast("string"))
        .collect()
    )
    data_type = batch.schema[column].dataType
    return _any_of(
        [
            value.between(lit(low).cast(data_type), lit(high).cast(data_type))
            for _, low, high in bounds
        ]
    )


def build_date_window_filter(batch: DataFrame, column: str, window_days: int) -> Column:
    """Build a predicate covering ``window_days`` around each batch date, using a few ranges split at the widest gaps."""
    # Use epoch days, since adding a week to a sentinel such as 9999-12-31 overflows Python's date type.
    # The number of distinct dates is bounded, so collecting them to the driver is safe.
    days = sorted(
        batch.select(unix_date(column)).distinct().dropna().toArrow()[0].to_pylist()
    )
    gaps_by_size = sorted(zip(days, days[1:]), key=lambda gap: gap[0] - gap[1])
    bounds = sorted(
        [
            *days[:1],
            *(day for gap in gaps_by_size[: MAX_RANGES - 1] for day in gap),
            *days[-1:],
        ]
    )
    ranges = (
        (start - window_days, end + window_days)
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return _any_of(
        [
            col(column).between(*(date_from_unix_date(lit(day)) for day in day_range))
            for day_range in ranges
        ]
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    return conditions[0] | _any_of(conditions[1:]) if conditions else lit(False)
