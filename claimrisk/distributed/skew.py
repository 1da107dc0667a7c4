"""Hot key detection and salted joins for skewed data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

PROBE_FRACTION = 0.01
MIN_HOT_ROWS = 5_000
# Salts hash to arbitrary partitions, so several small salt buckets balance better than one partition-sized bucket.
SALTS_PER_SHARE = 4

Transform = Callable[[DataFrame], DataFrame]

_HASH = "_key_hash"
_SALTS = "_salts"
_SALT = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have more rows than an average shuffle partition.

    ``shares`` maps each hot key's hash to the number of partitions its rows would fill. There are
    always fewer hot keys than partitions, regardless of table size.
    """

    keys: tuple[str, ...]
    shares: dict[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ) -> "HotKeys":
        """Detect hot keys from a sample. The estimate affects only partitioning, never job results.

        ``num_partitions`` overrides the session's shuffle partition count.
        """
        sample_df = df.sample(PROBE_FRACTION, seed=0).select(
            xxhash64(*keys).alias(_HASH)
        )
        counts_df = sample_df.groupBy(_HASH).count()
        avg_rows = counts_df.agg(
            F.sum("count") / (num_partitions or get_shuffle_partitions(df.sparkSession))
        ).scalar()
        partitions_needed = ceil(
            col("count") / greatest(avg_rows, lit(MIN_HOT_ROWS * PROBE_FRACTION))
        )
        hot_keys_df = counts_df.select(_HASH, partitions_needed.alias("shares")).where(
            "shares > 1"
        )
        return cls(tuple(keys), dict(hot_keys_df.collect()))

    def route(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to hot-key rows and the logically equivalent ``ordinary`` to the rest, then union them."""
        if not self.shares:
            return ordinary(df)
        is_hot = xxhash64(*self.keys).isin(list(self.shares))
        return ordinary(df.where(~is_hot)).unionByName(hot(df.where(is_hot)))

    def with_salt_count(self, df: DataFrame) -> DataFrame:
        """Add a column with the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        salt_counts = [
            num_partitions * SALTS_PER_SHARE for num_partitions in self.shares.values()
        ]
        salts_df = broadcast(
            df.sparkSession.createDataFrame(
                pa.table({_HASH: list(self.shares), _SALTS: salt_counts})
            )
        )
        hashed_df = df.withColumn(_HASH, xxhash64(*self.keys))
        return hashed_df.join(salts_df, _HASH, "left").fillna(1, [_SALTS]).drop(_HASH)


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str, hint: str = ""
) -> DataFrame:
    """Perform a left, inner or semi join, salting the hot keys in ``fact_df`` (including null) to mitigate skew.

    Fact rows with a hot key are spread across salt buckets, and only that key's dimension rows are replicated.
    """
    hot_keys = HotKeys.find(fact_df, keys)
    if hot_keys.shares:
        all_salts = explode(sequence(lit(0), col(_SALTS) - 1))
        fact_df = (
            hot_keys.with_salt_count(fact_df)
            .withColumn(_SALT, pmod(_salt_hash(fact_df), _SALTS))
            .drop(_SALTS)
        )
        dim_df = (
            hot_keys.with_salt_count(dim_df).withColumn(_SALT, all_salts).drop(_SALTS)
        )
        keys = [*keys, _SALT]
    return fact_df.join(dim_df.hint(hint) if hint else dim_df, list(keys), how).drop(
        _SALT
    )


def _salt_hash(fact_df: DataFrame) -> Column:
    """Return a hash that varies across rows but is deterministic across task retries.

    The partition ID spreads out duplicate rows. String columns are excluded so the scan can still prune them.
    """
    numeric_cols = (
        field.name
        for field in fact_df.schema
        if isinstance(field.dataType, NumericType)
    )
    return xxhash64(spark_partition_id(), *numeric_cols)
