"""Join a lookup table to a fact table, using a broadcast or salted join based on the lookup's measured size.

Spark estimates an aggregate to be about as large as its input, so by default it would
shuffle every claim even when the lookup side has only a few dozen rows.
"""

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import BooleanType, DateType, NumericType

from claimrisk.distributed.scratch import materialize
from claimrisk.distributed.skew import salted_join, get_shuffle_partitions

# Higher than Spark's default threshold, which has to allow for severe size underestimates.
DEFAULT_BROADCAST_LIMIT = "64m"
# Spark's default broadcast threshold.
CALENDAR_BROADCAST_BYTES = 10 * 1024**2

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_HASH_TABLE_BYTES = 64 * 1024**2


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasting is turned off."""
    setting = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_LIMIT)
        .strip()
        .lower()
    )
    digits, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(digits) * 1024 ** ("bkmgtp".index(unit or "b"))


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of ``df``, including variable-length fields."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.schema))]
    size_exprs += [
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType | DateType | BooleanType)
    ]
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join keys and an upper bound on its size in bytes."""

    rows: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def of_stored(cls, rows: DataFrame, *keys: str) -> "Lookup":
        """Create a lookup from a DataFrame that is cheap to rescan, measuring its size without materializing it."""
        return cls(rows, keys, rows.agg(size_in_bytes(rows)).first()[0])

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "Lookup":
        """Create a lookup by materializing a DataFrame and measuring its size."""
        return cls.of_stored(materialize(rows), *keys)

    @property
    def is_small(self) -> bool:
        """Whether the lookup fits within the session's broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    def where(self, condition: Column) -> "Lookup":
        """Filter the lookup. A large lookup is re-measured, since it may now fit the broadcast threshold."""
        filtered_df = self.rows.where(condition)
        return (
            replace(self, rows=filtered_df)
            if self.is_small
            else Lookup.of_stored(filtered_df, *self.keys)
        )

    def attach(self, fact_df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup to ``fact_df``. As with any join on column names, the join keys come first in the output."""
        if self.is_small:
            return fact_df.join(broadcast(self.rows), list(self.keys), how)
        # An explicit join hint also stops Spark from broadcasting based on its own size estimate.
        fits_hash_table = self.size <= _HASH_TABLE_BYTES * get_shuffle_partitions(
            fact_df.sparkSession
        )
        return salted_join(
            fact_df,
            self.rows,
            self.keys,
            how,
            "shuffle_hash" if fits_hash_table else "merge",
        )


class CalendarLookup(Lookup):
    """A lookup with a few rows per day, whose size depends on the date range rather than the fact table.

    As with a broadcast hint, it is broadcast even if the session threshold is lower. Its size is still
    measured, so one with unexpectedly many rows per day falls back to the regular join strategy.
    """

    @property
    def is_small(self) -> bool:
        """Whether broadcasting is enabled and the lookup fits the session threshold or ``CALENDAR_BROADCAST_BYTES``."""
        threshold = get_broadcast_threshold(self.rows.sparkSession)
        return threshold > 0 and self.size <= max(threshold, CALENDAR_BROADCAST_BYTES)
