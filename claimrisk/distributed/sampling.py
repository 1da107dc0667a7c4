"""Stratified random sampling with exact sample sizes and no full shuffle.

Each row's random sort key is a seeded hash of its key, and a sample of size k is the k rows with
the lowest sort keys. Row counts per hash bucket identify the bucket containing the k-th row. Only
that bucket is sorted to find the cutoff, and each row then compares its sort key to the cutoff.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import materialize
from claimrisk.distributed.skew import get_shuffle_partitions
from claimrisk.functions.draws import seeded_hash

SplitPointsFn = Callable[[Column, Column], Sequence[Column]]

_RANGES_PER_PARTITION = 32
_STRATUM, _DRAW = "_stratum", "_draw"


def random_sort_key(key: str, namespace: str, seed: int) -> Column:
    """Return a deterministic random sort key: a struct of the seeded ``hash`` and the row key as a tiebreaker."""
    return struct(seeded_hash(key, namespace, seed).alias("hash"), key)


@dataclass(frozen=True)
class StratifiedSplit:
    """Per-stratum split boundaries, stored as the maximum sort key of every split except the last."""

    draw_columns: dict[str, Column]
    last_draws: Lookup
    cut_names: tuple[str, ...]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``stratum_size`` and the zero-based split index ``part`` to any DataFrame with the same rows."""
        joined_df = self.last_draws.attach(df.withColumns(self.draw_columns))
        above_cutoff_flags = (
            when(col(_DRAW) <= col(cutoff), 0).otherwise(1) for cutoff in self.cut_names
        )
        return joined_df.select(
            *df.columns, "stratum_size", reduce(add, above_cutoff_flags).alias("part")
        )

    def first_cuts(self, *strata: object) -> tuple[tuple | None, ...]:
        """Return the maximum sort key in the first split of each given stratum, or None if that split is empty."""
        value = col(_STRATUM)["value"]
        cutoffs = dict(
            self.last_draws.rows.where(value.isin(*strata))
            .select(value, self.cut_names[0])
            .collect()
        )
        return tuple(
            tuple(cutoffs[stratum]) if cutoffs.get(stratum) else None
            for stratum in strata
        )


class RandomOrder:
    """A deterministic random ordering of rows within each stratum. Null is its own stratum; keys must be unique."""

    def __init__(
        self, rows: DataFrame, key: str, stratum_col: str, namespace: str, seed: int
    ):
        num_buckets = _RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        sort_key = random_sort_key(key, namespace, seed)
        # Wrap the stratum in a struct to make joins on it null-safe.
        self._draw_columns = {
            _STRATUM: struct(col(stratum_col).alias("value")),
            _DRAW: sort_key,
        }
        hash_bucket = shiftright(sort_key["hash"], 64 - num_buckets.bit_length())
        self._draws = rows.withColumns(self._draw_columns).select(
            _STRATUM, _DRAW, hash_bucket.alias("range")
        )
        stratum_window = Window.partitionBy(_STRATUM)
        counts_df = self._draws.groupBy(_STRATUM, "range").count()
        self._ranges = materialize(
            counts_df.withColumns(
                {
                    "before": F.sum("count").over(stratum_window.orderBy("range"))
                    - col("count"),
                    "stratum_size": F.sum("count").over(stratum_window),
                }
            )
        )

    def sizes(self, *strata: object) -> tuple[int, ...]:
        """Return the row count of each given stratum."""
        value = col(_STRATUM)["value"]
        sums = (
            F.sum(when(value.eqNullSafe(stratum), col("count"))) for stratum in strata
        )
        return tuple(size or 0 for size in self._ranges.agg(*sums).first())

    def divide(self, split_points_fn: SplitPointsFn) -> StratifiedSplit:
        """Split each stratum at the given ranks.

        ``split_points_fn(stratum, size)`` returns the ascending ranks at which the splits end. Rows
        after the last split point form the final split.
        """
        ranks = split_points_fn(col(_STRATUM)["value"], col("stratum_size"))
        cutoffs = {f"_cut{index}": rank for index, rank in enumerate(ranks)}
        offset = col("before")
        # Map rank 0 to the first bucket so that a stratum with an empty first split still gets its stratum_size.
        has_cutoff = (
            greatest(name, lit(1)).between(offset + 1, offset + col("count"))
            for name in cutoffs
        )
        cutoff_buckets_df = self._ranges.withColumns(cutoffs).where(
            reduce(or_, has_cutoff)
        )
        candidates_df = Lookup.of_stored(cutoff_buckets_df, _STRATUM, "range").attach(
            self._draws, "inner"
        )
        rank = offset + row_number().over(
            Window.partitionBy(_STRATUM, "range").orderBy(_DRAW)
        )
        boundaries_df = (
            candidates_df.withColumn("rank", rank)
            .groupBy(_STRATUM, "stratum_size")
            .agg(
                *(
                    F.max(when(col("rank") == col(name), col(_DRAW))).alias(name)
                    for name in cutoffs
                )
            )
        )
        return StratifiedSplit(
            self._draw_columns, Lookup.of(boundaries_df, _STRATUM), tuple(cutoffs)
        )
