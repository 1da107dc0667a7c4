"""Semi and anti joins that use a Bloom filter to avoid shuffling most non-matching rows of a large table.

A key set too large to broadcast can still fit in a Bloom filter. The filter rules out most non-matching
rows before the shuffle, and an exact join resolves the rest, so it affects performance but never results.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import materialize

# Once the filter reaches this size, additional keys raise the false positive rate.
MAX_FILTER_BYTES = 64 * 1024**2

# About 10 bits per key for short IDs, giving a false positive rate of roughly 2%.
_KEY_BYTES_PER_FILTER_BYTE = 40
_BITS_SET_PER_KEY = 4
_BLOCK_WORDS = 256
# Equal values of these types always have equal hashes.
_HASHABLE = {"string", "int", "bigint", "date"}


@dataclass(frozen=True)
class KeyFilter:
    """Semi and anti joins against the keys in ``wanted``. Each scans for candidate rows unless they are passed in."""

    wanted: Lookup

    def stored_candidates(self, df: DataFrame) -> DataFrame:
        """Materialize the rows that pass the Bloom filter for reuse across joins. Return ``df`` if no filter applies."""
        return (
            materialize(self._tested(df, "left_semi")) if self._helps_with(df) else df
        )

    def matching(
        self, df: DataFrame, candidates_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows whose key is in the key set (semi join)."""
        if candidates_df is None:
            candidates_df = (
                self._tested(df, "left_semi") if self._helps_with(df) else df
            )
        return self.wanted.attach(candidates_df, "left_semi").select(*df.columns)

    def others(
        self, df: DataFrame, candidates_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the key set (anti join). Assumes ``df`` has no hot keys."""
        keys_df = self.wanted.rows.hint(
            "broadcast" if self.wanted.is_small else "merge"
        )
        if not self._helps_with(df):
            return df.join(keys_df, list(self.wanted.keys), "left_anti").select(
                *df.columns
            )
        if candidates_df is None:
            candidates_df = self._tested(df, "left_semi")
        false_positives_df = candidates_df.join(
            keys_df, list(self.wanted.keys), "left_anti"
        )
        return self._tested(df, "left_anti").unionByName(false_positives_df)

    def _helps_with(self, df: DataFrame) -> bool:
        if self.wanted.is_small:
            return False
        lookup_dtypes, input_dtypes = (
            side_df.select(*self.wanted.keys).dtypes
            for side_df in (self.wanted.rows, df)
        )
        return lookup_dtypes == input_dtypes and all(
            dtype in _HASHABLE for _, dtype in lookup_dtypes
        )

    def _tested(self, df: DataFrame, how: str) -> DataFrame:
        """Apply the Bloom filter as a semi or anti join condition.

        With a filter on an inner join instead, Spark would run the exact join first.
        """
        block, word, mask = self._address()
        might_contain = get("_words", word).bitwiseAND(mask) == mask
        return df.join(
            broadcast(self._blocks), (block == col("_block")) & might_contain, how
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        """Build the Bloom filter as one row per ``_block``, with its 64-bit words in the ``_words`` array."""
        word_ids_df = self.wanted.rows.sparkSession.range(
            self._block_count * _BLOCK_WORDS
        )
        zero_words_df = word_ids_df.selectExpr(
            f"id div {_BLOCK_WORDS}", f"int(id % {_BLOCK_WORDS})", "0L"
        )
        masks_df = (
            self.wanted.rows.select(*self._address())
            .union(zero_words_df)
            .toDF("_block", "word", "bits")
        )
        words_df = (
            masks_df.repartition("_block")
            .groupBy("_block", "word")
            .agg(bit_or("bits").alias("bits"))
        )
        sorted_words = sort_array(collect_list(struct("word", "bits")))
        return materialize(
            words_df.groupBy("_block").agg(sorted_words["bits"].alias("_words"))
        )

    @property
    def _block_count(self) -> int:
        return max(
            1,
            min(self.wanted.size // _KEY_BYTES_PER_FILTER_BYTE, MAX_FILTER_BYTES)
            // (8 * _BLOCK_WORDS),
        )

    def _address(self) -> tuple[Column, Column, Column]:
        """Return a key's block index, word index and bitmask, each derived from different bits of a single hash."""
        key_hash = xxhash64(*self.wanted.keys)
        bits = (
            shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
            for n in range(_BITS_SET_PER_KEY)
        )
        masks = (call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits)
        word = shiftrightunsigned(key_hash, 6 * _BITS_SET_PER_KEY) % _BLOCK_WORDS
        block = shiftrightunsigned(key_hash, 32) % self._block_count
        return (
            block,
            word.cast("int"),
            reduce(lambda acc, mask: acc.bitwiseOR(mask), masks),
        )
