"""Uniform random shuffling into shards of exact size, using a hypergeometric communication matrix.

The method follows Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment"
(2003). The matrix specifies how many rows each input partition sends to each receiver. Sampling it
from the multivariate hypergeometric distribution, with a local permutation before and after the
exchange, makes every ordering of the rows equally likely.

A partition is a row range of a stored file, so it does not depend on the number of executors.
A shard can be far too large for one task, so the receivers are segments of shards. The matrix is
never materialized: each task derives the matrix rows it needs from the partition sizes and the seed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, floor, lit, row_number, xxhash64

from claimrisk.distributed.skew import get_shuffle_partitions
from claimrisk.llm.arrays import (
    factorize,
    group_indices_by_value,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from claimrisk.llm.frames import (
    ensure_parquet_backed,
    distribute_package,
    unique_column_name,
    with_row_origin,
)

PARTITION_ROWS = 2**20


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 42) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within it, using one shuffle.

    Shard sizes differ by at most one. The result is deterministic for the same stored input, settings and seed.

    Assignment does not depend on column values, so nulls, empty and long texts need no special handling,
    and each duplicate row gets its own slot. Empty input gives empty output. Other columns pass
    through; existing ``shard`` or ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    distribute_package(df.sparkSession)
    df = ensure_parquet_backed(df.drop("shard", "slot"))
    first_partition_by_file, partition_sizes = _plan_partitions(df)
    segments_per_shard = ceil(
        max(get_shuffle_partitions(df.sparkSession), len(partition_sizes)) / num_shards
    )
    segment_sizes = np.array(
        [
            _split_evenly(size, segments_per_shard)
            for size in _split_evenly(partition_sizes.sum(), num_shards)
        ]
    )
    first_slots = (segment_sizes.cumsum(axis=1) - segment_sizes).ravel()
    matrix = CommunicationMatrix(partition_sizes, segment_sizes.ravel(), seed)

    origin_col, address_col, segment_col = (
        unique_column_name(df, name) for name in ("_origin", "_address", "_segment")
    )
    routed_df = (
        with_row_origin(df, origin_col)
        .withColumn(
            address_col,
            _address(matrix, first_partition_by_file, first_slots, origin_col),
        )
        .withColumn(segment_col, col(address_col)["segment"])
    )
    input_index = col(address_col)["number"]
    segment_rank = row_number().over(
        Window.partitionBy(segment_col).orderBy(
            xxhash64(lit(seed), input_index), input_index
        )
    )
    shard_columns = {
        "shard": floor(col(segment_col) / segments_per_shard).cast("int"),
        "slot": col(address_col)["first_slot"] + segment_rank - 1,
    }
    return (
        routed_df.repartitionById(segment_sizes.size, segment_col)
        .withColumns(shard_columns)
        .drop(origin_col, address_col, segment_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Each file holds a sorted, contiguous range of slots."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix with row sums ``sent`` and column sums ``received``."""

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def row(self, sender: int) -> np.ndarray:
        """Compute one matrix row by bisecting the senders. Each split is seeded by its range, so all tasks agree."""
        sender_offsets = lengths_to_offsets(self.sent)
        low = 0
        high = len(self.sent)
        counts = self.received
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = sample_multivariate_hypergeometric(
                counts, sender_offsets[middle] - sender_offsets[low], rng
            )
            if sender < middle:
                high, counts = middle, lower_counts
            else:
                low, counts = middle, counts - lower_counts
        return counts

    def receivers(self, sender: int) -> np.ndarray:
        """Return the receiver of each of the sender's records by expanding and permuting its matrix row."""
        return np.random.default_rng([self.seed, sender, sender + 1]).permutation(
            lengths_to_segment_ids(self.row(sender))
        )


def sample_multivariate_hypergeometric(
    population: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-category counts of a uniform sample of exactly ``size`` items, drawn without replacement.

    NumPy's built-in sampler is limited to a billion items. Here each item is selected by a Bernoulli
    trial, and any surplus or shortfall is corrected the same way. Every step treats all items
    symmetrically, so the sample is uniform once it reaches the requested size.
    """
    sampled = np.zeros_like(population)
    while shortfall := size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _plan_partitions(parquet_df: DataFrame) -> tuple[dict[int, int], np.ndarray]:
    """Return each file's first partition index, keyed by path hash, and the row count of each partition."""
    path = parquet_df.metadataColumn("_metadata")["file_path"]
    files = (
        parquet_df.select(path.alias("path")).groupBy("path").count().orderBy("path")
    )
    path_hashes, row_counts = (
        column.to_numpy()
        for column in files.select(xxhash64("path"), "count").toArrow().columns
    )
    partitions_per_file = -(-row_counts // PARTITION_ROWS)
    partition_sizes = np.minimum(
        row_counts.repeat(partitions_per_file)
        - PARTITION_ROWS * concat_ranges(0, partitions_per_file),
        PARTITION_ROWS,
    )
    return (
        dict(
            zip(path_hashes.tolist(), lengths_to_offsets(partitions_per_file).tolist())
        ),
        partition_sizes,
    )


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _address(
    matrix: CommunicationMatrix,
    first_partition_by_file: dict[int, int],
    first_slots: np.ndarray,
    origin_col: str,
) -> Column:
    """Return a struct of each row's input index (``number``), target ``segment`` and that segment's ``first_slot``."""

    @arrow_udf("number long, segment int, first_slot long")
    def compute_address(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_receivers = lru_cache(maxsize=1)(matrix.receivers)
        sender_offsets = lengths_to_offsets(matrix.sent)
        for origins in batches:
            file_codes, file_hashes = factorize(origins.field("file").to_numpy())
            partition_in_file, row_in_partition = np.divmod(
                origins.field("row").to_numpy(), PARTITION_ROWS
            )
            senders = (
                np.array(
                    [
                        first_partition_by_file[file_hash]
                        for file_hash in file_hashes.tolist()
                    ],
                    np.int64,
                )[file_codes]
                + partition_in_file
            )
            segments = np.empty(len(origins), np.int32)
            for sender, indices in group_indices_by_value(senders):
                segments[indices] = get_receivers(sender)[row_in_partition[indices]]
            columns = {
                "number": sender_offsets[senders] + row_in_partition,
                "segment": segments,
                "first_slot": first_slots[segments],
            }
            yield pa.record_batch(columns).to_struct_array()

    return compute_address(origin_col)
