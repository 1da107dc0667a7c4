"""Exact top-k inner-product search using columnar branch and bound.

The method follows de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002).
Scores are accumulated one block of dimensions at a time. The contribution of the remaining dimensions
is bounded by the product of the two vectors' residual norms, so pairs that can no longer reach the
query's k-th best score are pruned, and the remaining pairs are compacted before the next block.

Queries and candidates are both partitioned into blocks, and each task searches one pair of blocks
(a tile). Neither side is broadcast, and a task emits at most k rows per query.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimrisk.distributed.scratch import stash
from claimrisk.llm.arrays import concat_ranges, run_offsets
from claimrisk.llm.frames import to_record_batch, distribute_package

DIMENSIONS_PER_BLOCK = 16
# Below this squared norm, no inner product can overflow a long.
MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)

_QUERIES_PER_BATCH = 128
_FIRST_STRIPE, _WIDEST_STRIPE = 64, 2_048
# While more than this fraction of pairs is unpruned, a dense matrix product is cheaper than gathering them.
_COMPACTION_THRESHOLD = 0.125
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "query_hash", "vec_id", "score"), pa.int64())
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which holds floor(scale * x) for each component x of ``embedding``.

    Rows are dropped if the id or the vector is null, if a component is null or not finite, or if
    the norm is large enough that a score could overflow. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null, NaN or infinite component propagates to the sum, which then fails the comparison.
    is_valid = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < MAX_SQUARED_NORM
    )
    valid_df = embeddings.where(col("vec_id").isNotNull() & is_valid)
    return valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 2**20
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be outputs of ``quantize``. Each block holds about ``block_values`` components.
    Ties are broken by the smaller id. A query never matches rows with its own id, and gets fewer than
    ``k`` rows if there are not enough candidates. Shorter vectors, including empty ones, are zero-padded.
    Duplicate candidates are ranked separately; duplicate queries are evaluated once per distinct
    vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distribute_package(queries.sparkSession)
    queries = stash(
        queries.select("vec_id", "vector")
        .distinct()
        .withColumn("hash", xxhash64("vector"))
    )
    # Cap duplicates at k: they all hash to the same block, and any beyond the k-th cannot reach the top k.
    copy_counts = candidates.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).cast("int").alias("copies")
    )
    candidates = stash(
        copy_counts.select(
            "vec_id", explode(array_repeat("vector", "copies")).alias("vector")
        )
    )
    block_counts = {
        "query_block": _blocks(queries, block_values),
        "candidate_block": _blocks(candidates, block_values),
    }

    def group_by_tile(
        vectors: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        with_block = vectors.withColumn(
            block_col,
            pmod(xxhash64("vec_id", "vector"), lit(block_counts[block_col])).cast(
                "int"
            ),
        )
        return with_block.withColumn(
            other_block_col,
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
        ).groupBy(*block_counts)

    hits = (
        group_by_tile(queries, "query_block", "candidate_block")
        .cogroup(group_by_tile(candidates, "candidate_block", "query_block"))
        .applyInArrow(
            lambda query_table, candidate_table: search_tile(
                query_table, candidate_table, k
            ),
            from_arrow_schema(_HITS_SCHEMA),
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class VerticalVectors:
    """Vectors in a columnar layout: ``columns[block, dimension, vector]``.

    ``remaining[block, vector]`` is the residual norm, taken over the dimensions after the block.
    """

    ids: np.ndarray
    columns: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> "VerticalVectors":
        """Decompose a matrix with one row per vector. Its width must be a multiple of the block size."""
        columns = np.ascontiguousarray(matrix.T).reshape(
            -1, DIMENSIONS_PER_BLOCK, len(ids)
        )
        squared_norms = np.square(columns, dtype=np.float64).sum(axis=1)
        suffix_sums = np.vstack(
            [np.cumsum(squared_norms[:0:-1], axis=0)[::-1], np.zeros(len(ids))]
        )
        return cls(ids, columns, np.sqrt(suffix_sums))

    def __getitem__(self, rows: slice) -> "VerticalVectors":
        return VerticalVectors(
            self.ids[rows], self.columns[..., rows], self.remaining[:, rows]
        )


def search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` hits from one candidate block for each query in one query block."""
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    query_vectors, candidate_vectors, tolerance = _decompose_vectors(
        queries, candidates
    )
    query_hashes = queries["hash"].to_numpy()
    hit_batches = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        rows, ids, scores = _find_top_candidates(
            query_vectors[start : start + _QUERIES_PER_BATCH],
            candidate_vectors,
            k,
            tolerance,
        )
        hits = {
            "query_id": query_vectors.ids[start + rows],
            "query_hash": query_hashes[start + rows],
            "vec_id": ids,
            "score": scores,
        }
        hit_batches.append(to_record_batch(hits, _HITS_SCHEMA))
    return pa.Table.from_batches(hit_batches)


def find_pairs_above_threshold(
    queries: VerticalVectors, candidates: VerticalVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and exact scores of pairs that meet their query's threshold."""
    blocks = iter(range(len(queries.columns)))
    scores = np.zeros((len(queries.ids), len(candidates.ids)), queries.columns.dtype)
    for block in blocks:
        scores += queries.columns[block].T @ candidates.columns[block]
        keep_mask = (
            scores + np.outer(queries.remaining[block], candidates.remaining[block])
            >= thresholds[:, None]
        )
        if np.count_nonzero(keep_mask) < _COMPACTION_THRESHOLD * keep_mask.size:
            break
    query_idx, candidate_idx = np.nonzero(keep_mask)
    scores = scores[query_idx, candidate_idx]
    for block in blocks:
        scores += np.einsum(
            "dp,dp->p",
            queries.columns[block][:, query_idx],
            candidates.columns[block][:, candidate_idx],
        )
        keep_mask = (
            scores
            + queries.remaining[block, query_idx]
            * candidates.remaining[block, candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        scores = scores[keep_mask]
    return query_idx, candidate_idx, scores.astype(np.int64)


def _find_top_candidates(
    queries: VerticalVectors, candidates: VerticalVectors, k: int, tolerance: float
) -> np.ndarray:
    """Return the query indices, candidate ids and scores of each query's top ``k`` hits.

    Narrow stripes of candidates are scanned first to establish pruning thresholds for the wider ones.
    """
    top_hits = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start, width = 0, _FIRST_STRIPE
    while start < len(candidates.ids):
        stripe = candidates[start : start + width]
        query_idx, candidate_idx, scores = find_pairs_above_threshold(
            queries, stripe, thresholds
        )
        new_hits = np.stack([query_idx, stripe.ids[candidate_idx], scores])[
            :, queries.ids[query_idx] != stripe.ids[candidate_idx]
        ]
        rows, ids, scores = top_hits = np.hstack([top_hits, new_hits])
        top_hits = top_hits[:, np.lexsort((ids, -scores, rows))]
        ranks = concat_ranges(1, np.diff(run_offsets(top_hits[0])))
        thresholds[top_hits[0, ranks == k]] = top_hits[2, ranks == k] - tolerance
        top_hits = top_hits[:, ranks <= k]
        start = start + width
        width = min(2 * width, _WIDEST_STRIPE)
    return top_hits


def _decompose_vectors(
    queries: pa.Table, candidates: pa.Table
) -> tuple[VerticalVectors, VerticalVectors, float]:
    """Return both sides with the highest-magnitude dimensions first, plus a rounding tolerance for the bounds."""
    vectors = [table["vector"].combine_chunks() for table in (queries, candidates)]
    lengths = [column.value_lengths().to_numpy() for column in vectors]
    width = DIMENSIONS_PER_BLOCK * max(
        1, ceil(max(map(np.max, lengths)) / DIMENSIONS_PER_BLOCK)
    )
    matrices = [np.zeros((len(column), width), np.int64) for column in vectors]
    for matrix, column, length in zip(matrices, vectors, lengths, strict=True):
        matrix[np.arange(width) < length[:, None]] = column.flatten().to_numpy()

    query_squares, candidate_squares = (
        np.square(matrix, dtype=np.float64) for matrix in matrices
    )
    dimension_order = np.argsort(
        -query_squares.sum(axis=0) * candidate_squares.sum(axis=0)
    )
    score_bound = np.sqrt(
        query_squares.sum(axis=1).max() * candidate_squares.sum(axis=1).max()
    )
    # Multiplication is faster in float64, which is exact for integers in this range.
    dtype = np.float64 if score_bound < 2.0**52 else np.int64
    query_vectors, candidate_vectors = (
        VerticalVectors.of(
            table["vec_id"].to_numpy(), matrix[:, dimension_order].astype(dtype)
        )
        for table, matrix in zip((queries, candidates), matrices, strict=True)
    )
    return query_vectors, candidate_vectors, 1e-9 * score_bound


def _blocks(vectors: DataFrame, block_values: int) -> int:
    num_rows, width = vectors.agg(count("*"), F.max(size("vector"))).first()
    return max(1, ceil(num_rows * max(width or 0, DIMENSIONS_PER_BLOCK) / block_values))
