"""Near-duplicate detection using SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance d share at least 8 - d of their 8 bytes. The index maps each
(position, byte) to a posting list of fingerprints. Scanning a fingerprint's posting lists counts the
bytes it shares with others; pairs that reach the minimum are then verified by Hamming distance.

In a single global index, each posting list would hold 1/256 of the corpus. However, at least half of
a matching pair's shared bytes fall in one half of the fingerprint, so the index is partitioned into
cells, one per value of each such byte combination: at d = 3, each fingerprint is in eight of 2**27
cells. Every matching pair shares a cell, where only the bytes outside the cell key need counting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from claimrisk.distributed.components import connected_components
from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import stash
from claimrisk.llm.arrays import (
    iter_bounded_slices,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from claimrisk.llm.frames import (
    Columns,
    map_batches,
    unique_column_name,
    map_text_batches,
)
from claimrisk.llm.texts import as_bytes

HASH_SEED = 42
FINGERPRINT_BYTES = 8

_VOTES_AT_ONCE = 2**16 - 1
_TALLIES_AT_ONCE = 1_000_000
_LINKS_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate matching settings. ``tile_rows`` only limits how much of a cell a task holds in memory."""

    shingle_words: int = 3
    max_distance: int = 3
    tile_rows: int = 2_048

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_rows) < 1
            or not 0 <= self.max_distance <= FINGERPRINT_BYTES - 2
        ):
            raise ValueError(
                "Shingles and tiles must not be empty, and the distance must be from 0 to 6 bits"
            )

    @property
    def min_shared_bytes(self) -> int:
        """The number of bytes that any two matching fingerprints are guaranteed to share."""
        return FINGERPRINT_BYTES - self.max_distance

    @property
    def cell_masks(self) -> np.ndarray:
        """Bit masks of byte combinations, such that any two matching fingerprints agree on at least one."""
        halves = (
            range(FINGERPRINT_BYTES // 2),
            range(FINGERPRINT_BYTES // 2, FINGERPRINT_BYTES),
        )
        byte_combos = (
            combo
            for half in halves
            for combo in combinations(half, ceil(self.min_shared_bytes / 2))
        )
        return np.array(
            [sum(0xFF << 8 * position for position in combo) for combo in byte_combos],
            np.uint64,
        )


def find_near_duplicate_groups(
    documents: DataFrame, method: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for each row.

    The component id is the smallest id in the row's connected component. The full text is used, with A-Z
    lowercased. A text shorter than one shingle is treated as a single shingle; a null or blank text has
    fingerprint 0 and is matched like any other. Tied bits are 0. Duplicate rows and ids are preserved,
    each matched on its own text. Null ids are never used as component ids, so a group with only null ids
    has a null ``component_id``. Empty input gives empty output, and other columns are ignored.
    """
    fingerprints = stash(
        with_fingerprint(documents.select("doc_id", "text"), method).drop("text")
    )
    return _with_component_id(fingerprints, "doc_id", method).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, method: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of ``find_near_duplicate_groups``.

    A row with the smallest id is kept; a row with a null id is kept only if all ids in its group are null.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    fingerprints = stash(
        with_fingerprint(
            documents.select(row_key.alias("identity"), "text"), method
        ).drop("text")
    )
    representatives = _with_component_id(fingerprints, "identity", method).where(
        "identity = component_id"
    )
    key_col = unique_column_name(documents, "_identity")
    row_number_col = unique_column_name(documents, "_copy")
    keys_to_keep = representatives.select(
        col("identity").cast("string").alias(key_col)
    ).distinct()
    # Spark also applies this window limit before the shuffle, so a heavily duplicated row cannot cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(isnull("text"))
    )
    deduplicated = (
        documents.withColumn(key_col, row_key.cast("string"))
        .withColumn(row_number_col, row_number)
        .where(col(row_number_col) == 1)
    )
    return deduplicated.join(keys_to_keep, key_col, "semi").drop(
        key_col, row_number_col
    )


def with_fingerprint(
    documents: DataFrame, method: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of each text."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                fingerprint(text, method.shingle_words) for text in as_bytes(texts)
            ]
        }

    return map_text_batches(documents, compute_fingerprints, "fingerprint long")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _VOTES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_matching_pairs(
    fingerprints: np.ndarray,
    tile_ids: np.ndarray,
    masks: np.ndarray,
    method: SimHashSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that share a tile and are within the maximum Hamming distance.

    ``masks`` marks, for each row, the bytes shared by all fingerprints in its tile.
    """
    num_rows = len(fingerprints)
    postings, candidate_starts, candidate_counts = np.empty(
        (3, FINGERPRINT_BYTES, num_rows), np.int64
    )
    for position in range(FINGERPRINT_BYTES):
        terms = tile_ids << 8 | (fingerprints >> 8 * position & 0xFF).astype(np.int64)
        postings[position] = order = np.argsort(terms, kind="stable")
        posting_offsets = run_offsets(terms[order])
        next_indices = np.arange(1, num_rows + 1)
        candidate_starts[position, order] = position * num_rows + next_indices
        candidate_counts[position, order] = (
            np.repeat(posting_offsets[1:], np.diff(posting_offsets)) - next_indices
        )
        candidate_counts[position, (masks >> 8 * position & 0xFF) > 0] = 0

    required_matches = method.min_shared_bytes - np.bitwise_count(masks) // 8
    for probe_slice in iter_bounded_slices(
        candidate_counts.sum(axis=0), _TALLIES_AT_ONCE
    ):
        lengths = candidate_counts[:, probe_slice].ravel()
        probe_idx = np.repeat(
            np.tile(np.arange(probe_slice.start, probe_slice.stop), FINGERPRINT_BYTES),
            lengths,
        )
        candidate_idx = postings.ravel()[
            concat_ranges(candidate_starts[:, probe_slice].ravel(), lengths)
        ]
        pairs, shared_bytes = np.unique(
            probe_idx * num_rows + candidate_idx, return_counts=True
        )
        left, right = np.divmod(
            pairs[shared_bytes >= required_matches[pairs // num_rows]], num_rows
        )
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            <= method.max_distance
        )
        yield left[is_match], right[is_match]


def _with_component_id(
    fingerprints: DataFrame, id_col: str, method: SimHashSettings
) -> DataFrame:
    """Add ``component_id``, the minimum ``id_col`` in each row's group. Identical fingerprints are indexed once."""
    distinct = stash(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_col).alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(
        _build_spanning_edges(distinct.select("fingerprint"), method), "node", "root"
    )
    with_components = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = stash(
        with_components.where("rows > 1 OR component IS NOT NULL").select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_id_lookup = Lookup.of(
        duplicates.groupBy("component").agg(F.min("first").alias("component_id")),
        "component",
    )
    component_lookup = Lookup.of(
        min_id_lookup.attach(duplicates).select("fingerprint", "component_id"),
        "fingerprint",
    )
    return component_lookup.attach(fingerprints).withColumn(
        "component_id", coalesce("component_id", id_col)
    )


def _build_spanning_edges(
    fingerprints: DataFrame, method: SimHashSettings
) -> DataFrame:
    """Return spanning-forest edges that preserve the match graph's connectivity without materializing all pairs."""
    tile_cols = ("mask", "cell", "low_slice", "high_slice")
    tiled = (
        _assign_tiles(fingerprints, method)
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols)
        .select(*tile_cols, "fingerprint")
    )
    edges = stash(
        map_batches(
            tiled, partial(_build_tile_edges, method=method), "node long, root long"
        )
    )
    # Contracting edges within each task reduces the iterations, and so the shuffles, of connected components.
    num_tasks = max(1, ceil(edges.count() / _LINKS_AT_ONCE))
    return map_batches(
        edges.coalesce(num_tasks), _contract_edges, "node long, root long"
    )


def _assign_tiles(fingerprints: DataFrame, method: SimHashSettings) -> DataFrame:
    """Replicate each fingerprint to its cells. Oversized cells are split into slices, with one tile per slice pair."""
    masks = lit(method.cell_masks.view(np.int64).tolist()).cast("array<long>")
    with_cells = fingerprints.withColumn("mask", explode(masks)).withColumn(
        "cell", expr("fingerprint & mask")
    )
    slice_counts = with_cells.groupBy("mask", "cell").agg(
        F.ceil(count("*") / method.tile_rows).alias("slices")
    )
    sliced = (
        Lookup.of(slice_counts.where("slices > 1"), "mask", "cell")
        .attach(with_cells)
        .fillna(1, ["slices"])
    )
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    paired = sliced.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
    return paired.withColumns(
        {
            "low_slice": least(slice_id, "other"),
            "high_slice": greatest(slice_id, "other"),
        }
    )


def _build_tile_edges(
    batches: Iterator[pa.RecordBatch], method: SimHashSettings
) -> Iterator[Columns]:
    for *tile_keys, fingerprints in _rebatch_by_tile(batches):
        roots = np.arange(len(fingerprints))
        tile_ids = np.cumsum(run_start_mask(*tile_keys))
        for left, right in find_matching_pairs(
            fingerprints.view(np.uint64), tile_ids, tile_keys[0].view(np.uint64), method
        ):
            roots = _union_components(roots, left, right)
        yield _star_edges(fingerprints, roots)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches, rebatched so that no tile is split. The last column is the fingerprint."""
    pending = None
    for batch in filter(len, batches):
        columns = np.stack([column.to_numpy() for column in batch.columns])
        if pending is not None:
            columns = np.hstack([pending, columns])
        complete, pending = np.hsplit(columns, [run_offsets(*columns[:-1])[-2]])
        yield complete
    if pending is not None:
        yield pending


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace each bounded chunk of edges with star graphs that have the same connected components."""

    def contract_to_stars(edges: list[np.ndarray]) -> Columns:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        return _star_edges(
            nodes, _union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        )

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if (num_edges := num_edges + len(batch)) >= _LINKS_AT_ONCE:
            yield contract_to_stars(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield contract_to_stars(buffer)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the pairs by hooking and pointer jumping, and return the smallest index in each element's component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _star_edges(nodes: np.ndarray, roots: np.ndarray) -> Columns:
    is_leaf = roots != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]}
