"""One shard of an n-gram language model, stored as an Elias-Fano trie in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level sorts its nodes by parent and word. ``pointers`` holds the start offset of each
parent's children. ``words`` holds each node's word plus the last value stored for the previous
parent, so the whole level is one increasing sequence and a child can be found by successor search.
Words are encoded as ranks in the shard's vocabulary, which is itself a sorted sequence of hashes.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from claimrisk.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    argsort_runs,
)
from claimrisk.llm.elias_fano import EliasFano

# Quantization step: log10 probabilities are stored as 16-bit multiples of this value.
LOG_STEP = 2.0**-10


class TrieLevel(NamedTuple):
    """Sorted n-grams of one order. Entry i extends node ``parents[i]`` of the previous level with ``words[i]``."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def write_trie(
    uri: str,
    vocabulary: np.ndarray,
    levels: Sequence[TrieLevel],
    word_counts: np.ndarray,
    log_values: Sequence[np.ndarray],
) -> int:
    """Write a shard as an Arrow file with one column per array, and return its size in bytes.

    ``word_counts`` are the corpus-wide counts for the first level, since a shard may see only part of the corpus.
    The file is written to a temporary path and then renamed, so failed or retried tasks are safe.
    """
    arrays = {
        "vocabulary": EliasFano.encode(vocabulary),
        "counts": EliasFano.encode(lengths_to_offsets(word_counts)),
    }
    num_parents = 1
    for depth, (level, values) in enumerate(zip(levels, log_values, strict=True)):
        sibling_offsets = run_offsets(level.parents)
        bases = lengths_to_offsets(level.words[sibling_offsets[1:] - 1] + 1)[:-1]
        arrays[f"pointers{depth}"] = EliasFano.encode(
            lengths_to_offsets(np.bincount(level.parents, minlength=num_parents))
        )
        arrays[f"words{depth}"] = EliasFano.encode(
            np.append(0, bases.repeat(np.diff(sibling_offsets)) + level.words + 1)
        )
        arrays[f"values{depth}"] = (
            np.rint(values / LOG_STEP).clip(-(2**15), 2**15 - 1).astype(np.int16)
        )
        num_parents = len(level.parents)
    table = pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )

    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(
        temp_path := f"{path}.{uuid.uuid4().hex}"
    ) as sink:
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table)
    filesystem.move(temp_path, path)
    return table.nbytes


class Trie:
    """Reader for a stored shard. Local or mounted files are memory-mapped; remote files are read into memory."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        self._arrays = {
            name: batch[name].values.to_numpy() for name in batch.schema.names
        }

    def look_up(
        self, words: np.ndarray, ngrams: np.ndarray, oov_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word's count and the longest match's value for each reversed n-gram ``words[ngrams[:, i]]``.

        Values are in units of ``LOG_STEP``. Out-of-vocabulary words get ``oov_value``.
        """
        vocabulary = self._sequence("vocabulary")
        ranks, in_vocabulary = vocabulary.successor(words)
        ranks = np.where(in_vocabulary, ranks, -1).astype(np.int32)
        rank_bits = vocabulary.size.bit_length()
        counts = np.zeros(ngrams.shape[1], np.int64)
        values = np.full(ngrams.shape[1], oov_value, np.int32)
        tokens = np.arange(ngrams.shape[1])
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for depth, word_indices in enumerate(ngrams):
            next_ranks = ranks.take(word_indices[tokens])
            candidates = np.flatnonzero(next_ranks >= 0)
            # Sort and deduplicate the (parent, word) keys so each is searched once, in the level's storage order.
            order, offsets, keys = argsort_runs(
                nodes[candidates] << rank_bits | next_ranks[candidates]
            )
            children = self._children(depth, keys >> rank_bits, keys & 2**rank_bits - 1)
            matched = np.flatnonzero(children >= 0)
            children = children[matched]
            run_lengths = offsets[matched + 1] - offsets[matched]
            tokens = tokens[candidates][
                order[concat_ranges(offsets[matched], run_lengths)]
            ]
            nodes = children.repeat(run_lengths)
            values[tokens] = self._arrays[f"values{depth}"][nodes]
            if depth == 0:
                cumulative_counts = self._sequence("counts")
                counts[tokens] = (
                    cumulative_counts[children + 1] - cumulative_counts[children]
                ).repeat(run_lengths)
        return counts, values

    def _children(
        self, depth: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if there is none. ``parents`` must be sorted."""
        pointers = self._sequence(f"pointers{depth}")
        level = self._sequence(f"words{depth}")
        offsets = run_offsets(parents)
        unique_parents = parents[offsets[:-1]]
        run_lengths = np.diff(offsets)
        positions, is_exact = level.successor(
            level[pointers[unique_parents]].repeat(run_lengths) + words + 1
        )
        return (
            np.where(
                is_exact
                & (positions <= pointers[unique_parents + 1].repeat(run_lengths)),
                positions,
                0,
            )
            - 1
        )

    def _sequence(self, name: str) -> EliasFano:
        return EliasFano.over(self._arrays[name])


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a URI. Spark leaves URIs unescaped, but Arrow expects percent-encoding."""
    return fs.FileSystem.from_uri(
        uri if uri.startswith("/") else quote(uri, safe=":/@")
    )
