"""Helpers for representing batches of texts as flat byte and word arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from claimrisk.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

SLICE_BYTES = 2 * 1024**2

_ROW_OVERHEAD_BYTES = 64


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices that chunk ``texts`` into about ``max_bytes`` each, without splitting any text."""
    return iter_bounded_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert a null-free Arrow array to NumPy. Boolean and string arrays are supported."""
    return values.to_numpy(zero_copy_only=False)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a ``bytes`` object."""
    return as_numpy(texts.cast(pa.large_binary()))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and their offsets."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return np.frombuffer(b"".join(as_bytes(texts)), np.uint8), offsets


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    return np.fromiter(map(xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, so that each distinct word is processed only once.

    Text ``i`` consists of the ``vocabulary`` entries ``ids[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace: spaces and the control characters from tab to carriage return."""
        return cls.of_parts(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_parts(cls, split_texts: pa.ListArray) -> "Words":
        """Build from texts that are already split, dropping empty strings."""
        parts = split_texts.flatten()
        is_non_empty = pc.binary_length(parts).to_numpy() > 0
        encoded = parts.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[
            lengths_to_offsets(split_texts.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    def distinct(self) -> "Words":
        """Deduplicate the words within each text, returning them in vocabulary order."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs = np.sort(self.owners * vocab_size + self.ids)
        is_first = run_start_mask(pairs)
        return Words(
            self.vocabulary,
            pairs[is_first] % vocab_size,
            lengths_to_offsets(is_first)[self.offsets],
        )

    def rewritten(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry with the zero or more words of its replacement string."""
        replacement_words = Words.of(replacements)
        counts = replacement_words.counts[self.ids]
        ids = replacement_words.ids[
            concat_ranges(replacement_words.offsets[self.ids], counts)
        ]
        return Words(
            replacement_words.vocabulary, ids, lengths_to_offsets(counts)[self.offsets]
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            self.offsets, self.vocabulary.take(self.ids)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.vocabulary.type))

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one count or flag per vocabulary entry, over the words of each text."""
        return segment_sums(as_numpy(vocab_values)[self.ids], self.offsets)
