"""Extract n-grams from a batch of texts and route each to its trie shard.

An n-gram is stored in reverse order, starting with its last word. Each word is a 63-bit hash.
N-grams are partitioned by their last word, which co-locates them with all their shorter suffixes.
A suffix that is frequent enough to overload a shard is *hot*: it is replicated to every shard, and
the n-grams that end in it are further partitioned by the preceding word.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimrisk.llm.arrays import (
    factorize,
    factorize_bounded,
    factorize_sorted,
    lengths_to_offsets,
    argsort_runs,
    segment_sums,
)
from claimrisk.llm.delivery import Load
from claimrisk.llm.parcels import pack, unpack
from claimrisk.llm.texts import Words, hash_texts

# BOUNDARY is both the end-of-text token and the context of a text's first word. NOTHING pads earlier positions.
NOTHING, BOUNDARY = 0, 1
ROOT_KEY = np.zeros(1, np.int64)

# The odd multipliers of SplitMix64.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xBF58476D1CE4E5B9)


def extend_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the 64-bit keys of the n-grams extended by one preceding word."""
    mixed = (keys.view(np.uint64) * _SPREAD ^ words.view(np.uint64)) * _STIR
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each column of words into an n-gram key."""
    return reduce(extend_keys, ngrams, ROOT_KEY)


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded n-grams: ``words[ids[lag, token]]`` is the word ``lag`` positions before a token."""

    words: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        """Extract one n-gram per word and one for the end of each text, after lower-casing A-Z."""
        tokenized = Words.of(pc.ascii_lower(texts))
        hashes = np.maximum(
            hash_texts(tokenized.vocabulary) >> np.uint64(1), BOUNDARY + 1
        ).view(np.int64)
        ids = np.empty((order, len(tokenized.ids) + len(texts)), np.int32)
        ids[0] = np.insert(tokenized.ids + 2, tokenized.offsets[1:], BOUNDARY)
        ids[1] = np.roll(ids[0], 1)
        for lag in range(2, order):
            ids[lag] = np.where(ids[lag - 1] > BOUNDARY, np.roll(ids[0], lag), NOTHING)
        return cls(np.append([NOTHING, BOUNDARY], hashes), ids)

    @property
    def text_lengths(self) -> np.ndarray:
        """The number of n-grams per text. Only valid when the n-grams cover complete texts."""
        return np.diff(np.flatnonzero(self.ids[0] == BOUNDARY), prepend=-1)

    def tally(
        self, tokens: np.ndarray, length: int, counts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group tokens by their suffix of this length; return one token per group and its size or summed ``counts``."""
        sort_order, offsets, _ = argsort_runs(
            hash_ngrams(self.words.take(self.ids[:length].take(tokens, axis=1)))
        )
        totals = (
            np.diff(offsets)
            if counts is None
            else segment_sums(counts[tokens[sort_order]], offsets)
        )
        return tokens[sort_order[offsets[:-1]]], totals


@dataclass(frozen=True)
class ShardRouting:
    """The shard count, and two size-bounded lists shared with every task.

    ``hot`` has one column of words per hot suffix, padded with ``NOTHING``. Words in the sorted
    ``common`` list are serialised as their index in that list instead of as a full hash.
    """

    shards: int
    hot: np.ndarray
    common: np.ndarray

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.hot)

    def is_hot(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the hot n-grams among ``keys``, which must all have the given length."""
        return np.isin(
            keys, hash_ngrams(self.hot[:length, self.hot[length - 1] != NOTHING])
        )

    def home(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard that owns each key."""
        return keys % self.shards

    def load(
        self,
        ngrams: Grams,
        get_contents: Callable[[np.ndarray], tuple[np.ndarray, ...]],
    ) -> Load:
        """Route the n-grams to their shards. Each payload stores a word only once, at its first occurrence.

        Given a payload's tokens, ``get_contents`` returns the tokens to serialise, followed by any extra arrays.
        """
        common_ids = (
            pc.index_in(ngrams.words, pa.array(self.common)).fill_null(-1).to_numpy()
            + 1
        )

        def serialise(tokens: np.ndarray) -> bytes:
            tokens, *extras = get_contents(tokens)
            ids = ngrams.ids.take(tokens, axis=1).ravel()
            codes, first_indices = factorize_bounded(ids, len(ngrams.words))
            codes[first_indices], distinct_ids = -1, ids[first_indices]
            short_ids = common_ids.take(distinct_ids)
            return pack(
                short_ids,
                ngrams.words.take(distinct_ids[short_ids == 0]),
                *(codes + 1).reshape(self.order, -1),
                *extras
            )

        return Load(self._shards_of(ngrams), serialise)

    def open_parcels(
        self, payloads: Sequence[bytes]
    ) -> tuple[Grams, list[list[np.ndarray]]]:
        """Deserialise payloads into their combined n-grams and each payload's extra arrays."""
        unpacked = [unpack(payload) for payload in payloads]
        word_ids = (
            np.concatenate([short_ids for short_ids, *_ in unpacked], dtype=np.int32)
            - 1
        )
        codes, rare_words = factorize_sorted(
            np.concatenate([hashes for _, hashes, *_ in unpacked])
        )
        word_ids[np.flatnonzero(word_ids < 0)] = codes + len(self.common)
        ngram_ids = []
        for offset, (short_ids, _, *arrays) in zip(
            lengths_to_offsets([len(short_ids) for short_ids, *_ in unpacked]), unpacked
        ):
            local_ids = np.concatenate(arrays[: self.order]) - 1
            local_ids[np.flatnonzero(local_ids < 0)] = np.arange(len(short_ids))
            ngram_ids.append(word_ids[offset:][local_ids].reshape(self.order, -1))
        return Grams(np.append(self.common, rare_words), np.hstack(ngram_ids)), [
            arrays[2 + self.order :] for arrays in unpacked
        ]

    def hot_parcel(self) -> bytes:
        """Serialise the hot suffixes with zero counts, so that each gets a node in every shard."""
        ids, words = factorize(self.hot.ravel())
        load = self.load(
            Grams(words, ids.reshape(self.hot.shape)),
            lambda tokens: (tokens, np.zeros_like(tokens)),
        )
        return load.packed(np.arange(self.hot.shape[1]))

    def _shards_of(self, ngrams: Grams) -> np.ndarray:
        """Assign each token to the shard of its shortest suffix that is not hot."""
        word_keys = extend_keys(ROOT_KEY, ngrams.words)
        shards = self.home(word_keys).astype(np.int32).take(ngrams.ids[0])
        hot_tokens = np.flatnonzero(self.is_hot(word_keys, 1).take(ngrams.ids[0]))
        keys = word_keys[ngrams.ids[0, hot_tokens]]
        for lag in range(1, self.order):
            keys = extend_keys(keys, ngrams.words[ngrams.ids[lag, hot_tokens]])
            shards[hot_tokens], still_hot = self.home(keys), self.is_hot(keys, lag + 1)
            keys = keys[still_hot]
            hot_tokens = hot_tokens[still_hot]
        return shards
