"""Elias-Fano encoding of a non-decreasing sequence, with vectorized random access and successor search.

n values up to u take about 3 + log2(u / n) bits each. The low bits are stored verbatim. The high
bits are stored in unary: value i sets bit ``(value >> low_bits) + i`` of a bit vector.
"""

from dataclasses import dataclass

import numpy as np

from claimrisk.llm.arrays import run_offsets

_WORD_BITS = 64
_ONE = np.uint64(1)
# Small enough for a search's temporary arrays to fit in the CPU cache.
_TARGETS_PER_BATCH = 15_000


@dataclass(frozen=True)
class EliasFano:
    """A view over encoded 64-bit words, which may be memory-mapped. Values must be below 2**63."""

    size: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode values as a header, the low bits, the bit vector, and a rank index (set bits before each word)."""
        size = len(values)
        max_value = int(values[-1]) if len(values) else 0
        low_bits = max((max_value // max(size, 1)).bit_length() - 1, 0)
        values = values.astype(np.int64, copy=False)
        indices = np.arange(size)

        low, (word_idx, shift) = (values & 2**low_bits - 1).view(
            np.uint64
        ), _locate_bits(indices * low_bits)
        lows = np.zeros(size * low_bits // _WORD_BITS + 2, np.uint64)
        np.add.at(lows, word_idx, low << shift)
        np.add.at(lows, word_idx + 1, low >> _ONE >> _WORD_BITS - 1 - shift)

        word_idx, shift = _locate_bits((values >> low_bits) + indices)
        highs = np.zeros(
            2 * (((max_value >> low_bits) + size + 1) // (2 * _WORD_BITS) + 1),
            np.uint64,
        )
        np.add.at(highs, word_idx, _ONE << shift)
        ones_before = np.cumsum(
            np.bitwise_count(highs), dtype=np.uint32
        ) - np.bitwise_count(highs)
        header = np.array([size, low_bits, len(lows), len(highs)], np.uint64)
        return np.concatenate([header, lows, highs, ones_before.view(np.uint64)])

    @classmethod
    def over(cls, words: np.ndarray) -> "EliasFano":
        """Create a zero-copy view over the output of ``encode``."""
        size, low_bits, num_low_words, num_high_words = words[:4].tolist()
        lows, highs, ones_before = np.split(
            words[4:], [num_low_words, num_low_words + num_high_words]
        )
        return cls(size, low_bits, lows, highs, ones_before.view(np.uint32))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word_idx = (
            np.searchsorted(self.ones_before, indices.astype(np.uint32), "right") - 1
        )
        bit_position = word_idx * _WORD_BITS + _select(
            self.highs[word_idx], indices - self.ones_before[word_idx]
        )
        return (bit_position - indices) << self.low_bits | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``size`` if none) and whether it is an exact match.

        Zeros in the bit vector delimit buckets of values with equal high bits. Two select queries locate
        the target's bucket, which is then binary-searched on the low bits. Sorted targets are fastest.
        """
        zeros_before = np.arange(len(self.highs)) * _WORD_BITS - self.ones_before

        def bucket_end(bucket: np.ndarray) -> np.ndarray:
            word_idx = np.searchsorted(zeros_before, bucket, "right") - 1
            return (
                word_idx * _WORD_BITS
                + _select(~self.highs[word_idx], bucket - zeros_before[word_idx])
                - bucket
            )

        def search_batch(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            buckets = np.minimum(
                batch >> self.low_bits, len(self.highs) * _WORD_BITS - self.size - 1
            )
            offsets = run_offsets(buckets)
            bucket = buckets[offsets[:-1]]
            run_lengths = np.diff(offsets)
            first = (bucket_end(np.maximum(bucket - 1, 0)) * (bucket > 0)).repeat(
                run_lengths
            )
            end = bucket_end(bucket).repeat(run_lengths)
            target_low = batch & 2**self.low_bits - 1
            active = np.flatnonzero(first < end)
            start, stop = first[active], end[active]
            while active.size:
                mid = (start + stop) >> 1
                is_below = self._low(mid) < target_low[active]
                start = start + is_below * (mid + 1 - start)
                stop = mid + is_below * (stop - mid)
                first[active], unresolved = start, np.flatnonzero(start < stop)
                active = active[unresolved]
                start = start[unresolved]
                stop = stop[unresolved]
            return first, (first < end) & (self._low(first) == target_low)

        results = map(
            search_batch,
            np.array_split(targets, len(targets) // _TARGETS_PER_BATCH + 1),
        )
        indices, is_exact = map(np.concatenate, zip(*results, strict=True))
        return indices, is_exact

    def _low(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = _locate_bits(indices * self.low_bits)
        bits = (
            self.lows[word_idx] >> shift
            | self.lows[word_idx + 1] << _ONE << _WORD_BITS - 1 - shift
        )
        return bits.view(np.int64) & 2**self.low_bits - 1


def _locate_bits(bit_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and the offset within that word for each bit position."""
    return bit_positions // _WORD_BITS, (bit_positions & _WORD_BITS - 1).view(np.uint64)


def _select(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position in each word of the set bit with the given zero-based rank, using binary search."""
    positions = np.zeros(len(words), np.uint8)
    ranks = ranks.astype(np.uint8)
    for width in (32, 16, 8, 4, 2, 1):
        popcount = np.bitwise_count(words >> positions & np.uint64(2**width - 1))
        in_upper_half = (ranks >= popcount).view(np.uint8)
        ranks -= popcount * in_upper_half
        positions += width * in_upper_half
    return positions
