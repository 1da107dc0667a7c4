"""NumPy helpers for ragged arrays: variable-length segments stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a new run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices in ascending order."""
    order = np.argsort(values, kind="stable")
    offsets = run_offsets(values[order])
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        yield int(values[order[start]]), order[start:stop]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning the codes and the unique values in order of first occurrence."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def factorize_bounded(ids: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ids in ``[0, bound)`` in order of first occurrence, returning the codes and each code's first index."""
    ids, indices = ids.astype(np.intp), np.arange(len(ids), dtype=np.int32)
    lookup = np.full(bound, len(ids), np.int32)
    np.minimum.at(lookup, ids, indices)
    first_indices = np.flatnonzero(lookup[ids] == indices)
    lookup[ids[first_indices]] = indices[: len(first_indices)]
    return lookup[ids], first_indices


def factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorize`` for int64 values, but with sorted unique values. Faster on high-cardinality input."""
    order, offsets, uniques = argsort_runs(values)
    codes = np.empty(len(values), np.int64)
    codes[order] = lengths_to_segment_ids(np.diff(offsets))
    return codes, uniques


def argsort_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Argsort int64 values, returning the sort order, the offsets of the runs of equal values, and each run's value."""
    index_bits = len(values).bit_length()
    if values.min(initial=0) >= 0 and values.max(initial=0) >> 63 - index_bits == 0:
        # Packing each index into the low bits of its value and sorting is several times faster than argsort.
        packed = values << index_bits | np.arange(len(values))
        packed.sort()
        order = packed & 2**index_bits - 1
        sorted_values = packed >> index_bits
    else:
        order = np.argsort(values)
        sorted_values = values[order]
    offsets = run_offsets(sorted_values)
    return order, offsets, sorted_values[offsets[:-1]]
