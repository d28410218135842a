"""NumPy utilities for ragged arrays and hashed keys.

A ragged array is one flat array of values plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``; an oversized row gets its own batch."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each row of the integer ``columns``."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += column.astype(np.uint64, copy=False)
        state += _INCREMENT
        for multiplier in _MULTIPLIERS:
            state *= multiplier
            state ^= state >> np.uint64(31)
    return state


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit ``keys``; fastest when their high bits differ, as with hashes.

    NumPy's sort is several times faster than argsort, so the index is packed into each key's low bits.
    A second sort, linear on nearly sorted input, corrects the order for the overwritten bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    approx_order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def partition_by_modulo(
    keys: np.ndarray, divisor: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition ``keys`` modulo ``divisor``, yielding each distinct remainder with its keys' ascending indices."""
    remainders = (keys % np.uint64(divisor)).astype(np.min_scalar_type(divisor))
    order = np.argsort(remainders, kind="stable")
    starts = run_starts(remainders[order])
    return zip(
        remainders[order[starts]].tolist(), np.split(order, starts)[1:], strict=True
    )
