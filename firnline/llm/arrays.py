"""NumPy helpers for hashing and for ragged arrays, stored as a flat values array plus row lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield `(key, slice)` for each run of consecutive equal keys."""
    bounds = [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
    for start, end in zip(bounds, bounds[1:]):
        yield int(keys[start]), slice(start, end)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def lexicographic_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by non-negative integer columns, most significant column first.

    A plain sort is several times faster than `lexsort`, so as many columns as fit are bit-packed above the row index.
    """
    order = np.arange(len(columns[0]))
    row_bits = len(order).bit_length()
    pending = [(column, int(column.max(initial=0)).bit_length()) for column in columns]
    if any(row_bits + bits > 63 for _, bits in pending):
        return np.lexsort(columns[::-1])
    while pending:
        packed = np.arange(len(order))
        used_bits = row_bits
        while pending and used_bits + pending[-1][1] <= 63:
            column, bits = pending.pop()
            packed |= column[order].astype(np.int64, copy=False) << used_bits
            used_bits += bits
        packed.sort()
        order = order[packed & (2**row_bits - 1)]
    return order


def factorize(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal non-negative integer rows. Return each group's first index, in key order, and each row's group id."""
    order = lexicographic_argsort(*columns)
    is_run_start = run_start_mask(*(column[order] for column in columns))
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], group_ids


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Binary search the ascending `sorted_values` for each query. Return its index, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)


def batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous batches, each with a total weight of at most `limit` plus its last row's weight."""
    return (
        batch_slice
        for _, batch_slice in iter_runs(lengths_to_offsets(weights)[:-1] // limit)
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row lengths of an Arrow list column."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = combined.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return combined.flatten().to_numpy(zero_copy_only=False), lengths


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    values, lengths = flatten_list_array(lists)
    return values.reshape(len(lengths), lengths.max(initial=0))
