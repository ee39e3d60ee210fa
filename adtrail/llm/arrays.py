"""NumPy and Arrow array helpers for executor-side code.

A *ragged* array is represented as a flat array of values plus row lengths or row offsets.
"""

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode integers as ``(codes, uniques)``, with uniques in order of first appearance."""
    # Without a size hint, the hash table is sized for all-distinct input and does not fit in the CPU cache.
    return pd.factorize(values, size_hint=len(values) // 8)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudo-random uint64 values with SplitMix64. Distinct inputs produce distinct outputs."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_byte_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary column, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array without copying the values."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or zero for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
