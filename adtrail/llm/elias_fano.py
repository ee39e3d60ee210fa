"""Elias-Fano encoding of a sorted sequence, using about ``2 + log2(max_value / count)`` bits per value.

The low bits of each value are stored verbatim. Its high bits plus its index give the position of a set bit in a bit
vector. The i-th set bit therefore decodes the i-th value, and the h-th zero gives the count of values with high bits <= h.
"""

from functools import cached_property

import numpy as np

from adtrail.llm.arrays import runs

# A value of this bit width fits in a single 8-byte read at any bit offset.
MAX_WIDTH = 56


def encode(values: np.ndarray) -> np.ndarray:
    """Encode sorted non-negative integers as 64-bit words: count, low-bit width, low bits, then high bits."""
    values, count = values.astype(np.int64, copy=False), len(values)
    max_value = int(values[-1]) if count else 0
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), MAX_WIDTH)
    high_bits = np.zeros(((max_value >> width) + count) // 64 * 64 + 64, bool)
    high_bits[(values >> width) + np.arange(count)] = True
    header = np.array([count, width], np.uint64)
    low_bits = pack_bits(values & (1 << width) - 1, width)
    return np.concatenate(
        [header, low_bits, np.packbits(high_bits, bitorder="little").view(np.uint64)]
    )


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack ``width``-bit integers contiguously into 64-bit words."""
    values, bit_offsets = values.astype(np.uint64), np.arange(len(values)) * width
    word_indices = bit_offsets >> 6
    shifts = (bit_offsets & 63).view(np.uint64)
    packed, (starts, lengths) = np.zeros(
        _packed_word_count(len(values), width), np.uint64
    ), runs(word_indices)
    packed[word_indices[starts]] = np.bitwise_or.reduceat(values << shifts, starts)
    last = starts + lengths - 1
    packed[word_indices[last] + 1] |= (
        values[last] >> np.uint64(1) >> (np.uint64(63) - shifts[last])
    )
    return packed


def read_bits(packed: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Read the values at ``indices`` from the output of :func:`pack_bits`."""
    byte_windows = np.ndarray(packed.nbytes - 7, "V8", packed, strides=1)
    bit_offsets = indices * width
    values = byte_windows[bit_offsets >> 3].view("<i8")
    bit_offsets &= 7
    values >>= bit_offsets
    values &= (1 << width) - 1
    return values


class EliasFanoSequence:
    """Zero-copy reader with vectorized lookups by index or value. Select tables are built lazily."""

    def __init__(self, words: np.ndarray):
        self._count = int(words[0])
        self._width = int(words[1])
        self._low, self._high = np.split(
            words[2:], [_packed_word_count(self._count, self._width)]
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices) << self._width | read_bits(
            self._low, self._width, indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        bounds = self._bucket_bounds
        buckets = np.minimum(values >> self._width, len(bounds) - 2)
        low_bits = values & (1 << self._width) - 1
        indices = bounds[buckets].astype(np.int64)
        ends = bounds[buckets + 1]
        # Vectorized binary search over all buckets. Searches that need the most steps are sorted and started first.
        steps = np.frexp(ends - indices)[1].astype(np.uint8)
        order = np.argsort(~steps, kind="stable")
        lower = indices[order] - 1
        upper = ends[order].astype(np.int64) - 1
        targets = low_bits[order]
        active_counts = np.cumsum(np.bincount(steps)[:0:-1])
        for power, count in zip(range(len(active_counts) - 1, -1, -1), active_counts):
            probes = np.minimum(lower[:count] + (1 << power), upper[:count])
            is_smaller = read_bits(self._low, self._width, probes) < targets[:count]
            probes -= lower[:count]
            probes *= is_smaller
            lower[:count] += probes
        indices[order] = lower + 1
        return indices, (indices < ends) & (
            read_bits(self._low, self._width, indices) == low_bits
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        return _set_bit_positions(self._high)

    @cached_property
    def _bucket_bounds(self) -> np.ndarray:
        zeros = _set_bit_positions(~self._high)
        return np.concatenate(
            [[0], zeros - np.arange(len(zeros)), [self._count]], dtype=np.int32
        )


def _packed_word_count(count: int, width: int) -> int:
    return count * width // 64 + 2


def _set_bit_positions(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    ).astype(np.int32)
