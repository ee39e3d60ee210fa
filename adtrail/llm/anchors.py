"""Winnowing (Schleimer et al., 2003): a byte window's anchor is the minimum hash of its fixed-length substrings.

An anchor depends only on the window's content, so identical windows have the same anchor. Adjacent windows usually
share an anchor, so a text has far fewer runs of windows than bytes.
"""

from typing import NamedTuple

import numpy as np

from adtrail.llm.arrays import run_start_mask, concat_ranges, row_indices

_WINDOWS_PER_BATCH = 2**14
_HASH_BASE = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor: the text's row index and the offsets of the first and last window in it.

    A run can contain duplicate windows only if ``recurs`` is set, meaning the anchor occurs in it more than once.
    """

    rows: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    anchor_length: int,
    region_size: int,
) -> AnchorRuns:
    """Group each text's ``length``-byte windows into runs by anchor, also splitting at multiples of ``region_size``."""
    change_points, anchors = _find_anchor_changes(data, length, anchor_length)
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    region_counts = -(-window_counts // region_size)
    ends = offsets[:-1] + window_counts
    region_starts = (
        offsets[row_indices(region_counts)]
        + concat_ranges(0, region_counts) * region_size
    )
    boundaries = np.unique(
        np.concatenate([change_points[run_start_mask(anchors)], region_starts, ends])
    )
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < ends[rows]
    rows = rows[in_bounds]
    first = boundaries[:-1][in_bounds]
    last = boundaries[1:][in_bounds] - 1
    first_idx, last_idx = (
        np.searchsorted(change_points, window, "right") - 1 for window in (first, last)
    )
    return AnchorRuns(
        rows,
        first - offsets[rows],
        last - offsets[rows],
        anchors[first_idx],
        last_idx > first_idx,
    )


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows whose anchor position differs from the previous window's."""
    batch_bytes = _WINDOWS_PER_BATCH + length
    powers, inverses = (
        np.cumprod(np.full(batch_bytes + 1, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    prefix_sums = np.zeros(batch_bytes + 1, np.uint64)
    for start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        batch = data[start : start + batch_bytes]
        np.cumsum(
            batch * powers[1 : len(batch) + 1], out=prefix_sums[1 : len(batch) + 1]
        )
        count = len(batch) - anchor_length + 1
        hashes = (
            (prefix_sums[anchor_length : anchor_length + count] - prefix_sums[:count])
            * inverses[:count]
        ).view(np.int64)
        min_hashes = _sliding_minimum(hashes, length - anchor_length + 1)
        # The anchor changes when it leaves the window or a smaller hash enters. Batches overlap by one window.
        changed = run_start_mask(min_hashes)
        changed[1:] |= min_hashes[:-1] == hashes[: len(min_hashes) - 1]
        changed[0] = start == 0
        change_points.append(start + np.flatnonzero(changed))
        anchors.append(min_hashes[changed])
    return np.concatenate(change_points), np.concatenate(anchors)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
