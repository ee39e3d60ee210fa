"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and tracks common prefix lengths as in Egidi and Manzini (2017). The
interleave maps each row of the merged BWT to its source shard. It is initially sorted by the first symbol, and each
refinement splits only the blocks of rows that are still tied. Row order within a shard is preserved. The original
algorithm advances one symbol per refinement; this version doubles the depth by pointer jumping on the successor links.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from adtrail.llm.arrays import run_start_mask, lengths_to_offsets

# Symbols are byte values plus 2. END terminates every string and never matches; 0 pads the end of the sequence.
END = 1
_SYMBOL_BITS = 9


class Transform(NamedTuple):
    """BWT and suffix array: the preceding symbol and start position of each suffix, in sorted order."""

    symbols: np.ndarray
    positions: np.ndarray


class Merge(NamedTuple):
    """Each merged row's index in the concatenated shards, and a common prefix length with the previous row.

    The length is a lower bound: the deepest refinement at which the two rows still matched.
    """

    interleave: np.ndarray
    common: np.ndarray


def to_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode byte strings as a single symbol sequence, terminating each with ``END``."""
    return np.insert(data.astype(np.uint16) + 2, offsets[1:], END)


def transform(symbols: np.ndarray) -> Transform:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    size, depth = len(symbols), 63 // _SYMBOL_BITS
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    positions = np.arange(size)
    tied = np.arange(size)
    ranks = np.full(size + 1, -1)
    while len(tied):
        tied, _ = _split_blocks(positions, ranks, tied, keys, np.argsort(keys))
        suffixes = positions[tied]
        keys = (ranks[suffixes] << 32) + ranks[np.minimum(suffixes + depth, size)]
        depth *= 2
    return Transform(symbols[positions - 1], positions)


def merge_transforms(shards: Sequence[np.ndarray], depth: int) -> Merge:
    """Merge per-shard BWTs using only their symbols, ordering suffixes by their first ``depth`` symbols."""
    offsets = lengths_to_offsets(np.array([len(shard) for shard in shards]))
    # Equal symbols have the same order in the first and last columns (LF mapping), which links each suffix to the next.
    successor = np.concatenate(
        [
            offset + np.argsort(shard, kind="stable")
            for offset, shard in zip(offsets, shards)
        ]
    )
    first_column = np.concatenate(shards)[successor]
    size = len(first_column)
    interleave = np.arange(size)
    blocks = np.zeros(size, np.int64)
    prefix_lengths = np.zeros(size, np.int32)
    keys = np.where(first_column == END, -interleave, first_column)
    tied, matched = _split_blocks(
        interleave,
        blocks,
        np.arange(size),
        keys,
        np.argsort(first_column, kind="stable"),
    )
    prefix_lengths[matched] = sorted_depth = 1

    jump_pointers = successor
    for step in _steps_to(depth):
        lookahead = successor if step == 1 else jump_pointers
        rows = interleave[tied]
        keys = (blocks[rows] << 32) + blocks[lookahead[rows]]
        # Each shard's keys are already sorted within a block, so the stable sort only has to merge those runs.
        tied, matched = _split_blocks(
            interleave, blocks, tied, keys, np.argsort(keys, kind="stable")
        )
        jump_pointers = jump_pointers[lookahead]
        sorted_depth = sorted_depth + step
        prefix_lengths[matched] = sorted_depth
    return Merge(interleave, prefix_lengths)


def _steps_to(depth: int) -> Iterator[int]:
    """Yield the increments from 1 to ``depth``, each of which doubles the current depth or adds one."""
    if depth > 1:
        step = 1 if depth % 2 else depth // 2
        yield from _steps_to(depth - step)
        yield step


def _split_blocks(
    order: np.ndarray,
    blocks: np.ndarray,
    tied: np.ndarray,
    keys: np.ndarray,
    key_order: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``tied`` positions of ``order`` by key in place, and store each item's block start in ``blocks``.

    Return the positions that are still tied, and the subset of them that are not first in their block.
    """
    items = order[tied] = order[tied[key_order]]
    is_start = run_start_mask(keys[key_order])
    blocks[items] = np.maximum.accumulate(tied * is_start)
    return tied[~(is_start & np.roll(is_start, -1))], tied[~is_start]
