"""Vectorized byte-pair encoding (BPE) for batches of pre-tokens.

A batch of pre-tokens is stored as one ragged array of symbols. Each pass finds the lowest-ranked pair in every
pre-token and merges all its occurrences at once. Pre-tokens with no mergeable pair are excluded from later passes,
which makes those passes cheaper.
"""

import json
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from adtrail.llm.arrays import (
    to_byte_buffers,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    runs,
)
from adtrail.llm.tasks import bounded_ranges, byte_lengths

# Sized so that a batch's symbols, ranks and positions fit in the CPU cache.
_SYMBOLS_PER_BATCH = 2**17

# Bytes that byte-level vocabularies map to their own code point. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)

_NO_RANK = np.iinfo(np.uint32).max


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class MergeTable:
    """Merge rules of a byte-level vocabulary in rank order, plus the initial token ID for each byte."""

    pairs: pd.Index
    merged: np.ndarray
    inner_bytes: np.ndarray
    final_bytes: np.ndarray
    separator: int

    @classmethod
    def from_json(cls, tokenizer_json: str) -> "MergeTable":
        """Parse the contents of a ``tokenizers`` JSON file. Raise ValueError unless it is plain byte-level BPE."""
        model = json.loads(tokenizer_json)["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(
                "only plain byte-pair vocabularies can be merged as arrays"
            )
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        extra_code_points = iter(range(0x100, 0x200))
        byte_to_char = [
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        separator = max(vocab.values()) + 1
        return cls(
            pd.Index(
                [
                    vocab[left] * (separator + 1) + vocab[right]
                    for left, right in merges
                ],
                np.int64,
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            np.array([vocab[char] for char in byte_to_char], np.int32),
            np.array([vocab[char + word_suffix] for char in byte_to_char], np.int32),
            separator,
        )

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Encode each pre-token as a list of token IDs. Pre-tokens must be non-empty."""
        chunks = [list_column(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        for start, end in bounded_ranges(byte_lengths(pretokens), _SYMBOLS_PER_BATCH):
            data, offsets = to_byte_buffers(pretokens[start:end])
            symbols = self.inner_bytes[data]
            symbols[offsets[1:] - 1] = self.final_bytes[data[offsets[1:] - 1]]
            lengths = np.diff(offsets) + 1
            token_ids = self._merge(
                np.insert(symbols, offsets[1:], self.separator), lengths
            )
            is_token = token_ids != self.separator
            chunks.append(
                list_column(
                    token_ids[is_token], row_sums(is_token.astype(np.int64), lengths)
                )
            )
        return pa.concat_arrays(chunks)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to separator-terminated rows.

        The result has each final symbol at the position of its first byte, and separators elsewhere.
        """
        result = np.full(len(symbols), self.separator, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_RANK
            done_idx = np.flatnonzero(~is_active)
            result[positions[done_idx]] = symbols[done_idx]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & is_active)
            )
            symbols[pair_starts] = self.merged[ranks[pair_starts]]
            is_merged = np.zeros(len(symbols), bool)
            is_merged[pair_starts] = True
            is_active[pair_starts + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            merged_idx = np.flatnonzero(is_merged[active_idx])
            lengths = np.diff(np.flatnonzero(symbols == self.separator), prepend=-1)
            ranks[merged_idx] = self._ranks(
                symbols[merged_idx], symbols[merged_idx + 1]
            )
            ranks[merged_idx - 1] = self._ranks(
                symbols[merged_idx - 1], symbols[merged_idx]
            )
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # get_indexer returns -1 for unknown pairs, which wraps to _NO_RANK when cast to uint32.
        return self.pairs.get_indexer(
            left.astype(np.int64) * (self.separator + 1) + right
        ).astype(np.uint32)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Resolve overlapping matches in runs of identical symbols by keeping every other pair, starting from the left."""
    if not (np.diff(pair_starts) == 1).any():
        return pair_starts
    return pair_starts[
        concat_ranges(0, runs(pair_starts - np.arange(len(pair_starts)))[1]) % 2 == 0
    ]
