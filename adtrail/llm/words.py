"""Split texts on ASCII whitespace and dictionary-encode them, so each distinct word is processed once per batch."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtrail.llm.arrays import (
    to_byte_buffers,
    list_lengths,
    concat_ranges,
    row_sums,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORDS_PER_BATCH = 2**14
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class Words(NamedTuple):
    """Dictionary-encoded words: flattened ``codes`` index into ``distinct``; ``counts`` is the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split each text into words matching ``WORD_PATTERN``. Null texts have no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    counts = list_lengths(parts)
    # Leading or trailing whitespace produces an empty string, which must be dropped.
    empty_code = pc.index(distinct, "").as_py()
    if empty_code < 0:
        return Words(distinct, codes, counts)
    is_word = codes != empty_code
    distinct = pa.concat_arrays([distinct[:empty_code], distinct[empty_code + 1 :]])
    return Words(
        distinct,
        (codes - (codes > empty_code))[is_word],
        row_sums(is_word.astype(np.int64), counts),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    data, offsets = to_byte_buffers(words)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes (as in :func:`hash_words`) and the word count per text."""
    data, offsets = to_byte_buffers(texts)
    data = np.insert(data, offsets, ord(" "))
    is_space = (data == ord(" ")) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    return _hash_spans(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte blocks, each mixed with its distance from the span's end."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = np.empty(len(starts), np.uint64)
    for start in range(0, len(starts), _WORDS_PER_BATCH):
        batch = slice(start, start + _WORDS_PER_BATCH)
        hashes[batch], long_spans = hash_blocks(
            starts[batch], lengths[batch]
        ), start + np.flatnonzero(lengths[batch] > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        hashes[long_spans] += row_sums(
            hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
            extra_blocks,
        )
    return hashes
