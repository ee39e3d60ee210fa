r"""Vectorised pre-tokenization of batches of UTF-8 bytes for byte-pair encoding (BPE).

Both common patterns match English contractions first, then runs of a single character class:

* whitespace-preserving: `` ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
* within words: ``\p{L}+|\p{N}|[^\s\p{L}\p{N}]+``
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CHAR_CLASS_EXAMPLES = {_SPACE: "\t", _LETTER: "a", _NUMBER: "1"}


def text_pretoken_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pre-token offsets for texts, attaching a single leading space to the pre-token that follows it."""
    byte_classes = _classify_bytes(data)
    is_row_boundary, is_split = _run_boundaries(byte_classes, offsets)
    after_space = (
        np.flatnonzero((byte_classes == _SPACE) & is_split[1:] & ~is_row_boundary[1:])
        + 1
    )
    last_space = after_space - 1
    while (is_continuation := _is_continuation_byte(data[last_space])).any():
        last_space -= is_continuation
    is_split[last_space] = True
    is_split[after_space[data[last_space] == ord(" ")]] = False
    return _split_contractions(is_split, data, is_row_boundary)


def word_pretoken_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pre-token offsets for words without whitespace, making each digit a separate pre-token."""
    byte_classes = _classify_bytes(data)
    is_row_boundary, is_split = _run_boundaries(byte_classes, offsets)
    is_split[:-1] |= (byte_classes == _NUMBER) & ~_is_continuation_byte(data)
    return _split_contractions(is_split, data, is_row_boundary)


def _run_boundaries(
    byte_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_row_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_row_boundary[offsets] = True
    is_split = is_row_boundary.copy()
    is_split[1:-1] |= byte_classes[1:] != byte_classes[:-1]
    return is_row_boundary, is_split


def _split_contractions(
    is_split: np.ndarray, data: np.ndarray, is_row_boundary: np.ndarray
) -> np.ndarray:
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_row_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_split)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    byte_classes = np.array(
        [_classify_code_point(point) for point in range(256)], np.uint8
    )[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.array(
        [_classify_code_point(point) for point in unique_points.tolist()], np.uint8
    )[inverse]
    byte_classes[non_ascii] = char_classes[
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return byte_classes


@cache
def _classify_code_point(point: int) -> int:
    # Delegate to the tokenizers library so that character classes match its Unicode version.
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    matches = (
        char_class
        for char_class, example in _CHAR_CLASS_EXAMPLES.items()
        if len(pre_tokenizer.pre_tokenize_str(example + chr(point))) == 1
    )
    return next(matches, _OTHER)
