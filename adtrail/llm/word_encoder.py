"""BPE encoding with end-of-word markers. Whitespace is dropped, so each word is encoded independently."""

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adtrail.llm.arrays import (
    binary_column,
    to_byte_buffers,
    list_column,
    list_lengths,
    concat_ranges,
    row_sums,
)
from adtrail.llm.bpe import MergeTable
from adtrail.llm.pretokens import word_pretoken_offsets
from adtrail.llm.words import split_words

# The normalizers and pre-tokenizer pattern that a supported tokenizer must use.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLIT_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}

# Matches printable Latin-1 words, for which normalization reduces to lowercasing in every Unicode version.
_PLAIN_WORD = r"^[\x{21}-\x{7E}\x{A1}-\x{FF}]+$"


@dataclass
class WordEncoder:
    """Produces the same token ids as the ``tokenizers`` library, but encodes each distinct word only once per batch.

    Printable Latin-1 words use vectorized merges, which are several times faster. Other words fall back to the library.
    """

    definition: str
    merges: MergeTable
    special_strings: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str) -> "WordEncoder":
        """Load a ``tokenizers`` file. Raise ValueError if its normalizers or pre-tokenizers are unsupported."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        normalizers = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        patterns = [
            step.get("pattern")
            for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        ]
        if normalizers != _NORMALIZERS or patterns != [_SPLIT_PATTERN, None]:
            raise ValueError(f"{path} is not a lower-casing tokenizer with word ends")
        special_strings = tuple(token["content"] for token in config["added_tokens"])
        return cls(definition, MergeTable.from_json(definition), special_strings)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return the flattened token ids and the token count per text."""
        words = split_words(texts)
        is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD)
        for special_token in self.special_strings:
            is_plain = pc.and_not(
                is_plain, pc.match_substring(words.distinct, special_token)
            )
        needs_fallback = pc.invert(is_plain)
        plain_words = words.distinct.filter(is_plain)
        fallback_words = words.distinct.filter(needs_fallback)
        encoded = pa.concat_arrays(
            [self._encode_plain(plain_words), self._encode_others(fallback_words)]
        )
        rows = np.argsort(
            np.argsort(needs_fallback.to_numpy(zero_copy_only=False), kind="stable")
        )[words.codes]
        lengths = list_lengths(encoded)[rows]
        ids = encoded.values.to_numpy()[
            concat_ranges(encoded.offsets.to_numpy()[rows], lengths)
        ]
        return ids, row_sums(lengths, words.counts)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(pc.utf8_lower(words))
        boundaries = word_pretoken_offsets(data, offsets)
        pretokens = binary_column(data, boundaries).dictionary_encode()
        ids = self.merges.encode(pretokens.dictionary).take(pretokens.indices)
        return list_column(
            ids.flatten(),
            row_sums(list_lengths(ids), np.diff(np.searchsorted(boundaries, offsets))),
        )

    def _encode_others(self, words: pa.Array) -> pa.Array:
        ids = [
            self._library.encode(word, add_special_tokens=False).ids
            for word in words.to_pylist()
        ]
        return pa.array(ids, pa.large_list(pa.int32()))

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)
