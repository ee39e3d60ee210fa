"""Exact token counts for a byte-level BPE vocabulary, using vectorized rank-synchronous merges (see ``bpe``)."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adtrail.llm.arrays import binary_column, to_byte_buffers, list_lengths, row_sums
from adtrail.llm.bpe import MergeTable
from adtrail.llm.frames import sanitize_text
from adtrail.llm.pretokens import text_pretoken_offsets
from adtrail.llm.tasks import bounded_batches, byte_lengths, map_arrow_batches

# Larger batches have a higher share of duplicate pre-tokens, which are encoded only once.
BATCH_BYTES = 6 * 2**20


@dataclass(frozen=True)
class TokenCounter:
    """Computes the same token counts as the ``tokenizers`` library without materializing each text's token ids."""

    merges: MergeTable
    special_strings: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a ``tokenizers`` file. Raise ValueError if it uses normalization or non-standard pre-tokenization."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        splitter = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_standard = (
            splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not splitter["add_prefix_space"]
        )
        has_match_flags = any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        if config["normalizer"] or has_match_flags or not is_standard:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        special_strings = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        return cls(MergeTable.from_json(definition), tuple(special_strings))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self._count_around(texts, self.special_strings)

    def _count_around(
        self, texts: pa.Array, special_strings: tuple[str, ...]
    ) -> np.ndarray:
        if special_strings:
            parts = pc.split_pattern(texts, special_strings[0])
            return (
                row_sums(
                    self._count_around(parts.flatten(), special_strings[1:]) + 1,
                    list_lengths(parts),
                )
                - 1
            )
        data, offsets = to_byte_buffers(texts)
        boundaries = text_pretoken_offsets(data, offsets)
        pretokens = binary_column(data, boundaries).dictionary_encode()
        token_counts = list_lengths(self.merges.encode(pretokens.dictionary))
        return row_sums(
            token_counts[pretokens.indices.to_numpy()],
            np.diff(np.searchsorted(boundaries, offsets)),
        )


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``documents`` (``doc_id``, ``text``).

    Runs without a shuffle. Texts are never truncated, and no BOS or EOS token is added. A special token appearing in a
    text counts as one token. Null and empty texts have zero tokens, null ids are passed through, duplicate rows are
    counted separately, and empty input produces an empty result. Only the driver needs access to ``tokenizer_path``.
    """
    counter = TokenCounter.from_file(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            yield batch["doc_id"], byte_lengths(batch["text"]), counter.count(
                batch["text"]
            )

    return map_arrow_batches(
        documents.select("doc_id", sanitize_text()),
        count,
        "doc_id long, n_bytes long, n_tokens long",
    )
