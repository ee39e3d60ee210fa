"""Convert texts to trigram records and assign each record to a language model shard.

Each token is the ``after`` word of a (``before``, ``middle``, ``after``) record. Records are partitioned by middle word,
unless it is a hot key (``is_busy``) that is too frequent for one task. Hot keys are salted with the following word, or
with both neighbours if that word is also hot. Salting can put a record in a different shard from its middle word,
context or bigram, so each of those gets an extra record with the other words omitted.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtrail.llm.arrays import factorize, lengths_to_offsets, splitmix64
from adtrail.llm.words import word_hashes

# Placeholder id for a word omitted from a record.
OMITTED = 0

_BOUNDARY_HASH = 0


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``codes`` index ``hashes``, with ``counts`` per text. Code 0 is the end-of-text boundary."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def trigrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the codes of the trigram ending at each token. Each text is left-padded with two boundary tokens."""
        middle = np.roll(self.codes, 1)
        return np.roll(self.codes, 2) * (middle != 0), middle, self.codes


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters, split on ASCII whitespace and append a boundary token to each text."""
    hashes, counts = word_hashes(pc.ascii_lower(texts))
    codes, unique_hashes = factorize(
        np.insert(hashes.view(np.int64), lengths_to_offsets(counts), _BOUNDARY_HASH)
    )
    return Tokens(unique_hashes, codes[1:].astype(np.int32), counts + 1)


class RecordRoles(NamedTuple):
    """Boolean masks for whether each record represents its middle word, bigram, context and trigram."""

    middle: np.ndarray
    bigram: np.ndarray
    context: np.ndarray
    trigram: np.ndarray


@dataclass(frozen=True)
class Layout:
    """Model metadata needed by every task. Its size is bounded regardless of corpus size.

    The most frequent words are sorted by hash and use their 1-based frequency rank as a short id. All other words use
    their hash, so no word is dropped. ``counts`` and ``spreads`` (the shard count per hot key) are indexed by rank.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    spreads: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        counts: np.ndarray,
        num_tokens: int,
        vocab_size: int,
        shard_tokens: int,
    ) -> "Layout":
        by_count = np.lexsort((hashes, -counts))
        hashes = hashes[by_count]
        counts = counts[by_count]
        by_hash = np.argsort(hashes)
        salt_counts = -(-2 * counts[2 * counts > shard_tokens] // shard_tokens)
        totals = np.array(
            [num_tokens, vocab_size, max(1, -(-num_tokens // shard_tokens))]
        )
        return cls(
            hashes[by_hash],
            (by_hash + 1).astype(np.int32),
            np.append(0, counts),
            np.append(1, salt_counts),
            totals,
        )

    @property
    def tokens(self) -> int:
        return int(self.totals[0])

    @property
    def shards(self) -> int:
        return int(self.totals[2])

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with additive smoothing (0.5) over the vocabulary plus one unknown word."""
        return (counts + 0.5) / (self.totals[0] + 0.5 * (self.totals[1] + 1))

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        word_ids = hashes & 2**61 - 1 | 2**61
        order = np.argsort(hashes)
        if len(self.hashes):
            positions = np.minimum(
                np.searchsorted(self.hashes, hashes[order]), len(self.hashes) - 1
            )
            is_frequent = self.hashes[positions] == hashes[order]
            word_ids[order[is_frequent]] = self.ranks[positions[is_frequent]]
        return word_ids

    def is_listed(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids < len(self.counts)

    def is_busy(self, word_ids: np.ndarray) -> np.ndarray:
        """Return whether each word is a hot key. ``OMITTED`` is treated as hot."""
        return word_ids < len(self.spreads)

    def records(
        self, word_ids: np.ndarray, *codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return each record's shard, source row and three words, given trigrams as three index arrays into ``word_ids``."""
        hot_rows = np.flatnonzero(self.is_busy(word_ids)[codes[1]])
        hot_bigram_rows = hot_rows[self.is_busy(word_ids)[codes[2][hot_rows]]]
        rows = np.concatenate(
            [np.arange(len(codes[1])), hot_rows, hot_rows, hot_bigram_rows],
            dtype=np.int32,
        )
        before, middle, after = words = [word_ids[column[rows]] for column in codes]
        # The extra records represent the context, the middle word and the bigram, in that order.
        before[len(codes[1]) + len(hot_rows) :] = after[
            len(codes[1]) : len(rows) - len(hot_bigram_rows)
        ] = OMITTED

        shards = self._shard(word_ids)[codes[1][rows]]
        hot_rows = np.flatnonzero(self.is_busy(middle))
        salt_hashes = splitmix64(
            splitmix64(before[hot_rows] * self.is_busy(after[hot_rows]))
            + after[hot_rows].view(np.uint64)
        )
        salts = (salt_hashes >> np.uint64(1)).view(np.int64) % self.spreads[
            middle[hot_rows]
        ]
        shards[hot_rows] = self._shard(middle[hot_rows] + (salts << 32))
        return shards, rows, words

    def _shard(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys) % np.uint64(self.shards)).astype(np.int32)

    def roles(
        self, before: np.ndarray, middle: np.ndarray, after: np.ndarray
    ) -> RecordRoles:
        is_unsalted = ~self.is_busy(middle)
        has_before = before != OMITTED
        has_after = after != OMITTED
        is_bigram = is_unsalted | ~self.is_busy(after) | ~has_before & has_after
        return RecordRoles(
            is_unsalted | ~has_before & ~has_after,
            is_bigram,
            is_unsalted | has_before & ~has_after,
            has_before & has_after,
        )
