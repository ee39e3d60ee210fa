"""Interpolated Kneser-Ney smoothing (Chen and Goodman, 1998) of the trigram counts of one shard.

Most counts can be computed locally within a shard. The exceptions are counts for hot middle words and corpus counts for
rare words not listed in the layout. For these, each shard emits partial counts and receives the global sums.
"""

from typing import NamedTuple

import numpy as np

from adtrail.llm.arrays import run_start_mask, factorize
from adtrail.llm.ngram_records import OMITTED, Layout
from adtrail.llm.ngram_trie import Nodes, encode_trie


class _Pairs(NamedTuple):
    """The sorted distinct (parent, label) pairs, and the pair index of each input row."""

    parents: np.ndarray
    labels: np.ndarray
    of_row: np.ndarray


def distinct_pairs(parents: np.ndarray, labels: np.ndarray) -> _Pairs:
    """Factorize the (parent, label) pairs of two integer columns. Values must be below 2 ** 31."""
    label_bits = int(labels.max(initial=0)).bit_length()
    row_bits = len(labels).bit_length()
    keys = parents.astype(np.int64) << label_bits | labels
    if int(keys.max(initial=0)).bit_length() + row_bits < 64:
        # Sorting keys with the row index packed into the low bits is several times faster than argsort.
        keys = np.sort(keys << row_bits | np.arange(len(keys)))
        order = keys & (1 << row_bits) - 1
        keys = keys >> row_bits
    else:
        order = np.argsort(keys)
        keys = keys[order]
    is_first = run_start_mask(keys)
    pair_ids = np.empty(len(keys), np.int32)
    pair_ids[order] = np.cumsum(is_first, dtype=np.int32) - 1
    keys = keys[np.flatnonzero(is_first)]
    return _Pairs(
        (keys >> label_bits).astype(np.int32),
        (keys & (1 << label_bits) - 1).astype(np.int32),
        pair_ids,
    )


class ShardCounts:
    """The n-grams in a shard's records, with counts at each trie level."""

    def __init__(
        self,
        layout: Layout,
        left: np.ndarray,
        middle: np.ndarray,
        right: np.ndarray,
        counts: np.ndarray,
    ):
        roles = layout.roles(left, middle, right)
        self._layout = layout
        self._words, (left, middle, right) = _encode_words(left, middle, right)
        self._middles, middle = _compact_labels(middle, len(self._words))
        self._counts = np.bincount(middle, counts * roles.middle).astype(np.int64)

        has_right = self._words[right] != OMITTED
        has_left = self._words[left] != OMITTED
        self._bigrams = distinct_pairs(middle[has_right], right[has_right])
        self._contexts = distinct_pairs(middle[has_left], left[has_left])
        trigrams = self._trigrams = distinct_pairs(
            self._bigrams.of_row[roles.trigram[has_right]],
            self._contexts.of_row[roles.trigram[has_left]],
        )
        self._uses = np.bincount(trigrams.of_row, counts[roles.trigram])

        num_bigrams = len(self._bigrams.labels)
        num_contexts = len(self._contexts.labels)
        num_middles = len(self._middles)
        is_owned = (
            np.bincount(self._bigrams.of_row, roles.bigram[has_right], num_bigrams) > 0
        )
        continuation_counts = np.bincount(trigrams.parents, minlength=num_bigrams)
        # At each level, the first row holds each node's total count and the last row its distinct word count.
        self._sums = [
            np.array(
                [
                    np.bincount(self._bigrams.parents, weights, num_middles)
                    for weights in (continuation_counts, is_owned)
                ]
            ),
            np.array([continuation_counts]),
            np.array(
                [
                    np.bincount(trigrams.labels, weights, num_contexts)
                    for weights in (self._uses, None)
                ]
            ),
            np.array([np.bincount(right, counts * roles.trigram, len(self._words))]),
        ]

    @property
    def trigram_count(self) -> int:
        return len(self._uses)

    def shared_parts(self) -> np.ndarray:
        """Return this shard's partial counts as five rows: the three key words, total count and distinct word count."""
        words = self._words
        middles = self._words[self._middles]
        middle_ids, bigram_ids, context_ids, word_ids = shared_nodes = (
            self._shared_nodes()
        )
        keys = [
            (OMITTED, middles[middle_ids], OMITTED),
            (
                OMITTED,
                middles[self._bigrams.parents[bigram_ids]],
                words[self._bigrams.labels[bigram_ids]],
            ),
            (
                words[self._contexts.labels[context_ids]],
                middles[self._contexts.parents[context_ids]],
                OMITTED,
            ),
            (OMITTED, OMITTED, words[word_ids]),
        ]
        levels = zip(keys, self._sums, shared_nodes)
        partials = (
            np.broadcast_arrays(*key, sums[0, nodes], sums[-1, nodes])
            for key, sums, nodes in levels
        )
        return np.hstack([np.array(partial, np.int64) for partial in partials])

    def complete(self, global_sums: np.ndarray) -> None:
        """Replace partial counts with the last two rows of :meth:`shared_parts`, summed across all shards."""
        for sums, nodes in zip(self._sums, self._shared_nodes()):
            sums[:, nodes], global_sums = (
                global_sums[: len(sums), : len(nodes)],
                global_sums[:, len(nodes) :],
            )

    def to_trie(self, discount: float) -> dict[str, np.ndarray]:
        """Smooth the fully aggregated counts and encode them as a trie."""
        bigrams = self._bigrams
        contexts = self._contexts
        trigrams = self._trigrams
        (
            (middle_total, middle_distinct),
            (continuation_counts,),
            (context_total, context_distinct),
            (word_counts,),
        ) = self._sums
        is_listed = self._layout.is_listed(self._words)
        word_counts[is_listed] = self._layout.counts[self._words[is_listed]]

        middle_backoff = discount * middle_distinct / middle_total
        context_backoff = discount * context_distinct / context_total
        backoff_probs = (
            middle_backoff[bigrams.parents]
            * self._layout.unigram_probability(word_counts)[bigrams.labels]
        )
        bigram_probs = (continuation_counts - discount) / middle_total[
            bigrams.parents
        ] + backoff_probs
        backoff_counts = (
            discount
            * context_distinct[trigrams.labels]
            * bigram_probs[trigrams.parents]
        )
        return encode_trie(
            self._words,
            self._counts,
            Nodes(
                np.zeros(len(self._middles), np.int64),
                self._middles,
                np.log10(middle_backoff),
            ),
            Nodes(
                bigrams.parents, bigrams.labels, np.log10(bigram_probs / backoff_probs)
            ),
            Nodes(contexts.parents, contexts.labels, np.log10(context_backoff)),
            Nodes(
                trigrams.parents,
                trigrams.labels,
                np.log10(1 + (self._uses - discount) / backoff_counts),
            ),
        )

    def _shared_nodes(self) -> list[np.ndarray]:
        is_hot = self._layout.is_busy(self._words[self._middles])
        is_predicted = np.bincount(self._bigrams.labels, minlength=len(self._words)) > 0
        is_unlisted = is_predicted & ~self._layout.is_listed(self._words)
        both_hot = (
            is_hot[self._bigrams.parents]
            & self._layout.is_busy(self._words)[self._bigrams.labels]
        )
        masks = is_hot, both_hot, is_hot[self._contexts.parents], is_unlisted
        return [np.flatnonzero(mask) for mask in masks]


def _encode_words(*columns: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Dictionary-encode the columns, returning their shared sorted vocabulary and each column's indices into it."""
    factorized = [
        (codes.astype(np.int32), distinct)
        for codes, distinct in map(factorize, columns)
    ]
    vocabulary, inverse = np.unique(
        np.concatenate([distinct for _, distinct in factorized]), return_inverse=True
    )
    lookups = np.split(
        inverse.astype(np.int32),
        np.cumsum([len(distinct) for _, distinct in factorized]),
    )
    return vocabulary, [
        lookup[codes] for lookup, (codes, _) in zip(lookups, factorized)
    ]


def _compact_labels(
    labels: np.ndarray, num_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct labels and each input label's index into them."""
    is_present = np.bincount(labels, minlength=num_labels) > 0
    return (
        np.flatnonzero(is_present),
        (np.cumsum(is_present, dtype=np.int32) - 1)[labels],
    )
