"""Store one shard of a trigram model as a trie of Elias-Fano sequences (Pibiri and Venturini, 2017).

A trigram is (``before``, ``middle``, ``after``). The trie is rooted at the middle word because every lookup needed to
predict the next word shares it:

    middle -> after -> before      the bigram, and the trigram that extends it
    middle -> before               the trigram context

Each level stores *pointers* (the start offset of each parent's children) and *labels*, which are made monotonic by
adding the previous parent's last label. A child is found by a successor search relative to that label. At the trigram
level, ``before`` is remapped to its index among the middle word's contexts, which is a much smaller number.

Each node stores its log10 probability delta over the lower-order match, quantised to 12 bits. A token's score is the
sum over its matching nodes, so those nodes can be stored in different shards.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from adtrail.llm import elias_fano
from adtrail.llm.arrays import factorize, lengths_to_offsets

ABSENT = -1
VALUE_BITS = 12

# Rank ids and hash ids are stored separately because Elias-Fano is only compact and fast for evenly distributed values.
_LONG_ID = 2**32


class Nodes(NamedTuple):
    """The nodes of one trie level, sorted by parent and label, with their log10 values."""

    parents: np.ndarray
    labels: np.ndarray
    values: np.ndarray


class TrigramMatch(NamedTuple):
    """Lookup result per trigram: the middle word's count and the node value at each level, or 0 if missing."""

    count: np.ndarray
    middle: np.ndarray
    bigram: np.ndarray
    context: np.ndarray
    trigram: np.ndarray


def encode_trie(
    word_ids: np.ndarray,
    counts: np.ndarray,
    middles: Nodes,
    bigrams: Nodes,
    contexts: Nodes,
    trigrams: Nodes,
) -> dict[str, np.ndarray]:
    """Encode a trie as named arrays. Labels index the sorted ``word_ids``, except trigram labels, which index ``contexts``."""
    context_offsets = lengths_to_offsets(
        np.bincount(contexts.parents, minlength=len(counts))
    )
    remapped_labels = (
        trigrams.labels - context_offsets[bigrams.parents[trigrams.parents]]
    )
    return {
        "short ids": elias_fano.encode(word_ids[word_ids < _LONG_ID]),
        "long ids": elias_fano.encode(word_ids[word_ids >= _LONG_ID]),
        "counts": elias_fano.encode(lengths_to_offsets(counts)),
        **_encode_level("middle", middles, 1),
        **_encode_level("bigram", bigrams, len(counts)),
        **_encode_level("context", contexts, len(counts)),
        **_encode_level(
            "trigram", trigrams._replace(labels=remapped_labels), len(bigrams.labels)
        ),
    }


class Trie:
    """Vectorised trigram lookup over the arrays from :func:`encode_trie`, without copying them."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        sequences = (
            elias_fano.EliasFanoSequence(arrays[name])
            for name in ("short ids", "long ids", "counts")
        )
        self._short_ids, self._long_ids, self._counts = sequences
        self._levels = [_Level(arrays, name) for name in TrigramMatch._fields[1:]]

    def look_up(
        self, before: np.ndarray, middle: np.ndarray, after: np.ndarray
    ) -> TrigramMatch:
        middles, bigrams, contexts, trigrams = self._levels
        codes, unique_ids = factorize(middle)
        roots = middles.children(
            np.zeros(1, np.int64),
            np.zeros(len(unique_ids), np.int64),
            self._labels(unique_ids),
        )[0]
        bigram_nodes = bigrams.children(roots, codes, self._labels(after))[0]
        context_nodes, context_positions = contexts.children(
            roots, codes, self._labels(before)
        )
        trigram_nodes = trigrams.children(
            bigram_nodes, np.arange(len(bigram_nodes)), context_positions
        )[0]
        counts = self._counts[roots + 1] - self._counts[np.maximum(roots, 0)]
        nodes_by_level = roots[codes], bigram_nodes, context_nodes, trigram_nodes
        return TrigramMatch(
            counts[codes],
            *(
                level.values(nodes)
                for level, nodes in zip(self._levels, nodes_by_level)
            ),
        )

    def _labels(self, word_ids: np.ndarray) -> np.ndarray:
        codes, unique_ids = factorize(word_ids)
        (positions, is_known), long_id_indices = self._short_ids.successor(
            unique_ids
        ), np.flatnonzero(unique_ids >= _LONG_ID)
        long_id_positions, is_known[long_id_indices] = self._long_ids.successor(
            unique_ids[long_id_indices]
        )
        positions[long_id_indices] += long_id_positions
        return np.where(is_known, positions, ABSENT)[codes]


class _Level:
    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        self._pointers = elias_fano.EliasFanoSequence(arrays[f"{name} pointers"])
        self._labels = elias_fano.EliasFanoSequence(arrays[f"{name} labels"])
        self._codes = arrays[f"{name} codes"]
        self._codebook = arrays[f"{name} codebook"]

    def children(
        self, parents: np.ndarray, parent_indices: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each label under ``parents[parent_indices]``, returning its node and position among its siblings."""
        starts = self._pointers[np.maximum(parents, 0)]
        ends = self._pointers[parents + 1]
        successors, is_equal = self._labels.successor(
            self._labels[starts][parent_indices] + labels + 1
        )
        positions = successors - 1 - starts[parent_indices]
        exists = is_equal & (labels != ABSENT) & (successors <= ends[parent_indices])
        return np.where(exists, successors - 1, ABSENT), np.where(
            exists, positions, ABSENT
        )

    def values(self, nodes: np.ndarray) -> np.ndarray:
        values = np.zeros(len(nodes))
        exists = nodes != ABSENT
        values[exists] = self._codebook[
            elias_fano.read_bits(self._codes, VALUE_BITS, nodes[exists])
        ]
        return values


def _encode_level(name: str, nodes: Nodes, num_parents: int) -> dict[str, np.ndarray]:
    child_counts = np.bincount(nodes.parents, minlength=num_parents)
    pointers = lengths_to_offsets(child_counts)
    labels = np.append(0, nodes.labels + 1)
    labels[1:] += lengths_to_offsets(labels[pointers[1:]] * (child_counts > 0))[
        nodes.parents
    ]
    codes, codebook = _quantise(nodes.values)
    return {
        f"{name} pointers": elias_fano.encode(pointers),
        f"{name} labels": elias_fano.encode(labels),
        f"{name} codes": elias_fano.pack_bits(codes, VALUE_BITS),
        f"{name} codebook": codebook.astype(np.float32),
    }


def _quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise values into equal-width bins, returning the bin codes and a codebook of bin means."""
    min_value = values.min(initial=0)
    max_value = values.max(initial=0)
    num_bins = 2**VALUE_BITS
    codes = np.rint(
        (values - min_value) * ((num_bins - 1) / (max_value - min_value or 1))
    ).astype(np.uint16)
    return codes, np.bincount(codes, values, num_bins) / np.maximum(
        np.bincount(codes, minlength=num_bins), 1
    )
