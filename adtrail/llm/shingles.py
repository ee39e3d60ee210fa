"""Build bags (multisets) of word shingles and compute their exact intersection sizes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtrail.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    runs,
    splitmix64,
)
from adtrail.llm.words import hash_words, split_words

# The shingle hash and text index are packed into 64 bits, which limits the number of texts per call.
_HASH_BITS = 51
MAX_TEXTS = 2 ** (64 - _HASH_BITS)

_RARE_SHINGLE_THRESHOLD = 4
_CELLS_PER_BATCH = 2**22


class Bags(NamedTuple):
    """Multisets as a ragged array: bag ``i`` has ``counts[i]`` distinct ``elements`` with frequencies ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> "Bags":
        indices = concat_ranges(
            lengths_to_offsets(self.counts)[rows], self.counts[rows]
        )
        return Bags(self.elements[indices], self.weights[indices], self.counts[rows])


def build_shingle_bags(texts: pa.Array | pa.ChunkedArray, width: int) -> Bags:
    """Build a bag of lowercased ``width``-word shingles per text. A shorter text with any words yields one shingle."""
    if len(texts) > MAX_TEXTS:
        parts = build_shingle_bags(texts[:MAX_TEXTS], width), build_shingle_bags(
            texts[MAX_TEXTS:], width
        )
        return Bags(*map(np.concatenate, zip(*parts)))
    words = split_words(texts)
    padded_counts = np.maximum(words.counts, width)
    hashes = hash_words(pc.utf8_lower(words.distinct))[words.codes]
    hashes = np.insert(
        hashes,
        np.repeat(lengths_to_offsets(words.counts)[1:], padded_counts - words.counts),
        0,
    )
    counts = (padded_counts - width + 1) * (words.counts > 0)
    starts = concat_ranges(lengths_to_offsets(padded_counts)[:-1], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = shingles * np.uint64(0xD1342543DE82EF95) + hashes[starts + offset]

    keys = np.sort(
        row_indices(counts).astype(np.uint64) << _HASH_BITS
        | splitmix64(shingles) >> (64 - _HASH_BITS)
    )
    run_starts, weights = runs(keys)
    rows, elements = np.divmod(keys[run_starts], np.uint64(2**_HASH_BITS))
    return Bags(
        elements, weights, np.bincount(rows.astype(np.int64), minlength=len(texts))
    )


def pairwise_intersections(bags: Bags) -> np.ndarray:
    """Compute the intersection size (sum of element-wise minimum weights) for every pair of different bags."""
    n_bags = len(bags.counts)
    # Numbering each element's occurrences converts the multisets to sets with the same intersection sizes.
    items = np.repeat(splitmix64(bags.elements), bags.weights) + concat_ranges(
        0, bags.weights
    ).astype(np.uint64)
    order = np.argsort(items)
    bag_ids = np.repeat(row_indices(bags.counts), bags.weights)[order]
    starts, doc_freqs = runs(items[order])

    intersections = np.zeros((n_bags, n_bags), np.int32)
    for j in range(1, min(_RARE_SHINGLE_THRESHOLD, n_bags)):
        rare = starts[(doc_freqs > j) & (doc_freqs <= _RARE_SHINGLE_THRESHOLD)]
        for i in range(j):
            np.add.at(
                intersections.reshape(-1),
                bag_ids[rare + i] * n_bags + bag_ids[rare + j],
                np.int32(1),
            )
    intersections += intersections.T

    frequent = np.flatnonzero(doc_freqs > _RARE_SHINGLE_THRESHOLD)
    batch_size = _CELLS_PER_BATCH // n_bags
    for start in range(0, len(frequent), batch_size):
        batch = frequent[start : start + batch_size]
        incidence = np.zeros((n_bags, len(batch)), np.float32)
        incidence[
            bag_ids[concat_ranges(starts[batch], doc_freqs[batch])],
            row_indices(doc_freqs[batch]),
        ] = 1
        np.add(
            intersections, incidence @ incidence.T, out=intersections, casting="unsafe"
        )
    return intersections
