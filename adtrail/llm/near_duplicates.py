"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Documents whose BagMinHash signatures match in a band share an LSH bucket. Buckets are grouped by a representative
document (``host``), so two documents that share many buckets are compared only once or twice. Each task computes exact
similarities within a group and emits a spanning forest of the similarity graph rather than every matching pair.

Large groups are first verified in blocks that each include the host, which connects close duplicates in linear time.
Documents left outside the group's largest cluster are then compared with the whole group, so no edge is missed. When
there are many such outliers, as with templated pages, a filter on unique shingles prunes most of them first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.arrays import list_column, lengths_to_offsets, row_indices, row_sums
from adtrail.llm.bag_minhash import band_keys, compute_signatures
from adtrail.llm.clusters import (
    find_connected_components,
    union_components,
    with_cluster_leaders,
)
from adtrail.llm.frames import digest, settle, unique_column_name, sanitize_text
from adtrail.llm.shingles import Bags, pairwise_intersections, build_shingle_bags
from adtrail.llm.tasks import (
    bounded_batches,
    bounded_ranges,
    byte_lengths,
    group_runs,
    map_arrow_batches,
    map_arrow_groups,
)
from adtrail.llm.tiles import with_tiles
from adtrail.operators.joins import lookup_join

_BATCH_BYTES = 2**20
_ROWS_PER_BATCH = 256
_ROUNDING_TOLERANCE = 1e-9

# Counting a group's shingles costs about as much as comparing the group against this many blocks.
_BLOCK_COUNT_THRESHOLD = 8

# Minimum size assumed for a text, which bounds the number of texts in a batch or block.
_MIN_TEXT_BYTES = 640


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 20,000 for pairs at the threshold and 1 in two million at a
    similarity of 0.85. ``block_bytes`` only affects task size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5
    block_bytes: int = 2**20


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``kept`` for each row of ``documents`` (``doc_id``, ``text``).

    A cluster is a connected component of the similarity graph. Its ``class_id`` is its smallest ``doc_id``, and that
    document is marked ``kept``. Texts are compared case-insensitively and without truncation. A text that is null or
    has no words forms a singleton cluster. Duplicate rows are all returned, in the same cluster. Null ids sort last.
    Empty input produces an empty result.
    """
    return _assign_clusters(documents, similarity).select("doc_id", "class_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`cluster_near_duplicates`."""
    key_col = unique_column_name(documents, "identity")
    kept_keys = settle(
        _assign_clusters(documents, similarity)
        .filter("kept")
        .select(F.struct("doc_id", "node").alias(key_col))
    )
    join_key = F.struct("doc_id", digest(sanitize_text()).alias("node"))
    return (
        documents.withColumn(key_col, join_key)
        .dropDuplicates([key_col])
        .join(kept_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _assign_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    # Exact duplicates map to the same graph node.
    texts = documents.select("doc_id", sanitize_text()).withColumn(
        "node", digest(F.col("text"))
    )
    compute_bands = partial(_compute_minhash_bands, similarity=similarity)
    signatures = settle(
        map_arrow_batches(
            texts,
            compute_bands,
            "doc_id long, node binary, size long, bands array<long>",
        )
    )
    clusters = _cluster_candidates(
        texts.select("node", "text").dropDuplicates(["node"]),
        _find_bucket_members(signatures),
        similarity,
    )

    doc_nodes = signatures.select(
        "doc_id", "node", (F.size("bands") > 0).alias("has_words")
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_null"), "doc_id", "node")
    leader = F.when(F.col("has_words"), F.col("leader")).otherwise(sort_key)
    with_leaders = with_cluster_leaders(doc_nodes, clusters, sort_key)
    return with_leaders.select(
        "doc_id",
        "node",
        leader["doc_id"].alias("class_id"),
        (leader == sort_key).alias("kept"),
    )


def _compute_minhash_bands(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple]:
    for batch in batches:
        sizes = np.maximum(byte_lengths(batch["text"]), _MIN_TEXT_BYTES)
        for start, end in bounded_ranges(sizes, _BATCH_BYTES):
            chunk = batch[start:end]
            bags = build_shingle_bags(chunk["text"], similarity.shingle_words)
            signatures = compute_signatures(
                bags, similarity.bands * similarity.band_slots
            )[bags.counts > 0]
            bands = list_column(
                band_keys(signatures, similarity.bands).ravel(),
                (bags.counts > 0) * similarity.bands,
            )
            # Cap each size at half a block so that no group has more blocks than texts.
            yield chunk["doc_id"], chunk["node"], np.minimum(
                sizes[start:end], similarity.block_bytes // 2
            ), bands


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the distinct ``node``, ``size`` and ``host`` rows for LSH buckets with more than one text."""
    bucket_entries = signatures.select(
        "node", "size", F.explode("bands").alias("bucket")
    )
    node_hash = F.xxhash64("node")
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min(node_hash).alias("host"), F.max(node_hash).alias("last")
    )
    shared_buckets = settle(buckets.filter("host != last").drop("last"))
    return settle(
        lookup_join(bucket_entries, shared_buckets, ["bucket"])
        .select("node", "size", "host")
        .distinct()
    )


def _cluster_candidates(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(tiles: DataFrame) -> DataFrame:
        verify = partial(_verify_candidates, similarity=similarity)
        group_keys = ["host", "tile"]
        return settle(
            map_arrow_groups(
                tiles.select(*group_keys, "node", "text"),
                group_keys,
                verify,
                "one binary, other binary",
            )
        )

    group_sizes = members.groupBy("host").agg(
        F.ceil(F.sum("size") / similarity.block_bytes).alias("blocks")
    )
    large_groups = settle(group_sizes.filter("blocks > 1"))
    node_hash = F.xxhash64("node")
    num_blocks = F.coalesce("blocks", F.lit(1))
    tiles = F.when(
        node_hash == F.col("host"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(F.pmod(node_hash, num_blocks)))
    candidates = settle(
        texts.join(lookup_join(members, large_groups, ["host"], "left"), "node")
    )
    edges = find_edges(candidates.withColumn("tile", F.explode(tiles)))
    clusters = find_connected_components(edges)
    if large_groups.isEmpty():
        return clusters

    large_group_members = settle(
        candidates.filter("blocks > 1").join(clusters, "node", "left")
    )
    cluster_sizes = (
        large_group_members.filter("component IS NOT NULL")
        .groupBy("host", "component")
        .count()
    )
    largest_clusters = cluster_sizes.groupBy("host").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    is_outside = F.col("component").isNull() | (F.col("component") != F.col("largest"))
    flagged_members = lookup_join(
        large_group_members, settle(largest_clusters), ["host"], "left"
    ).withColumn("is_outside", is_outside)
    tiles = with_tiles(
        _select_comparison_sides(flagged_members, similarity),
        ["host"],
        F.col("size"),
        similarity.block_bytes,
    )
    return find_connected_components(edges.union(find_edges(tiles)))


def _select_comparison_sides(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split large groups into probe and build sides (``is_probe``) that cover every edge of an ``is_outside`` text.

    ``private`` is the fraction of a text's shingles that occur in no other text. Above ``1 - threshold`` the text has no
    edges. Every edge has a *low-uniqueness* endpoint, whose fraction is at most ``(1 - threshold) / (1 + threshold)``.
    """

    def assign_sides(
        df: DataFrame, probe_filter: Column, build_filter: Column
    ) -> DataFrame:
        is_probe = F.array_compact(
            F.array(
                F.when(F.col("is_outside") & probe_filter, True),
                F.when(build_filter, False),
            )
        )
        return df.withColumn("is_probe", F.explode(is_probe))

    outlier_sizes = (
        candidates.filter("is_outside")
        .groupBy("host")
        .agg(F.sum("size").alias("outside_bytes"))
    )
    groups_to_prune = settle(
        outlier_sizes.filter(
            F.col("outside_bytes") > _BLOCK_COUNT_THRESHOLD * similarity.block_bytes
        )
    )
    if groups_to_prune.isEmpty():
        return assign_sides(candidates, F.lit(True), F.lit(True))

    candidates = lookup_join(candidates, groups_to_prune, ["host"], "left")
    needs_pruning = F.col("outside_bytes").isNotNull()
    fractions = _unique_shingle_fractions(
        candidates.filter(needs_pruning)
        .select("node", "text")
        .dropDuplicates(["node"]),
        similarity,
    )
    scored = lookup_join(
        candidates.withColumn("rank", F.xxhash64("node")), fractions, ["rank"], "left"
    )
    unique_fraction = F.coalesce(F.when(needs_pruning, F.col("private")), F.lit(0.0))
    max_fraction = 1 - similarity.threshold + _ROUNDING_TOLERANCE
    eligible = settle(scored.filter(unique_fraction <= max_fraction))
    has_low_uniqueness = unique_fraction <= max_fraction / (1 + similarity.threshold)
    secondary_groups = eligible.filter(needs_pruning).withColumn(
        "host", F.bitwise_not("host")
    )
    return assign_sides(eligible, F.lit(True), has_low_uniqueness).union(
        assign_sides(secondary_groups, has_low_uniqueness, ~has_low_uniqueness)
    )


def _unique_shingle_fractions(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's unique-shingle fraction (``private``), if nonzero, keyed by node hash (``rank``)."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            bags = build_shingle_bags(batch["text"], similarity.shingle_words)
            rows = row_indices(bags.counts)
            yield bags.elements, batch["rank"].take(rows), bags.weights / row_sums(
                bags.weights, bags.counts
            )[rows]

    keyed_texts = texts.select(F.xxhash64("node").alias("rank"), "text")
    by_shingle = map_arrow_batches(
        keyed_texts, explode_shingles, "shingle long, rank long, share double"
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.count("*").alias("holders"),
        F.min("rank").alias("rank"),
        F.min("share").alias("share"),
    )
    return settle(
        shingle_stats.filter("holders = 1")
        .groupBy("rank")
        .agg(F.sum("share").alias("private"))
    )


def _verify_candidates(
    table: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple]:
    tile_sizes = group_runs(table, ["host", "tile"])[1]
    offsets = lengths_to_offsets(tile_sizes)
    for start, end in bounded_ranges(
        row_sums(byte_lengths(table["text"]), tile_sizes), _BATCH_BYTES
    ):
        chunk = table[offsets[start] : offsets[end]]
        bags = build_shingle_bags(chunk["text"], similarity.shingle_words)
        tiles = np.split(
            np.arange(len(chunk)), offsets[start + 1 : end] - offsets[start]
        )
        roots = np.concatenate(
            [
                tile[_find_component_roots(bags.take(tile), similarity.threshold)]
                for tile in tiles
            ]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(chunk)))
        yield chunk["node"].take(non_roots), chunk["node"].take(roots[non_roots])


def _find_component_roots(bags: Bags, threshold: float) -> np.ndarray:
    """Return, for each bag, the index of the first bag in its connected component."""
    intersections = pairwise_intersections(bags)
    totals = row_sums(bags.weights, bags.counts)
    roots = np.arange(len(totals))
    for start in range(0, len(totals), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        src, dst = np.nonzero(
            intersections[rows] / (totals[rows, None] + totals - intersections[rows])
            >= threshold
        )
        union_components(roots, start + src, dst)
    return roots
