"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A *window* is a byte substring of the minimum match length. The BWT of the full corpus would not fit in one task, so
windows are first partitioned into groups such that identical windows share a group:

1. Every window has a content-defined anchor (see ``anchors``). A window whose anchor occurs nowhere else is unique.
   The rest are extracted from their texts, with adjacent windows merged into one *segment*.
2. All segments for an anchor are assigned to the group of one text region containing that anchor, so a near-duplicate
   is co-located with its original in long segments. A frequent anchor gets its own group. At most two copies of
   identical segments are retained.
3. A group that is still too large, such as all the contexts of a very common passage, is split again using longer
   anchors, and finally whole windows.

Each task distributes its groups' segments round-robin across shards, computes each shard's BWT, and merges the results
(see ``bwt``). Intervals of merged rows with a common prefix of the minimum length identify the repeats. Hashes only
determine grouping; the merge compares the actual bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.binding import bind
from adtrail.llm.anchors import find_anchor_runs
from adtrail.llm.arrays import to_byte_buffers, lengths_to_offsets, row_sums
from adtrail.llm.bwt import merge_transforms, to_symbols, transform
from adtrail.llm.frames import digest, settle, unique_column_name
from adtrail.llm.tasks import (
    bounded_batches,
    bounded_ranges,
    byte_lengths,
    group_runs,
    map_arrow_batches,
    map_arrow_groups,
)
from adtrail.operators.joins import lookup_join

MIN_LENGTH = 400

# Merging takes about 100 bytes of memory per input byte in a group.
GROUP_BYTES = 2 * 2**20

# Small groups are batched into one merge, up to a size whose arrays fit in the CPU cache.
_MERGE_BYTES = 2**16
_SHARDS = 4
_BATCH_BYTES = 8 * 2**20


def find_repeated_spans(
    documents: DataFrame, min_length: int = MIN_LENGTH, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Find spans in ``documents`` (``doc_id``, ``text``) covered by repeated substrings of ``min_length`` bytes.

    Returns ``doc_id``, ``n_bytes``, the maximal repeated ``spans`` (``start``, ``end``), and the remaining bytes as
    ``kept``. Every occurrence counts, including the first and overlapping ones in the same text. Matches never cross
    document boundaries. Texts are never truncated; null and empty texts have no spans. Ids are not used for matching,
    so they may be null, and duplicate rows match each other. Empty input produces an empty result.
    """
    with_spans = _with_repeated_spans(
        documents.select("doc_id", "text"), "found", min_length, group_bytes
    )
    content = F.col("found.content")
    spans = F.col("found.spans")
    n_bytes = F.length(content).cast("long")
    remaining = _remove_spans(content, spans).cast("binary")
    return with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        remaining.alias("kept"),
    )


def remove_repeated_spans(
    documents: DataFrame, min_length: int = MIN_LENGTH, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving all rows and columns.

    Characters only partially covered by a span are retained, so the text remains valid UTF-8. Null texts stay null.
    """
    struct_col = unique_column_name(documents, "found")
    content = F.col(struct_col)["content"]
    spans = bind(
        content,
        lambda data: _align_to_char_boundaries(data, F.col(struct_col)["spans"]),
    )
    text = F.when(F.col(struct_col)["has_text"], _remove_spans(content, spans))
    with_spans = _with_repeated_spans(documents, struct_col, min_length, group_bytes)
    return with_spans.withColumn("text", text).drop(struct_col)


def _with_repeated_spans(
    documents: DataFrame, output_col: str, length: int, group_bytes: int
) -> DataFrame:
    """Add a struct column with the text's bytes as ``content``, its repeated ``spans``, and a ``has_text`` flag."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("content")
    texts = documents.select(digest(content).alias("key"), content).filter(
        F.length("content") >= length
    )
    anchor_lengths = [length - length * 2 // 3, length - length // 25, length]
    windows = _find_repeated_windows(texts, length, anchor_lengths, group_bytes)
    byte_range = F.struct(
        F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )
    ranges_by_key = windows.groupBy("key").agg(
        F.sort_array(F.collect_set(byte_range)).alias("covered")
    )
    spans = F.transform(
        _merge_adjacent_runs(
            F.col("covered"), lambda earlier, later: later.start <= earlier.end
        ),
        lambda run: F.struct(run.head.start.alias("start"), run.tail.end.alias("end")),
    )

    text_struct = F.struct(
        digest(content).alias("key"),
        content,
        F.col("text").isNotNull().alias("has_text"),
    )
    keyed = documents.withColumn(output_col, text_struct)
    lookup_col = unique_column_name(keyed, output_col)
    spans_by_key = settle(
        ranges_by_key.select(F.struct("key", spans.alias("spans")).alias(lookup_col))
    )
    joined = keyed.join(
        spans_by_key, F.col(output_col)["key"] == F.col(lookup_col)["key"], "left"
    )
    spans = F.coalesce(F.col(lookup_col)["spans"], F.array())
    return joined.withColumn(
        output_col, F.col(output_col).withField("spans", spans)
    ).drop(lookup_col)


def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_lengths: list[int], group_bytes: int
) -> DataFrame:
    """Return the start offset ranges (``first``, ``last``) of repeated windows in ``texts`` (``key``, ``content``)."""
    anchor_length, *remaining_lengths = anchor_lengths
    segments = settle(_find_candidate_segments(texts, length, anchor_length))
    mergeable, recursive_results = segments, []
    if remaining_lengths:
        sizes = (
            segments.select("group", "stretch", "size")
            .distinct()
            .groupBy("group")
            .agg(F.sum("size").alias("sum"))
        )
        oversized = settle(sizes.filter(F.col("sum") > group_bytes).select("group"))
        if not oversized.isEmpty():
            mergeable = segments.join(oversized, "group", "left_anti")
            skewed = settle(
                _keep_at_most_two_copies(
                    segments.join(oversized, "group", "left_semi")
                ).drop("group")
            )
            recursive_results.append(
                _find_repeated_windows(skewed, length, remaining_lengths, group_bytes)
            )

    merge = partial(_merge_groups, length=length)
    merged = map_arrow_groups(
        _keep_at_most_two_copies(mergeable),
        ["group"],
        merge,
        "key binary, first long, last long",
    )
    repeats = (
        merged.unionByName(*recursive_results) if recursive_results else merged
    ).withColumnRenamed("key", "stretch")
    joined = lookup_join(
        segments.select("key", "start", "stretch"), settle(repeats), ["stretch"]
    )
    return joined.select(
        "key",
        *((F.col("start") + F.col(bound)).alias(bound) for bound in ("first", "last"))
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return segments that may contain repeats, with their ``content``, ``start``, ``group`` and hash (``stretch``)."""
    anchors_per_window = length - anchor_length + 1
    # A region has about 64 anchors. Only anchors that occur at most 64 times are grouped by region.
    region_size = 32 * anchors_per_window
    max_frequency = 64

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in bounded_batches(batches, "content", _BATCH_BYTES):
            result = find_anchor_runs(
                *to_byte_buffers(batch["content"]), length, anchor_length, region_size
            )
            yield batch["key"].take(
                result.rows
            ), result.first, result.last, result.anchors, result.recurs

    runs = settle(
        map_arrow_batches(
            texts,
            find_anchors,
            "key binary, first int, last int, anchor long, recurs boolean",
        )
    )
    region_index = (F.col("first") / region_size).cast("int").alias("region")
    frequency = F.sum(1 + F.col("recurs").cast("int")).alias("uses")
    anchors = runs.groupBy("anchor").agg(
        frequency, F.min(F.xxhash64("key", region_index)).alias("leader")
    )
    group = (
        F.when(F.col("uses") > max_frequency, F.col("anchor"))
        .otherwise(F.col("leader"))
        .alias("group")
    )
    candidate_runs = lookup_join(
        runs, settle(anchors.filter("uses > 1").select("anchor", group)), ["anchor"]
    )

    run = F.struct("first", "last", "group", region_index)
    runs_by_key = candidate_runs.groupBy("key").agg(
        F.sort_array(F.collect_set(run)).alias("runs")
    )
    merged_runs = _merge_adjacent_runs(F.col("runs"), _continues_segment)
    segment_ranges = settle(runs_by_key.select("key", merged_runs.alias("runs")))
    segments = bind(
        F.col("content"),
        lambda content: F.transform(
            "runs", lambda run: _build_segment(content, run, length)
        ),
    )
    exploded = lookup_join(texts, segment_ranges, ["key"]).select(
        "key", F.inline(segments)
    )
    return exploded.withColumns(
        {"stretch": digest(F.col("content")), "size": F.length("content")}
    )


def _build_segment(content: Column, run: Column, length: int) -> Column:
    segment = F.substring(
        content, run.head.first + 1, run.tail.last - run.head.first + length
    )
    return F.struct(
        run.head.first.alias("start"),
        run.head.group.alias("group"),
        segment.alias("content"),
    )


def _continues_segment(earlier: Column, later: Column) -> Column:
    return (
        (later.first == earlier.last + 1)
        & (later.group == earlier.group)
        & (later.region == earlier.region)
    )


def _keep_at_most_two_copies(segments: DataFrame) -> DataFrame:
    """Keep at most two copies of each segment per group, which is enough to detect a repeat."""
    num_copies = F.least(F.count("*"), F.lit(2)).cast("int")
    distinct = segments.groupBy("stretch", "group").agg(
        F.array_repeat(F.first("content"), num_copies).alias("copies")
    )
    return distinct.select(
        F.col("stretch").alias("key"), "group", F.explode("copies").alias("content")
    )


def _merge_groups(table: pa.Table, length: int) -> Iterator[tuple]:
    table = table.combine_chunks()
    group_sizes = group_runs(table, ["group"])[1]
    group_offsets = lengths_to_offsets(group_sizes)
    for start, end in bounded_ranges(
        row_sums(byte_lengths(table["content"]), group_sizes), _MERGE_BYTES
    ):
        # Similar segments are adjacent, so round-robin sharding leaves few long common prefixes within each shard.
        shards = [
            np.arange(group_offsets[start] + shard, group_offsets[end], _SHARDS)
            for shard in range(_SHARDS)
        ]
        segments = table.take(np.concatenate(shards))
        data, offsets = to_byte_buffers(segments["content"])
        symbols, offsets = to_symbols(data, offsets), offsets + np.arange(len(offsets))
        shard_offsets = offsets[
            lengths_to_offsets(np.array([len(shard) for shard in shards]))
        ]
        transforms = [
            transform(shard) for shard in np.split(symbols, shard_offsets[1:-1])
        ]
        merged = merge_transforms([shard.symbols for shard in transforms], length)

        is_match = merged.common == length
        positions = np.concatenate(
            [
                offset + shard.positions
                for offset, shard in zip(shard_offsets, transforms)
            ]
        )
        is_repeat = np.zeros(len(symbols), bool)
        is_repeat[positions[merged.interleave[is_match | np.roll(is_match, -1)]]] = True
        starts, ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield segments["key"].take(rows), starts - offsets[rows], ends - 1 - offsets[
            rows
        ]


def _merge_adjacent_runs(
    items: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive items that satisfy ``can_merge`` into runs, and return each run's ``head`` and ``tail``."""
    heads = F.filter(
        items,
        lambda item, i: ~F.coalesce(can_merge(F.get(items, i - 1), item), F.lit(False)),
    )
    tails = F.filter(
        items,
        lambda item, i: ~F.coalesce(can_merge(item, F.get(items, i + 1)), F.lit(False)),
    )
    return F.zip_with(
        heads,
        tails,
        lambda head, tail: F.struct(head.alias("head"), tail.alias("tail")),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Spark copies a binary value on every read from a row, so bind it to read it only once.
    return F.array_join(bind(content, extract_gaps), "")


def _align_to_char_boundaries(content: Column, spans: Column) -> Column:
    def nearest_boundary(offset: Column, direction: int) -> Column:
        positions = [offset + direction * distance for distance in range(4)]
        boundaries = (
            F.when(~F.substring(content, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in positions
        )
        return F.coalesce(*boundaries, offset)

    def shrink_span(span: Column) -> Column:
        return F.struct(
            nearest_boundary(span.start, 1).alias("start"),
            nearest_boundary(span.end, -1).alias("end"),
        )

    return F.filter(F.transform(spans, shrink_span), lambda span: span.start < span.end)
