"""Pack documents into training sequences of bounded length, splitting only those that exceed the capacity.

A sequence holds at most two pieces longer than a third of its capacity, so placing them is a matching problem that a
greedy algorithm solves optimally. The smaller pieces are then placed with best-fit decreasing bin packing.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtrail.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
)
from adtrail.llm.frames import settle, unique_column_name, sanitize_text
from adtrail.llm.tasks import (
    bounded_batches,
    iter_groups,
    map_arrow_batches,
    map_arrow_groups,
)

# Encodes texts as a ragged array: the flattened token ids and the length of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

CAPACITY = 4096
BATCH_BYTES = 6 * 2**20

# Pieces are packed in random groups of about this size. Each group leaves about one sequence partially filled.
PIECES_PER_GROUP = 16_384


def chunk_documents(
    documents: DataFrame, encode: Encoder, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``), append ``eos_id`` and split into pieces of at most ``capacity``.

    Each piece has ``doc_id``, ``piece`` (its index), ``start`` (its token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces one piece containing only ``eos_id``. Null ids are
    passed through, and duplicate rows are chunked independently.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            token_ids, lengths = encode(batch["text"])
            token_ids = np.insert(
                token_ids, lengths_to_offsets(lengths)[1:], eos_id
            ).astype("<u4")
            piece_counts = lengths // capacity + 1
            rows = row_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            sizes = np.minimum(lengths[rows] + 1 - piece_indices * capacity, capacity)
            yield batch["doc_id"].take(
                rows
            ), piece_indices, piece_indices * capacity, sizes, binary_column(
                token_ids, lengths_to_offsets(sizes)
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_arrow_batches(
        documents.select("doc_id", sanitize_text()), chunk_batches, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, lot_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces`` (``doc_id``, ``piece``, ``length``).

    Sequences are filled contiguously from offset 0. Existing ``sequence_id`` and ``offset`` columns are overwritten and
    all others are preserved. Pieces of equal length are placed in id order, duplicate rows are placed separately, and
    empty input produces no sequences. The job fails if a length is null or exceeds the capacity.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group_col = unique_column_name(pieces, "lot")
    # Row ids distribute even identical rows across groups. Materialise them so that task retries see the same ids.
    with_row_ids = settle(pieces.withColumn(group_col, F.monotonically_increasing_id()))
    num_groups = max(1, math.ceil(with_row_ids.count() / lot_pieces))

    def pack_groups(table: pa.Table) -> Iterator[list]:
        for group in iter_groups(table, [group_col]):
            group = group.sort_by(
                [
                    ("length", "descending"),
                    ("doc_id", "ascending"),
                    ("piece", "ascending"),
                ]
            )
            sequence_ids, offsets = place_pieces(group["length"].to_pylist(), capacity)
            yield [
                *group.drop_columns(group_col).columns,
                np.array(sequence_ids) * num_groups + group[group_col][0].as_py(),
                offsets,
            ]

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return map_arrow_groups(
        with_row_ids.withColumn(
            group_col, F.pmod(F.xxhash64(group_col), F.lit(num_groups))
        ),
        [group_col],
        pack_groups,
        schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``ids`` and the pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = (
        token_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
    return packed.groupBy("sequence_id").agg(pieces).select("sequence_id", *columns)


def place_pieces(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return the sequence id and offset of each piece. ``lengths`` must be sorted in descending order."""
    if lengths and lengths[0] > capacity:
        raise ValueError(
            f"a piece of {lengths[0]} tokens fits no sequence of {capacity}"
        )
    num_large = sum(3 * length > capacity for length in lengths)
    sequence_ids = _pair_large_pieces(lengths[:num_large], capacity)
    sequence_lengths = [0] * len(set(sequence_ids))
    offsets = []
    for sequence_id, length in zip(sequence_ids, lengths):
        offsets.append(sequence_lengths[sequence_id])
        sequence_lengths[sequence_id] += length

    sequences_by_gap = defaultdict(list)
    for sequence_id, used in enumerate(sequence_lengths):
        sequences_by_gap[capacity - used].append(sequence_id)
    gaps = sorted(sequences_by_gap)
    num_sequences = len(sequence_lengths)
    for length in lengths[num_large:]:
        best_fit = bisect_left(gaps, length)
        if best_fit == len(gaps):
            gap = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            gap = gaps[best_fit]
            sequence_id = sequences_by_gap[gap].pop()
            if not sequences_by_gap[gap]:
                del gaps[best_fit]
        if not sequences_by_gap[gap - length]:
            insort(gaps, gap - length)
        sequences_by_gap[gap - length].append(sequence_id)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
    return sequence_ids, offsets


def _pair_large_pieces(lengths: list[int], capacity: int) -> list[int]:
    """Assign sequence ids by greedily pairing the longest unassigned piece with the longest one that fits with it."""
    sequence_ids = [-1] * len(lengths)
    # Gaps grow as pieces get shorter, so a candidate that fits once always fits. The longest is on top of the stack.
    candidates = []
    next_candidate = len(lengths) - 1
    num_sequences = 0
    for piece, length in enumerate(lengths):
        if sequence_ids[piece] >= 0:
            continue
        sequence_ids[piece] = num_sequences
        while next_candidate > piece and lengths[next_candidate] + length <= capacity:
            candidates.append(next_candidate)
            next_candidate -= 1
        while candidates and sequence_ids[candidates[-1]] >= 0:
            candidates.pop()
        if candidates:
            sequence_ids[candidates.pop()] = num_sequences
        num_sequences += 1
    return sequence_ids
