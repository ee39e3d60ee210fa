"""Tests that sequence packing includes every token exactly once and uses few sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adtrail.llm import queries
from adtrail.llm.bpe import resolve_tokenizer_path
from adtrail.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    place_pieces,
)
from adtrail.llm.word_encoder import WordEncoder
from tests.llm.support import make_documents, random_text, with_conflicting_columns


@pytest.fixture(scope="module")
def encoder() -> WordEncoder:
    return WordEncoder.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def assert_gapless(packed_rows: list, capacity: int) -> None:
    fill_levels = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == fill_levels[row.sequence_id]
        fill_levels[row.sequence_id] += row.length
    assert max(fill_levels.values()) <= capacity


def reference_fill_levels(lengths: list[int], capacity: int) -> list[int]:
    large = [length for length in lengths if 3 * length > capacity]
    levels = []
    small = lengths[len(large) :]
    while large:
        first = large.pop(0)
        second = next(
            (candidate for candidate in large if first + candidate <= capacity), 0
        )
        levels.append(first + (large.pop(large.index(second)) if second else 0))
    for length in small:
        best_fit = max(
            (level for level in levels if level + length <= capacity), default=0
        )
        levels.append(length + (levels.pop(levels.index(best_fit)) if best_fit else 0))
    return sorted(levels)


def test_large_pieces_are_paired_and_small_pieces_use_best_fit():
    sequence_ids, offsets = place_pieces([12, 9, 7, 6, 5, 5, 3, 1, 1], 12)
    assert list(zip(sequence_ids, offsets)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (2, 7),
        (3, 6),
        (1, 9),
        (3, 11),
        (4, 0),
    ]
    with pytest.raises(ValueError):
        place_pieces([13], 12)


def test_placement_matches_reference_implementation():
    rng = random.Random(0)
    for _ in range(300):
        lengths = sorted(rng.choices(range(1, 31), k=rng.randrange(40)), reverse=True)
        levels = Counter()
        for sequence_id, length in zip(place_pieces(lengths, 30)[0], lengths):
            levels[sequence_id] += length
        assert sorted(levels.values()) == reference_fill_levels(lengths, 30)


def test_edge_case_rows_round_trip_through_packing(spark, encoder):
    rows = [
        (0, None),
        (1, ""),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, random_text(0, 3000)),
    ]
    rows += [(None, "ΟΔΟΣ İ <|endoftext|>")]
    rows += [(5, "the same row")] * 300 + [
        (6 + n, random_text(n, n % 20)) for n in range(200)
    ]
    ids, texts = zip(*rows)
    pieces_df = chunk_documents(
        with_conflicting_columns(make_documents(spark, texts, ids)), encoder, 1, 64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS lot", "'x' AS offset"), 64, lot_pieces=100
    )
    packed_rows = packed_df.collect()
    expected = expected_pieces(rows, 64)
    assert Counter(row[:6] for row in packed_rows) == Counter(
        (*piece, "x") for piece in expected
    )
    assert_gapless(packed_rows, 64)

    unpacked = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        unpacked.update(
            (doc_id, part.tobytes()) for doc_id, part in zip(sequence.doc_ids, parts)
        )
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_layout(make_documents(spark, [])).collect() == []


def test_packs_sample_data_near_optimally(spark, sample_dir, sample_documents):
    packed = queries.packed_sequences(spark, sample_dir).collect()
    expected = expected_pieces(
        [(row["doc_id"], row["text"]) for row in sample_documents], 4096
    )
    assert sorted(row[:5] for row in packed) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert_gapless(packed, 4096)
    assert (
        len({row.sequence_id for row in packed})
        <= math.ceil(sum(row.length for row in packed) / 4096) + 1
    )
