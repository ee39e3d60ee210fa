"""Tests that merged BWTs are in suffix order and repeated spans match a brute-force window count."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from adtrail.llm import queries
from adtrail.llm.anchors import find_anchor_runs
from adtrail.llm.arrays import to_byte_buffers
from adtrail.llm.bwt import END, merge_transforms, to_symbols, transform
from adtrail.llm.repeats import find_repeated_spans, remove_repeated_spans
from tests.llm.support import make_documents, random_text, with_conflicting_columns


def brute_force_repeats(texts: list[str | None], length: int) -> list[tuple]:
    """Return the byte length, repeated spans and remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    results = []
    window_hashes = [
        [hash(data[i : i + length]) for i in range(len(data) - length + 1)]
        for data in encoded_texts
    ]
    hash_counts = Counter(itertools.chain(*window_hashes))
    for data, doc_hashes in zip(encoded_texts, window_hashes):
        repeat_mask = np.zeros(len(data), bool)
        for i, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                repeat_mask[i : i + length] = True
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                len(data),
                tuple(map(tuple, spans)),
                np.frombuffer(data, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(
    spark, texts: list[str | None], length: int, ids: list | None = None, **options
) -> None:
    ids = ids or list(range(len(texts)))
    actual = find_repeated_spans(
        with_conflicting_columns(make_documents(spark, texts, ids)), length, **options
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in actual
    ) == Counter(
        (doc_id, *result)
        for doc_id, result in zip(ids, brute_force_repeats(texts, length))
    )


def random_strings(rng: random.Random, count: int, max_length: int) -> list[bytes]:
    return [
        bytes(rng.choices(b"\0a\xff", [1, 6, 1], k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


def test_bwt_merge_sorts_suffixes_and_bounds_common_prefix_lengths():
    rng = random.Random(0)
    for depth in [1, 2, 3, 7, 12, 25] * 10:
        shards = [
            to_symbols(*to_byte_buffers(pa.array(random_strings(rng, 3, 30))))
            for _ in range(3)
        ]
        transforms, suffixes = [transform(shard) for shard in shards], []
        for shard, transformed in zip(shards, transforms):
            shard_suffixes = [
                shard[position:].tolist() for position in transformed.positions
            ]
            assert shard_suffixes == sorted(shard_suffixes)
            suffixes += [
                suffix[: suffix.index(END)][:depth] for suffix in shard_suffixes
            ]
        merge_result = merge_transforms(
            [transformed.symbols for transformed in transforms], depth
        )
        merged_suffixes = [suffixes[row] for row in merge_result.interleave]
        assert merged_suffixes == sorted(suffixes)
        for pair, lcp_bound in zip(
            itertools.pairwise(merged_suffixes), merge_result.common[1:]
        ):
            exact_lcp = len(os.path.commonprefix(pair))
            assert lcp_bound <= exact_lcp <= 2 * lcp_bound and (lcp_bound == depth) == (
                exact_lcp == depth
            )


def test_runs_cover_every_window_and_equal_windows_share_an_anchor():
    texts = random_strings(random.Random(0), 30, 3000) + [b"short", b"ab" * 500]
    runs = find_anchor_runs(*to_byte_buffers(pa.array(texts)), 12, 4, 100)
    anchors = {}
    seen = []
    for row, first, last, anchor, may_repeat in zip(*runs):
        windows = [texts[row][i : i + 12] for i in range(first, last + 1)]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert first // 100 == last // 100 and (
            may_repeat or len(set(windows)) == len(windows)
        )
        seen += [(row, i) for i in range(first, last + 1)]
    assert seen == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 11)
    ]


def test_handles_edge_case_rows(spark):
    passage = random_text(0, 200)
    other_text = random_text(1, 200)
    long_text = random_text(2, 60_000)
    texts = [
        None,
        "",
        "a" * 400,
        "b" * 401,
        "xyz" * 4000,
        f"1{passage[:400]}2",
        f"3{passage[:400]}4",
    ]
    texts += [
        f"5{passage[500:899]}6",
        f"7{passage[500:899]}8",
        other_text[:300],
        other_text[300:600],
        other_text[:600],
    ]
    texts += [
        f"{long_text} {long_text[5000:30_000]}",
        long_text[::-1][:900],
        long_text[::-1][:900],
        "q" + "rs" * 201,
    ]
    assert_matches_brute_force(spark, texts, 400, [*range(12), None, 13, 13, 14])


def test_high_frequency_passage_is_split_into_single_windows(spark, as_at_scale):
    passage = random_text(0, 20)
    texts = [
        random_text(n, n % 9, "ab") + passage[n % 7 :] + random_text(-n, n % 11, "abc")
        for n in range(300)
    ]
    texts += [random_text(1, 40)] * 150 + ["z" * n for n in range(40, 120)]
    assert_matches_brute_force(spark, texts, 50, group_bytes=500)


def test_removal_preserves_columns_and_utf8_boundaries(spark):
    # In UTF-8, é and ĩ end with the same byte, and é and è start with the same byte.
    documents = with_conflicting_columns(
        make_documents(spark, ["aé0123456789éb", "cĩ0123456789èd", None, "", "alone"])
    )
    result_df = remove_repeated_spans(documents, 10)
    assert result_df.columns == documents.columns
    assert [row.text for row in sorted(result_df.collect())] == [
        "aééb",
        "cĩèd",
        None,
        "",
        "alone",
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(make_documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_documents):
    expected = zip(
        sample_documents,
        brute_force_repeats([row["text"] for row in sample_documents], 400),
    )
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        (
            row["doc_id"],
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for row, (size, spans, remaining) in expected
    )
