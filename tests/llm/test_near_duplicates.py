"""Tests that MinHash signatures are unbiased and near-duplicate clusters match an all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from adtrail.llm import near_duplicates, queries
from adtrail.llm.bag_minhash import compute_signatures
from adtrail.llm.clusters import find_connected_components
from adtrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from adtrail.llm.shingles import Bags, pairwise_intersections, build_shingle_bags
from tests.llm.support import (
    counted_tiles,
    make_documents,
    random_text,
    random_words,
    label_connected_components,
    with_conflicting_columns,
)
from tests.support import frame


def count_shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    sets = {
        doc_id: {(item, n) for item, count in bag.items() for n in range(count)}
        for doc_id, bag in bags.items()
        if bag
    }
    pairs = itertools.combinations(sets, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    return label_connected_components(texts, edges)


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"{word}{rng.randrange(2)}" if i in positions else word
        for i, word in enumerate(words)
    )


@pytest.mark.parametrize(
    "weights",
    [([1], [2]), ([3, 1], [5, 7]), ([1000, 3], [700, 90]), ([1] * 300, [1, 2] * 150)],
)
def test_signature_match_rate_estimates_weighted_jaccard(weights):
    size, trials = len(weights[0]), 200
    elements = np.repeat(
        np.arange(trials * size, dtype=np.uint64).reshape(trials, size), 2, axis=0
    ).ravel()
    signatures = compute_signatures(
        Bags(
            elements,
            np.tile(np.concatenate(weights), trials),
            np.full(2 * trials, size),
        ),
        125,
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert match_rates.mean() == pytest.approx(similarity, abs=0.012)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / 125, rel=0.35
    )


def test_signature_is_independent_of_batch():
    bags = build_shingle_bags(
        pa.array(
            [random_text(n, 1 + n * n % 500, "ab") for n in range(200)] + ["a " * 900]
        ),
        5,
    )
    batch_signatures = compute_signatures(bags, 125)
    for row in (0, 3, 20, 200):
        assert np.array_equal(
            compute_signatures(bags.take(np.array([row])), 125)[0],
            batch_signatures[row],
        )


def test_pairwise_intersections_are_exact():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abA", k=rng.randrange(40))) for _ in range(30)]
    intersections = pairwise_intersections(build_shingle_bags(pa.array(texts), 5))
    for i, j in itertools.permutations(range(30), 2):
        assert (
            intersections[i, j]
            == (count_shingles(texts[i]) & count_shingles(texts[j])).total()
        )


def test_finds_connected_components_across_tasks(spark):
    edges = [(n, n + 1) for n in range(150) if n % 50] + [
        (1000, n) for n in range(1001, 1100)
    ]
    members = {}
    for row in find_connected_components(
        frame(spark, edges, "one long, other long").repartition(5), links_per_task=50
    ).collect():
        members.setdefault(row.component, []).append(row.node)
    actual = {node: min(nodes) for nodes in members.values() for node in nodes}
    assert actual == label_connected_components(itertools.chain(*edges), edges)


def test_large_sparse_cluster_matches_brute_force(spark, as_at_scale):
    rng = random.Random(0)
    base_words = random_words(0, 120)
    texts = [
        apply_random_edits(base_words, rng.randint(1, 4), rng) for _ in range(240)
    ] + [random_text(1, 90)] * 200
    texts += [f"{random_text(2, 70)} {random_text(n, n % 25)}" for n in range(10, 110)]
    actual = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_bytes=12_000)
    ).collect()
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 20 < len(set(expected.values())) < 300
    assert sorted(actual) == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    ]


def test_templated_pages_cluster_correctly_without_all_pairs_comparison(spark):
    template = random_text(0, 100)
    texts = [f"{template} {random_text(n, 14 + n % 20)}" for n in range(1, 500)]
    # Add near-duplicates of some pages, plus a few pages with so little unique text that they match the shorter ones.
    texts += [f"{text} end" for text in texts[::71]] + [
        f"{template} {random_text(-n, 9)} x" for n in range(600, 604)
    ]
    with counted_tiles(near_duplicates) as tiled_row_counts:
        actual = cluster_near_duplicates(
            make_documents(spark, texts), SimilarityConfig(block_bytes=8000)
        ).collect()
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 400 < len(set(expected.values())) < 490
    assert sorted(actual) == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    ]
    assert sum(tiled_row_counts) < 25 * len(texts)


def test_handles_edge_case_rows(spark):
    long = random_text(0, 250_000)
    line = random_text(1, 10) + " "
    rows = [
        (0, None),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two words more"),
    ]
    rows += [
        (7, long),
        (8, f"{long} end"),
        (9, long[: len(long) // 2]),
        (10, line * 20),
        (11, line * 40),
    ]
    rows += [
        (12, "same row"),
        (12, "same row"),
        (None, "same row"),
        (13, "a b c d e f g h"),
        (14, "a b c d e f g h i"),
    ]
    ids, texts = zip(*rows)
    documents = with_conflicting_columns(make_documents(spark, texts, ids))
    cluster_ids = [0, 1, 2, 3, 4, 4, 6, 7, 7, 9, 10, 11, 12, 12, 12, 13, 13]
    expected = Counter(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in zip(ids, cluster_ids)
    )
    assert Counter(cluster_near_duplicates(documents).collect()) == expected
    assert sorted(drop_near_duplicates(documents).collect()) == sorted(
        {row for row in documents.collect() if row.doc_id in cluster_ids}
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_documents):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in sample_documents}
    )
    assert {
        row.doc_id: row.class_id
        for row in queries.document_duplicates(spark, sample_dir).collect()
    } == expected
