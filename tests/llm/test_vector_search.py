"""Tests comparing nearest-neighbour search and embedding deduplication with brute force."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtrail.llm import cell_search, queries
from adtrail.llm.cliques import NO_CLIQUE, Cliques
from adtrail.llm.learned_partitions import balanced_partition, build_neighbour_graph
from adtrail.llm.multi_index import MultiIndex
from adtrail.llm.neighbours import build_neighbour_index, find_nearest_neighbours
from adtrail.llm.tiles import with_tiles
from adtrail.llm.vector_duplicates import link_similar_vectors
from adtrail.llm.vectors import normalize_rows
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    counted_tiles,
    label_connected_components,
    with_conflicting_columns,
)
from tests.support import frame

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def make_clustered_vectors(count: int, num_clusters: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(num_clusters, 32))[
        rng.integers(num_clusters, size=count)
    ]
    return (
        (centroids + noise * rng.normal(size=centroids.shape))
        .astype(np.float32)
        .astype(float)
    )


def make_embeddings(spark, vectors: np.ndarray, labels: np.ndarray | None = None):
    labels = np.zeros(len(vectors), int) if labels is None else labels
    return frame(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )


def compute_recall(results: list, vectors: np.ndarray) -> float:
    normalized, hits = normalize_rows(vectors), []
    for query in range(0, len(vectors), 50):
        cosines, top_k = (normalized * normalized[query]).sum(axis=1), sorted(
            row for row in results if row.query_id == query
        )
        assert [row.rank for row in top_k] == [1, 2, 3, 4, 5]
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in top_k] == pytest.approx(
            [cosines[row.vec_id] for row in top_k], abs=1e-12
        )
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")[:6]
            if vec_id != query
        ][:5]
        hits += [row.vec_id in true_neighbours for row in top_k]
    return np.mean(hits)


def test_partitions_are_balanced_and_colocate_neighbours():
    normalized = normalize_rows(make_clustered_vectors(1001, 40, 0.5))
    neighbours = build_neighbour_graph(normalized)
    partition_ids = balanced_partition(normalized, neighbours, 3)
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.85


def test_cells_are_probed_in_distance_order_within_margin():
    normalized = normalize_rows(make_clustered_vectors(500, 100, 0.5))
    index = MultiIndex.fit(normalized, 6, 0.93, 0.99)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    assigned_cells, rows, cells = index.visit(normalized)
    assert len(cells) < 0.5 * len(normalized) * len(centroids)
    for row, vector in enumerate(normalized):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        expected = np.argsort(distances)[
            : (distances <= distances.min() + index.margin).sum()
        ]
        assert (
            cells[rows == row].tolist() == expected.tolist()
            and assigned_cells[row] == expected[0]
        )


def test_each_probe_member_pair_shares_exactly_one_bounded_tile(spark):
    df = frame(
        spark,
        [(n // 150, n, n % 3 == 0) for n in range(160)],
        "cell int, node long, is_probe boolean",
    )
    tiles = with_tiles(df, ["cell"], F.lit(1), 20).collect()
    assert max(Counter((row.cell, row.tile) for row in tiles).values()) < 60
    pairs = [
        (a.node, b.node)
        for a in tiles
        for b in tiles
        if a[::3] == b[::3] and a.is_probe > b.is_probe
    ]
    assert len(pairs) == len(set(pairs)) == 50 * 100 + 4 * 6


def test_neighbour_recall_on_clustered_data_with_one_third_duplicates(
    spark, as_at_scale
):
    vectors = make_clustered_vectors(6000, 150, 0.5)
    vectors[::3] = vectors[0]
    index = build_neighbour_index(make_embeddings(spark, vectors), sample_rows=2500)
    assert index.recall >= 0.98 and index.probes <= index.router.partitions / 4
    actual = find_nearest_neighbours(
        index, F.col("vec_id") % 50 == 0, shard_rows=200
    ).collect()
    assert compute_recall(actual, vectors) >= 0.95
    assert [row.vec_id for row in sorted(actual) if row.query_id == 150] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_neighbour_search_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0]),
        (3, [2.0]),
        (2, [5.0, 0.0]),
        (1, [-3.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in [*rows, *zip(range(50, 350, 50), INVALID_VECTORS)]
    ]
    for size, expected in [
        (len(rows), [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -0.6)]),
        (1, []),
        (0, []),
    ]:
        index = build_neighbour_index(
            with_conflicting_columns(frame(spark, rows[:size], EMBEDDINGS_SCHEMA))
        )
        assert (
            sorted(find_nearest_neighbours(index, F.col("vec_id") % 50 == 0).collect())
            == expected
        )


def test_neighbour_recall_on_sample_data(spark, sample_tables):
    data_dir = sample_tables / "sf0.1"
    vectors = np.array(
        pq.read_table(data_dir / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, str(data_dir)).collect(), vectors
        )
        >= 0.93
    )


def test_deduplication_near_threshold_with_one_third_duplicates(spark, as_at_scale):
    vectors = make_clustered_vectors(3000, 200, 0.27)
    labels = np.arange(3000) % 7 // 6
    vectors[::3] = vectors[0]
    vectors[::6] = (vectors[::6] + 0.01 * make_clustered_vectors(500, 500, 1)).astype(
        np.float32
    )
    normalized = normalize_rows(vectors)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(3000, dtype=bool)
    )
    expected = label_connected_components(
        range(3000), np.argwhere(np.triu(adjacency)).tolist()
    )

    actual = sorted(
        link_similar_vectors(
            make_embeddings(spark, vectors, labels), shard_rows=100
        ).collect()
    )
    degrees = np.array([row.n_links for row in actual])
    is_original = np.arange(3000) % 3 > 0
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.999 * adjacency.sum()
    assert (
        adjacency[is_original].sum() > 3000
        and degrees[is_original].sum() >= 0.98 * adjacency[is_original].sum()
    )
    assert all(expected[row.component_id] == expected[row.vec_id] for row in actual)
    assert np.mean([row.component_id == expected[row.vec_id] for row in actual]) > 0.99
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def make_borderline_clusters() -> np.ndarray:
    """Generate two tight clusters whose centroid similarity is near the threshold, plus outliers at varied distances."""
    rng = np.random.default_rng(0)
    centroids = np.zeros((2, 32))
    centroids[:, :2] = [[1, 0], [0.93, 0.37]]
    noise = np.where(np.arange(1500) < 1200, 0.01, rng.uniform(0.02, 0.12, 1500))[
        :, None
    ]
    return (
        (centroids[np.arange(1500) % 2] + noise * rng.normal(size=(1500, 32)))
        .astype(np.float32)
        .astype(float)
    )


def test_cliques_are_fully_connected_and_candidates_cover_external_edges():
    normalized = normalize_rows(make_borderline_clusters())
    cliques = Cliques.fit(normalized, 0.93, 0.1)
    adjacency = normalized @ normalized.T >= 0.93
    assigned = cliques.assign(normalized)
    rows, candidates = cliques.in_reach(normalized, assigned)
    assert set(assigned) == {NO_CLIQUE, 0, 1}
    for clique in (0, 1):
        assert adjacency[assigned == clique][:, assigned == clique].all()
        assert set(
            np.flatnonzero(
                adjacency[assigned == clique].any(axis=0) & (assigned < clique)
            )
        ) <= set(rows[candidates == clique])
    assert (
        len(
            Cliques.fit(
                normalize_rows(make_clustered_vectors(1000, 200, 0.1)), 0.93, 0.1
            ).centres
        )
        == 0
    )


def test_finds_edges_between_cliques_and_to_outliers(spark):
    vectors = make_borderline_clusters()
    labels = np.arange(1500) % 5 // 4
    vectors[:20] = vectors[0]
    normalized = normalize_rows(vectors)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(1500, dtype=bool)
    )
    components = label_connected_components(
        range(1500), np.argwhere(np.triu(adjacency)).tolist()
    )
    actual = link_similar_vectors(
        make_embeddings(spark, vectors, labels), recall=1.0, shard_rows=150
    ).collect()
    assert sorted(row[:3] for row in actual) == list(
        zip(components, adjacency.sum(axis=1), components.values())
    )


def test_near_duplicates_of_one_vector_are_shuffled_once(spark):
    with counted_tiles(cell_search) as tiled_row_counts:
        actual = link_similar_vectors(
            make_embeddings(spark, make_clustered_vectors(2000, 1, 0.02)), shard_rows=50
        ).collect()
    assert sorted(actual) == [(vec_id, 1999, 0, vec_id == 0) for vec_id in range(2000)]
    assert tiled_row_counts == [2000]


def test_deduplication_handles_edge_case_rows(spark):
    # The first three are connected transitively: consecutive vectors are 17 degrees apart and the threshold allows 21.
    rows = [
        (2, [1.0], 1),
        (1, [1.0, 0.3], 1),
        (0, [1.0, 0.66], 1),
        (3, [1.0, 0.0], 2),
        (3, [1.0, 0.0], 2),
    ]
    singletons = [(4, [1.0], None), (5, [1.0], None), (None, [1.0], 1)]
    singletons += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2, 6)
    ]
    actual = link_similar_vectors(
        with_conflicting_columns(frame(spark, rows + singletons, EMBEDDINGS_SCHEMA))
    ).collect()
    expected = [
        (2, 1, 0, False),
        (1, 2, 0, False),
        (0, 1, 0, True),
        (3, 1, 3, True),
        (3, 1, 3, True),
    ]
    assert Counter(actual) == Counter(
        expected + [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    )
    assert link_similar_vectors(frame(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


def test_duplicate_counts_match_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    normalized = normalize_rows(np.array(table["embedding"].to_pylist()))
    labels = table["label"].to_numpy()
    degrees = ((normalized @ normalized.T >= 0.93) & (labels == labels[:, None])).sum(
        axis=1
    ) - 1
    assert [
        row.n_links
        for row in sorted(queries.embedding_duplicates(spark, sample_dir).collect())
    ] == degrees.tolist()
