"""Approximate nearest neighbour search by cosine similarity, using learned partitions (see ``learned_partitions``).

Each vector is indexed in its most probable partition. A query probes its top partitions and reranks their vectors by
exact cosine similarity. The probe count is calibrated by running a brute-force search of the whole table for held-out
vectors and choosing the smallest count that reaches the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.arrays import concat_ranges, runs
from adtrail.llm.cell_search import (
    CellComparison,
    CellAssignments,
    default_shard_rows,
    search_cells,
)
from adtrail.llm.frames import bounded_sample, settle, deterministic_uniform
from adtrail.llm.learned_partitions import Router
from adtrail.llm.tasks import fit_on_executor, map_arrow_batches
from adtrail.llm.vectors import (
    count_and_dimensions,
    is_valid_embedding,
    to_unit_vectors,
)

CALIBRATION_QUERIES = 256

# The partition count is about sqrt(n), capped so that there are this many sampled vectors per partition.
SAMPLE_PER_PARTITION = 32

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_ROW_BITS = 22


@dataclass(frozen=True)
class NeighbourIndex:
    """Indexed vectors with their router, the probe count per query, and the recall measured at that count."""

    vectors: DataFrame
    size: int
    router: Router | None
    probes: int
    recall: float


def build_neighbour_index(
    embeddings: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    sample_rows: int = 8192,
) -> NeighbourIndex:
    """Index ``embeddings`` (``vec_id``, ``embedding``) to reach ``target_recall`` on the ``k`` nearest neighbours.

    Partitions are learned from at most ``sample_rows`` vectors. Rows are dropped if the id is null, or if the vector is
    null, empty, all zeros or has a null or non-finite component. Duplicate ids keep the lexicographically smallest
    vector. Shorter vectors are zero-padded. Empty input produces an index that returns no results.
    """
    valid_embeddings = embeddings.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & is_valid_embedding()
    )
    vectors = settle(
        valid_embeddings.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    num_vectors, dimensions = count_and_dimensions(vectors)
    if num_vectors < 2:
        return NeighbourIndex(vectors, num_vectors, None, 0, 1.0)

    def fit_router(sample: pa.Table) -> tuple[Router, np.ndarray, np.ndarray]:
        unit_vectors = to_unit_vectors(sample["embedding"], dimensions)
        num_held_out = max(1, min(CALIBRATION_QUERIES, len(sample) // 3))
        num_partitions = max(
            1, min(math.isqrt(num_vectors), len(sample) // SAMPLE_PER_PARTITION)
        )
        router = Router.fit(
            unit_vectors[num_held_out:], num_partitions.bit_length() - 1
        )
        return (
            router,
            sample["vec_id"].to_numpy()[:num_held_out],
            unit_vectors[:num_held_out],
        )

    router, query_ids, queries = fit_on_executor(
        bounded_sample(
            vectors, deterministic_uniform("vec_id"), sample_rows, num_vectors
        ),
        fit_router,
    )
    required_probes = _probes_needed(vectors, router, query_ids, queries, k)
    num_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return NeighbourIndex(
        vectors,
        num_vectors,
        router,
        num_probes,
        float((required_probes <= num_probes).mean()),
    )


def find_nearest_neighbours(
    index: NeighbourIndex, is_query: Column, k: int = 5, shard_rows: int | None = None
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each indexed vector matching ``is_query``, excluding itself.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (exact cosine similarity). Ties go to the smaller
    id. A query has fewer than ``k`` rows only if there are too few other vectors. ``shard_rows`` only affects task size.
    """
    router, num_probes = index.router, index.probes
    if router is None:
        return _rank_top_k(
            index.vectors.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), k
        )

    def assign_cells(batch: pa.RecordBatch, units: np.ndarray) -> CellAssignments:
        scores = router.scores(units)
        query_rows = np.flatnonzero(batch["is_query"].to_numpy(zero_copy_only=False))
        ranked_partitions = np.argsort(-scores[query_rows], axis=1, kind="stable")
        # Probe extra partitions as needed, until the probed ones are guaranteed to contain enough vectors.
        min_sizes = router.least_sizes[ranked_partitions]
        rows, ranks = np.nonzero(
            (np.arange(router.partitions) < num_probes)
            | (np.cumsum(min_sizes, axis=1) - min_sizes <= k)
        )
        return CellAssignments(
            scores.argmax(axis=1), query_rows[rows], ranked_partitions[rows, ranks]
        )

    shard_rows = shard_rows or default_shard_rows(
        index.vectors.sparkSession, index.size, len(router.centre)
    )
    vectors = index.vectors.select(
        F.col("vec_id").alias("node"),
        "embedding",
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.lit(0).alias("scope"),
        F.lit(math.ceil(index.size / shard_rows)).alias("shards"),
    )
    rerank = partial(_rerank, k=k)
    candidates = search_cells(
        vectors,
        len(router.centre),
        router.partitions,
        assign_cells,
        rerank,
        _CANDIDATE_SCHEMA,
        shard_rows,
    )
    return _rank_top_k(candidates, k)


def _probes_needed(
    vectors: DataFrame,
    router: Router,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the number of probes needed to reach each true neighbour of a small set of calibration queries."""
    partition_ranks = (
        np.argsort(np.argsort(-router.scores(queries), axis=1, kind="stable"), axis=1)
        + 1
    )

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            unit_vectors = to_unit_vectors(batch["embedding"], queries.shape[1])
            vec_ids = batch["vec_id"].to_numpy()
            similarities = queries @ unit_vectors.T
            rows, columns = _top_k_indices(similarities, k + 1)
            partition_ids = router.scores(unit_vectors[columns]).argmax(axis=1)
            yield query_ids[rows], vec_ids[columns], similarities[
                rows, columns
            ], partition_ranks[rows, partition_ids]

    candidates = map_arrow_batches(
        vectors, brute_force_search, f"{_CANDIDATE_SCHEMA}, place int"
    ).filter("query_id != vec_id")
    return _rank_top_k(candidates, k).toArrow()["place"].to_numpy()


def _top_k_indices(similarities: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` values. Ties after rounding go to the lowest column."""
    k = min(k, similarities.shape[1])
    sort_keys = (
        np.rint(similarities * -(2.0 ** (62 - _ROW_BITS))).astype(np.int64) << _ROW_BITS
    ) + np.arange(similarities.shape[1])
    return (
        np.repeat(np.arange(len(similarities)), k),
        np.argpartition(sort_keys, k - 1, axis=1)[:, :k].ravel(),
    )


def _rerank(
    tile: pa.Table, units: np.ndarray, meetings: Iterator[CellComparison], k: int
) -> Iterator[tuple]:
    ids, candidates = tile["node"].to_numpy(), []
    for query_rows, member_rows, similarities in meetings:
        rows, columns = _top_k_indices(similarities, k + 2)
        # Unlike a matrix product, this gives identical vectors identical scores regardless of their position.
        scores = (units[query_rows[rows]] * units[member_rows[columns]]).sum(axis=1)
        candidates.append((ids[query_rows[rows]], ids[member_rows[columns]], scores))
    if candidates:
        query_ids, neighbour_ids, scores = map(np.concatenate, zip(*candidates))
        order = np.lexsort((neighbour_ids, -scores, query_ids))
        order = order[query_ids[order] != neighbour_ids[order]]
        top_k = order[concat_ranges(0, runs(query_ids[order])[1]) < k]
        yield query_ids[top_k], neighbour_ids[top_k], scores[top_k]


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.columns[1:]
    ).filter(F.col("rank") <= k)
