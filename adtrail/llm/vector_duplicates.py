"""Find near-duplicate embeddings with an inverted multi-index and verify them by exact cosine similarity.

Identical vectors are deduplicated into one weighted node. Each node probes its nearest cells (see ``multi_index``),
skipping cell ids lower than its own, so each pair is compared at most once. Tasks return link counts and a spanning
forest instead of individual pairs.

A group of near-identical vectors larger than a shard cannot be partitioned by any grid. Such a clique (see ``cliques``)
gets a dedicated cell, and its internal links are counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.cell_search import (
    CellComparison,
    CellAssignments,
    default_shard_rows,
    search_cells,
)
from adtrail.llm.cliques import NO_CLIQUE, Cliques
from adtrail.llm.clusters import (
    find_connected_components,
    union_components,
    with_cluster_leaders,
)
from adtrail.llm.frames import bounded_sample, settle, deterministic_uniform
from adtrail.llm.multi_index import MultiIndex
from adtrail.llm.tasks import fit_on_executor, map_arrow_batches
from adtrail.llm.vectors import (
    count_and_dimensions,
    is_valid_embedding,
    to_unit_vectors,
)
from adtrail.operators.joins import lookup_join

# Target vectors per grid cell for the largest label, provided the sample has this many vectors per codeword.
CELL_VECTORS = 16

_LINK_SCHEMA = "one long, other long, links long"
_VECTORS_PER_BATCH = 1024


def link_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    sample_rows: int = 16_384,
    shard_rows: int | None = None,
) -> DataFrame:
    """Link rows of ``embeddings`` (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Returns ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether the row has that id). Pairs below ``threshold`` are never linked, and
    pairs right at it are found with probability of about ``recall``. The codebooks are fitted on at most
    ``sample_rows`` vectors, but every row is indexed.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate rows are all returned and linked to each other. Empty
    input produces an empty result.
    """
    is_valid = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_valid_embedding()
    )
    df = embeddings.select("vec_id", "embedding", "label")
    aggregates = F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    distinct = df.filter(is_valid).groupBy("label", "embedding").agg(*aggregates)
    nodes = settle(
        distinct.withColumns(
            {"node": F.monotonically_increasing_id(), "scope": F.xxhash64("label")}
        )
    )

    edges = settle(_search_links(nodes, threshold, recall, sample_rows, shard_rows))
    clusters = find_connected_components(
        edges.filter("one != other").select("one", "other")
    )
    link_counts = edges.groupBy(F.col("one").alias("node")).agg(
        F.sum("links").alias("links")
    )
    node_stats = with_cluster_leaders(nodes, clusters, F.col("first_id")).join(
        link_counts, "node", "left"
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    linked = lookup_join(df.filter(is_valid), node_stats, ["label", "embedding"])
    linked = linked.select("vec_id", n_links, F.col("leader").alias("component_id"))
    result = linked.union(df.filter(~is_valid).select("vec_id", F.lit(0), "vec_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _search_links(
    nodes: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    shard_rows: int | None,
) -> DataFrame:
    """Return each tile's linked nodes (``one``) with their weighted degree (``links``) and tree root (``other``)."""
    n_nodes, dimensions = count_and_dimensions(nodes)
    if not n_nodes:
        return nodes.sparkSession.createDataFrame([], _LINK_SCHEMA)
    dimensions = max(dimensions, 2)
    scope_sizes = settle(nodes.groupBy("scope").count())
    max_scope_size = scope_sizes.agg(F.max("count")).first()[0]
    shard_rows = shard_rows or default_shard_rows(
        nodes.sparkSession, n_nodes, dimensions
    )

    def fit(sample: pa.Table) -> tuple[MultiIndex, Cliques]:
        units = to_unit_vectors(sample["embedding"], dimensions)
        cliques = Cliques.fit(units, threshold, shard_rows / n_nodes)
        in_grid = cliques.assign(units) == NO_CLIQUE
        units = units[in_grid] if in_grid.any() else units
        n_codewords = max(
            1,
            min(math.isqrt(max_scope_size // CELL_VECTORS), len(units) // CELL_VECTORS),
        )
        return MultiIndex.fit(units, n_codewords, threshold, recall), cliques

    index, cliques = fit_on_executor(
        bounded_sample(nodes, deterministic_uniform("first_id"), sample_rows, n_nodes),
        fit,
    )
    n_shards = F.ceil(F.col("count") / shard_rows).alias("shards")
    sharded = lookup_join(nodes, scope_sizes, ["scope"]).select(
        "node", "embedding", "copies", "scope", n_shards
    )
    vectors = _with_cliques(sharded, cliques)
    route = partial(_route_to_cells, index=index, cliques=cliques)
    verify = partial(_verify_candidates, threshold=threshold)
    edges = search_cells(
        vectors, dimensions, index.codewords**2, route, verify, _LINK_SCHEMA, shard_rows
    )
    return edges.union(_links_within_cliques(vectors))


def _with_cliques(vectors: DataFrame, cliques: Cliques) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_VECTORS_PER_BATCH):
                yield [
                    *chunk.columns,
                    cliques.assign(
                        to_unit_vectors(chunk["embedding"], cliques.centres.shape[1])
                    ),
                ]

    unassigned = vectors.withColumn("clique", F.lit(NO_CLIQUE))
    return (
        settle(map_arrow_batches(vectors, assign, unassigned.schema))
        if len(cliques.centres)
        else unassigned
    )


def _links_within_cliques(vectors: DataFrame) -> DataFrame:
    members = vectors.filter(F.col("clique") != NO_CLIQUE)
    keys = ["scope", "clique"]
    clique_stats = members.groupBy(*keys).agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return lookup_join(members, clique_stats, keys).select(
        "node", "root", F.col("size") - F.col("copies")
    )


def _route_to_cells(
    batch: pa.RecordBatch, units: np.ndarray, index: MultiIndex, cliques: Cliques
) -> CellAssignments:
    """Assign each vector its home cell and the cells to probe.

    Cliques are numbered after the grid cells, so their members only probe higher-numbered cliques.
    """
    clique_ids = batch["clique"].to_numpy()
    n_grid_cells = index.codewords**2
    rows, nearby_cliques = cliques.in_reach(units, clique_ids)
    homes = n_grid_cells + clique_ids
    cells = n_grid_cells + nearby_cliques
    in_grid = np.flatnonzero(clique_ids == NO_CLIQUE)
    if len(in_grid):
        probes = index.visit(units[in_grid])
        homes[in_grid], probe_mask = (
            probes.homes,
            probes.cells >= probes.homes[probes.rows],
        )
        rows = np.append(rows, in_grid[probes.rows[probe_mask]])
        cells = np.append(cells, probes.cells[probe_mask])
    return CellAssignments(homes, rows, cells)


def _verify_candidates(
    tile: pa.Table, _: np.ndarray, meetings: Iterator[CellComparison], threshold: float
) -> Iterator[tuple]:
    nodes, homes, weights = (
        tile[name].to_numpy() for name in ("node", "home", "copies")
    )
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for probes, members, similarities in meetings:
        is_linked = similarities >= threshold
        # Members of the same cell probe each other, so count each pair in only one direction.
        is_linked &= (homes[probes, None] != homes[members[0]]) | (
            nodes[probes, None] < nodes[members]
        )
        if is_linked.any():
            link_counts[probes] += is_linked @ weights[members]
            link_counts[members] += weights[probes] @ is_linked
            probe_indices, member_indices = np.nonzero(is_linked)
            union_components(roots, probes[probe_indices], members[member_indices])
    yield nodes[link_counts > 0], nodes[roots[link_counts > 0]], link_counts[
        link_counts > 0
    ]
