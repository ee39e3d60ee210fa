"""Cluster rows by connected components, optimized for mostly small or star-shaped components."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.frames import settle
from adtrail.llm.tasks import map_arrow_batches
from adtrail.operators.components import with_components
from adtrail.operators.joins import lookup_join

EDGES_PER_TASK = 500_000


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place. ``roots`` maps each node to the smallest node in its component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint in the materialized ``edges_df`` (``one``, ``other``).

    Each task first reduces bounded chunks of edges to star graphs, so only edges between stars need Spark joins.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in _chunk_batches(batches, links_per_task):
            nodes = pc.unique(
                pa.chunked_array([*chunk["one"].chunks, *chunk["other"].chunks])
            ).sort()
            roots = np.arange(len(nodes))
            union_components(
                roots,
                *(
                    pc.index_in(chunk[endpoint], nodes).to_numpy()
                    for endpoint in ("one", "other")
                ),
            )
            yield nodes, nodes.take(roots)

    id_type = dict(edges_df.dtypes)["one"]
    num_tasks = max(1, math.ceil(edges_df.count() / links_per_task))
    stars_df = settle(
        map_arrow_batches(
            edges_df.coalesce(num_tasks),
            reduce_to_stars,
            f"node {id_type}, one {id_type}",
        )
    )
    roots_df = settle(stars_df.groupBy("node").agg(F.min("one").alias("other")))
    root_edges_df = settle(
        stars_df.join(roots_df, "node").filter("one != other").select("one", "other")
    )
    return with_components(roots_df, "other", root_edges_df).select("node", "component")


def with_cluster_leaders(
    df: DataFrame, clusters_df: DataFrame, precedence: Column
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``precedence`` among rows with the same ``node`` or cluster."""
    nodes_df = df.groupBy("node").agg(F.min(precedence).alias("own"))
    nodes_df = settle(nodes_df.join(clusters_df, "node", "left"))
    members_df = nodes_df.filter("component IS NOT NULL")
    singletons_df = nodes_df.filter("component IS NULL")
    leaders_df = lookup_join(
        members_df,
        members_df.groupBy("component").agg(F.min("own").alias("leader")),
        ["component"],
    )
    return lookup_join(
        df,
        leaders_df.select("node", "leader").union(singletons_df.select("node", "own")),
        ["node"],
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], rows_per_chunk: int
) -> Iterator[pa.Table]:
    row_count = 0

    def assign_chunk(batch: pa.RecordBatch) -> int:
        nonlocal row_count
        row_count += batch.num_rows
        return (row_count - 1) // rows_per_chunk

    return (
        pa.Table.from_batches(chunk)
        for _, chunk in itertools.groupby(batches, assign_chunk)
    )
