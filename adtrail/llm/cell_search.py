"""Compare vectors against the members of the index cells they probe.

Adjacent cells are grouped into shards sized for roughly one task. A query vector is shuffled once per shard it probes,
rather than once per cell. Skewed shards, e.g. where one cell holds a third of all rows, are split into tiles.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtrail.llm.arrays import list_column, list_lengths, row_indices, runs
from adtrail.llm.frames import settle
from adtrail.llm.tasks import iter_groups, map_arrow_batches, map_arrow_groups
from adtrail.llm.tiles import with_tiles
from adtrail.llm.vectors import to_unit_vectors
from adtrail.session import get_shuffle_partitions

# Shard size bounds: the minimum number of vectors and the maximum number of vector components (16 MB).
_MIN_SHARD_ROWS = 4096
_MAX_SHARD_COMPONENTS = 2**21

_VECTORS_PER_BATCH = 512
_COSINES_PER_BATCH = 2**20


class CellAssignments(NamedTuple):
    """The assigned cell of each vector in a batch, and the (row, cell) pairs to probe."""

    homes: np.ndarray
    rows: np.ndarray
    cells: np.ndarray


class CellComparison(NamedTuple):
    """Tile row indices of one cell's probes and members, and their pairwise cosine similarities."""

    probes: np.ndarray
    members: np.ndarray
    cosines: np.ndarray


def default_shard_rows(spark: SparkSession, total: int, dimensions: int) -> int:
    """Return the shard size, which grows with the table once every task has a shard, to reduce probe fan-out."""
    return min(
        max(total // get_shuffle_partitions(spark), _MIN_SHARD_ROWS),
        max(1, _MAX_SHARD_COMPONENTS // dimensions),
    )


def search_cells(
    vectors_df: DataFrame,
    dimensions: int,
    cell_count: int,
    route: Callable[[pa.RecordBatch, np.ndarray], CellAssignments],
    compare: Callable[
        [pa.Table, np.ndarray, Iterator[CellComparison]], Iterable[Sequence]
    ],
    schema: str,
    shard_rows: int,
) -> DataFrame:
    """Assign vectors to index and probe cells with ``route``, and return the output of ``compare`` for each tile.

    Both callbacks receive the rows and their unit vectors. ``vectors_df`` must have a unique ``node``, an
    ``embedding``, a ``scope`` that restricts comparisons, and the number of ``shards`` for that scope. Tiles contain
    all input columns plus the assigned ``home`` cell, sorted by ``node``. Each cell with an ID of ``cell_count`` or
    higher gets a dedicated shard.
    """

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch.slice(start, _VECTORS_PER_BATCH)
                assignments = route(
                    chunk, to_unit_vectors(chunk["embedding"], dimensions)
                )
                chunk = chunk.append_column("home", pa.array(assignments.homes))
                yield _build_shard_entries(
                    chunk,
                    np.arange(len(chunk)),
                    assignments.homes,
                    cell_count,
                    is_probe=False,
                )
                yield _build_shard_entries(
                    chunk,
                    assignments.rows,
                    assignments.cells,
                    cell_count,
                    is_probe=True,
                )

    def search_tiles(table: pa.Table) -> Iterator[Sequence]:
        for tile in iter_groups(table, keys):
            tile = tile.sort_by("node")
            unit_vectors = to_unit_vectors(tile["embedding"], dimensions)
            yield from compare(tile, unit_vectors, _compare_cells(tile, unit_vectors))

    routing_schema = StructType.fromDDL(
        "home int, shard int, is_probe boolean, cells array<int>"
    )
    entries_df = settle(
        map_arrow_batches(
            vectors_df, build_entries, StructType([*vectors_df.schema, *routing_schema])
        )
    )
    keys = ["scope", "shard", "tile"]
    return map_arrow_groups(
        with_tiles(entries_df, keys[:2], F.lit(1), 2 * shard_rows),
        keys,
        search_tiles,
        schema,
    )


def _build_shard_entries(
    vectors: pa.RecordBatch,
    rows: np.ndarray,
    cells: np.ndarray,
    cell_count: int,
    is_probe: bool,
) -> list:
    stride = cells.max(initial=0) + 1
    rows, cells = np.divmod(np.sort(rows * stride + cells), stride)
    range_shards = (
        cells * np.minimum(vectors["shards"].to_numpy(), cell_count)[rows] // cell_count
    )
    shards = np.where(cells < cell_count, range_shards, cells)
    starts, lengths = runs(rows, shards)
    probe_flags = np.full(len(starts), is_probe)
    return [
        *vectors.take(rows[starts]).columns,
        shards[starts],
        probe_flags,
        list_column(cells, lengths),
    ]


def _compare_cells(
    tile: pa.Table, unit_vectors: np.ndarray
) -> Iterator[CellComparison]:
    is_probe = tile["is_probe"].to_numpy()
    cell_lists = tile["cells"].combine_chunks()
    cells = cell_lists.flatten().to_numpy()
    cell_order = np.argsort(cells, kind="stable")
    for rows in np.split(
        row_indices(list_lengths(cell_lists))[cell_order],
        runs(cells[cell_order])[0][1:],
    ):
        probes = rows[is_probe[rows]]
        members = rows[~is_probe[rows]]
        if len(probes) and len(members):
            batch_size = max(1, _COSINES_PER_BATCH // len(members))
            member_matrix = unit_vectors[members].T
            for probe_batch in np.split(
                probes, range(batch_size, len(probes), batch_size)
            ):
                yield CellComparison(
                    probe_batch, members, unit_vectors[probe_batch] @ member_matrix
                )
