"""Exact running aggregates over ordered rows that tolerate heavy key skew.

A window sends all rows of a key to one task. A :class:`Timeline` first splits hot keys into chunks of roughly equal
size, using boundaries from a small sample. Windows then run per chunk, and each result is merged with the aggregate of
the preceding chunks. Sampling affects only the partitioning, never the result. Other keys are not split, and without
hot keys the plan is a plain window. The number of tasks scales with the row count (see ``loads``).
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from adtrail.operators.chunks import compute_chunk_size
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.operators.loads import PartitionedGroups, spread, compute_task_count
from adtrail.operators.ranking import top_n_per_group

SAMPLES_PER_CHUNK = 20

# A task may hold each row in memory twice: in the aggregation hash table and in the window's sort buffer.
TIMES_HELD = 2

_CHUNK_COL = "timeline_chunk"
_HASH_COL = "timeline_hash"
_IS_FIRST_COL = "timeline_is_first"


class Frame(Enum):
    """The window frame of an aggregate within a key. ``BEFORE`` and ``AFTER`` require an ordering without ties."""

    BEFORE = "the rows before this one"
    SO_FAR = "the rows up to this one, ties included"
    FROM_HERE = "the rows from this one on, ties included"
    AFTER = "the rows after this one"
    ALL = "all rows"

    @property
    def direction(self) -> int:
        """Return 1 if values propagate to later rows, or -1 if they propagate to earlier rows."""
        return -1 if self in (Frame.FROM_HERE, Frame.AFTER) else 1

    def window(
        self, keys: Sequence[Column | str], order_by: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*keys)
        if self is Frame.ALL:
            return window
        # Spark recomputes an unbounded-following frame for every row, so look-ahead frames reverse the sort instead.
        window = window.orderBy(
            *map(F.asc if self.direction > 0 else F.desc_nulls_first, order_by)
        )
        if self in (Frame.BEFORE, Frame.AFTER):
            return window.rowsBetween(Window.unboundedPreceding, -1)
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def without_current(self) -> "Frame":
        return {Frame.SO_FAR: Frame.BEFORE, Frame.FROM_HERE: Frame.AFTER}.get(
            self, self
        )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function that merges two partial results."""

    value: Column
    frame: Frame
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column, frame: Frame = Frame.SO_FAR) -> RunningAggregate:
    """Define a running sum of the frame's non-null values. The sum is null if there are none."""
    return RunningAggregate(
        value, frame, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: Column, frame: Frame = Frame.SO_FAR) -> RunningAggregate:
    """Define a running minimum of the frame's non-null values."""
    return RunningAggregate(value, frame, F.min, F.least)


def running_max(value: Column, frame: Frame = Frame.SO_FAR) -> RunningAggregate:
    """Define a running maximum of the frame's non-null values."""
    return RunningAggregate(value, frame, F.max, F.greatest)


class Timeline:
    """A skew-aware window, partitioned by ``keys`` (global if empty) and sorted by the non-null ``order_by`` columns.

    The constructor counts and samples ``like``. It only needs to approximate the data passed in later, so use the
    cheapest DataFrame with the same distribution, such as a scan before deduplication.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        position_cols = [key_hash.alias("key_hash"), *map(F.col, order_by)]
        positions = like.select(*position_cols)
        row_count = positions.count()
        position_hash = F.xxhash64(*keys, *order_by)
        self._tasks = compute_task_count(like.sparkSession, TIMES_HELD * row_count)
        chunk_size = compute_chunk_size(
            like.sparkSession,
            row_count,
            at_least=None if keys else 1,
            tasks=self._tasks,
        )
        sample, samples_per_chunk = _sample_positions(
            like.select(*position_cols, position_hash), row_count, chunk_size
        )
        samples_by_key = (
            list(group) for _, group in groupby(sample, key=lambda row: row[0])
        )
        boundaries = sorted(
            {
                boundary
                for group in samples_by_key
                for boundary in group[samples_per_chunk::samples_per_chunk]
            }
        )
        hot_position_hashes = [
            row[-1]
            for row, count in Counter(sample).items()
            if count > samples_per_chunk
        ]
        self._is_busy_position = (
            position_hash.isin(hot_position_hashes) if hot_position_hashes else None
        )
        self.is_split = bool(boundaries)
        if boundaries:
            boundaries_json = json.dumps(
                [dict(zip(positions.columns, boundary)) for boundary in boundaries]
            )
            boundary_array = F.sort_array(
                F.from_json(F.lit(boundaries_json), ArrayType(positions.schema))
            )
            self._is_busy = key_hash.isin(
                sorted({boundary[0] for boundary in boundaries})
            )
            self._chunk = F.when(
                self._is_busy,
                count_at_or_before(
                    boundary_array, len(boundaries), F.struct(*position_cols)
                ),
            ).otherwise(0)

    def group_by_position(self, df: DataFrame, *extra_keys: str) -> PartitionedGroups:
        """Group rows by key, sort position and ``extra_keys``, for aggregation before :meth:`running`."""
        return PartitionedGroups(
            self._arranged(df), [*self._task_keys(), *self._order, *extra_keys]
        )

    def merge_positions(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` with one row per key and sort position, as input for :meth:`running`.

        Few rows share a position, so a hash aggregation would hold nearly all of them in memory. Large tables use a
        sort-based aggregation instead, and look-back measures then reuse that sort.
        """
        position_cols = [*self._task_keys(), *self._order]
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        if not (self._tasks and self._task_keys()):
            return self.group_by_position(df).agg(*agg_exprs)
        regular_rows, *hot_parts = self._arranged(df)
        window = Window.partitionBy(*self._sort_keys()).orderBy(*self._order)
        peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        merged = self._hashed(regular_rows).select(
            _HASH_COL,
            *position_cols,
            *(
                aggregate.over(peer_window).alias(name)
                for name, aggregate in aggregates.items()
            ),
            (F.row_number().over(window) == F.rank().over(window)).alias(_IS_FIRST_COL),
        )
        hot_aggregates = (
            self._hashed(part.groupBy(*position_cols).agg(*agg_exprs))
            for part in hot_parts
        )
        return union_by_name(
            merged.filter(_IS_FIRST_COL).drop(_IS_FIRST_COL), *hot_aggregates
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, as input for :meth:`running`."""
        return union_by_name(*(part.distinct() for part in self._arranged(df)))

    def running(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add one running aggregate column per measure."""
        return self.scan(df, **measures).drop(_CHUNK_COL)

    def scan(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Like :meth:`running`, but keep the chunk ID so the result can be aggregated without another shuffle."""
        if not self.is_split:
            return self._windowed(df, measures)
        chunk_keys = self._task_keys()
        chunk_totals = (
            self._chunked(df.filter(self._is_busy))
            .groupBy(*chunk_keys)
            .agg(*(m.aggregate(m.value).alias(name) for name, m in measures.items()))
        )
        carry_cols, merged_cols = {}, {}
        for name, m in measures.items():
            cross_chunk_window = m.frame.without_current().window(
                self._keys, [_CHUNK_COL]
            )
            carry_cols[f"carried_{name}"] = m.aggregate(F.col(name)).over(
                cross_chunk_window
            )
            merge = F.coalesce if m.frame is Frame.ALL else m.merge
            merged_cols[name] = merge(F.col(f"carried_{name}"), F.col(name))
        # Small enough to broadcast: one row per chunk of a hot key.
        carryover = F.broadcast(chunk_totals.withColumns(carry_cols).drop(*measures))
        partials = self._windowed(self._chunked(df), measures)
        return (
            lookup_join(partials, carryover, chunk_keys, "left")
            .withColumns(merged_cols)
            .drop(*carry_cols)
        )

    def group_by_chunk(self, scanned: DataFrame, *extra_keys: str) -> PartitionedGroups:
        """Group :meth:`scan` output by key, chunk and ``extra_keys`` without a shuffle. No group exceeds one chunk."""
        return PartitionedGroups([scanned], [*self._task_keys(), *extra_keys])

    def aggregate_by_key(self, scanned: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate :meth:`scan` output by key. For large tables, only hot keys are reshuffled."""
        if not (self.is_split and self._tasks):
            return scanned.groupBy(*self._keys).agg(*aggregates)
        hot_rows = scanned.filter(self._is_busy).withColumn(_CHUNK_COL, F.lit(0))
        return (
            PartitionedGroups(
                [scanned.filter(~self._is_busy), hot_rows], self._task_keys()
            )
            .agg(*aggregates)
            .drop(_CHUNK_COL)
        )

    def least(
        self,
        entries: DataFrame,
        probes: DataFrame,
        value: str,
        limit: int,
        frame: Frame = Frame.SO_FAR,
    ) -> DataFrame:
        """Add a ``least`` array to each probe, holding the ``limit`` smallest ``value``s of the entries in its frame."""
        if not self.is_split:
            return _running_smallest_n(
                entries,
                probes,
                self._keys,
                self._order,
                value,
                limit,
                frame,
                self._tasks,
            )
        chunk_keys = self._task_keys()
        chunk_top_n = top_n_per_group(
            self._chunked(entries.filter(self._is_busy)), chunk_keys, [value], limit
        )
        shifted_top_n = chunk_top_n.select(
            *self._keys, (F.col(_CHUNK_COL) + frame.direction).alias(_CHUNK_COL), value
        )
        probed_chunks = (
            self._chunked(probes.filter(self._is_busy)).select(*chunk_keys).distinct()
        )
        carryover = _running_smallest_n(
            shifted_top_n, probed_chunks, self._keys, [_CHUNK_COL], value, limit, frame
        )
        # Entries carried over from other chunks have null sort columns, so they sort first.
        seeded = union_by_name(
            self._chunked(entries),
            carryover.select(*chunk_keys, F.explode("least").alias(value)),
        )
        result = _running_smallest_n(
            seeded,
            self._chunked(probes),
            chunk_keys,
            self._order,
            value,
            limit,
            frame,
            self._tasks,
        )
        return result.drop(_CHUNK_COL)

    def _task_keys(self) -> list[str]:
        return [*self._keys, _CHUNK_COL] if self.is_split else self._keys

    def _sort_keys(self) -> list[str]:
        """Prepend the hash column to the partition keys. IDs share a common prefix, so this sorts much faster."""
        keys = self._task_keys()
        return [_HASH_COL, *keys] if keys else []

    def _hashed(self, df: DataFrame) -> DataFrame:
        keys = self._task_keys()
        return (
            df.withColumn(_HASH_COL, F.xxhash64(*keys))
            if keys and _HASH_COL not in df.columns
            else df
        )

    def _chunked(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_CHUNK_COL, self._chunk)
            if self.is_split and _CHUNK_COL not in df.columns
            else df
        )

    def _arranged(self, df: DataFrame) -> list[DataFrame]:
        """Repartition by the window keys, so that a preceding aggregation and the windows share one shuffle.

        Rows with the same sort position cannot be split across chunks. If a position is hot, the aggregation gets its
        own shuffle so those rows are combined map-side. For large tables, only the hot positions take that path, and
        they are returned as a second DataFrame.
        """
        df = self._chunked(df)
        keys = self._task_keys()
        is_hot = self._is_busy_position
        if not self._tasks:
            return [df.repartition(*keys) if keys and is_hot is None else df]
        if is_hot is None:
            return [spread(df, self._tasks, *keys)]
        return [spread(df.filter(~is_hot), self._tasks, *keys), df.filter(is_hot)]

    def _windowed(
        self, df: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        keys = self._sort_keys()
        columns = {
            name: m.aggregate(m.value).over(m.frame.window(keys, self._order))
            for name, m in measures.items()
        }
        return (
            self._hashed(spread(df, self._tasks, *self._task_keys()))
            .withColumns(columns)
            .drop(_HASH_COL)
        )


def _sample_positions(
    positions: DataFrame, row_count: int, chunk_size: int
) -> tuple[list[tuple], int]:
    """Return a sorted sample of positions (empty if all rows fit in one chunk) and the number of samples per chunk.

    The sample size depends on the number of chunks, which is bounded, rather than on the row count.
    """
    samples_per_chunk = min(SAMPLES_PER_CHUNK, chunk_size)
    if row_count <= chunk_size:
        return [], samples_per_chunk
    return (
        sorted(
            map(
                tuple,
                positions.sample(samples_per_chunk / chunk_size, seed=0).collect(),
            )
        ),
        samples_per_chunk,
    )


def count_at_or_before(
    boundaries: Column, num_boundaries: int, position: Column
) -> Column:
    """Count the sorted ``boundaries`` at or before ``position`` using binary search."""
    steps = F.lit([2**power for power in reversed(range(num_boundaries.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, count + step - 1) <= position, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def _running_smallest_n(
    entries: DataFrame,
    probes: DataFrame,
    keys: list[str],
    order_by: list[str],
    value: str,
    limit: int,
    frame: Frame,
    num_tasks: int | None = None,
) -> DataFrame:
    """Find each probe's ``limit`` smallest values with one sort and ``limit`` running minima, avoiding a growing list.

    Each value is compared with the current minimum for the first rank, and the larger of the two is passed to the
    second rank, and so on. Each rank is therefore the running minimum of the values displaced from the previous one.
    """
    preceding_window = frame.without_current().window(keys, [*order_by, "probe_turn"])
    df = union_by_name(
        entries.withColumn("probe_turn", F.lit(0)),
        probes.withColumn("probe_turn", F.lit(frame.direction)),
    )
    df = spread(df, num_tasks, *keys)
    rank_cols = [f"place_{rank}" for rank in range(limit)]
    for rank_col in rank_cols:
        df = df.withColumn(rank_col, F.min(value).over(preceding_window))
        both_not_null = F.col(rank_col).isNotNull() & F.col(value).isNotNull()
        df = df.withColumn(value, F.when(both_not_null, F.greatest(rank_col, value)))
    smallest_values = F.array_compact(F.array(*rank_cols)).alias("least")
    return df.filter(F.col("probe_turn") != 0).select(*probes.columns, smallest_values)
