"""A table with one current row per key, for results that a stream continuously updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.ranking import top_n_per_group
from adtrail.sources.tables import SMALL_WRITE_BYTES, Batch, Snapshot, Table

DELETED_COLUMN = "deleted"
_VERSION_COLUMN = "table_version"


class UpsertTable:
    """A merge-on-read table: upserts append only changed rows, sorted by key, and reads return the latest per key.

    Once ``max_writes`` small writes accumulate, they are compacted and their superseded rows dropped. Writes of at
    least ``settled_bytes`` are skipped, so the cost of an upsert is bounded regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        max_writes: int = 32,
        settled_bytes: int = SMALL_WRITE_BYTES,
    ):
        self._table = Table(
            spark,
            path,
            f"{columns}, {DELETED_COLUMN} boolean, {_VERSION_COLUMN} bigint",
        )
        self._columns = self._table.schema.names[:-2]
        self._keys = list(keys)
        self._max_writes = max_writes
        self._settled_bytes = settled_bytes

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current row for each key.

        ``filter_fn`` is applied before versions are resolved. If it keeps any row of a key, it must keep the latest.
        """
        return self._current(self._table.snapshot(), filter_fn)

    def holds(self, batch: Batch) -> bool:
        return self._table.holds(batch)

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows where ``deleted`` is true delete their key."""
        snapshot = self._table.snapshot()
        if snapshot.holds(batch):
            return
        if len(snapshot.folders) >= self._max_writes:
            small_writes = self._table.small_writes(self._settled_bytes)
            if len(small_writes.folders) >= self._max_writes:
                # Keep tombstones, because they may mask rows in larger writes that are not being compacted.
                self._table.replace(
                    self._last_rows(
                        self._table.read(small_writes)
                    ).sortWithinPartitions(*self._keys),
                    small_writes,
                )
        self._table.append(self._stamped(df, snapshot.version + 1), batch)

    def compact(self) -> None:
        """Rewrite the whole table with only its current rows. Safe to run while a stream is upserting."""
        snapshot = self._table.snapshot()
        self._table.replace(
            self._stamped(self._current(snapshot), snapshot.version), snapshot
        )

    def _last_rows(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, self._keys, [F.desc(_VERSION_COLUMN)], 1, name="recency"
        ).drop("recency")

    def _current(
        self,
        snapshot: Snapshot,
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        df = self._table.read(snapshot)
        if filter_fn:
            df = filter_fn(df)
        if len(snapshot.folders) > 1:
            df = self._last_rows(df)
        return df.filter(~F.col(DELETED_COLUMN)).select(*self._columns)

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        versioned_df = df.select(
            *self._columns,
            is_deleted.alias(DELETED_COLUMN),
            F.lit(version).cast("bigint").alias(_VERSION_COLUMN),
        )
        return versioned_df.sortWithinPartitions(*self._keys)
