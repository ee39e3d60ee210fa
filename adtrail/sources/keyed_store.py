"""Keyed store of versioned string cells, partitioned by user hash bucket and sorted by row key within each file.

A lookup reads only the user's bucket and skips row groups and pages whose key range excludes the user. Rewrites also
range-partition the files by key. Writes to a skewed bucket are spread across multiple tasks.
"""

import itertools
import math
import time
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtrail import schemas
from adtrail.operators.cells import to_cells
from adtrail.operators.loads import compute_task_count
from adtrail.sources.files import StoragePath
from adtrail.sources.tables import Batch, Snapshot, Table

NUM_BUCKETS = 8

# Bucket directories are named "bucket_of_<buckets>=<number>", so writes with different bucket counts can coexist.
_BUCKET_PREFIX = "bucket_of_"

_CELLS_PER_RECORD = len(schemas.EVENT_QUALIFIERS)


def processing_time_literal() -> Column:
    """Return the current time as a ``cell_ts`` literal. Unlike ``current_timestamp``, it is fixed across queries."""
    return F.timestamp_micros(F.lit(time.time_ns() // 1000))


def user_bucket(buckets: Column | int) -> Column:
    """Return the hash bucket of a row's ``user_id``."""
    return F.crc32(F.col("user_id").cast("binary")) % buckets


class KeyedStore(Table):
    """A table where each write adds new cell versions and readers see the one with the greatest ``(cell_ts, seq)``.

    New writes are partitioned into ``buckets``. More buckets make lookups cheaper and small writes more expensive.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = NUM_BUCKETS):
        self._buckets = buckets
        self._bucket = f"{_BUCKET_PREFIX}{buckets}"
        super().__init__(spark, path, schemas.CELLS_SCHEMA, partition_by=[self._bucket])

    def time_after_all_versions(self) -> Column:
        """Return a ``cell_ts`` later than all stored versions, even with writer clock skew. Requires a table scan."""
        max_ts_micros = self.read().agg(F.unix_micros(F.max("cell_ts"))).first()[0] or 0
        return F.greatest(
            processing_time_literal(), F.timestamp_micros(F.lit(max_ts_micros + 1))
        )

    def read_bucket_of(self, user_id: str) -> DataFrame:
        """Read only the files that may contain the user's cells. Attached files are unbucketed and always included."""
        user_hash = zlib.crc32(user_id.encode())
        paths = []
        for folder in self.locations():
            names = StoragePath(self.spark, folder).children()
            if names and names[0].startswith(_BUCKET_PREFIX):
                bucket_col = names[0].partition("=")[0]
                partition_name = f"{bucket_col}={user_hash % int(bucket_col.removeprefix(_BUCKET_PREFIX))}"
                paths += (
                    [f"{folder}/{partition_name}"] if partition_name in names else []
                )
            else:
                paths.append(folder)
        return self._load(paths, self.schema)

    def bucket_sizes(self) -> DataFrame:
        """Count the stored ``cells`` per ``(buckets, bucket)``. Attached files are reported as bucket 0 of 1."""
        parts = (
            F.regexp_extract("file", rf"/{_BUCKET_PREFIX}(\d+)=(\d+)/[^/]+$", group)
            for group in (1, 2)
        )
        buckets, bucket = (
            F.coalesce(part.try_cast("long"), F.lit(default))
            for part, default in zip(parts, (1, 0))
        )
        counts_by_file = self.read().groupBy(F.input_file_name().alias("file")).count()
        return counts_by_file.groupBy(
            buckets.alias("buckets"), bucket.alias("bucket")
        ).agg(F.sum("count").alias("cells"))

    def append(self, df: DataFrame, *batches: Batch) -> None:
        if not self.holds(*batches):
            cells = df if self._bucket in df.columns else self._in_buckets(df, df)
            super().append(
                cells.sortWithinPartitions(self._bucket, "row_key"), *batches
            )

    def upsert(
        self,
        keyed_df: DataFrame,
        *batches: Batch,
        family: str = schemas.EVENT_FAMILY,
        like: DataFrame | None = None,
    ) -> None:
        """Upsert keyed rows atomically. Rows are exploded into cells only after the shuffle.

        Rows are counted per bucket first. Pass ``like`` to count a cheaper DataFrame with similar ``user_id`` values.
        """
        if not self.holds(*batches):
            bucketed_df = self._in_buckets(
                keyed_df, keyed_df if like is None else like, _CELLS_PER_RECORD
            )
            self.append(
                self._with_bucket(to_cells(bucketed_df.drop(self._bucket), family)),
                *batches,
            )

    def load(self, keyed_df: DataFrame) -> None:
        """Like :meth:`upsert`, but range-partition the files by key, which requires sampling the rows first."""
        partitioned_df = self._in_key_ranges(
            keyed_df, keyed_df.count() * _CELLS_PER_RECORD
        )
        self.append(self._with_bucket(to_cells(partitioned_df.drop(self._bucket))))

    def replace(self, df: DataFrame, base: Snapshot | None = None) -> DataFrame:
        base = base or self.snapshot()
        # Counting the existing cells is much cheaper than counting the replacements derived from them.
        partitioned_df = self._in_key_ranges(
            df, (self.read(base) if base.folders else df).count()
        )
        return super().replace(
            partitioned_df.sortWithinPartitions(self._bucket, "row_key"), base
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._bucket, user_bucket(self._buckets))

    def _in_buckets(
        self, df: DataFrame, like: DataFrame, cells_per_row: int = 1
    ) -> DataFrame:
        """Repartition by bucket. In large writes, each bucket gets tasks in proportion to its rows in ``like``."""
        bucket = F.coalesce(user_bucket(self._buckets), F.lit(0))
        rows_per_bucket = dict(like.groupBy(bucket).count().collect())
        total_rows = sum(rows_per_bucket.values())
        num_tasks = compute_task_count(self.spark, total_rows * cells_per_row)
        if not num_tasks:
            return self._with_bucket(df).hint("rebalance", self._bucket)
        tasks_per_bucket = [
            math.ceil(num_tasks * rows_per_bucket.get(i, 1) / total_rows)
            for i in range(self._buckets)
        ]
        offsets = list(itertools.accumulate(tasks_per_bucket, initial=0))
        partition_id = F.lit(offsets)[bucket] + F.pmod(
            F.xxhash64("row_key", "cell_ts", "seq"), F.lit(tasks_per_bucket)[bucket]
        )
        return self._with_bucket(
            df.repartitionById(sum(tasks_per_bucket), partition_id.cast("int"))
        )

    def _in_key_ranges(self, df: DataFrame, num_cells: int) -> DataFrame:
        """Range-partition into roughly equal partitions, sized for ``num_cells``. A hot user or key spans several."""
        df = self._with_bucket(df)
        range_cols = (self._bucket, "row_key", "seq")
        num_tasks = compute_task_count(self.spark, num_cells)
        return (
            df.repartitionByRange(num_tasks, *range_cols)
            if num_tasks
            else df.repartitionByRange(*range_cols)
        )

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return super()._load(
            folders,
            StructType([field for field in schema if field.name != self._bucket]),
        )

    def _reader(self) -> DataFrameReader:
        return super()._reader().option("recursiveFileLookup", True)
