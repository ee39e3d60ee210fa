"""Partition sizing that keeps the rows sorted or aggregated per task constant as tables grow.

The session's shuffle partition count is fixed, while adaptive execution and file splits are based on compressed size,
which is only about ten bytes per event. Large stages therefore get an explicit task count based on their row count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.adtrail.taskRows"
DEFAULT_TASK_ROWS = 750_000

# Rows sampled per task to estimate the load, and the fraction of one task's rows above which a key is hot.
SAMPLES_PER_TASK = 200
HOT_KEY_FRACTION = 0.25


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count, at least one per core, or None to use the session default if the rows fit in one task."""
    required_tasks = math.ceil(row_count / get_rows_per_task(spark))
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else None
    )


def spread(df: DataFrame, tasks: int | None, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions if both are given. Spark skips a redundant shuffle."""
    return df.repartition(tasks, *keys) if tasks and keys else df


@dataclass(frozen=True)
class PartitionedGroups:
    """Rows grouped by ``keys`` and split into ``parts`` that have disjoint groups and are shuffled independently."""

    parts: Sequence[DataFrame]
    keys: Sequence[Column | str]

    def agg(self, *aggregates: Column) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (part.groupBy(*self.keys).agg(*aggregates) for part in self.parts),
        )

    def count(self) -> DataFrame:
        return self.agg(F.count("*").alias("count"))


@dataclass(frozen=True)
class Load:
    """Load estimate for a shuffle: the number of ``tasks`` and a hot key predicate ``is_busy`` (None if no skew)."""

    tasks: int | None
    is_busy: Column | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Load":
        """Estimate the load from one scan of the keys. Sampling only affects partitioning, never the results."""
        if df.isStreaming:
            return cls(None, None)
        spark = df.sparkSession
        key_hash = F.xxhash64(*keys)
        fraction = min(SAMPLES_PER_TASK / get_rows_per_task(spark), 1.0)
        sample_counts = (
            df.select(key_hash.alias("key_hash"))
            .sample(fraction, seed=0)
            .groupBy("key_hash")
            .count()
        )
        estimated_rows = F.col("count") / fraction
        hot_hash = F.when(
            estimated_rows > HOT_KEY_FRACTION * get_rows_per_task(spark),
            F.col("key_hash"),
        )
        total_rows, hot_hashes = sample_counts.agg(
            F.sum(estimated_rows), F.collect_list(hot_hash)
        ).first()
        tasks = compute_task_count(spark, round(total_rows or 0))
        return cls(tasks, key_hash.isin(hot_hashes) if tasks and hot_hashes else None)


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by high-cardinality ``keys``, most of which have only a few rows.

    Large inputs are shuffled first, since map-side aggregation would buffer a whole file split for little gain. Only
    hot keys are pre-aggregated. ``like`` is an optional, cheaper DataFrame with the same keys to sample instead.
    """
    load = Load.of(df if like is None else like, keys)
    if not load.tasks:
        return df.groupBy(*keys).agg(*aggregates)
    unskewed, *skewed = (
        [df]
        if load.is_busy is None
        else [df.filter(~load.is_busy), df.filter(load.is_busy)]
    )
    # Keys share common prefixes, so sorting by their hash first is much faster.
    groups = PartitionedGroups(
        [spread(unskewed, load.tasks, *keys), *skewed],
        [F.xxhash64(*keys).alias("group_hash"), *keys],
    )
    return groups.agg(*aggregates).drop("group_hash")
