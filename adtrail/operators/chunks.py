"""Chunk sizing for splitting hot keys across tasks."""

import math

from pyspark.sql import SparkSession

from adtrail.operators.loads import compute_task_count
from adtrail.session import get_shuffle_partitions

MIN_CHUNK_ROWS_SETTING = "spark.adtrail.minChunkRows"
DEFAULT_MIN_CHUNK_ROWS = 20_000
CHUNKS_PER_TASK = 4

# Caps the per-chunk data that is collected or broadcast, regardless of input size.
MAX_CHUNKS = 32_768


def compute_chunk_size(
    spark: SparkSession,
    row_count: int,
    at_least: int | None = None,
    tasks: int | None = None,
) -> int:
    """Return the number of rows per chunk. A key with more rows than this is a hot key.

    The minimum size ``at_least`` defaults to the session setting, and ``tasks`` to a count derived from ``row_count``.
    """
    if at_least is None:
        at_least = int(
            spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS))
        )
    tasks = max(
        get_shuffle_partitions(spark),
        tasks or compute_task_count(spark, row_count) or 1,
    )
    chunk_count = min(CHUNKS_PER_TASK * tasks, MAX_CHUNKS)
    return max(at_least, math.ceil(row_count / chunk_count))
