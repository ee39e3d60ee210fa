"""Readers for the input tables, stored in one data directory as ``<name>.parquet`` files or directories."""

import math
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtrail import schemas
from adtrail.sources.files import StoragePath

SCHEMAS = {
    "ad_messages": schemas.MESSAGES_SCHEMA,
    "ad_events": schemas.EVENTS_SCHEMA,
    "ad_history": schemas.HISTORY_SCHEMA,
    "store_cells": schemas.CELLS_SCHEMA,
    "profile_requests": schemas.REQUESTS_SCHEMA,
    "product_budgets": schemas.BUDGETS_SCHEMA,
}

BATCH_BYTES_PER_CORE = 128 * 2**20
MIN_PARSE_TASK_BYTES = 256 * 2**10
MIN_REPLAY_BATCHES = 3

# A task that feeds a wide shuffle buffers its whole file split, at about ten times the on-disk size.
SPLIT_BYTES = 32 * 2**20
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, in file splits of at most about ``SPLIT_BYTES``."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    num_splits = StoragePath(spark, path).matching_size() // SPLIT_BYTES
    if num_splits <= int(
        spark.conf.get(_MIN_SPLITS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    # File splits follow the settings of the reading session, and a union runs in the session of its first input.
    read_session = _clone_session(spark, {_MIN_SPLITS_SETTING: str(num_splits)})
    return df.limit(0).union(read_session.read.schema(SCHEMAS[name]).parquet(path))


def _clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a session with the settings of ``spark`` plus ``overrides``, without affecting other jobs."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        # A session may list application-level settings, which Spark ignores at session level and refuses to set.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table in place, in size-limited micro-batches."""
    return stream_files(
        spark, table_path(data_dir, name), SCHEMAS[name], default_batch_bytes(spark)
    )


def read_log_table(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the ``ad_messages`` table, partitioned for parsing.

    Parsing costs far more than reading, so a log too small to give each core a file split is repartitioned first.
    """
    messages = (stream_table if streaming else read_table)(
        spark, data_dir, "ad_messages"
    )
    size_bytes = StoragePath(spark, table_path(data_dir, "ad_messages")).size()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_PARSE_TASK_BYTES
    )
    return (
        messages.repartition(num_partitions, "seq")
        if num_partitions > 1 and size_bytes < default_batch_bytes(spark) // 2
        else messages
    )


def default_batch_bytes(spark: SparkSession) -> int:
    """Return a micro-batch size in bytes that gives each core in the cluster about one task."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def compute_batch_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the number of default-size micro-batches needed to replay an input table, with a minimum of three."""
    size_bytes = StoragePath(spark, table_path(data_dir, name)).size()
    return max(MIN_REPLAY_BATCHES, math.ceil(size_bytes / default_batch_bytes(spark)))


def stream_files(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or below ``path``, oldest first.

    Each micro-batch reads whole files up to ``batch_bytes``, or all new files if no limit is set.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if StoragePath(spark, path).is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
