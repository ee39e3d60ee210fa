"""Message log: a directory of Parquet files that producers append to and the ingest job streams from.

Each publish atomically adds a subdirectory, so any number of producers can share a log without coordination.
JSON Lines directories and Kafka topics can also be read as logs.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adtrail import schemas
from adtrail.operators.messages import observe_event_count
from adtrail.sources.datasets import stream_files
from adtrail.sources.files import StoragePath
from adtrail.sources.tables import Batch

MAX_BATCH_MESSAGES = 100
MAX_BATCH_BYTES = 10 * 1024

# For Kafka records, seq = offset * MAX_KAFKA_PARTITIONS + partition.
MAX_KAFKA_PARTITIONS = 2**16

# For text lines, seq = micro-batch ID * MAX_BATCH_LINES + position within the batch.
MAX_BATCH_LINES = 2**34

LOG_SCHEMA = StructType(
    [*schemas.MESSAGES_SCHEMA.fields, StructField("batch_id", LongType())]
)


def read_messages(
    spark: SparkSession,
    log: str,
    streaming: bool = True,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read a log as a stream with micro-batches of at most ``batch_bytes``, or as a static DataFrame."""
    if streaming:
        if not StoragePath(spark, log).exists():
            StoragePath(spark, log).make_folder()
        return stream_files(spark, log, schemas.MESSAGES_SCHEMA, batch_bytes)
    return spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(
        log, recursiveFileLookup=True
    )


def read_json_lines(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a directory of text files as one message per line, with the file modification time as ``publish_ts``.

    Instead of ``seq``, rows have a ``block`` column identifying their file split; see :func:`with_line_seq`.
    """
    reader = (
        spark.readStream
        if batch_bytes is None
        else spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    )
    return reader.text(folder).select(
        F.struct(
            *(
                f"_metadata.file_{name}"
                for name in ("modification_time", "path", "block_start")
            )
        ).alias("block"),
        F.col("_metadata.file_modification_time").alias("publish_ts"),
        F.col("value").cast("binary").alias("payload"),
    )


def with_line_seq(lines: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``seq`` that increases across and within files. The micro-batch's lines must still be in read order."""
    indexed_df = lines.withColumn("seq", F.monotonically_increasing_id())
    # The unpartitioned window is safe: there is one row per file split, a list the driver already holds.
    blocks = indexed_df.groupBy("block").agg(
        F.min("seq").alias("first"), F.count("*").alias("lines")
    )
    seq_offset = (
        F.sum("lines").over(Window.orderBy("block")) - F.col("lines") - F.col("first")
    )
    joined_df = indexed_df.join(
        F.broadcast(blocks.select("block", seq_offset.alias("shift"))), "block"
    )
    return joined_df.withColumn(
        "seq", F.col("seq") + F.col("shift") + batch_id * MAX_BATCH_LINES
    ).drop("shift")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages. ``seq`` is unique within a topic and increases within each partition."""
    return records.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias("seq"),
        F.col("timestamp").alias("publish_ts"),
        F.coalesce("value", F.lit(b"")).alias("payload"),
    )


def with_batch_ids(
    messages: DataFrame,
    max_messages: int = MAX_BATCH_MESSAGES,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Group consecutive messages into batches within both limits. A message over ``max_bytes`` gets its own batch.

    Batching is done per partition, so there is no shuffle. ``batch_id`` is the ``seq`` of the batch's first message.
    """

    def assign_batch_ids(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            offsets = np.concatenate(
                [
                    [0],
                    np.cumsum(
                        pc.binary_length(record_batch["payload"]).to_numpy(),
                        dtype=np.int64,
                    ),
                ]
            )
            row_indices = np.arange(len(record_batch))
            byte_limit_ends = (
                np.searchsorted(offsets, offsets[:-1] + max_bytes, side="right") - 1
            )
            batch_ends = np.clip(
                byte_limit_ends, row_indices + 1, row_indices + max_messages
            )
            batch_starts = np.empty_like(row_indices)
            start = 0
            while start < len(record_batch):
                batch_starts[start : batch_ends[start]] = start
                start = batch_ends[start]
            yield record_batch.append_column(
                "batch_id", record_batch["seq"].take(batch_starts)
            )

    if max_messages < 1:
        raise ValueError(f"max_messages must be at least 1, not {max_messages}")
    return messages.select(*schemas.MESSAGES_SCHEMA.names).mapInArrow(
        assign_batch_ids, LOG_SCHEMA
    )


def append_to_log(batched_df: DataFrame, log: str, batch: Batch | None = None) -> None:
    """Atomically append the output of :func:`with_batch_ids` to a log, unless ``batch`` was already written."""
    spark = batched_df.sparkSession
    write_id = uuid.uuid4().hex
    if StoragePath(spark, f"{log}/_spark_metadata").exists():
        raise ValueError(
            f"{log} belongs to one of Spark's file sinks, and its readers would ignore other files"
        )
    target = f"{log}/{batch.writer}-{batch.number}" if batch else f"{log}/{write_id}"
    if not StoragePath(spark, target).exists():
        batched_df.write.parquet(f"{log}/_drafts/{write_id}")
        StoragePath(spark, f"{log}/_drafts/{write_id}").move(target)


def publish_messages(
    messages: DataFrame,
    log: str,
    max_messages: int = MAX_BATCH_MESSAGES,
    max_bytes: int = MAX_BATCH_BYTES,
) -> int:
    """Append messages to a log in size-limited batches, many per file, and return the number of messages published."""
    observation = Observation()
    append_to_log(
        observe_event_count(
            with_batch_ids(messages, max_messages, max_bytes), observation
        ),
        log,
    )
    return observation.get["events"]
