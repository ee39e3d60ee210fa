"""Helpers for running streaming queries that commit to tables, and for replaying a table as an ordered stream."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtrail.sources.datasets import stream_files
from adtrail.sources.files import StoragePath
from adtrail.sources.scratch import cached
from adtrail.sources.slices import append_slices
from adtrail.sources.tables import Batch

# Trigger interval that starts a micro-batch almost as soon as input is available.
MIN_TRIGGER_INTERVAL = "50 milliseconds"


def create_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer with ``checkpoint`` as its checkpoint location.

    With a trigger ``interval`` such as ``"1 second"``, the query runs until stopped. Without one, it processes all
    available input and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint
    )


def start_stream(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, Batch], None],
    interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's cached DataFrame and batch identifier.

    Set ``stateful`` for a streaming aggregation. It runs in update mode, so batches contain only the changed groups.

    The identifier includes the query ID stored in the checkpoint. This lets sinks detect a batch retried after a
    failure, without mistaking batches from a new checkpoint, whose IDs restart at 0, for already committed ones.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(StoragePath(spark, f"{checkpoint}/metadata").read_text())[
            "id"
        ]
        if stateful:
            # Drop any sort order left by the aggregation, as it makes Spark 4.1 fail to cache the batch.
            batch_df = batch_df.coalesce(batch_df.rdd.getNumPartitions())
        with cached(batch_df):
            if stateful:
                # State is saved only as rows are consumed, and ``write_batch`` skips already committed batches.
                batch_df.count()
            write_batch(batch_df, Batch(query_id, batch_id))

    writer = create_stream_writer(stream, checkpoint, interval).outputMode(
        "update" if stateful else "append"
    )
    return writer.foreachBatch(process_batch).start()


@contextmanager
def running(stream: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield a streaming query and stop it when the context exits."""
    try:
        yield stream
    finally:
        stream.stop()


def process_available_input(stream: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call may return on a source poll that started before the latest files appeared.
    stream.processAllAvailable()
    stream.processAllAvailable()


def replay_in_order(
    df: DataFrame,
    log_path: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int,
    order_col: str = "seq",
) -> None:
    """Replay a table through a streaming job in ``order_col`` order, regardless of its file order.

    Slices are appended to ``log_path`` one at a time, and the job runs to completion after each.
    """
    for _ in append_slices(df, order_col, num_batches, log_path):
        start_query(
            stream_files(df.sparkSession, log_path, df.schema)
        ).awaitTermination()
