"""Streaming producer: encode incoming events, group them into bounded batches and append them to the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.measures import revenue_sum
from adtrail.operators.messages import observe_event_count, encode_events, parse_events
from adtrail.sources.datasets import stream_table
from adtrail.sources.message_log import append_to_log, read_messages, with_batch_ids
from adtrail.sources.scratch import create_scratch_dir
from adtrail.streaming.runner import start_stream

# Default trigger interval: the maximum time an event waits before it is published.
MAX_DELAY = "1 second"

PUBLISHED_METRIC = "published"


def publish_stream(
    events: DataFrame, log_path: str, checkpoint: str, interval: str | None = MAX_DELAY
) -> StreamingQuery:
    """Publish a stream of events exactly once. Each progress report counts them in the ``published`` metric.

    Consumers see only committed batches, and other producers may publish to the same log concurrently.
    """
    batched = observe_event_count(
        with_batch_ids(encode_events(events)), PUBLISHED_METRIC
    )
    return start_stream(
        batched,
        checkpoint,
        lambda batch_df, batch: append_to_log(batch_df, log_path, batch),
        interval,
    )


def published_count(producer: StreamingQuery) -> int:
    """Return the number of events published across a producer's recent progress reports."""
    observed_metrics = (
        progress.observedMetrics for progress in producer.recentProgress
    )
    return sum(
        metrics[PUBLISHED_METRIC]["events"]
        for metrics in observed_metrics
        if PUBLISHED_METRIC in metrics
    )


def stream_publish_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``ad_events`` as a stream, and return control totals per event type from the resulting log."""
    root = create_scratch_dir(spark, "producer")
    events = stream_table(spark, data_dir, "ad_events")
    publish_stream(
        events, f"{root}/log", f"{root}/checkpoint", interval=None
    ).awaitTermination()
    published_events = parse_events(
        read_messages(spark, f"{root}/log", streaming=False)
    )
    return published_events.groupBy("event_type").agg(
        F.count("*").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        revenue_sum(),
    )
