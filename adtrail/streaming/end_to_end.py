"""End-to-end pipeline runs: publish events, ingest the message log, and read profiles from the sinks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.row_keys import key_user_id
from adtrail.operators.messages import encode_events
from adtrail.operators.profiles import PAGE_SIZE, PAGE_TYPE, build_profiles
from adtrail.sources.datasets import default_batch_bytes, read_table, stream_files
from adtrail.sources.message_log import publish_messages, read_messages
from adtrail.sources.scratch import create_scratch_dir
from adtrail.sources.slices import append_slices
from adtrail.streaming.ingest import Sinks, run_dual_write
from adtrail.streaming.producer import publish_stream, published_count
from adtrail.streaming.runner import (
    MIN_TRIGGER_INTERVAL,
    process_available_input,
    running,
)

logger = logging.getLogger(__name__)


def run_end_to_end(
    events: DataFrame, root: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Publish and ingest events under ``root``, and return each user's profile and history row count."""
    spark = events.sparkSession
    publish_messages(encode_events(events), f"{root}/log")
    sinks = Sinks.under(spark, root, "history", "store", "quarantine")
    messages = read_messages(
        spark, f"{root}/log", batch_bytes=default_batch_bytes(spark)
    )
    run_dual_write(messages, sinks, f"{root}/checkpoint").awaitTermination()

    user_counts = (
        sinks.history.read()
        .groupBy(key_user_id(F.col("user_id")).alias("user_id"))
        .count()
    )
    return user_counts.join(
        build_profiles(sinks.store.read(), page_size), "user_id", "left"
    ).select(
        "user_id",
        F.col("count").alias("history_rows"),
        F.coalesce("event_count", F.lit(0)).alias("event_count"),
        F.coalesce("recent_events", F.array().cast(PAGE_TYPE)).alias("recent_events"),
    )


def publish_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on ``ad_events``."""
    return run_end_to_end(
        read_table(spark, data_dir, "ad_events"),
        create_scratch_dir(spark, "end-to-end"),
    )


def run_with_three_producers(
    events: DataFrame, root: str
) -> tuple[Sinks, dict[str, int]]:
    """Split events across two streaming producers and a batch producer, and ingest their shared log.

    All producers start after the ingest query. The first stream is stopped and resumed, and the batch job publishes
    while both streams are halfway through their input. Returns the sinks and the published count per producer.
    """
    spark = events.sparkSession
    log_path = f"{root}/log"
    input_path = f"{root}/feed"
    bucket = F.pmod(F.xxhash64("seq"), F.lit(3))
    slices = append_slices(events.filter(bucket < 2), "seq", 2, input_path)

    def start_producer(producer_id: int) -> StreamingQuery:
        producer_events = stream_files(spark, input_path, events.schema).filter(
            bucket == producer_id
        )
        return publish_stream(
            producer_events,
            log_path,
            f"{root}/producer-{producer_id}",
            MIN_TRIGGER_INTERVAL,
        )

    sinks = Sinks.under(spark, root, "history", "store")
    messages = read_messages(spark, log_path, batch_bytes=default_batch_bytes(spark))
    next(slices)
    with running(
        run_dual_write(messages, sinks, f"{root}/checkpoint", MIN_TRIGGER_INTERVAL)
    ) as ingest_query:
        with running(start_producer(0)) as first_query:
            process_available_input(first_query)
        with running(start_producer(0)) as resumed_query, running(
            start_producer(1)
        ) as second_query:
            process_available_input(second_query)
            counts = {
                "batch job": publish_messages(
                    encode_events(events.filter(bucket == 2)), log_path
                )
            }
            next(slices)
            for query in (resumed_query, second_query, ingest_query):
                process_available_input(query)
    counts["first stream"] = published_count(first_query) + published_count(
        resumed_query
    )
    return sinks, counts | {"second stream": published_count(second_query)}


def multi_producer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a log written by three independent producers, and return the history table."""
    events = read_table(spark, data_dir, "ad_events")
    root = create_scratch_dir(spark, "producers")
    sinks, counts = run_with_three_producers(events, root)
    logger.info("events published: %s", counts)
    return sinks.history.read().withColumnRenamed("event_timestamp", "event_time")
