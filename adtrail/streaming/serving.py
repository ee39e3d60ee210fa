"""Serve a stream of profile lookup requests with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail import schemas
from adtrail.operators.joins import prefilter
from adtrail.operators.profiles import (
    PAGE_SIZE,
    RESPONSES_SCHEMA,
    build_responses,
    build_profiles,
    lookup_profiles,
)
from adtrail.sources.datasets import (
    compute_batch_count,
    read_log_table,
    read_table,
    stream_files,
    stream_table,
    table_path,
)
from adtrail.sources.keyed_store import KeyedStore
from adtrail.sources.message_log import read_messages
from adtrail.sources.scratch import materialize, create_scratch_dir
from adtrail.sources.slices import append_slices
from adtrail.sources.tables import Batch, Table
from adtrail.streaming.ingest import Sinks, run_dual_write
from adtrail.streaming.runner import start_stream

VERSIONED_RESPONSES_SCHEMA = f"{RESPONSES_SCHEMA}, store_version bigint"


def serve_static_store(
    requests: DataFrame,
    cells: DataFrame,
    responses: Table,
    checkpoint: str,
    page_size: int = PAGE_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Serve requests from static cells. Profiles are materialized once and reused across micro-batches."""
    profiles = materialize(build_profiles(cells, page_size))

    def write_responses(batch_df: DataFrame, batch: Batch) -> None:
        responses.append(
            build_responses(batch_df, prefilter(profiles, batch_df, ["user_id"])), batch
        )

    return start_stream(requests, checkpoint, write_responses, interval)


def serve_live_store(
    requests: DataFrame,
    store: KeyedStore,
    responses: Table,
    checkpoint: str,
    page_size: int = PAGE_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Serve requests from a store that is receiving concurrent writes.

    Each micro-batch reads one committed snapshot and records its version as ``store_version``. All cells of an
    ingested batch are committed atomically, so responses never contain partial records.
    """

    def write_responses(batch_df: DataFrame, batch: Batch) -> None:
        snapshot = store.snapshot()
        results = lookup_profiles(batch_df, store.read(snapshot), page_size)
        responses.append(
            results.withColumn("store_version", F.lit(snapshot.version).cast("bigint")),
            batch,
        )

    return start_stream(requests, checkpoint, write_responses, interval)


def stream_profile_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream from the store, and return each response's row keys and latest product."""
    root = create_scratch_dir(spark, "lookups")
    responses = Table(spark, f"{root}/responses", RESPONSES_SCHEMA)
    requests = stream_table(spark, data_dir, "profile_requests")
    cells = read_table(spark, data_dir, "store_cells")
    serve_static_store(
        requests, cells, responses, f"{root}/checkpoint"
    ).awaitTermination()
    return summarize_responses(responses.read())


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each response's status, the row keys in its page and the product of its first record."""
    return responses.select(
        "request_id",
        "status",
        F.col("recent_events.row_key").alias("row_keys"),
        F.get("recent_events", 0)["product_id"].alias("latest_product"),
    )


def serve_while_ingesting(
    messages: DataFrame,
    requests: DataFrame,
    store_path: str,
    root: str,
    num_batches: int,
) -> DataFrame:
    """Run concurrent ingest and lookup queries on a shared store, one slice of messages and requests at a time."""
    spark = messages.sparkSession
    sinks = Sinks.at(spark, store=store_path, quarantine=f"{root}/quarantine")
    responses = Table(spark, f"{root}/responses", VERSIONED_RESPONSES_SCHEMA)
    message_slices = append_slices(messages, "seq", num_batches, f"{root}/log")
    for _ in zip(
        message_slices,
        append_slices(requests, "request_id", num_batches, f"{root}/requests"),
    ):
        request_stream = stream_files(
            spark, f"{root}/requests", schemas.REQUESTS_SCHEMA
        )
        queries = [
            serve_live_store(
                request_stream,
                KeyedStore(spark, store_path),
                responses,
                f"{root}/lookup-checkpoint",
            )
        ]
        try:
            queries.append(
                run_dual_write(
                    read_messages(spark, f"{root}/log"),
                    sinks,
                    f"{root}/ingest-checkpoint",
                )
            )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
    return responses.read()


def lookups_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve lookup requests while the message log is ingested into the same store."""
    root = create_scratch_dir(spark, "live-lookups")
    store = KeyedStore(spark, f"{root}/store")
    store.attach(table_path(data_dir, "store_cells"))
    messages = read_log_table(spark, data_dir)
    requests = read_table(spark, data_dir, "profile_requests")
    num_batches = compute_batch_count(spark, data_dir, "ad_messages")
    return serve_while_ingesting(
        messages, requests, store.path, root, num_batches
    ).drop("body")
