"""Run the ingest job to completion on a data directory's message log and summarise the resulting sinks."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions.clock import utc_date
from adtrail.functions.measures import revenue_sum, sum_columns
from adtrail.operators.cells import RECORD_KEY, cells_to_records, visible_value_aggs
from adtrail.operators.joins import union_by_name
from adtrail.operators.loads import aggregate
from adtrail.operators.messages import ACCEPTED, KEYED, REJECTED
from adtrail.sources.datasets import read_log_table, read_table, table_path
from adtrail.sources.scratch import create_scratch_dir
from adtrail.streaming.ingest import EXPIRED, Sinks, replay_backlog, run_dual_write


def _ingest(
    spark: SparkSession,
    data_dir: str,
    sinks: Sinks,
    root: str,
    write_time: Column | None = None,
) -> None:
    messages = read_log_table(spark, data_dir, streaming=True)
    run_dual_write(
        messages, sinks, f"{root}/checkpoint", write_time=write_time
    ).awaitTermination()


def _count_messages_by_outcome(*outcomes: str) -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("outcome").isin(*outcomes), F.col("messages"))), F.lit(0)
    )


def ingest_dual_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log into empty sinks, and return the union of history rows and store records."""
    root = create_scratch_dir(spark, "dual-write")
    sinks = Sinks.under(spark, root, "history", "store", "quarantine")
    _ingest(spark, data_dir, sinks, root)
    history = sinks.history.read().withColumnRenamed("event_timestamp", "event_time")
    records = cells_to_records(sinks.store.read()).withColumnRenamed(
        "revenue", "revenue_text"
    )
    return union_by_name(
        history.select(F.lit("history").alias("sink"), "*"),
        records.withColumn("sink", F.lit("store")),
    )


def ingest_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log's events to the existing history table, and aggregate the result by day and event type."""
    root = create_scratch_dir(spark, "history-append")
    sinks = Sinks.under(spark, root, "history", "quarantine")
    sinks.history.attach(table_path(data_dir, "ad_history"))
    _ingest(spark, data_dir, sinks, root)
    return (
        sinks.history.read()
        .groupBy(utc_date(F.col("event_timestamp")).alias("day"), "event_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("product_id").alias("products"),
            revenue_sum(),
        )
    )


def ingest_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's events into the existing store, and label each event record as inserted, updated or kept."""
    root = create_scratch_dir(spark, "store-upsert")
    sinks = Sinks.under(spark, root, "store", "quarantine")
    sinks.store.attach(table_path(data_dir, "store_cells"))
    start_ts = sinks.store.time_after_all_versions()
    _ingest(spark, data_dir, sinks, root, start_ts)
    change_type = F.when(F.min("cell_ts") >= start_ts, "inserted").when(
        F.max("cell_ts") < start_ts, "kept"
    )
    cells = sinks.store.read().filter(F.col("column_family") == schemas.EVENT_FAMILY)
    return aggregate(
        cells,
        RECORD_KEY,
        *visible_value_aggs(),
        change_type.otherwise("updated").alias("change"),
    )


def backlog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backlog as of the log's latest publish time, and return outcome counts per publish day."""
    root = create_scratch_dir(spark, "backlog")
    sinks = Sinks.under(spark, root, "history", "store", "quarantine", "ledger")
    max_publish_micros = (
        read_table(spark, data_dir, "ad_messages")
        .agg(F.unix_micros(F.max("publish_ts")))
        .first()[0]
    )
    as_of = datetime.fromtimestamp(0, UTC) + timedelta(
        microseconds=max_publish_micros or 0
    )
    replay_backlog(
        read_log_table(spark, data_dir, streaming=True),
        sinks,
        f"{root}/checkpoint",
        as_of,
    )
    return (
        sinks.ledger.read()
        .groupBy("publish_day")
        .agg(
            *sum_columns("messages"),
            _count_messages_by_outcome(EXPIRED).alias("expired"),
            _count_messages_by_outcome(*REJECTED).alias("rejected"),
            _count_messages_by_outcome(*ACCEPTED).alias("history_rows"),
            _count_messages_by_outcome(KEYED).alias("store_writes"),
        )
    )


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log into a history table, and sum the per-batch outcome counts recorded in the ledger."""
    root = create_scratch_dir(spark, "ingest-counts")
    sinks = Sinks.under(spark, root, "history", "ledger")
    _ingest(spark, data_dir, sinks, root)
    outcome_counts = (
        _count_messages_by_outcome(outcome).alias(outcome)
        for outcome in (*REJECTED, *ACCEPTED)
    )
    return sinks.ledger.read().agg(
        *sum_columns("messages", "payload_bytes"), *outcome_counts
    )
