"""Maintenance jobs showing that the sinks stay complete, seekable and SQL-queryable across appends and rewrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.measures import is_event_type
from adtrail.functions.numbers import finite_or_null
from adtrail.functions.row_keys import key_user_id
from adtrail.operators.cells import cells_to_records, to_keyed_rows, with_row_key
from adtrail.operators.joins import union_by_name
from adtrail.operators.profiles import build_profiles, has_user_id
from adtrail.plans.maintenance.consolidation import Merge, merge_small_writes
from adtrail.plans.maintenance.store_upkeep import trim
from adtrail.schemas import CLICK
from adtrail.sources.datasets import (
    compute_batch_count,
    read_table,
    stream_table,
    table_path,
)
from adtrail.sources.history import History, query_history
from adtrail.sources.keyed_store import KeyedStore, user_bucket
from adtrail.sources.message_log import read_messages
from adtrail.sources.scratch import materialize, create_scratch_dir
from adtrail.sources.slices import append_slices
from adtrail.streaming.ingest import Sinks, run_dual_write
from adtrail.streaming.runner import (
    MIN_TRIGGER_INTERVAL,
    process_available_input,
    running,
    start_stream,
)

MIN_INGEST_BATCHES = 12

# Derive the date arithmetically so that it doesn't depend on the session time zone.
_DAILY_COUNTS_SQL = f"""
    WITH timed AS (SELECT *, unix_micros(event_timestamp) AS micros FROM history)
    SELECT date_from_unix_date(int((micros - pmod(micros, {clock.DAY})) div {clock.DAY})) AS day, event_type,
        count(*) AS row_count, count(DISTINCT user_id) AS users,
        sum(if(abs(revenue) < double('inf'), revenue, 0)) AS revenue
    FROM timed
    GROUP BY ALL
"""


def ingest_while_compacting(messages: DataFrame, root: str, num_batches: int) -> Sinks:
    """Ingest messages in ``num_batches`` batches, compacting both sinks during the middle batch and at the end."""
    spark = messages.sparkSession
    log_path = f"{root}/log"
    sinks = Sinks.under(spark, root, "history", "store")
    tables = sinks.history, sinks.store
    with running(
        run_dual_write(
            read_messages(spark, log_path),
            sinks,
            f"{root}/checkpoint",
            MIN_TRIGGER_INTERVAL,
        )
    ) as query:
        merges = []
        for batch_number in append_slices(messages, "seq", num_batches, log_path):
            process_available_input(query)
            for merge in merges:
                merge.finish()
            merges = (
                [Merge.begin(table) for table in tables]
                if batch_number == num_batches // 2
                else []
            )
    for table in tables:
        merge_small_writes(table)
    return sinks


def consolidate_small_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log in many small batches with concurrent compaction, then count each user's rows in both sinks."""
    num_batches = max(
        MIN_INGEST_BATCHES, compute_batch_count(spark, data_dir, "ad_messages")
    )
    sinks = ingest_while_compacting(
        read_table(spark, data_dir, "ad_messages"),
        create_scratch_dir(spark, "merging"),
        num_batches,
    )
    history = sinks.history.read().select(
        key_user_id(F.col("user_id")).alias("user_id")
    )
    by_user = union_by_name(
        history, cells_to_records(sinks.store.read(), ["event_type"])
    ).groupBy("user_id")
    return by_user.agg(
        F.count_if(F.col("row_key").isNull()).alias("history_rows"),
        F.count("row_key").alias("store_records"),
        F.count_if(is_event_type(CLICK)).alias("store_clicks"),
    )


def measure_lookup_costs(requests: DataFrame, store: KeyedStore) -> DataFrame:
    """Return each requested user's page of ``row_keys`` and the fraction of cells a lookup scans (``read_share``)."""
    sizes = store.bucket_sizes().collect()
    total_cells = sum(size.cells for size in sizes)
    scanned_cells = F.lit(0)
    for num_buckets in {size.buckets for size in sizes}:
        cell_counts = {
            size.bucket: size.cells for size in sizes if size.buckets == num_buckets
        }
        scanned_cells += F.lit(
            [cell_counts.get(bucket, 0) for bucket in range(num_buckets)]
        )[user_bucket(num_buckets)]
    users = requests.filter(has_user_id()).select("user_id").distinct()
    pages = users.join(build_profiles(store.read()), "user_id", "left")
    row_keys = F.coalesce("recent_events.row_key", F.array()).alias("row_keys")
    return pages.select(
        "user_id", row_keys, (scanned_cells / max(total_cells, 1)).alias("read_share")
    )


def seekable_store_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup results and read costs per requested user, after ingestion and again after maintenance."""
    root = create_scratch_dir(spark, "seekable")
    requests = read_table(spark, data_dir, "profile_requests")
    store = KeyedStore(spark, f"{root}/store")
    store.append(read_table(spark, data_dir, "store_cells"))
    keyed_events = to_keyed_rows(
        with_row_key(stream_table(spark, data_dir, "ad_events"))
    )
    start_stream(keyed_events, f"{root}/checkpoint", store.upsert).awaitTermination()
    post_ingest_costs = _with_stage("ingested", measure_lookup_costs(requests, store))
    merge_small_writes(store)
    trim(store)
    return post_ingest_costs.union(
        _with_stage("maintained", measure_lookup_costs(requests, store))
    )


def history_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the history directory with plain SQL initially, after an append and after deduplication."""
    root = create_scratch_dir(spark, "plain-history")
    history = History(spark, f"{root}/history")

    def query_daily_counts(stage: str) -> DataFrame:
        return materialize(
            _with_stage(stage, query_history(spark, history.path, _DAILY_COUNTS_SQL))
        )

    history.attach(table_path(data_dir, "ad_history"))
    initial_counts = query_daily_counts("start")
    events = stream_table(spark, data_dir, "ad_events").withColumn(
        "revenue", finite_or_null(F.col("revenue"))
    )
    start_stream(events, f"{root}/checkpoint", history.append_events).awaitTermination()
    post_append_counts = query_daily_counts("appended")
    base_snapshot = history.snapshot()
    history.replace(history.read(base_snapshot).distinct(), base_snapshot)
    return union_by_name(
        initial_counts, post_append_counts, query_daily_counts("rewritten")
    )


def _with_stage(stage: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(stage).alias("stage"), "*")
