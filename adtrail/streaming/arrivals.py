"""Stateful streaming jobs: deduplication, new user detection and frequency cap alerts.

Output is append-only with no retractions, so batches must arrive in ``seq`` order. Order within a batch doesn't
matter. State is kept in Spark's state store, so the cost per batch doesn't grow with how long the job has run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.clock import date_from_micros
from adtrail.functions.measures import is_event_type
from adtrail.functions.numbers import finite_or_null
from adtrail.operators.activity import USER_PRODUCT, filter_not_null, with_event_time
from adtrail.operators.joins import prefilter, union_by_name
from adtrail.operators.timeline import Frame, Timeline, running_sum
from adtrail.schemas import EVENTS_SCHEMA, IMPRESSION
from adtrail.sources.datasets import compute_batch_count, read_table
from adtrail.sources.scratch import materialize, create_scratch_dir
from adtrail.sources.tables import Batch, Table
from adtrail.streaming.runner import replay_in_order, start_stream

DAILY_CAP = 3

NEW_USERS_SCHEMA = (
    "user_id string, first_seq bigint, event_type string, product_id string"
)
CAP_ALERTS_SCHEMA = (
    "seq bigint, user_id string, product_id string, day date, exposure bigint"
)


def replay_events(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    *drop_cols: str,
) -> None:
    """Replay ``ad_events`` without ``drop_cols`` through a job that takes a stream and a checkpoint location."""
    scratch_dir = create_scratch_dir(spark, "replay")
    events = read_table(spark, data_dir, "ad_events").drop(*drop_cols)
    num_batches = compute_batch_count(spark, data_dir, "ad_events")
    replay_in_order(
        events,
        f"{scratch_dir}/log",
        lambda stream: start_query(stream, f"{scratch_dir}/checkpoint"),
        num_batches,
    )


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Emit the row with the lowest ``seq`` for each non-null key once, in the batch where the key first appears.

    ``dropDuplicates`` would keep an arbitrary row from that batch and shuffle all rows of a hot key to one task. An
    aggregation avoids both. It re-emits a key on later duplicates, but those updates are filtered out because the
    key's minimum and maximum batch times then differ.
    """
    value_cols = [name for name in stream.columns if name not in (key, "seq")]
    grouped = (
        filter_not_null(stream, key)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(key)
    )
    first_rows = grouped.agg(
        F.min(F.struct("seq", *value_cols)).alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return first_rows.filter("is_new").select(key, "first.*").select(*stream.columns)


def deduplicate_events(
    events: DataFrame, sink: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first event for each ``event_id``, plus all events with a null ``event_id``."""
    deduplicated_df = union_by_name(
        deduplicate_by_key(events, "event_id"),
        events.filter(F.col("event_id").isNull()),
    )
    return start_stream(
        deduplicated_df, checkpoint, sink.append, interval, stateful=True
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``ad_events`` in order, deduplicating producer retries so that they aren't billed twice."""
    sink = Table(spark, create_scratch_dir(spark, "kept-events"), EVENTS_SCHEMA)
    replay_events(
        spark,
        data_dir,
        lambda events, checkpoint: deduplicate_events(events, sink, checkpoint),
    )
    return billable(sink.read())


def billable(events: DataFrame) -> DataFrame:
    """Return the event columns used for billing, replacing non-finite revenue with null."""
    return events.withColumn("revenue", finite_or_null(F.col("revenue"))).drop(
        "event_timestamp"
    )


def materialize_known_users(history: DataFrame) -> DataFrame:
    """Materialize the distinct users in the history table to avoid rescanning it for every batch."""
    return materialize(filter_not_null(history, "user_id").select("user_id").distinct())


def detect_new_users(
    events: DataFrame,
    known_users: DataFrame,
    sink: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first event in the stream for each user not in ``known_users``."""

    def write_new_users(batch_df: DataFrame, batch: Batch) -> None:
        new_users = batch_df.join(
            prefilter(known_users, batch_df, ["user_id"]), "user_id", "left_anti"
        )
        sink.append(new_users.withColumnRenamed("seq", "first_seq"), batch)

    first_events = deduplicate_by_key(
        events.select("user_id", "seq", "event_type", "product_id"), "user_id"
    )
    return start_stream(
        first_events, checkpoint, write_new_users, interval, stateful=True
    )


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``ad_events`` in order and return the first event of each user not in the history table."""
    sink = Table(spark, create_scratch_dir(spark, "new-users"), NEW_USERS_SCHEMA)
    known_users = materialize_known_users(read_table(spark, data_dir, "ad_history"))

    def start_query(events: DataFrame, checkpoint: str) -> StreamingQuery:
        return detect_new_users(events, known_users, sink, checkpoint)

    replay_events(
        spark, data_dir, start_query, "event_id", "event_timestamp", "revenue"
    )
    return sink.read()


def alert_on_frequency_cap(
    events: DataFrame,
    sink: Table,
    checkpoint: str,
    cap: int = DAILY_CAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for each impression beyond the first ``cap`` per user, product and UTC day.

    The state is one count per group. Each batch contains its impressions and the updated totals of their groups, and
    each impression's exposure number is derived by counting backwards from its group's total.
    """
    group_cols = [*USER_PRODUCT, "day"]
    impression_events = with_event_time(events, *USER_PRODUCT).filter(
        is_event_type(IMPRESSION)
    )
    impressions = impression_events.select(
        "seq", *USER_PRODUCT, date_from_micros(F.col("at")).alias("day")
    )
    counts = impressions.groupBy(*group_cols).agg(
        F.max("seq").alias("seq"), F.count("*").alias("total")
    )

    def write_alerts(batch_df: DataFrame, batch: Batch) -> None:
        delta = F.coalesce(F.col("total") + 1, F.lit(-1))
        exposures = Timeline(batch_df, group_cols, ["seq"]).running(
            batch_df, exposure=running_sum(delta, Frame.FROM_HERE)
        )
        sink.append(
            exposures.filter(F.col("total").isNull() & (F.col("exposure") > cap)).drop(
                "total"
            ),
            batch,
        )

    over_cap = counts.filter(F.col("total") > cap)
    return start_stream(
        union_by_name(impressions, over_cap),
        checkpoint,
        write_alerts,
        interval,
        stateful=True,
    )


def stream_frequency_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``ad_events`` in order, alerting on impressions beyond three per user, product and day."""
    sink = Table(spark, create_scratch_dir(spark, "cap-alerts"), CAP_ALERTS_SCHEMA)

    def start_query(events: DataFrame, checkpoint: str) -> StreamingQuery:
        return alert_on_frequency_cap(events, sink, checkpoint)

    replay_events(spark, data_dir, start_query, "event_id", "revenue")
    return sink.read()
