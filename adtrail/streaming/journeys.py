"""Streaming sessionization and click-to-conversion matching, with results updated as late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions import clock
from adtrail.functions.measures import (
    event_count,
    is_event_type,
    revenue_sum,
    sum_columns,
)
from adtrail.functions.numbers import floor_div
from adtrail.operators.activity import USER_PRODUCT, with_event_time
from adtrail.operators.joins import lookup_join, prefilter, union_by_name
from adtrail.operators.periods import time_overlap_condition
from adtrail.operators.sessions import (
    SESSION_GAP,
    assign_session_numbers,
    build_session_spans,
)
from adtrail.operators.timeline import Frame, Timeline, running_min
from adtrail.schemas import CLICK, CONVERSION
from adtrail.sources.datasets import stream_table
from adtrail.sources.scratch import cached, create_scratch_dir
from adtrail.sources.tables import Batch, Table
from adtrail.sources.upserts import DELETED_COLUMN, UpsertTable
from adtrail.streaming.runner import start_stream

CONVERSION_WINDOW = clock.HOUR

SESSIONS_SCHEMA = (
    "user_id string, started timestamp, ended timestamp, events bigint, revenue double"
)
CONVERSIONS_SCHEMA = (
    "seq bigint, user_id string, product_id string, event_time timestamp"
)
CLICK_MATCHES_SCHEMA = (
    f"{CONVERSIONS_SCHEMA}, conversion struct<at: bigint, seq: bigint>"
)

_SPAN_COLUMNS = ("started", "ended")


def sessions_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sessions table, which includes sessions that are still open."""
    return UpsertTable(spark, path, SESSIONS_SCHEMA, ["user_id", "started"])


def maintain_sessions(
    events: DataFrame,
    sessions: UpsertTable,
    checkpoint: str,
    gap: int = SESSION_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into its users' stored sessions, deleting any session that is merged into another.

    Spark's built-in session windows either drop late events or emit every session with every batch.
    """

    def upsert_sessions(batch_df: DataFrame, batch: Batch) -> None:
        users = batch_df.select("user_id").distinct()
        # Sessions only grow, so this filter never selects a stale version of a session without its current version.
        overlaps_batch = time_overlap_condition(
            batch_df, F.col("started"), F.col("ended"), gap
        )
        stored = sessions.read(
            lambda df: prefilter(df.filter(overlaps_batch), batch_df, ["user_id"]).join(
                users, "user_id", "left_semi"
            )
        )
        spans = union_by_name(
            build_session_spans(batch_df, gap, event_count(), revenue_sum()),
            stored.withColumns(
                {
                    "stored_start": F.unix_micros("started"),
                    **{c: F.unix_micros(c) for c in _SPAN_COLUMNS},
                }
            ),
        )
        merged = (
            assign_session_numbers(spans, gap)
            .groupBy("user_id", "session_no")
            .agg(
                F.min("started").alias("first"),
                F.max("ended").alias("ended"),
                *sum_columns("events", "revenue"),
                F.collect_list("stored_start").alias("absorbed"),
                F.bool_or(F.col("stored_start").isNull()).alias("changed"),
            )
        )
        changes = merged.filter("changed").withColumn(
            "started", F.explode(F.array_union(F.array("first"), "absorbed"))
        )
        upsert_cols = {
            DELETED_COLUMN: F.col("started") != F.col("first"),
            **{c: F.timestamp_micros(c) for c in _SPAN_COLUMNS},
        }
        sessions.upsert(changes.withColumns(upsert_cols), batch)

    return start_stream(
        with_event_time(events, "user_id").select("user_id", "at", "revenue"),
        checkpoint,
        upsert_sessions,
        interval,
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ``ad_events`` stream, and return the user sessions."""
    root = create_scratch_dir(spark, "sessions")
    sessions = sessions_table(spark, f"{root}/sessions")
    maintain_sessions(
        stream_table(spark, data_dir, "ad_events"), sessions, f"{root}/checkpoint"
    ).awaitTermination()
    return sessions.read()


class ClickMatcher:
    """Matches each click to the earliest conversion for the same user and product within ``window`` microseconds.

    A stream-stream join would pair every click with every conversion in range, and would need a watermark to emit
    unmatched clicks. Instead, each click is stored with its best match so far, which a late conversion can update.
    """

    def __init__(self, spark: SparkSession, root: str, window: int = CONVERSION_WINDOW):
        self._clicks = UpsertTable(
            spark, f"{root}/clicks", CLICK_MATCHES_SCHEMA, ["seq"]
        )
        self._conversions = Table(spark, f"{root}/conversions", CONVERSIONS_SCHEMA)
        self._window = window

    def start(
        self, events: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that incrementally updates the matches from a stream of events."""
        filtered = with_event_time(events, *USER_PRODUCT).filter(
            is_event_type(CLICK, CONVERSION)
        )
        event_time = F.timestamp_micros("at").alias("event_time")
        stream = filtered.select(
            "seq",
            *USER_PRODUCT,
            event_time,
            is_event_type(CONVERSION).alias("converts"),
        )
        return start_stream(stream, checkpoint, self._update, interval)

    def matches(self) -> DataFrame:
        """Return every click processed so far with its conversion and time to conversion, or nulls if unmatched."""
        return self._clicks.read().select(
            F.col("seq").alias("click_seq"),
            *USER_PRODUCT,
            F.col("conversion.seq").alias("conversion_seq"),
            (
                (F.col("conversion.at") - F.unix_micros("event_time")) / clock.SECOND
            ).alias("lag_seconds"),
        )

    def _update(self, batch_df: DataFrame, batch: Batch) -> None:
        is_conversion = F.col("converts")
        new_clicks = batch_df.filter(~is_conversion)
        new_conversions = batch_df.filter(is_conversion)
        stored_clicks = self._clicks.read(
            lambda stored: self._near(stored, new_conversions, -1)
        )
        stored_conversions = self._near(self._conversions.read(), new_clicks, 1)
        events = union_by_name(
            batch_df.withColumn("is_new", F.lit(True)),
            stored_clicks.withColumn("converts", F.lit(False)),
            stored_conversions.withColumn("converts", F.lit(True)),
        ).withColumn("at", F.unix_micros("event_time"))
        with cached(events):
            next_conversion = running_min(
                F.when(is_conversion, F.struct("at", "seq")), Frame.FROM_HERE
            )
            windowed = Timeline(
                events, USER_PRODUCT, ["at", "converts", "seq"]
            ).running(events, upcoming=next_conversion)
            best_match = F.least(
                "conversion",
                F.when(
                    F.col("upcoming.at") - F.col("at") <= self._window,
                    F.col("upcoming"),
                ),
            )
            changes = windowed.filter(
                ~is_conversion
                & (F.col("is_new") | ~best_match.eqNullSafe(F.col("conversion")))
            )
            self._clicks.upsert(changes.withColumn("conversion", best_match), batch)
        self._conversions.append(new_conversions.drop("converts"), batch)

    def _near(
        self, stored: DataFrame, incoming: DataFrame, direction: int
    ) -> DataFrame:
        """Return stored rows that match an incoming row on user, product and time bucket.

        The adjacent bucket in ``direction`` (-1 for previous, 1 for next) also matches.
        """
        event_time = F.col("event_time")
        bucket = floor_div(F.unix_micros(event_time), self._window)
        buckets = incoming.select(
            *USER_PRODUCT, F.explode(F.array(bucket, bucket + direction)).alias("slot")
        ).distinct()
        incoming_times = incoming.select(F.unix_micros(event_time).alias("at"))
        overlapping = stored.filter(
            time_overlap_condition(incoming_times, event_time, event_time, self._window)
        )
        candidates = prefilter(overlapping, incoming, USER_PRODUCT).withColumn(
            "slot", bucket
        )
        return lookup_join(
            candidates, buckets, [*USER_PRODUCT, "slot"], "left_semi"
        ).drop("slot")


def stream_click_conversion_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``ad_events``, and return each click with its earliest conversion within an hour, if any."""
    root = create_scratch_dir(spark, "click-matches")
    matcher = ClickMatcher(spark, root)
    matcher.start(
        stream_table(spark, data_dir, "ad_events"), f"{root}/checkpoint"
    ).awaitTermination()
    return matcher.matches()
