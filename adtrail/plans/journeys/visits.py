"""Sessionisation of each user's event history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.measures import (
    event_count,
    revenue_sum,
    sum_columns,
    event_type_counts,
)
from adtrail.operators.activity import with_event_time
from adtrail.operators.sessions import (
    SESSION_GAP,
    assign_session_numbers,
    build_session_spans,
)
from adtrail.schemas import CLICK, CONVERSION
from adtrail.sources.datasets import read_table


def summarise_sessions(history: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session. ``entry_product`` is the smallest product ID at the session's first timestamp."""
    entry_sort_key = F.struct(
        "at", F.col("product_id").isNull().alias("unnamed"), "product_id"
    )
    spans = build_session_spans(
        with_event_time(history, "user_id"),
        gap,
        event_count(),
        *event_type_counts(CLICK, CONVERSION),
        revenue_sum(),
        F.min(entry_sort_key).alias("entry"),
    )
    return (
        assign_session_numbers(spans, gap)
        .groupBy("user_id", "session_no")
        .agg(
            F.timestamp_micros(F.min("started")).alias("started"),
            F.timestamp_micros(F.max("ended")).alias("ended"),
            *sum_columns("events", "clicks", "conversions", "revenue"),
            F.min("entry")["product_id"].alias("entry_product"),
        )
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in the ad history, using a 30-minute inactivity timeout."""
    return summarise_sessions(read_table(spark, data_dir, "ad_history"))
