"""Sessionization: a new session starts when a user is inactive for longer than the session gap.

Events less than one gap apart always share a session, so they are pre-aggregated into time buckets of that width before
the shuffle, and only the buckets are sorted per user. Even a hot user has at most 48 half-hour buckets per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.numbers import floor_div

SESSION_GAP = 30 * clock.MINUTE


def build_session_spans(events: DataFrame, gap: int, *aggregates: Column) -> DataFrame:
    """Aggregate events with ``user_id`` and ``at`` into spans from ``started`` to ``ended``, each within one session."""
    buckets = events.groupBy("user_id", floor_div(F.col("at"), gap).alias("slot"))
    return buckets.agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), *aggregates
    ).drop("slot")


def assign_session_numbers(spans: DataFrame, gap: int) -> DataFrame:
    """Add each span's ``session_no``, starting at 1 for each user. Spans may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("started")
    previous_max_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_pause", F.col("started") - previous_max_end > gap)
    return flagged.withColumn(
        "session_no", 1 + F.count_if("after_pause").over(user_window)
    ).drop("after_pause")
