"""Anomaly detection on traffic volume: outages, spikes and hot users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.measures import event_count
from adtrail.functions.numbers import floor_div
from adtrail.functions.row_keys import key_user_id
from adtrail.operators.activity import with_event_time
from adtrail.operators.joins import lookup_join
from adtrail.operators.timeline import Frame, Timeline, running_max, running_sum
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize

MIN_OUTAGE = 5 * clock.MINUTE

BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3
MIN_SPIKE_EVENTS = 10
SPIKE_FACTOR = 3


def detect_outages(history: DataFrame, threshold_micros: int = MIN_OUTAGE) -> DataFrame:
    """Find gaps between consecutive events that are longer than ``threshold_micros``.

    No such gap fits inside a time bucket of that width, so only each bucket's first and last timestamps need sorting.
    """
    by_bucket = with_event_time(history).groupBy(
        floor_div(F.col("at"), threshold_micros).alias("slot")
    )
    buckets = materialize(
        by_bucket.agg(
            F.min("at").alias("first"), F.max("at").alias("last"), event_count()
        )
    )
    with_previous = Timeline(buckets, [], ["slot"]).running(
        buckets,
        previous=running_max(F.col("last"), Frame.BEFORE),
        rows_before=running_sum(F.col("events"), Frame.BEFORE),
    )
    gap_micros = F.col("first") - F.col("previous")
    return with_previous.filter(gap_micros > threshold_micros).select(
        F.timestamp_micros("previous").alias("gap_start"),
        F.timestamp_micros("first").alias("gap_end"),
        (gap_micros / clock.SECOND).alias("gap_seconds"),
        "rows_before",
    )


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of more than five minutes between events in the history."""
    return detect_outages(read_table(spark, data_dir, "ad_history"))


def detect_hourly_spikes(history: DataFrame) -> DataFrame:
    """Compare each product's hourly event count with its mean for the same hour on preceding days with any traffic."""
    events = with_event_time(history, "product_id").withColumn(
        "day", floor_div(F.col("at"), clock.DAY)
    )
    by_hour = events.groupBy(
        "product_id",
        "day",
        F.pmod(floor_div(F.col("at"), clock.HOUR), F.lit(24)).alias("hour"),
    )
    baseline_window = (
        Window.partitionBy("product_id", "hour")
        .orderBy("day")
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    hourly_counts = by_hour.agg(event_count()).withColumn(
        "earlier", F.coalesce(F.sum("events").over(baseline_window), F.lit(0))
    )

    following_days = F.explode(
        F.sequence(F.col("day") + 1, F.col("day") + BASELINE_DAYS)
    ).alias("day")
    baseline_days = (
        events.select("day")
        .distinct()
        .select(following_days)
        .groupBy("day")
        .agg(F.count("*").alias("days"))
    )
    valid_baselines = baseline_days.filter(F.col("days") >= MIN_BASELINE_DAYS)

    num_events = F.col("events")
    is_spike = (num_events >= MIN_SPIKE_EVENTS) & (
        num_events * F.col("days") > SPIKE_FACTOR * F.col("earlier")
    )
    return lookup_join(hourly_counts, valid_baselines, ["day"], "left").select(
        "product_id",
        F.timestamp_micros(F.col("day") * clock.DAY + F.col("hour") * clock.HOUR).alias(
            "hour_start"
        ),
        "events",
        (F.col("earlier") / F.col("days")).alias("baseline"),
        F.coalesce(is_spike, F.lit(False)).alias("is_spike"),
    )


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a product's traffic is far above its baseline."""
    return detect_hourly_spikes(read_table(spark, data_dir, "ad_history"))


def find_hot_users(history: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find users who account for at least 1 / ``share_denominator`` of a UTC day's events. Counts are exact."""
    events = with_event_time(history).select(
        clock.date_from_micros(F.col("at")).alias("day"),
        key_user_id(F.col("user_id")).alias("user_id"),
    )
    daily_totals = events.groupBy("day").agg(F.count("*").alias("day_events"))
    event_counts = lookup_join(
        events.groupBy("day", "user_id").agg(event_count()), daily_totals, ["day"]
    )
    hot_users = event_counts.filter(
        F.col("events") * share_denominator >= F.col("day_events")
    )
    return hot_users.select("day", "user_id", "day_events", "events")


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the users whose share of a day's traffic makes them hot keys."""
    return find_hot_users(read_table(spark, data_dir, "ad_history"))
