"""Profile data quality reports: write latency and events hidden by row key collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.measures import sum_columns
from adtrail.functions.numbers import safe_ratio, truncating_div
from adtrail.functions.row_keys import key_millis, key_user_id
from adtrail.operators.activity import with_event_time
from adtrail.sources.datasets import read_table

# A record is fresh if its write lag is at most FRESH_THRESHOLD_MS, and stale if it exceeds STALE_THRESHOLD_MS.
FRESH_THRESHOLD_MS = 5_000
STALE_THRESHOLD_MS = 300_000


def compute_write_lag(
    cells: DataFrame,
    fresh_ms: int = FRESH_THRESHOLD_MS,
    stale_ms: int = STALE_THRESHOLD_MS,
) -> DataFrame:
    """Count new records per UTC hour, classified by the lag between event time and first write.

    A record is ``undated`` if its key has no timestamp or one later than the write. ``fresh_share`` excludes these.
    """
    first_write = F.min("cell_ts")
    records = cells.groupBy("row_key").agg(
        clock.period_start(first_write, clock.HOUR).alias("write_hour"),
        F.try_subtract(F.unix_millis(first_write), key_millis(F.col("row_key"))).alias(
            "lag"
        ),
    )
    lag = F.col("lag")
    dated_count = F.count_if(lag >= 0)
    fresh_count = F.count_if(lag.between(0, fresh_ms))
    return records.groupBy("write_hour").agg(
        F.count("*").alias("records"),
        fresh_count.alias("fresh"),
        F.count_if(lag > stale_ms).alias("stale"),
        (F.count("*") - dated_count).alias("undated"),
        safe_ratio(fresh_count, dated_count).alias("fresh_share"),
    )


def store_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how quickly events appear in user profiles, per write hour."""
    return compute_write_lag(read_table(spark, data_dir, "store_cells"))


def count_key_collisions(history: DataFrame) -> DataFrame:
    """Count row key collisions (distinct events with the same user and millisecond) per UTC day of the key.

    The store exposes one event per key; the rest are ``hidden_events``. Exact duplicates count as one event.
    """
    events = with_event_time(history).drop("event_timestamp").distinct()
    millis = truncating_div(F.col("at"), 1000).alias("millis")
    key_counts = events.groupBy(key_user_id(F.col("user_id")), millis).agg(
        F.count("*").alias("events")
    )
    daily_counts = key_counts.groupBy(
        clock.date_from_micros(F.col("millis") * 1000).alias("day")
    ).agg(
        *sum_columns("events"),
        F.count("*").alias("row_keys"),
        F.count_if(F.col("events") > 1).alias("shared_keys"),
    )
    return daily_counts.withColumn("hidden_events", F.col("events") - F.col("row_keys"))


def key_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of history events hidden from profiles by row key collisions."""
    return count_key_collisions(read_table(spark, data_dir, "ad_history"))
