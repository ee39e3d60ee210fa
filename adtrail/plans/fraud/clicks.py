"""Invalid click detection: clicks without a preceding impression, and click bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.measures import (
    revenue_or_zero,
    is_event_type,
    revenue_sum,
    event_type_counts,
)
from adtrail.operators.activity import (
    USER_PRODUCT,
    event_time_for_type,
    with_event_time,
    event_type_flags,
)
from adtrail.operators.timeline import Timeline, running_max, running_sum
from adtrail.schemas import CLICK, IMPRESSION
from adtrail.sources.datasets import read_table

IMPRESSION_LOOKBACK = 30 * clock.MINUTE
BURST_WINDOW = clock.MINUTE
BURST_CLICKS = 10


def get_clicks_and_impressions(history: DataFrame) -> DataFrame:
    """Return clicks and impressions with a timestamp and product, except anonymous impressions, which never match."""
    is_matchable_impression = is_event_type(IMPRESSION) & F.col("user_id").isNotNull()
    return with_event_time(history, "product_id").filter(
        is_event_type(CLICK) | is_matchable_impression
    )


def count_clicks_without_impression(
    history: DataFrame, lookback: int = IMPRESSION_LOOKBACK
) -> DataFrame:
    """Count clicks with no impression for the same user in the preceding ``lookback``, per UTC day and product."""
    events = get_clicks_and_impressions(history)
    timeline = Timeline(events, USER_PRODUCT, ["at"])
    by_timestamp = timeline.group_by_position(events).agg(
        *event_type_flags(IMPRESSION),
        *event_type_counts(CLICK),
        F.sum(F.when(is_event_type(CLICK), revenue_or_zero())).alias("revenue")
    )
    scanned = timeline.running(
        by_timestamp, shown=running_max(event_time_for_type(IMPRESSION))
    )
    is_matched = F.col("at") - F.col("shown") <= lookback
    unmatched_count = F.sum(F.when(is_matched, 0).otherwise(F.col("clicks")))
    return (
        scanned.filter(F.col("clicks") > 0)
        .groupBy(clock.date_from_micros(F.col("at")).alias("day"), "product_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            unmatched_count.alias("unmatched"),
            (unmatched_count / F.sum("clicks")).alias("unmatched_share"),
            F.sum(F.when(is_matched, 0.0).otherwise(F.col("revenue"))).alias(
                "unmatched_revenue"
            ),
        )
    )


def unmatched_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid clicks with no matching impression, and their revenue."""
    return count_clicks_without_impression(read_table(spark, data_dir, "ad_history"))


def detect_click_bursts(
    history: DataFrame, window: int = BURST_WINDOW, threshold: int = BURST_CLICKS
) -> DataFrame:
    """Return users with at least ``threshold`` distinct clicks in ``window`` microseconds, and their burst revenue.

    Each click adds 1 at its timestamp and subtracts 1 one window later, so the sliding-window count (``load``) is a
    running sum.
    """
    clicks = (
        with_event_time(history, "user_id")
        .filter(is_event_type(CLICK))
        .select(*USER_PRODUCT, "at", "revenue")
    )
    by_timestamp = (
        clicks.distinct()
        .groupBy("user_id", "at")
        .agg(F.count("*").alias("clicks"), revenue_sum())
    )
    expiry = F.struct(
        (F.col("at") + window).alias("at"), (-F.col("clicks")).alias("clicks")
    )
    deltas = by_timestamp.select(
        "user_id", "revenue", F.inline(F.array(F.struct("at", "clicks"), expiry))
    )
    window_counts = Timeline(clicks, ["user_id"], ["at"]).running(
        deltas, load=running_sum(F.col("clicks"))
    )
    in_burst = F.col("load") >= threshold
    return (
        window_counts.filter(F.col("clicks") > 0)
        .groupBy("user_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum(F.when(in_burst, F.col("clicks"))).alias("burst_clicks"),
            F.max("load").alias("peak_load"),
            F.timestamp_micros(F.min(F.when(in_burst, F.col("at")))).alias(
                "first_burst"
            ),
            F.sum(F.when(in_burst, F.col("revenue"))).alias("burst_revenue"),
        )
        .filter(F.col("peak_load") >= threshold)
    )


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who click ten or more times within a minute."""
    return detect_click_bursts(read_table(spark, data_dir, "ad_history"))
