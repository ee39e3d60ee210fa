"""Approximate distinct user counts from HyperLogLog sketches, which are mergeable and stay small at any cardinality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions.clock import date_from_micros
from adtrail.functions.measures import event_count, is_event_type
from adtrail.operators.activity import USER_PRODUCT, filter_not_null, with_event_time
from adtrail.schemas import EVENT_TYPES
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import create_scratch_dir
from adtrail.sources.tables import Table

# A sketch has 2**13 registers: at most 8 KB, with a standard error of about 1.2%.
SKETCH_PRECISION = 13

AUDIENCE_SKETCHES_SCHEMA = "product_id string, day date, audience binary"


def _audience_sketch() -> Column:
    # Hash the ids first because the sketch ignores empty strings, which are valid ids.
    return F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_PRECISION)


def estimate_reach_by_type(history: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct user count per product and event type."""
    events = filter_not_null(history, *USER_PRODUCT).filter(is_event_type(*EVENT_TYPES))
    reach = F.hll_sketch_estimate(_audience_sketch()).alias("reach")
    return events.groupBy("product_id", "event_type").agg(event_count(), reach)


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's reach for impressions, clicks and conversions."""
    return estimate_reach_by_type(read_table(spark, data_dir, "ad_history"))


def append_audience_sketches(events: DataFrame, path: str) -> None:
    """Append one sketch per product and UTC day to the table at ``path``. Duplicate events don't affect the estimates."""
    by_product_day = with_event_time(events, *USER_PRODUCT).groupBy(
        "product_id", date_from_micros(F.col("at")).alias("day")
    )
    Table(events.sparkSession, path, AUDIENCE_SKETCHES_SCHEMA).append(
        by_product_day.agg(_audience_sketch().alias("audience"))
    )


def estimate_rolling_reach(spark: SparkSession, path: str) -> DataFrame:
    """Estimate each product's daily, rolling seven-day and cumulative reach using only the stored sketches."""
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("day"))
    frame_starts = {
        "reach_1d": 0,
        "reach_7d": -6,
        "reach_to_date": Window.unboundedPreceding,
    }
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg("audience").over(product_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    )
    # Deduplicate: late events produce several sketches for a day, and all of them get the same estimates.
    return (
        Table(spark, path, AUDIENCE_SKETCHES_SCHEMA)
        .read()
        .select("product_id", "day", *estimates)
        .distinct()
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily audience sketches, and estimate rolling reach from them without rescanning the history."""
    path = create_scratch_dir(spark, "audience-sketches")
    append_audience_sketches(read_table(spark, data_dir, "ad_history"), path)
    return estimate_rolling_reach(spark, path)
