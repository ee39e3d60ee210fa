"""Ad response metrics: conversion funnel, click rate by exposure frequency, and conversion paths."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.measures import is_event_type
from adtrail.functions.numbers import safe_ratio
from adtrail.operators.activity import (
    USER_PRODUCT,
    build_interaction_timeline,
    filter_not_null,
    event_time_for_type,
    with_event_time,
)
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.operators.loads import aggregate
from adtrail.operators.timeline import (
    Frame,
    Timeline,
    running_max,
    running_min,
    running_sum,
)
from adtrail.schemas import CLICK, CONVERSION, EVENT_TYPES, IMPRESSION
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize

CLICK_WINDOW = 5 * clock.MINUTE
MAX_FREQUENCY_BUCKET = 10
PATH_LENGTH = 5


def compute_funnel(history: DataFrame) -> DataFrame:
    """Count the users per product who saw an ad, then clicked, then converted. Tied timestamps count as in order.

    A user has converted if one of their clicks lies between their first impression and their last conversion, so no
    events need sorting.
    """
    events = with_event_time(history, *USER_PRODUCT)
    event_time = F.col("at")
    first_impression = F.min(F.when(is_event_type(IMPRESSION), event_time))
    last_conversion = F.max(F.when(is_event_type(CONVERSION), event_time))
    by_user_product = events.filter(is_event_type(IMPRESSION, CONVERSION)).groupBy(
        *USER_PRODUCT
    )
    time_bounds = by_user_product.agg(
        first_impression.alias("seen"), last_conversion.alias("bought")
    )
    viewers = filter_not_null(time_bounds, "seen")
    click_times = (
        events.filter(is_event_type(CLICK)).select(*USER_PRODUCT, "at").distinct()
    )
    clicks = lookup_join(click_times, viewers, USER_PRODUCT).filter(
        event_time >= F.col("seen")
    )
    clickers = clicks.groupBy(*USER_PRODUCT).agg(
        (F.count_if(event_time <= F.col("bought")) > 0).alias("converted")
    )
    stage_counts = (
        union_by_name(viewers, clickers)
        .groupBy("product_id")
        .agg(
            F.count("seen").alias("seen_users"),
            F.count("converted").alias("clicked_users"),
            F.count_if("converted").alias("converted_users"),
        )
    )
    return stage_counts.withColumns(
        {
            "click_rate": safe_ratio(F.col("clicked_users"), F.col("seen_users")),
            "conversion_rate": safe_ratio(
                F.col("converted_users"), F.col("clicked_users")
            ),
        }
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impression-to-conversion funnel from ``ad_history``."""
    return compute_funnel(read_table(spark, data_dir, "ad_history"))


def compute_click_rate_by_frequency(
    history: DataFrame, window: int = CLICK_WINDOW, top: int = MAX_FREQUENCY_BUCKET
) -> DataFrame:
    """Compute the click rate of users' nth exposure per product. Exposures from ``top`` onward share one bucket.

    An exposure counts as clicked if a click follows within ``window`` microseconds and before the next exposure.
    """
    interactions = build_interaction_timeline(
        history,
        [IMPRESSION, CLICK],
        number=running_sum(F.col(IMPRESSION).cast("int")),
        shown=running_max(event_time_for_type(IMPRESSION)),
        earlier_click=running_max(event_time_for_type(CLICK), Frame.BEFORE),
    )
    is_first_since_impression = F.coalesce(
        F.col("earlier_click") < F.col("shown"), F.lit(True)
    )
    is_attributed_click = (
        F.col(CLICK)
        & is_first_since_impression
        & (F.col("at") - F.col("shown") <= window)
    )
    counts = (
        interactions.filter(F.col("number") > 0)
        .groupBy(
            "product_id", F.least("number", F.lit(top)).cast("int").alias("frequency")
        )
        .agg(
            F.count_if(IMPRESSION).alias("exposures"),
            # Exposure numbers are unique per user and product, so stopping at ``top`` counts each user once per bucket.
            F.count_if(F.col(IMPRESSION) & (F.col("number") <= top)).alias("users"),
            F.count_if(is_attributed_click).alias("clicked"),
        )
    )
    return counts.withColumn("click_rate", F.col("clicked") / F.col("exposures"))


def frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate by product and exposure frequency from ``ad_history``."""
    return compute_click_rate_by_frequency(read_table(spark, data_dir, "ad_history"))


def count_conversion_paths(history: DataFrame, length: int = PATH_LENGTH) -> DataFrame:
    """Count conversions by the types of their last ``length`` touches on that product since the previous conversion.

    Journeys are truncated to those touches in the same tasks that sort them, chunk by chunk for high-volume users.
    """
    order_cols = ["at", "step"]
    events = with_event_time(history, *USER_PRODUCT).filter(is_event_type(*EVENT_TYPES))
    funnel_order = F.lit(list(EVENT_TYPES))
    steps = events.select(
        *USER_PRODUCT,
        "at",
        F.array_position(funnel_order, F.col("event_type")).alias("step")
    )
    event_type = F.element_at(funnel_order, F.col("step").cast("int"))
    is_conversion = event_type == CONVERSION
    timeline = Timeline(steps, USER_PRODUCT, order_cols)
    with_next_conversion = timeline.scan(
        timeline.distinct(steps),
        converted_at=running_min(F.when(is_conversion, F.col("at")), Frame.FROM_HERE),
    )

    def get_latest_touches(touches: Column) -> Column:
        return F.slice(F.sort_array(touches, asc=False), 1, length)

    touch = F.when(~is_conversion, F.struct(*order_cols, event_type.alias("type")))
    partial_journeys = timeline.group_by_chunk(
        filter_not_null(with_next_conversion, "converted_at"), "converted_at"
    ).agg(
        get_latest_touches(F.collect_list(touch)).alias("newest"),
        F.count_if(~is_conversion).alias("touches"),
    )
    path = F.array_join(
        F.reverse(get_latest_touches(F.flatten(F.collect_list("newest")))["type"]), ">"
    )
    total_touches = F.sum("touches").alias("touches")
    journeys = aggregate(
        materialize(partial_journeys),
        [*USER_PRODUCT, "converted_at"],
        path.alias("path"),
        total_touches,
    )
    journeys = materialize(journeys.select("path", "user_id", "touches"))
    by_user = aggregate(
        journeys, ["path", "user_id"], F.count("*").alias("conversions"), total_touches
    )
    paths = by_user.groupBy("path").agg(
        F.sum("conversions").alias("conversions"),
        F.count("*").alias("users"),
        (F.sum("touches") / F.sum("conversions")).alias("mean_touches"),
    )
    # The unpartitioned window is safe because there are fewer than 2 ** (length + 1) paths.
    return paths.withColumn(
        "share", F.col("conversions") / F.sum("conversions").over(Window.partitionBy())
    )


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sequences of impressions and clicks that precede conversions in ``ad_history``."""
    return count_conversion_paths(read_table(spark, data_dir, "ad_history"))
