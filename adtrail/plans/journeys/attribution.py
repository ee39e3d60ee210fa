"""Last-touch and linear conversion attribution, computed without a pairwise join of conversions and touches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.measures import is_event_type
from adtrail.operators.activity import (
    USER_PRODUCT,
    build_interaction_timeline,
    filter_not_null,
    event_time_for_type,
    with_event_time,
)
from adtrail.operators.joins import union_by_name
from adtrail.operators.timeline import Timeline, running_max, running_sum
from adtrail.schemas import CLICK, CONVERSION, EVENT_TYPES, IMPRESSION
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize

CLICK_LOOKBACK = 7 * clock.DAY
VIEW_LOOKBACK = clock.DAY


def attribute_last_touch(
    history: DataFrame,
    click_lookback: int = CLICK_LOOKBACK,
    view_lookback: int = VIEW_LOOKBACK,
) -> DataFrame:
    """Attribute each conversion to the user's last in-window click on the product, else their last such impression."""
    scanned = build_interaction_timeline(
        history,
        EVENT_TYPES,
        clicked=running_max(event_time_for_type(CLICK)),
        shown=running_max(event_time_for_type(IMPRESSION)),
    )
    at = F.col("at")
    is_click_through = at - F.col("clicked") <= click_lookback
    is_view_through = at - F.col("shown") <= view_lookback
    touched_at = F.when(is_click_through, F.col("clicked")).when(
        is_view_through, F.col("shown")
    )
    return scanned.filter(CONVERSION).select(
        *USER_PRODUCT,
        F.timestamp_micros(at).alias("converted_at"),
        F.when(is_click_through, CLICK)
        .when(is_view_through, IMPRESSION)
        .otherwise("none")
        .alias("touch"),
        F.timestamp_micros(touched_at).alias("touched_at"),
        ((at - touched_at) / clock.SECOND).alias("lag_seconds"),
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-touch attribution for each conversion in the ad history."""
    return attribute_last_touch(read_table(spark, data_dir, "ad_history"))


def _interval_deltas(start: Column, end: Column, sign: int) -> Column:
    """Expand a time interval into two delta rows: ``sign`` at its start and ``-sign`` at its end."""
    boundaries = ((start, sign), (end, -sign))
    return F.inline(
        F.array(
            *(
                F.struct(at.alias("at"), F.lit(delta).alias("sign"))
                for at, delta in boundaries
            )
        )
    )


def compute_linear_attribution(
    history: DataFrame, lookback: int = VIEW_LOOKBACK
) -> DataFrame:
    """Split each conversion equally among its user's touches in the preceding ``lookback``, and sum per product.

    A first pass over each user's timeline counts a conversion's touches as the difference of two running counts. A
    second adds the conversion's weight at the start of its lookback window and subtracts it at the end, so a touch's
    credit is the running sum.
    """
    events = with_event_time(history, *USER_PRODUCT).select(
        *USER_PRODUCT, "event_type", "at"
    )
    timeline = Timeline(events, ["user_id"], ["at"])
    touches = materialize(events.filter(is_event_type(IMPRESSION, CLICK)).distinct())
    conversions = events.filter(is_event_type(CONVERSION)).groupBy(
        "user_id", F.col("at").alias("converted_at")
    )
    converted_at = F.col("converted_at")

    boundaries = conversions.agg(
        F.count_distinct("product_id").alias("conversions")
    ).select("*", _interval_deltas(converted_at - lookback - 1, converted_at, -1))
    running_counts = timeline.running(
        union_by_name(touches, boundaries),
        so_far=running_sum(F.col("sign").isNull().cast("int")),
    )
    by_conversion = filter_not_null(running_counts, "sign").groupBy(
        "user_id", "converted_at", "conversions"
    )
    touch_counts = by_conversion.agg(
        F.sum(F.col("sign") * F.col("so_far")).alias("touches")
    ).filter(F.col("touches") > 0)
    weights = materialize(
        touch_counts.select(
            "user_id",
            converted_at,
            (F.col("conversions") / F.col("touches")).alias("weight"),
        )
    )

    deltas = weights.select(
        "user_id",
        "weight",
        _interval_deltas(converted_at - lookback, converted_at + 1, 1),
    )
    running_credit = timeline.running(
        union_by_name(touches, deltas),
        open=running_sum(F.col("sign")),
        credit=running_sum(F.col("sign") * F.col("weight")),
    )
    # Outside all lookback windows, the running sum contains only floating-point error.
    is_credited = F.col("open") > 0
    return (
        running_credit.filter(F.col("sign").isNull())
        .groupBy("product_id", "event_type")
        .agg(
            F.count("*").alias("touches"),
            F.count_if(is_credited).alias("credited_touches"),
            F.sum(F.when(is_credited, F.col("credit")).otherwise(0.0)).alias("credit"),
        )
    )


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear attribution credit for each product's impressions and clicks, using a one-day lookback."""
    return compute_linear_attribution(read_table(spark, data_dir, "ad_history"))
