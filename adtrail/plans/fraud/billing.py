"""Billable clicks and revenue after excluding invalid clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.measures import revenue_or_zero, is_event_type
from adtrail.operators.activity import USER_PRODUCT
from adtrail.operators.timeline import Timeline, running_max
from adtrail.plans.fraud.clicks import IMPRESSION_LOOKBACK, get_clicks_and_impressions
from adtrail.schemas import CLICK, CLICK_REVENUE_RANGE, IMPRESSION
from adtrail.sources.datasets import read_table


def compute_billable_clicks(
    history: DataFrame, lookback: int = IMPRESSION_LOOKBACK
) -> DataFrame:
    """Compute gross and billable click counts and revenue per UTC day and product.

    A click is excluded for the first reason that applies: ``repeated`` (an exact duplicate), ``mispriced`` (revenue is
    null or out of range), or ``unmatched`` (no impression for the same user and product in the ``lookback`` window).
    """
    events = get_clicks_and_impressions(history)
    timeline = Timeline(events, USER_PRODUCT, ["at"])
    deduplicated = timeline.group_by_position(events, "event_type", "revenue").agg(
        F.count("*").alias("copies")
    )
    with_last_impression = timeline.running(
        deduplicated, shown=running_max(F.when(is_event_type(IMPRESSION), F.col("at")))
    )
    has_impression = F.coalesce(F.col("at") - F.col("shown") <= lookback, F.lit(False))
    has_valid_price = F.coalesce(
        F.col("revenue").between(*CLICK_REVENUE_RANGE), F.lit(False)
    )
    occurrences = F.col("copies")
    return (
        with_last_impression.filter(is_event_type(CLICK))
        .groupBy(clock.date_from_micros(F.col("at")).alias("day"), "product_id")
        .agg(
            F.sum(occurrences).alias("clicks"),
            F.sum(occurrences - 1).alias("repeated"),
            F.count_if(~has_valid_price).alias("mispriced"),
            F.count_if(has_valid_price & ~has_impression).alias("unmatched"),
            F.count_if(has_valid_price & has_impression).alias("billable"),
            F.sum(occurrences * revenue_or_zero()).alias("gross_revenue"),
            F.sum(
                F.when(has_valid_price & has_impression, F.col("revenue")).otherwise(
                    0.0
                )
            ).alias("billable_revenue"),
        )
    )


def billable_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report billable click revenue per product and day, excluding duplicate, mispriced and unmatched clicks."""
    return compute_billable_clicks(read_table(spark, data_dir, "ad_history"))
