"""Time from first click to conversion, accounting for right-censoring (Kaplan and Meier, 1958)."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.measures import is_event_type
from adtrail.functions.numbers import floor_div
from adtrail.operators.activity import USER_PRODUCT, with_event_time
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.schemas import CLICK, CONVERSION
from adtrail.sources.datasets import read_table

OBSERVED_UNTIL = datetime(2025, 3, 31, tzinfo=UTC)


def compute_delay_curves(
    history: DataFrame, until: datetime = OBSERVED_UNTIL
) -> DataFrame:
    """Compute the users at risk and cumulative share converted, per product and whole hour of delay with a conversion.

    Each user's first click on a product is one observation. Those without a conversion are censored at ``until``.
    """
    cutoff = F.lit(until)
    events = with_event_time(
        history.filter(F.col("event_timestamp") < cutoff), *USER_PRODUCT
    )
    first_clicks = (
        events.filter(is_event_type(CLICK))
        .groupBy(*USER_PRODUCT)
        .agg(F.min("at").alias("start"))
    )
    conversions = (
        events.filter(is_event_type(CONVERSION)).select(*USER_PRODUCT, "at").distinct()
    )
    post_click_conversions = lookup_join(
        conversions, first_clicks, USER_PRODUCT
    ).filter(F.col("at") >= F.col("start"))
    observations = (
        union_by_name(first_clicks, post_click_conversions)
        .groupBy(*USER_PRODUCT, "start")
        .agg(F.min("at").alias("converted"))
    )

    delay_hours = floor_div(
        F.coalesce("converted", F.unix_micros(cutoff)) - F.col("start"), clock.HOUR
    ).alias("delay_hours")
    count_exprs = F.count("*").alias("cases"), F.count("converted").alias("conversions")
    hourly_counts = observations.groupBy("product_id", delay_hours).agg(*count_exprs)
    product_window = Window.partitionBy("product_id")
    risk_table = hourly_counts.withColumn(
        "at_risk", F.sum("cases").over(product_window.orderBy(F.desc("delay_hours")))
    )
    survival = F.product(1 - F.col("conversions") / F.col("at_risk")).over(
        product_window.orderBy("delay_hours")
    )
    columns = (
        "product_id",
        "delay_hours",
        "at_risk",
        "conversions",
        (1 - survival).alias("converted_share"),
    )
    return risk_table.filter("conversions > 0").select(*columns)


def conversion_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cumulative conversion rate by hours since first click, for choosing attribution windows."""
    return compute_delay_curves(read_table(spark, data_dir, "ad_history"))
