"""Retargeting audiences: users who recently clicked a product and have not converted on it since."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions.clock import date_from_micros
from adtrail.functions.measures import is_event_type
from adtrail.operators.activity import USER_PRODUCT, with_event_time
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.schemas import CLICK, CONVERSION
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize, create_scratch_dir
from adtrail.sources.tables import Table

MEMBERSHIP_DAYS = 7

AUDIENCE_CHANGES_SCHEMA = (
    "product_id string, user_id string, day date, change string, audience_size bigint"
)


def compute_audience_changes(
    history: DataFrame, membership_days: int = MEMBERSHIP_DAYS
) -> DataFrame:
    """Return membership changes (``added``, ``converted``, ``expired``) and the audience size per product and UTC day.

    A click grants membership for ``membership_days`` days, including its own. The output ends on the day of the latest
    event. Only days with an event or a click expiry are evaluated, so outlier timestamps add no cost.
    """
    events = with_event_time(history, *USER_PRODUCT).withColumn(
        "day", date_from_micros(F.col("at"))
    )
    last_day = events.agg(F.unix_date(F.max("day"))).first()[0] or 0
    # A conversion sorts after a click with the same timestamp.
    event = F.struct("at", is_event_type(CONVERSION).alias("converts")).alias("event")
    expiries = events.filter(is_event_type(CLICK)).select(
        *USER_PRODUCT, F.date_add("day", membership_days).alias("day")
    )
    membership_events = union_by_name(
        events.filter(is_event_type(CLICK, CONVERSION)).select(
            *USER_PRODUCT, "day", event
        ),
        expiries,
    )
    daily = membership_events.filter(F.unix_date("day") <= last_day).groupBy(
        *USER_PRODUCT, "day"
    )
    daily = daily.agg(
        F.max("event").alias("last"), F.bool_or("event.converts").alias("converted")
    )

    def is_member(last_event: Column, day: Column) -> Column:
        is_unexpired = (
            F.datediff(day, date_from_micros(last_event["at"])) < membership_days
        )
        return F.coalesce(~last_event["converts"] & is_unexpired, F.lit(False)).cast(
            "int"
        )

    # Window partitions stay small: at most one row per day, both here and in the per-product window below.
    running_window = Window.partitionBy(*USER_PRODUCT).orderBy("day")
    day = F.col("day")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_state = daily.withColumns(
        {
            "today": F.max("last").over(running_window),
            "yesterday": F.max("last").over(preceding_window),
        }
    )
    delta = is_member(F.col("today"), day) - is_member(
        F.col("yesterday"), F.date_sub(day, 1)
    )
    changes = materialize(
        daily_state.select(
            *USER_PRODUCT, "day", "converted", delta.alias("step")
        ).filter("step != 0")
    )

    audience_size = (
        F.sum(F.sum("step"))
        .over(Window.partitionBy("product_id").orderBy("day"))
        .alias("audience_size")
    )
    changes_with_size = lookup_join(
        changes,
        changes.groupBy("product_id", "day").agg(audience_size),
        ["product_id", "day"],
    )
    change_type = (
        F.when(F.col("step") > 0, "added")
        .when(F.col("converted"), "converted")
        .otherwise("expired")
    )
    return changes_with_size.select(
        "product_id", "user_id", "day", change_type.alias("change"), "audience_size"
    )


def export_audience_changes(
    history: DataFrame, path: str, membership_days: int = MEMBERSHIP_DAYS
) -> DataFrame:
    """Write the changes partitioned by day, overwriting the whole table because late events can alter past days."""
    table = Table(
        history.sparkSession, path, AUDIENCE_CHANGES_SCHEMA, partition_by=["day"]
    )
    return table.replace(
        compute_audience_changes(history, membership_days).hint("rebalance", "day")
    ).select(*table.schema.names)


def retargeting_audience_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily additions and removals for each product's seven-day retargeting audience."""
    return export_audience_changes(
        read_table(spark, data_dir, "ad_history"),
        create_scratch_dir(spark, "retargeting"),
    )
