"""Message log health reports: schema drift, publish lag and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions import clock, payloads
from adtrail.functions.measures import event_count, sum_columns
from adtrail.operators.activity import filter_not_null
from adtrail.operators.joins import lookup_join
from adtrail.operators.messages import (
    get_accepted_messages,
    json_field_types,
    field_token,
)
from adtrail.operators.timeline import Frame, Timeline, running_max, running_sum
from adtrail.sources.datasets import read_log_table
from adtrail.sources.scratch import materialize

LATE_THRESHOLD_MS = 300_000


def compute_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages by day, top-level key and JSON type, with the day each key and type pair first appeared."""
    accepted = get_accepted_messages(messages)
    # Add one null sentinel entry per message so daily totals are computed in the same pass.
    field_types = accepted.select(
        clock.utc_date(F.col("publish_ts")).alias("publish_day"),
        F.inline(F.concat(json_field_types(accepted), F.array(F.lit(None)))),
    )
    counts = materialize(
        field_types.groupBy(*field_types.columns).agg(F.count("*").alias("messages"))
    )
    totals = counts.filter(F.col("field_name").isNull()).select(
        "publish_day", F.col("messages").alias("accepted")
    )
    first_day = F.min("publish_day").over(Window.partitionBy("field_name", "json_type"))
    fields = lookup_join(filter_not_null(counts, "field_name"), totals, ["publish_day"])
    return fields.withColumns(
        {"share": F.col("messages") / F.col("accepted"), "first_day": first_day}
    ).drop("accepted")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys and types by day, to detect changes that the fixed schema would drop."""
    return compute_schema_drift(read_log_table(spark, data_dir))


def compute_publish_lag(
    messages: DataFrame, late_threshold_ms: int = LATE_THRESHOLD_MS
) -> DataFrame:
    """Compute late and out-of-order event counts and exact lag percentiles per publish hour.

    An event is out of order if it was logged after a newer event from the same user.
    """
    event_seconds = payloads.as_number(field_token("event_timestamp"))
    event_ms = (event_seconds * 1000.0).cast("bigint")
    timestamped = get_accepted_messages(messages).filter(
        (event_seconds >= 0) & (event_seconds < clock.END_EPOCH_SECOND)
    )
    lags = materialize(
        timestamped.select(
            "seq",
            payloads.as_identifier(field_token("user_id")).alias("user_id"),
            event_ms.alias("event_ms"),
            clock.period_start(F.col("publish_ts"), clock.HOUR).alias("publish_hour"),
            (F.unix_millis("publish_ts") - event_ms).alias("lag"),
        )
    )

    in_log_order = Timeline(lags, ["user_id"], ["seq"]).running(
        lags, newest=running_max(F.col("event_ms"))
    )
    is_out_of_order = F.col("user_id").isNotNull() & (
        F.col("newest") > F.col("event_ms")
    )
    histogram = in_log_order.groupBy("publish_hour", "lag").agg(
        event_count(),
        F.count_if(F.col("lag") > late_threshold_ms).alias("late"),
        F.count_if(is_out_of_order).alias("out_of_order"),
    )
    cumulative = Timeline(lags, ["publish_hour"], ["lag"]).running(
        histogram,
        reached=running_sum(F.col("events")),
        total=running_sum(F.col("events"), Frame.ALL),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("reached") >= percent * F.col("total"), F.col("lag"))
        ).alias(f"p{percent}_ms")

    return cumulative.groupBy("publish_hour").agg(
        *sum_columns("events", "late", "out_of_order"), percentile(50), percentile(99)
    )


def publish_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and publish time, per hour."""
    return compute_publish_lag(read_log_table(spark, data_dir))


def find_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Find event IDs published more than once. Payloads are compared by SHA-256 to avoid shuffling their bytes."""
    hashed_messages = get_accepted_messages(messages).select(
        payloads.as_string(field_token("event_id")).alias("event_id"),
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        "seq",
        F.unix_micros("publish_ts").alias("at"),
    )
    return (
        filter_not_null(hashed_messages, "event_id")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("digest").alias("variants"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            ((F.max("at") - F.min("at")) / clock.SECOND).alias("spread_seconds"),
        )
        .filter(F.col("copies") > 1)
    )


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events in the log and the time between their first and last occurrence."""
    return find_duplicate_messages(read_log_table(spark, data_dir))
