"""Read-only audits of the keyed store: overwrites, clock skew and split points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.numbers import floor_div, truncating_div
from adtrail.functions.row_keys import key_prefix, reverse_millis
from adtrail.operators.activity import filter_not_null
from adtrail.operators.cells import CELL_KEY, RECORD_KEY
from adtrail.operators.columns import with_column_no_pushdown
from adtrail.operators.joins import lookup_join
from adtrail.operators.profiles import PAGE_SIZE, recent_events
from adtrail.operators.timeline import Frame, Timeline, running_max, running_sum
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize

# Clock skew tolerance: how far an event's time may be ahead of or behind its first write before it is flagged.
MAX_AHEAD_MS = 300 * 1000
MAX_BEHIND_MS = 365 * 24 * 3600 * 1000

NUM_SPLIT_RANGES = 16


def build_change_feed(cells: DataFrame) -> DataFrame:
    """Return each cell version whose value differs from the previous version.

    Most keys are written only once, so they are filtered out before the versions are sorted.
    """
    order_cols = ["at", "seq"]
    versions = cells.select(
        *CELL_KEY, F.unix_micros("cell_ts").alias("at"), "seq", "cell_value"
    )
    versions = versions.withColumn("key_hash", F.xxhash64("row_key"))
    is_rewritten = (F.min("at") != F.max("at")) | (F.min("seq") != F.max("seq"))
    rewritten_keys = materialize(
        versions.groupBy("key_hash").agg(is_rewritten.alias("differ")).filter("differ")
    )
    versions = materialize(
        lookup_join(versions, rewritten_keys, ["key_hash"], "left_semi").drop(
            "key_hash"
        )
    )
    timeline = Timeline(versions, CELL_KEY, order_cols)
    with_previous = timeline.running(
        timeline.distinct(versions),
        previous=running_max(F.struct(*order_cols, "cell_value"), Frame.BEFORE),
        last=running_max(F.struct(*order_cols), Frame.ALL),
    )
    return with_previous.filter(
        F.col("previous.cell_value") != F.col("cell_value")
    ).select(
        *CELL_KEY,
        F.timestamp_micros("at").alias("cell_ts"),
        "seq",
        F.col("previous.cell_value").alias("old_value"),
        F.col("cell_value").alias("new_value"),
        (F.col("last") == F.struct(*order_cols)).alias("is_current"),
    )


def store_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store values overwritten by corrections or by events in the same millisecond."""
    return build_change_feed(read_table(spark, data_dir, "store_cells"))


def audit_keys(cells: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return records whose key is malformed or encodes an implausible time, flagging those visible in a profile."""
    records = cells.groupBy(*RECORD_KEY).agg(F.min("cell_ts").alias("first_written"))
    prefix = key_prefix(F.col("user_id"))
    raw_suffix = F.substr(F.col("row_key"), F.length(prefix) + 1)
    suffix = F.when(
        F.col("row_key").startswith(prefix) & raw_suffix.rlike(r"\A-?[0-9]{1,18}\z"),
        raw_suffix.try_cast("bigint"),
    )
    event_ms = reverse_millis(F.col("suffix"))
    # Event times are whole milliseconds, so rounding the write time down for one check and up for the other is exact.
    write_micros = F.unix_micros("first_written")
    issue = (
        F.when(F.col("suffix").isNull(), "malformed")
        .when(F.col("suffix") < 0, "negative_suffix")
        .when(event_ms > floor_div(write_micros, 1000) + MAX_AHEAD_MS, "future")
        .when(event_ms < -floor_div(-write_micros, 1000) - MAX_BEHIND_MS, "ancient")
    )
    decoded = with_column_no_pushdown(records, "suffix", suffix)
    classified = decoded.select(
        *RECORD_KEY, issue.alias("issue"), event_ms.alias("event_ms"), "first_written"
    )
    invalid_records = filter_not_null(classified, "issue")
    profile_records = recent_events(records, page_size)
    # Joining on the write time too keeps both sides' aggregation identical, so Spark shuffles the cells once.
    flagged = invalid_records.join(
        profile_records, [*RECORD_KEY, "first_written"], "left"
    )
    return flagged.select(
        *invalid_records.columns, F.col("position").isNotNull().alias("in_profile")
    )


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store keys affected by clock skew, especially future-dated keys that stay at the top of a profile."""
    return audit_keys(read_table(spark, data_dir, "store_cells"))


def compute_split_points(
    cells: DataFrame, num_ranges: int = NUM_SPLIT_RANGES
) -> DataFrame:
    """Split keys into contiguous ranges whose sizes differ by at most one. A high-volume user may span several."""
    key_order = Timeline(cells, [], ["row_key"])
    ranked = key_order.running(
        cells.select("row_key").distinct(),
        rank=running_sum(F.lit(1)),
        keys=running_sum(F.lit(1), Frame.ALL),
    )
    range_index = truncating_div(
        (F.col("rank") - 1) * F.least(F.lit(num_ranges), "keys"), F.col("keys")
    )
    return ranked.groupBy((range_index + 1).cast("int").alias("range_no")).agg(
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        F.count("*").alias("records"),
    )


def store_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the store's keys into 16 evenly sized ranges."""
    return compute_split_points(read_table(spark, data_dir, "store_cells"))
