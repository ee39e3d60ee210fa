"""Performance and revenue by product and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.clock import date_from_micros, utc_date
from adtrail.functions.measures import (
    revenue_or_zero,
    event_count,
    is_event_type,
    revenue_sum,
    sum_columns,
    event_type_counts,
)
from adtrail.functions.numbers import finite_or_null, safe_ratio
from adtrail.operators.activity import filter_not_null, with_event_time
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.operators.ranking import top_n_per_group
from adtrail.schemas import CLICK
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize, create_scratch_dir
from adtrail.sources.tables import Batch
from adtrail.sources.upserts import UpsertTable

DAY_PRODUCT_KEY = ["day", "product_id"]
DAILY_SUMMARY_SCHEMA = "day date, product_id string, events bigint, clicks bigint, revenue double, inserted_by string, updated_by string"

# The rank error of an approximate quantile is at most the number of values divided by this.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _distinct_user_count() -> Column:
    return F.count_distinct("user_id").alias("users")


def _with_day(history: DataFrame) -> DataFrame:
    return history.withColumn("day", utc_date(F.col("event_timestamp")))


def compute_daily_performance(history: DataFrame) -> DataFrame:
    """Compute counts, revenue and rates per UTC day and product. Null keys form their own groups, so no row is dropped."""
    daily_metrics = (
        _with_day(history)
        .groupBy(*DAY_PRODUCT_KEY)
        .agg(event_count(), *event_type_counts(), _distinct_user_count(), revenue_sum())
    )
    return daily_metrics.withColumns(
        {
            "click_rate": safe_ratio(F.col("clicks"), F.col("impressions")),
            "conversion_rate": safe_ratio(F.col("conversions"), F.col("clicks")),
            "revenue_per_mille": safe_ratio(
                1000 * F.col("revenue"), F.col("impressions")
            ),
        }
    )


def product_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ad performance for each product in the history."""
    return compute_daily_performance(read_table(spark, data_dir, "ad_history"))


def compute_subtotals(history: DataFrame) -> DataFrame:
    """Compute events, exact distinct users and revenue for every grouping set of day, product and event type.

    ``level`` is the grouping id (+4 if day is rolled up, +2 for product, +1 for type), which tells subtotals from nulls.
    """
    dimensions = [*DAY_PRODUCT_KEY, "event_type"]
    events = _with_day(history)
    base_totals = events.groupBy(*dimensions).agg(event_count(), revenue_sum())
    totals = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"), *sum_columns("events", "revenue")
    )

    # Roll up each user table from a finer grain. A user's set of event types covers two levels: per type and all types.
    user_events = filter_not_null(events, "user_id").withColumn(
        "types", F.array(F.struct("event_type"))
    )
    by_day_product = materialize(
        _collect_types_by_user(user_events, 0, *DAY_PRODUCT_KEY)
    )
    by_day = materialize(_collect_types_by_user(by_day_product, 2, "day"))
    user_event_types = union_by_name(
        by_day_product,
        by_day,
        _collect_types_by_user(by_day_product, 4, "product_id"),
        _collect_types_by_user(by_day, 6),
    )
    exploded = user_event_types.withColumn(
        "type", F.explode(F.array_append("types", F.lit(None)))
    )
    level = (F.col("level") + F.col("type").isNull().cast("int")).alias("level")
    user_indicators = exploded.select(
        level, *DAY_PRODUCT_KEY, "type.event_type", F.lit(1).alias("users")
    )
    return (
        union_by_name(totals, user_indicators)
        .groupBy("level", *dimensions)
        .agg(*sum_columns("events", "users", "revenue"))
    )


def _collect_types_by_user(df: DataFrame, level: int, *keys: str) -> DataFrame:
    grouped = df.withColumn("type", F.explode("types")).groupBy(*keys, "user_id")
    return grouped.agg(
        F.collect_set("type").alias("types"), F.lit(level).alias("level")
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history by day, product and event type, including all subtotals."""
    return compute_subtotals(read_table(spark, data_dir, "ad_history"))


def get_top_products_by_revenue(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top products by click revenue, with their revenue share and previous-day rank.

    The previous rank is computed by counting higher-ranked products, which avoids fully ranking any day.
    """
    clicks = with_event_time(history, "product_id").filter(is_event_type(CLICK))
    daily_revenue = materialize(
        clicks.groupBy(date_from_micros(F.col("at")).alias("day"), "product_id").agg(
            F.round(F.sum(revenue_or_zero()), 4).alias("revenue")
        )
    )
    sort_key = F.struct((-F.col("revenue")).alias("behind"), "product_id")
    top_products = top_n_per_group(
        daily_revenue, ["day"], [F.desc("revenue"), "product_id"], top_n
    )

    previous_day = daily_revenue.select(
        F.date_add("day", 1).alias("day"), "product_id", sort_key.alias("standing")
    )
    products_to_rank = previous_day.join(top_products, DAY_PRODUCT_KEY, "left_semi")
    comparison_pairs = lookup_join(
        previous_day.select("day", F.col("standing").alias("rival")),
        products_to_rank,
        ["day"],
    )
    previous_ranks = comparison_pairs.groupBy(*DAY_PRODUCT_KEY).agg(
        F.count_if(F.col("rival") <= F.col("standing")).alias("place")
    )

    daily_totals = daily_revenue.groupBy("day").agg(
        F.round(F.sum("revenue"), 4).alias("total")
    )
    return (
        top_products.join(daily_totals, "day")
        .join(previous_ranks, DAY_PRODUCT_KEY, "left")
        .select(
            "day",
            "position",
            "product_id",
            "revenue",
            safe_ratio(F.col("revenue"), F.col("total")).alias("share"),
            F.col("place").cast("int").alias("previous_position"),
        )
    )


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top ten products by click revenue."""
    return get_top_products_by_revenue(read_table(spark, data_dir, "ad_history"))


def compute_click_revenue_quantiles(history: DataFrame) -> DataFrame:
    """Compute the exact min and max of finite click revenue per product, and estimate quantiles with mergeable sketches."""
    clicks = filter_not_null(history, "product_id").filter(
        is_event_type(CLICK) & finite_or_null(F.col("revenue")).isNotNull()
    )
    estimates = F.percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return clicks.groupBy("product_id").agg(
        F.count("*").alias("clicks"),
        F.min("revenue").alias("lowest"),
        F.max("revenue").alias("highest"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of revenue per click for each product."""
    return compute_click_revenue_quantiles(read_table(spark, data_dir, "ad_history"))


def daily_summary_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the summary table at ``path``, keyed by day and product."""
    return UpsertTable(spark, path, DAILY_SUMMARY_SCHEMA, DAY_PRODUCT_KEY)


def merge_into_summary(
    events: DataFrame, summary: UpsertTable, batch_name: str
) -> None:
    """Merge history rows or typed events into the summary. The merge is idempotent per ``batch_name``.

    Only the days and products in the batch are upserted. Each row records the batches that inserted and last updated it.
    """
    grouped = with_event_time(events, "product_id").groupBy(
        date_from_micros(F.col("at")).alias("day"), "product_id"
    )
    batch_totals = grouped.agg(event_count(), *event_type_counts(CLICK), revenue_sum())
    merged = (
        union_by_name(batch_totals, summary.read())
        .groupBy(*DAY_PRODUCT_KEY)
        .agg(
            *sum_columns("events", "clicks", "revenue"),
            F.coalesce(F.max("inserted_by"), F.lit(batch_name)).alias("inserted_by"),
            F.bool_or(F.col("inserted_by").isNull()).alias("in_batch"),
        )
    )
    summary.upsert(
        merged.filter("in_batch").withColumn("updated_by", F.lit(batch_name)),
        Batch(batch_name),
    )


def daily_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the history, merge in the producers' events, and label each row as inserted, updated or kept."""
    summary = daily_summary_table(spark, create_scratch_dir(spark, "daily-summary"))
    for table_name in ("ad_history", "ad_events"):
        merge_into_summary(
            read_table(spark, data_dir, table_name), summary, batch_name=table_name
        )
    change_type = (
        F.when(F.col("inserted_by") == "ad_events", "inserted")
        .when(F.col("updated_by") == "ad_events", "updated")
        .otherwise("kept")
    )
    return (
        summary.read()
        .withColumn("change", change_type)
        .drop("inserted_by", "updated_by")
    )
