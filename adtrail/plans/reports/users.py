"""User revenue, activity and retention reports.

Events are first aggregated to one row per user and day or week, so window size depends on the date range, not on traffic.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions.clock import date_from_micros, week_start
from adtrail.functions.measures import revenue_or_zero, revenue_sum, sum_columns
from adtrail.functions.numbers import safe_ratio, truncating_div
from adtrail.operators.activity import filter_not_null, with_event_time
from adtrail.operators.timeline import Timeline, running_sum
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize


def rank_by_revenue(history: DataFrame) -> DataFrame:
    """Rank all users by revenue, with their decile and cumulative revenue share. Ranking runs in parallel chunks."""
    user_revenue = (
        filter_not_null(history, "user_id")
        .groupBy("user_id")
        .agg(F.round(F.sum(revenue_or_zero()), 4).alias("revenue"))
    )
    users = materialize(user_revenue).withColumn("behind", 0.0 - F.col("revenue"))
    user_count, total_revenue = users.agg(
        F.count("*"), F.round(F.sum("revenue"), 4)
    ).first()
    ranked = Timeline(users, [], ["behind", "user_id"]).running(
        users, position=running_sum(F.lit(1)), cumulative=running_sum(F.col("revenue"))
    )
    return ranked.select(
        "user_id",
        "revenue",
        "position",
        (truncating_div(10 * (F.col("position") - 1), user_count) + 1)
        .cast("int")
        .alias("decile"),
        safe_ratio(F.col("cumulative"), F.lit(total_revenue)).alias("cumulative_share"),
    )


def user_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the users in the history by total revenue."""
    return rank_by_revenue(read_table(spark, data_dir, "ad_history"))


def active_users(history: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute exact daily, rolling and new active user counts for each day with activity.

    An active day adds a user to the rolling count until their next active day, for at most ``window_days``. A user's
    intervals don't overlap, so they can be summed without another distinct count.
    """
    user_days = (
        with_event_time(history, "user_id")
        .select("user_id", date_from_micros(F.col("at")).alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = user_days.select(
        "day",
        F.least(
            F.date_diff(F.lead("day").over(user_window), "day"), F.lit(window_days)
        ).alias("length"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    interval_counts = intervals.groupBy("day", "length").agg(
        F.count("*").alias("users"), F.count_if("is_first").alias("new")
    )
    interval_days = interval_counts.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    is_active_day = F.col("offset") == 0
    daily_metrics = interval_days.groupBy(
        F.date_add("day", F.col("offset")).alias("day")
    ).agg(
        F.sum(F.when(is_active_day, F.col("users"))).alias("daily_users"),
        F.sum("users").alias("weekly_users"),
        F.sum(F.when(is_active_day, F.col("new"))).alias("new_users"),
    )
    return filter_not_null(daily_metrics, "daily_users").withColumn(
        "stickiness", F.col("daily_users") / F.col("weekly_users")
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, rolling seven-day and new active users in the history."""
    return active_users(read_table(spark, data_dir, "ad_history"))


def compute_weekly_cohorts(history: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week, and compute each cohort's weekly retention and revenue."""
    week = week_start(date_from_micros(F.col("at"))).alias("week")
    user_weeks = (
        with_event_time(history, "user_id").groupBy("user_id", week).agg(revenue_sum())
    )
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    cohorts = with_cohort.groupBy("cohort_week", "week").agg(
        F.count("*").alias("active_users"), *sum_columns("revenue")
    )
    # Every user is active in their first week, so the maximum weekly active count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        truncating_div(F.date_diff("week", "cohort_week"), 7)
        .cast("int")
        .alias("week_offset"),
        cohort_size.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
        "revenue",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cohort retention for the users in the history."""
    return compute_weekly_cohorts(read_table(spark, data_dir, "ad_history"))
