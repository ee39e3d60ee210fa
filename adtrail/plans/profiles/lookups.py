"""Batch profile lookups and reports on lookup requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.numbers import safe_ratio
from adtrail.operators import profiles
from adtrail.operators.cells import flatten_records
from adtrail.operators.profiles import (
    STATUS_OK,
    STATUS_BAD_REQUEST,
    PAGE_FIELDS,
    PAGE_SIZE,
    RESPONSES_SCHEMA,
    STATUS_NOT_FOUND,
)
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import create_scratch_dir
from adtrail.sources.tables import Table


def _read_requests_and_cells(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "profile_requests"), read_table(
        spark, data_dir, "store_cells"
    )


def write_responses(
    requests: DataFrame, cells: DataFrame, path: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Append responses for requests not yet in the table at ``path``, and return the full table."""
    responses = Table(requests.sparkSession, path, RESPONSES_SCHEMA)
    pending_requests = requests.join(responses.read(), "request_id", "left_anti")
    responses.append(profiles.lookup_profiles(pending_requests, cells, page_size))
    return responses.read()


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a status and the user's five most recent events for each request."""
    return write_responses(
        *_read_requests_and_cells(spark, data_dir),
        create_scratch_dir(spark, "responses"),
    ).drop("body")


def profile_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay past requests as point-in-time lookups, using the state of the store at each request's timestamp."""
    return profiles.lookup_profiles_as_of(*_read_requests_and_cells(spark, data_dir))


def store_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the first five records from each request's start key, flagging those that belong to other users."""
    return profiles.scan_ranges(*_read_requests_and_cells(spark, data_dir))


def get_most_requested_user(requests: DataFrame) -> str | None:
    """Return the most requested user id, breaking ties by smallest id, or None if no request has one."""
    request_counts = requests.filter(profiles.has_user_id()).groupBy("user_id").count()
    top_row = request_counts.orderBy(F.desc("count"), "user_id").first()
    return top_row["user_id"] if top_row else None


def store_user_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest records for the most requested user."""
    requests, cells = _read_requests_and_cells(spark, data_dir)
    user_id = get_most_requested_user(requests)
    return (
        profiles.scan_user(cells, user_id)
        if user_id
        else profiles.scan_from(cells, "", limit=0)
    )


def recent_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent events for each user in the store, ranked by recency."""
    records = profiles.get_latest_records(read_table(spark, data_dir, "store_cells"))
    return records.select("user_id", "position", *PAGE_FIELDS)


def store_flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the store to one row per record, with the visible value of each qualifier."""
    return flatten_records(read_table(spark, data_dir, "store_cells"))


def count_hourly_statuses(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Count successful, invalid and not-found requests per UTC hour."""
    status = F.col("status")
    by_hour = profiles.classify_requests(requests, cells).groupBy(
        clock.period_start(F.col("request_ts"), clock.HOUR).alias("request_hour")
    )
    return by_hour.agg(
        F.count("*").alias("requests"),
        *(
            F.count_if(status == code).alias(f"status_{code}")
            for code in (STATUS_OK, STATUS_BAD_REQUEST, STATUS_NOT_FOUND)
        ),
        F.count_distinct(F.when(status == STATUS_NOT_FOUND, F.col("user_id"))).alias(
            "unknown_users"
        ),
        safe_ratio(
            F.count_if(status == STATUS_OK), F.count_if(status != STATUS_BAD_REQUEST)
        ).alias("hit_rate"),
    )


def lookup_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly status counts and hit rate for lookup requests."""
    return count_hourly_statuses(*_read_requests_and_cells(spark, data_dir))
