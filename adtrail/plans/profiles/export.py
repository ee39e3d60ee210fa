"""Export of user profiles as JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.profiles import (
    PAGE_SIZE,
    PROFILE_SCHEMA,
    build_profiles,
    profiles_to_json,
)
from adtrail.sources.datasets import read_table
from adtrail.sources.plain_tables import PlainTable
from adtrail.sources.scratch import create_scratch_dir


def write_profile_export(
    cells: DataFrame, path: str, page_size: int = PAGE_SIZE
) -> PlainTable:
    """Write profiles as UTF-8 JSON Lines, one per user, replacing the previous export at ``path`` once complete.

    The text files are stored directly in that directory, so any tool can read them.
    """
    export = PlainTable(cells.sparkSession, path, "body string", file_format="text")
    export.replace(profiles_to_json(build_profiles(cells, page_size)).select("body"))
    return export


def export_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store's profiles, and return each JSON document with its parsed fields."""
    export = write_profile_export(
        read_table(spark, data_dir, "store_cells"), create_scratch_dir(spark, "export")
    )
    documents = export.read().withColumn("profile", F.from_json("body", PROFILE_SCHEMA))
    return documents.select(
        "profile.user_id", "profile.event_count", "body", "profile.recent_events"
    )
