"""Deterministic sampling of a user panel, for use as a control group or for cheap exploration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.numbers import uniform
from adtrail.operators.activity import filter_not_null
from adtrail.operators.joins import union_by_name
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import create_scratch_dir
from adtrail.sources.tables import Table

PANEL_SHARE = 0.1
PANEL_SEED = 42


def in_panel(fraction: float = PANEL_SHARE, seed: int = PANEL_SEED) -> Column:
    """Check whether a row's user is sampled. Only the ID and seed are hashed, so this is stable across tables and runs."""
    return F.col("user_id").isNotNull() & (
        uniform(F.lit(f"panel:{seed}"), F.col("user_id")) < fraction
    )


def write_panel(
    df: DataFrame, path: str, fraction: float = PANEL_SHARE, seed: int = PANEL_SEED
) -> DataFrame:
    """Overwrite the table at ``path`` with all rows of the sampled users, unchanged, and read them back."""
    return Table(df.sparkSession, path, df.schema).replace(
        df.filter(in_panel(fraction, seed))
    )


def user_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of users, and count each user's rows in the ad history and in the written panel."""
    history = read_table(spark, data_dir, "ad_history")
    panel = write_panel(history, create_scratch_dir(spark, "panel"))
    combined = union_by_name(
        filter_not_null(history, "user_id"), panel.withColumn("from_panel", F.lit(True))
    )
    return combined.groupBy("user_id").agg(
        F.count_if(F.col("from_panel").isNull()).alias("events"),
        in_panel().alias("in_panel"),
        F.count("from_panel").alias("panel_events"),
    )
