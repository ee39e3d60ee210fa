"""Reconcile the two sinks of the dual write, and backfill the store from the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import clock
from adtrail.functions.numbers import finite_or_null, parse_float
from adtrail.functions.row_keys import key_from_timestamp, key_millis, key_user_id
from adtrail.operators.activity import filter_not_null
from adtrail.operators.cells import cells_to_records, to_keyed_rows
from adtrail.operators.joins import lookup_join, union_by_name
from adtrail.operators.loads import aggregate
from adtrail.plans.maintenance.store_upkeep import create_scratch_store
from adtrail.sources.datasets import read_table
from adtrail.sources.keyed_store import KeyedStore, processing_time_literal
from adtrail.sources.scratch import materialize, create_scratch_dir
from adtrail.sources.tables import Table

MATCH_KINDS = ("matched", "differing", "history_only", "store_only")
DISCREPANCIES_SCHEMA = "row_key string, day date, kind string"


def to_keyed_history(history: DataFrame) -> DataFrame:
    """Return the history rows that have a timestamp, with their expected store ``row_key``."""
    row_key = key_from_timestamp(F.col("user_id"), F.col("event_timestamp"))
    return filter_not_null(history, "event_timestamp").withColumn("row_key", row_key)


def _field_matches(name: str) -> Column:
    """Compare a field across sinks. A null in the history matches anything, since the store holds a default instead."""
    return F.col(name).isNull() | F.col(name).eqNullSafe(F.col("stored")[name])


def compare_sinks(history: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each key in either sink with its ``day`` and ``kind``. A key matches if any of its history rows does."""
    event_cells = cells.filter(F.col("column_family") == schemas.EVENT_FAMILY)
    values = F.struct(
        "event_type", "product_id", parse_float(F.col("revenue")).alias("revenue")
    )
    store_records = cells_to_records(event_cells, keys=["row_key"]).select(
        "row_key", values.alias("stored")
    )
    fields_match = (
        _field_matches("event_type")
        & _field_matches("product_id")
        & _field_matches("revenue")
    )
    # Deduplicate events before the shuffle.
    versions = (
        to_keyed_history(history)
        .select("row_key", *schemas.EVENT_QUALIFIERS)
        .distinct()
    )
    joined = lookup_join(versions, store_records, ["row_key"], "left")
    compared = joined.select("row_key", fields_match.alias("agrees"))
    kind = (
        F.when(F.count("in_store") == 0, "history_only")
        .when(F.count("agrees") == 0, "store_only")
        .when(F.bool_or("agrees"), "matched")
        .otherwise("differing")
    )
    combined = union_by_name(
        compared, event_cells.select("row_key", F.lit(True).alias("in_store"))
    )
    day = clock.utc_date(clock.from_epoch_millis(F.col("millis")))
    keys = combined.groupBy("row_key").agg(
        kind.alias("kind"), key_millis(F.col("row_key")).alias("millis")
    )
    return keys.select("row_key", day.alias("day"), "kind")


def reconcile(history: DataFrame, cells: DataFrame, path: str) -> DataFrame:
    """Write mismatched keys to the table at ``path``, and count all keys by day and kind."""
    kind = F.col("kind")
    # Matched keys are only counted, so their values don't need to be materialized.
    mismatched_key = F.when(kind != "matched", F.col("row_key"))
    keys = materialize(
        compare_sinks(history, cells).withColumn("row_key", mismatched_key)
    )
    Table(history.sparkSession, path, DISCREPANCIES_SCHEMA).replace(
        keys.filter(kind != "matched")
    )
    return keys.groupBy("day").agg(
        *(F.count_if(kind == name).alias(name) for name in MATCH_KINDS)
    )


def reconcile_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily discrepancies between the history and the store."""
    history = read_table(spark, data_dir, "ad_history")
    cells = read_table(spark, data_dir, "store_cells")
    return reconcile(history, cells, create_scratch_dir(spark, "discrepancies"))


def backfill_store(history: DataFrame, store: KeyedStore) -> DataFrame:
    """Insert history keys missing from the store and read back the new records. Existing cells are unchanged.

    If several history rows share a row key (same user and millisecond), keep the latest, as ingestion would.
    """
    values = F.struct(
        "event_timestamp", "event_type", "product_id", "revenue", "user_id"
    )
    candidates = to_keyed_history(history).withColumns(
        {
            "user_id": key_user_id(F.col("user_id")),
            "revenue": finite_or_null(F.col("revenue")),
        }
    )
    combined = union_by_name(
        candidates.select("row_key", values.alias("event")),
        store.read().select("row_key"),
    )
    in_store = F.bool_or(F.col("event").isNull()).alias("in_store")
    missing_records = (
        aggregate(combined, ["row_key"], F.max("event").alias("event"), in_store)
        .filter(~F.col("in_store"))
        .select("row_key", "event.*", F.lit(0).cast("bigint").alias("seq"))
    )
    write_time = processing_time_literal()
    store.upsert(to_keyed_rows(missing_records, write_time), like=candidates)
    return cells_to_records(
        store.read().filter(F.col("cell_ts") == write_time), keys=["row_key", "user_id"]
    )


def store_backfill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a scratch store from the history and return the inserted records."""
    return backfill_store(
        read_table(spark, data_dir, "ad_history"), create_scratch_store(spark, data_dir)
    )
