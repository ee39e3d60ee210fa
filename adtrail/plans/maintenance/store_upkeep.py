"""Bulk load, compaction and retention for the keyed store. A failed run leaves the store unchanged."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.operators.cells import (
    RECORD_KEY,
    get_latest_versions,
    get_unkeyable_events,
    to_keyed_rows,
    with_row_key,
)
from adtrail.operators.joins import semi_join, union_by_name
from adtrail.operators.loads import aggregate
from adtrail.operators.profiles import PAGE_SIZE, recent_events
from adtrail.sources.datasets import read_table, table_path
from adtrail.sources.keyed_store import KeyedStore
from adtrail.sources.scratch import materialize, create_scratch_dir
from adtrail.sources.tables import Table

MAX_RECORD_AGE = timedelta(hours=72)


def create_scratch_store(spark: SparkSession, data_dir: str) -> KeyedStore:
    """Create a scratch store seeded with the cells in ``data_dir``. Writes to it don't modify the source data."""
    store = KeyedStore(spark, create_scratch_dir(spark, "store"))
    store.attach(table_path(data_dir, "store_cells"))
    return store


def bulk_load(events: DataFrame, store: KeyedStore, quarantine: Table) -> None:
    """Write typed events to a store as cells in key order, quarantining those whose timestamp yields no row key."""
    store.load(to_keyed_rows(with_row_key(events)))
    quarantine.append(get_unkeyable_events(events).hint("rebalance"))


def events_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the producers' events into an empty store, and return its cells."""
    root = create_scratch_dir(spark, "bulk-load")
    store = KeyedStore(spark, f"{root}/store")
    bulk_load(
        read_table(spark, data_dir, "ad_events"),
        store,
        Table(spark, f"{root}/unkeyable", schemas.EVENTS_SCHEMA),
    )
    return store.read().select(
        "seq", "qualifier", "user_id", "row_key", "column_family", "cell_value"
    )


def compact(store: KeyedStore) -> DataFrame:
    """Keep only the latest version of each cell. Return the stored cells with their previous ``versions`` count."""
    snapshot = store.snapshot()
    return store.replace(get_latest_versions(store.read(snapshot)), snapshot)


def store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a scratch store and return its cells."""
    return compact(create_scratch_store(spark, data_dir))


def trim(
    store: KeyedStore, max_age: timedelta = MAX_RECORD_AGE, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Drop records last written more than ``max_age`` before the store's last write, unless visible in a profile.

    Return the number of retained and dropped records per user.
    """
    snapshot = store.snapshot()
    cells = store.read(snapshot)
    records = materialize(
        aggregate(cells, RECORD_KEY, F.unix_micros(F.max("cell_ts")).alias("written"))
    )
    last_write = records.agg(F.max("written")).first()[0] or 0
    unexpired = records.filter(
        F.col("written") >= last_write - max_age // timedelta(microseconds=1)
    )
    retained_keys = union_by_name(unexpired, recent_events(records, page_size)).select(
        *RECORD_KEY
    )
    retained_cells = store.replace(
        semi_join(cells, retained_keys, RECORD_KEY), snapshot
    )

    retained_records = retained_cells.select(
        "user_id", F.col("row_key").alias("kept_key")
    ).distinct()
    return (
        union_by_name(records.groupBy("user_id").count(), retained_records)
        .groupBy("user_id")
        .agg(
            F.count("kept_key").alias("kept_records"),
            (F.sum("count") - F.count("kept_key")).alias("dropped_records"),
            F.max("kept_key").alias("last_kept_key"),
        )
    )


def store_retention_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the store's records after 72 hours without changing any profile."""
    return trim(create_scratch_store(spark, data_dir))
