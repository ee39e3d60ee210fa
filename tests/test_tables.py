"""Test that writes to the table sinks are atomic and idempotent, and never corrupt existing data."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from adtrail.plans.maintenance.consolidation import merge_small_writes
from adtrail.sources.plain_tables import PlainTable
from adtrail.sources.scratch import CHECKPOINT_SETTING, materialize, create_scratch_dir
from adtrail.sources.tables import (
    Batch,
    ConcurrentRewriteError,
    SchemaMismatchError,
    Table,
)
from adtrail.sources.upserts import UpsertTable
from tests.support import simulate_previous_run, frame, collect_sorted_rows, settings


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/table", "id bigint")


def ids(table: Table) -> list[int]:
    """Reopen the table, as a new process would, and return its sorted IDs."""
    return [
        row_id
        for (row_id,) in collect_sorted_rows(
            type(table)(table.spark, table.path, table.schema).read()
        )
    ]


def test_missing_table_reads_as_empty(table):
    assert ids(table) == []


def test_batch_appends_are_idempotent_per_writer(spark, table):
    table.append(spark.range(0, 1), Batch("one", 0))
    table.append(spark.range(1, 2), Batch("one", 1))
    table.append(spark.range(7, 8), Batch("one", 1))
    table.append(spark.range(2, 3), Batch("two", 0))
    assert ids(table) == [0, 1, 2]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(2))
    failing = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("x")).alias("id")
    )
    with pytest.raises(SparkRuntimeException):
        write(table, failing)
    assert ids(table) == [0, 1]


def test_reads_have_snapshot_isolation(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (collect_sorted_rows(snapshot_df), ids(table)) == ([(0,), (1,)], [5])


def test_rewrite_preserves_concurrent_appends_but_conflicts_with_concurrent_rewrite(
    spark, table
):
    table.append(spark.range(2))
    base_snapshot = table.snapshot()
    table.append(spark.range(8, 9))
    table.replace(table.read(base_snapshot).filter("id > 0"), base_snapshot)
    with pytest.raises(ConcurrentRewriteError):
        table.replace(table.read(base_snapshot), base_snapshot)
    assert ids(table) == [1, 8]


def test_plain_table_initializes_from_existing_parquet_files(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/old")
    table = PlainTable(spark, f"{tmp_path}/old", "id bigint")
    table.append(spark.range(2, 3))
    assert ids(table) == [0, 1, 2]


def test_schema_mismatch_is_rejected(spark, table, tmp_path):
    table.append(spark.range(1))
    spark.range(1).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1).toDF("number"))
    for path in (table.path, f"{tmp_path}/plain"):
        with pytest.raises(SchemaMismatchError):
            Table(spark, path, "id string")


def test_cleanup_deletes_only_directories_written_by_current_run(
    spark, table, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/attached")
    table.attach(f"{tmp_path}/attached")
    with simulate_previous_run():
        table.append(spark.range(1, 2))
    Table(spark, table.path, table.schema).append(spark.range(2, 3))
    attached, previous_run, current_run = table.locations()
    table.replace(table.read())
    assert table.discard_retired() == [previous_run]
    assert [
        Path(urlparse(path).path).exists()
        for path in (attached, previous_run, current_run)
    ] == [True, True, False]
    assert ids(table) == [0, 1, 2]


def test_merge_small_writes_preserves_rows_and_batch_ids(spark, table):
    table.append(spark.range(3, 20_000))
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), Batch("stream", batch_id))
    large_write_dir = table.locations()[0]
    assert (merge_small_writes(table, 20_000), merge_small_writes(table, 20_000)) == (
        3,
        0,
    )
    assert len(table.locations()) == 2 and large_write_dir in table.locations()
    assert table.holds(Batch("stream", 2)) and ids(table) == list(range(20_000))


def test_auto_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    upsert_table, expected = (
        UpsertTable(
            spark, str(tmp_path), "key string, value int", ["key"], max_writes=2
        ),
        {},
    )
    batches = [
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {"b": None},
        {None: 4},
        {"b": 5, "a": None},
    ]
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        upsert_table.upsert(
            frame(spark, rows, "key string, value int, deleted boolean"),
            Batch("stream", batch_id),
        )
        expected = {
            key: value
            for key, value in {**expected, **changes}.items()
            if value is not None
        }
        assert dict(collect_sorted_rows(upsert_table.read())) == expected


def test_auto_compaction_never_rewrites_large_writes(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), "key bigint", ["key"], settled_bytes=20_000
    )
    raw_table = Table(
        spark, str(tmp_path), "key bigint, deleted boolean, table_version bigint"
    )
    upsert_table.upsert(spark.range(20_000).toDF("key"), Batch("load"))
    (large_write_dir,) = raw_table.locations()
    for batch_id in range(36):
        upsert_table.upsert(
            frame(spark, [(batch_id, True)], "key bigint, deleted boolean"),
            Batch("stream", batch_id),
        )
    assert large_write_dir in raw_table.locations() and len(raw_table.locations()) == 6
    assert collect_sorted_rows(upsert_table.read().agg(F.min("key"), F.count("*"))) == [
        (36, 20_000 - 36)
    ]
    upsert_table.compact()
    assert raw_table.read().count() == upsert_table.read().count() == 20_000 - 36


def test_scratch_data_is_written_to_session_checkpoint_dir(spark, tmp_path):
    allow_core_conf_changes = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
    }
    with settings(spark, allow_core_conf_changes), settings(
        spark, {CHECKPOINT_SETTING: str(tmp_path)}
    ):
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_dir(cluster_spark, "step")
