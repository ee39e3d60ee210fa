"""Test that external readers of the history table and profile export either see exactly the current rows or fail."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adtrail.plans.maintenance.consolidation import merge_small_writes
from adtrail.plans.profiles.export import write_profile_export
from adtrail.sources.datasets import read_table
from adtrail.sources.files import StoragePath
from adtrail.sources.plain_tables import PlainTable
from adtrail.sources.tables import Batch, Table
from tests.support import collect_sorted_rows


def assert_all_readers_see(spark, path, expected_ids: list[int]) -> None:
    expected = [(row_id,) for row_id in expected_ids]
    assert collect_sorted_rows(spark.read.parquet(str(path))) == expected
    assert collect_sorted_rows(pq.read_table(path)) == expected
    assert sorted(duckdb.sql(f"FROM '{path}/**/*.parquet'").fetchall()) == expected
    assert (
        collect_sorted_rows(PlainTable(spark, str(path), "id bigint").read())
        == expected
    )


def test_append_compact_and_replace_on_existing_directory(spark, tmp_path):
    path = tmp_path / "table"
    spark.range(2).write.parquet(str(path))
    table = PlainTable(spark, str(path), "id bigint")
    for batch_id in (2, 3, 3):
        table.append(spark.range(batch_id, batch_id + 1), Batch("stream", batch_id))
    assert_all_readers_see(spark, path, [0, 1, 2, 3])
    assert merge_small_writes(table) == 3
    assert_all_readers_see(spark, path, [0, 1, 2, 3])
    base_snapshot = table.snapshot()
    table.append(spark.range(9, 10))
    table.replace(table.read(base_snapshot).filter("id > 1"), base_snapshot)
    assert_all_readers_see(spark, path, [2, 3, 9])
    assert table.discard_retired() == [f"{table.path}/_data/adopted"]


def test_interrupted_rewrite_blocks_partial_reads_and_recovers_on_next_read(
    spark, tmp_path, monkeypatch
):
    def fail_before_publish(source: StoragePath, target: str) -> bool:
        if target.endswith(".parquet") and "/write-" in target:
            raise ConnectionError
        return original_move(source, target)

    table = PlainTable(spark, str(tmp_path), "id bigint")
    original_move = StoragePath.move
    table.append(spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoragePath, "move", fail_before_publish)
        table.replace(spark.range(5, 7))
    with pytest.raises(pa.ArrowInvalid):
        pq.read_table(tmp_path)
    assert PlainTable(spark, str(tmp_path), "id bigint").read().count() == 2
    assert_all_readers_see(spark, tmp_path, [5, 6])


def test_non_plain_table_rejects_append_to_plain_parquet_directory(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/old")
    table = Table(spark, f"{tmp_path}/old", "id bigint")
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="would miss new rows"):
        table.append(spark.range(1))


def test_export_overwrites_previous_export_for_external_readers(
    spark, awkward_dir, tmp_path
):
    cells = read_table(spark, awkward_dir, "store_cells")
    write_profile_export(cells, str(tmp_path))
    write_profile_export(cells.filter("user_id = 'a'"), str(tmp_path))
    assert [line[:14] for (line,) in spark.read.text(str(tmp_path)).collect()] == [
        '{"user_id":"a"'
    ]
