"""Tests for the output and idempotency of the table maintenance jobs."""

import shutil
from datetime import timedelta
from itertools import pairwise
from statistics import median

import pyarrow.parquet as pq
import pytest

from adtrail import schemas
from adtrail.operators.profiles import build_profiles, scan_user
from adtrail.plans.maintenance import history_upkeep, reconciliation, store_upkeep
from adtrail.plans.maintenance.consolidation import merge_small_writes
from adtrail.plans.maintenance.erasure import IncompleteErasure, erase_users
from adtrail.plans.messages.archive import ArchiveSinks, load_archive
from adtrail.plans.messages.parsing import write_quarantine
from adtrail.plans.profiles.lookups import write_responses
from adtrail.plans.reports.products import daily_summary_table, merge_into_summary
from adtrail.sources.datasets import read_table
from adtrail.sources.history import History
from adtrail.sources.keyed_store import KeyedStore
from adtrail.sources.tables import Table
from adtrail.sql import load_sibling_sql
from adtrail.streaming.upkeep_runs import measure_lookup_costs, seekable_store_upkeep
from tests.support import (
    simulate_previous_run,
    frame,
    collect_sorted_rows,
    collect_sql_rows,
)


@pytest.fixture
def history(spark, awkward_dir):
    return read_table(spark, awkward_dir, "ad_history")


@pytest.fixture
def store(spark, awkward_dir) -> KeyedStore:
    return store_upkeep.create_scratch_store(spark, awkward_dir)


@pytest.mark.parametrize(
    "job",
    [store_upkeep.compact, lambda store: store_upkeep.trim(store, timedelta(hours=1))],
)
def test_compact_and_trim_shrink_store_idempotently_and_preserve_profiles(store, job):
    initial_count = store.read().count()
    profiles = collect_sorted_rows(build_profiles(store.read()))
    job(store)
    first_run_rows = collect_sorted_rows(store.read())
    job(store)
    assert (
        len(first_run_rows) < initial_count
        and collect_sorted_rows(store.read()) == first_run_rows
    )
    assert collect_sorted_rows(build_profiles(store.read())) == profiles


def test_bulk_load_writes_sorted_key_ranges_with_single_timestamp(
    spark, awkward_dir, tmp_path
):
    events = read_table(spark, awkward_dir, "ad_events")
    store = KeyedStore(spark, f"{tmp_path}/store")
    unkeyable = Table(spark, f"{tmp_path}/unkeyable", schemas.EVENTS_SCHEMA)
    store_upkeep.bulk_load(events, store, unkeyable)
    files = sorted((tmp_path / "store").rglob("*.parquet"))
    keys = [
        (file.parent, key.encode())
        for file in files
        for key in pq.read_table(file)["row_key"].to_pylist()
    ]
    assert all(previous <= current for previous, current in pairwise(keys))
    assert store.read().select("cell_ts").distinct().count() == 1
    assert 0 < unkeyable.read().count() == events.count() - len(keys) / 3


def test_backfill_inserts_keys_reported_missing_and_preserves_existing_cells(
    spark, history, store, tmp_path
):
    reconciliation.reconcile(history, store.read(), str(tmp_path))
    history_only = (
        Table(spark, str(tmp_path), reconciliation.DISCREPANCIES_SCHEMA)
        .read()
        .filter("kind = 'history_only'")
    )
    existing_cells = store.read()
    inserted_keys = collect_sorted_rows(
        reconciliation.backfill_store(history, store).select("row_key")
    )
    assert inserted_keys and inserted_keys == collect_sorted_rows(
        history_only.select("row_key").subtract(existing_cells.select("row_key"))
    )
    assert existing_cells.exceptAll(store.read()).isEmpty()
    assert reconciliation.backfill_store(history, store).isEmpty()
    assert store.read().count() == existing_cells.count() + 3 * len(inserted_keys)


def test_deduplication_is_idempotent(spark, history, tmp_path):
    table = history_upkeep.daily_history_table(spark, str(tmp_path))
    history_upkeep.deduplicate_history(history, table)
    assert table.read().count() == history.distinct().count() and any(
        tmp_path.rglob("day=2025-03-03")
    )
    rerun_report = collect_sorted_rows(
        history_upkeep.deduplicate_history(table.read(), table)
    )
    assert rerun_report[0][0] is None
    assert all(
        rows_before == rows_after and rows_removed == 0
        for _, rows_before, rows_after, _, rows_removed in rerun_report
    )


def test_quality_check_stores_invalid_rows_with_violated_rules(spark, tmp_path):
    rows = [
        ("user_1\n", "click", "PROD-A", None, float("nan")),
        ("user_1", None, "PROD-A", None, None),
    ]
    history_upkeep.check_quality(
        frame(spark, rows, schemas.HISTORY_SCHEMA), str(tmp_path)
    )
    assert collect_sorted_rows(
        Table(spark, str(tmp_path), history_upkeep.VIOLATIONS_SCHEMA)
        .read()
        .select("user_id", "rules")
    ) == [
        ("user_1", ["bad_type", "missing_time", "missing_revenue"]),
        ("user_1\n", ["bad_user", "missing_time", "click_revenue"]),
    ]


def test_rerun_completes_erasure_interrupted_between_tables(
    spark, history, store, tmp_path
):
    def open_tables() -> tuple[Table, Table]:
        return History(spark, f"{tmp_path}/history"), KeyedStore(
            spark, f"{tmp_path}/store"
        )

    source_dfs = history, store.read()
    for table, df in zip(open_tables(), source_dfs):
        table.append(df)
    users_to_erase = frame(
        spark, [("a",), ("a",), (None,), ("stranger",)], "user_id string"
    )
    erase_users(users_to_erase, open_tables()[0])
    erase_users(users_to_erase, *open_tables())
    files = tmp_path.rglob("[!.]*.parquet*")
    users_on_disk = {
        user for file in files for user in pq.read_table(file)["user_id"].to_pylist()
    }
    assert "a" not in users_on_disk and {"A", "a#b", None} <= users_on_disk
    expected_counts = [df.filter("NOT user_id <=> 'a'").count() for df in source_dfs]
    assert [table.read().count() for table in open_tables()] == expected_counts


def test_erasure_fails_until_files_from_previous_runs_are_deleted(
    spark, history, tmp_path
):
    table = History(spark, str(tmp_path))
    users_to_erase = frame(spark, [("a",)], "user_id string")
    with simulate_previous_run():
        table.append(history)
    for _ in range(2):
        with pytest.raises(IncompleteErasure) as exc_info:
            erase_users(users_to_erase, table)
    assert table.read().filter("user_id = 'a'").isEmpty()
    (stale_folder,) = exc_info.value.folders
    shutil.rmtree(tmp_path / "_data" / stale_folder.rpartition("/")[2])
    erase_users(users_to_erase, table)


def test_lookup_prunes_files_after_every_write_operation(
    spark, sample_tables, tmp_path
):
    cells = read_table(spark, str(sample_tables / "sf0.01"), "store_cells")
    store = KeyedStore(spark, str(tmp_path))
    user = cells.filter("user_id > 'user_200'").agg({"user_id": "min"}).first()[0]
    expected_page = collect_sorted_rows(scan_user(cells, user))
    users_to_erase = frame(spark, [("user_100",)], "user_id string")
    KeyedStore(spark, str(tmp_path), buckets=16).append(cells.filter("seq % 2 = 0"))
    jobs = [
        lambda _: store.append(cells.filter("seq % 2 = 1")),
        merge_small_writes,
        store_upkeep.trim,
    ]
    for job in [
        *jobs,
        lambda _: erase_users(users_to_erase, store),
        store_upkeep.compact,
    ]:
        job(store)
        bucket_df = store.read_bucket_of(user)
        assert collect_sorted_rows(scan_user(bucket_df, user)) == expected_page
        assert len(bucket_df.inputFiles()) <= len(store.read().inputFiles()) / 5
        cost = measure_lookup_costs(
            frame(spark, [(user,)], "user_id string"), store
        ).first()
        assert cost.read_share == bucket_df.count() / store.read().count()


def test_maintenance_preserves_lookup_results_and_low_read_share(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    actual = collect_sorted_rows(seekable_store_upkeep(spark, data_dir))
    for stage in ("ingested", "maintained"):
        stage_rows = [row[1:] for row in actual if row[0] == stage]
        assert [row[:2] for row in stage_rows] == collect_sql_rows(
            load_sibling_sql(seekable_store_upkeep, "requested_row_keys"), data_dir
        )
        assert median(share for _, _, share in stage_rows) <= 0.2 and all(
            share > 0 for _, keys, share in stage_rows if keys
        )


def test_lookup_and_quarantine_writes_are_idempotent(
    spark, store, awkward_dir, tmp_path
):
    requests, messages = (
        read_table(spark, awkward_dir, name)
        for name in ("profile_requests", "ad_messages")
    )
    response_counts = [
        write_responses(requests, store.read(), f"{tmp_path}/responses").count()
        for _ in range(2)
    ]
    first_count, second_count = (
        write_quarantine(messages, f"{tmp_path}/quarantine").count() for _ in range(2)
    )
    assert response_counts == [requests.count()] * 2 and first_count == second_count > 0


def test_summary_merge_is_idempotent(spark, history, awkward_dir, tmp_path):
    summary = daily_summary_table(spark, str(tmp_path))
    events = read_table(spark, awkward_dir, "ad_events")
    merge_into_summary(history, summary, "history")
    merge_into_summary(events, summary, "today")
    first_run_rows = collect_sorted_rows(summary.read())
    merge_into_summary(events, summary, "today")
    assert collect_sorted_rows(summary.read()) == first_run_rows


def test_loads_each_archive_folder_once_and_quarantines_corrupt_lines(spark, tmp_path):
    def add_and_load_folder(name: str, *lines: bytes) -> None:
        (tmp_path / "archive" / name).mkdir(parents=True)
        (tmp_path / "archive" / name / "part.jsonl").write_bytes(b"\n".join(lines))
        load_archive(spark, f"{tmp_path}/archive", sinks)

    sinks = ArchiveSinks.at(
        spark, *(f"{tmp_path}/{name}" for name in ("history", "quarantine", "report"))
    )
    # The corrupt lines are synthetic test data.
    add_and_load_folder(
        "monday",
        b'{"user_id": 7, "revenue": "0.5"}',
        b"",
        b"\xff",
        b'{"user_id": "7", "revenue": 1}',
    )
    add_and_load_folder("day 2+3", b"{}")
    load_archive(spark, f"{tmp_path}/archive", sinks)
    assert sinks.history.read().count() == 3
    assert collect_sorted_rows(sinks.report.read()) == [
        ("day 2+3", 1, 0, 1, 0, 0.0),
        ("monday", 4, 2, 2, 1, 1.5),
    ]
    rejected = [
        (file.split("/")[-2], reason, line)
        for file, reason, line in collect_sorted_rows(sinks.quarantine.read())
    ]
    assert rejected == [
        ("monday", "invalid_utf8", b"\xff"),
        ("monday", "malformed_json", b""),
    ]
