"""Tests for the ingest job and its source message log. All payloads, including corrupt ones, are synthetic."""

import json
from collections import defaultdict
from contextlib import nullcontext
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from adtrail import schemas
from adtrail.operators.cells import cells_to_records
from adtrail.operators.messages import parse_events
from adtrail.plans.messages.parsing import parse_with_schema_diff
from adtrail.sources.datasets import stream_files
from adtrail.sources.generator import generate_ad_events
from adtrail.sources.message_log import (
    from_kafka_records,
    publish_messages,
    read_messages,
    with_batch_ids,
)
from adtrail.sources.tables import SchemaMismatchError
from adtrail.streaming.end_to_end import run_with_three_producers
from adtrail.streaming.ingest import (
    RETENTION,
    Sinks,
    ingest_log,
    replay_backlog,
    run_dual_write,
)
from adtrail.streaming.producer import PUBLISHED_METRIC, publish_stream
from adtrail.streaming.runner import (
    MIN_TRIGGER_INTERVAL,
    process_available_input,
    running,
)
from tests.support import (
    MONDAY,
    timestamp_at,
    append_file,
    delete_last_commit,
    frame,
    make_messages,
    collect_sorted_rows,
    settings,
)

SINKS = ("history", "store", "quarantine", "ledger")


def click(timestamp, product: str = "A") -> bytes:
    event = {
        "user_id": "u",
        "event_type": "click",
        "product_id": product,
        "event_timestamp": timestamp,
    }
    return json.dumps(event).encode()


def append_messages(root, first_seq: int, *payloads: bytes) -> None:
    messages = [
        (seq, MONDAY, payload) for seq, payload in enumerate(payloads, first_seq)
    ]
    append_file(root / "log", messages, schemas.MESSAGES_SCHEMA)


def ingest(spark, root, checkpoint: str = "checkpoint", **options) -> Sinks:
    sink_paths = {name: f"{root}/{name}" for name in SINKS}
    ingest_log(
        spark, f"{root}/log", f"{root}/{checkpoint}", **sink_paths, **options
    ).awaitTermination()
    return Sinks.at(spark, **sink_paths)


def count_sink_rows(sinks: Sinks) -> list[int]:
    return [getattr(sinks, name).read().count() for name in SINKS]


def products(sinks: Sinks) -> list[str]:
    return [
        product
        for _, product in collect_sorted_rows(
            cells_to_records(sinks.store.read()).select("row_key", "product_id")
        )
    ]


def test_routes_each_message_to_eligible_sinks(spark, tmp_path):
    append_messages(
        tmp_path, 0, click(1), click("2025-03-03T00:00:00Z"), b"\xff{", b"[]"
    )
    sinks = ingest(spark, tmp_path)
    timestamps = [
        ts.timestamp()
        for (ts,) in collect_sorted_rows(sinks.history.read().select("event_timestamp"))
    ]
    assert timestamps == [1, MONDAY.timestamp()]
    assert collect_sorted_rows(sinks.store.read().drop("cell_ts")) == [
        ("u#32503679999000", "u", "event_data", qualifier, value, 0)
        for qualifier, value in (
            ("event_type", "click"),
            ("product_id", "A"),
            ("revenue", "0.0"),
        )
    ]
    assert collect_sorted_rows(sinks.quarantine.read()) == [
        (1, "key", "unkeyable", click("2025-03-03T00:00:00Z")),
        (2, "parse", "invalid_utf8", b"\xff{"),
        (3, "parse", "not_object", b"[]"),
    ]


def test_keeps_latest_message_per_key_across_batches_and_runs(spark, tmp_path):
    append_messages(tmp_path, 5, click(1.0001, "later"))
    append_messages(tmp_path, 0, click(1.0009, "earlier"))
    sinks = ingest(spark, tmp_path, batch_bytes=1)
    assert (products(sinks), count_sink_rows(sinks)) == (["later"], [2, 6, 0, 2])
    append_messages(tmp_path, 6, click(1, "corrected"))
    assert products(ingest(spark, tmp_path)) == ["corrected"]


@pytest.mark.parametrize("between", ["a stop", "a crash", "nothing"])
def test_out_of_order_file_does_not_overwrite_newer_values(
    spark, tmp_path, monkeypatch, between
):
    def start_query(sinks: Sinks):
        return run_dual_write(
            read_messages(spark, f"{tmp_path}/log"),
            sinks,
            f"{tmp_path}/checkpoint",
            MIN_TRIGGER_INTERVAL,
        )

    sinks = Sinks.under(spark, str(tmp_path), *SINKS)
    append_messages(tmp_path, 5, click(1, "later"))
    with running(start_query(sinks)) as query:
        process_available_input(query)
        if between == "a stop":
            query.stop()
        if between == "a crash":
            monkeypatch.setattr(
                sinks.store, "append", Mock(side_effect=ConnectionError)
            )
        append_messages(tmp_path, 0, click(1, "earlier"), click(2, "other"))
        with (
            pytest.raises(StreamingQueryException)
            if between == "a crash"
            else nullcontext()
        ):
            process_available_input(query)
    assert products(ingest(spark, tmp_path)) == ["other", "later"]
    append_messages(tmp_path, 2, click(1, "in between"), click(2, "corrected"))
    assert products(ingest(spark, tmp_path)) == ["corrected", "later"]


def test_accepts_valid_json_exceeding_parser_limits(spark, tmp_path):
    extra_fields = [
        f'"{"k" * 60_000}": 0',
        f'"deep": {"[" * 1100}{"]" * 1100}',
        f'"long": {"1" * 1200}',
    ]
    payloads = [
        click(second)[:-1] + f", {field}}}".encode()
        for second, field in enumerate(extra_fields)
    ]
    payloads += [payloads[0][:-1], b"[" * 1100 + b"]" * 1100]
    append_messages(tmp_path, 0, *payloads)
    sinks = ingest(spark, tmp_path)
    assert count_sink_rows(sinks)[:2] == [3, 9]
    assert collect_sorted_rows(sinks.quarantine.read()) == [
        (3, "parse", "malformed_json", payloads[3]),
        (4, "parse", "not_object", payloads[4]),
    ]
    parsed = parse_with_schema_diff(make_messages(spark, payloads)).select(
        "seq", "event_timestamp", "extra_fields"
    )
    assert collect_sorted_rows(parsed) == [
        (0, 0, ["k" * 60_000]),
        (1, 1, ["deep"]),
        (2, 2, ["long"]),
    ]


def test_processes_backlog_in_bounded_batches(spark, tmp_path):
    for seq in range(3):
        append_messages(tmp_path, seq, click(seq))
    sinks = Sinks.under(spark, str(tmp_path), "ledger")
    backlog = read_messages(spark, f"{tmp_path}/log", batch_bytes=1)
    replay_backlog(backlog, sinks, f"{tmp_path}/checkpoint", MONDAY)
    assert collect_sorted_rows(sinks.ledger.read().select("batch_id", "messages")) == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


@pytest.mark.parametrize("broken", SINKS)
def test_restart_recovers_from_any_sink_failure(spark, tmp_path, monkeypatch, broken):
    def raise_connection_error(*_):
        raise ConnectionError(broken)

    append_messages(tmp_path, 0, click(1), click(1), b"{")
    sinks = Sinks.under(spark, str(tmp_path), *SINKS)
    monkeypatch.setattr(getattr(sinks, broken), "append", raise_connection_error)
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        run_dual_write(
            read_messages(spark, f"{tmp_path}/log"), sinks, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert count_sink_rows(ingest(spark, tmp_path)) == [2, 6, 1, 2]


def test_batch_replay_is_idempotent_only_with_same_checkpoint(spark, tmp_path):
    append_messages(tmp_path, 0, click(1), b"{")
    ingest(spark, tmp_path)
    delete_last_commit(tmp_path / "checkpoint")
    assert count_sink_rows(ingest(spark, tmp_path)) == [1, 3, 1, 2]
    assert count_sink_rows(ingest(spark, tmp_path, "another-checkpoint")) == [
        2,
        6,
        2,
        4,
    ]


def test_running_ingest_picks_up_new_messages(spark, tmp_path):
    append_messages(tmp_path, 9, click(1, "first"))
    sinks = Sinks.under(spark, str(tmp_path), "store")
    query = run_dual_write(
        read_messages(spark, f"{tmp_path}/log"),
        sinks,
        f"{tmp_path}/checkpoint",
        "50 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_messages(tmp_path, 10, click(1, "second"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert products(sinks) == ["second"]
    assert sinks.store.read().select("cell_ts").distinct().count() == 2


def test_explicit_write_time_supersedes_future_dated_cells(spark, tmp_path):
    sinks = Sinks.under(spark, str(tmp_path), "store")
    future_cell = (
        "u#32503679999000",
        "u",
        "event_data",
        "product_id",
        "stored",
        timestamp_at(days=90_000),
        99,
    )
    sinks.store.append(frame(spark, [future_cell], schemas.CELLS_SCHEMA))
    append_messages(tmp_path, 0, click(1, "new"))
    messages = read_messages(spark, f"{tmp_path}/log")
    write_time = sinks.store.time_after_all_versions()
    run_dual_write(
        messages, sinks, f"{tmp_path}/checkpoint", write_time=write_time
    ).awaitTermination()
    assert products(sinks) == ["new"]


def test_rejects_history_table_with_mismatched_schema(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/history")
    with pytest.raises(SchemaMismatchError):
        ingest(spark, tmp_path)


def test_expired_messages_are_counted_and_dropped(spark, tmp_path):
    expired_ts = MONDAY - timedelta(microseconds=1)
    backlog = [
        (0, expired_ts, click(1, "expired")),
        (1, expired_ts, b"{"),
        (2, MONDAY, click(2, "kept")),
    ]
    append_file(tmp_path / "log", backlog, schemas.MESSAGES_SCHEMA)
    sinks = Sinks.under(spark, str(tmp_path), *SINKS)
    for _ in range(2):
        replay_backlog(
            read_messages(spark, f"{tmp_path}/log"),
            sinks,
            f"{tmp_path}/checkpoint",
            MONDAY + RETENTION,
        )
    assert (products(sinks), count_sink_rows(sinks)) == (["kept"], [1, 3, 0, 2])
    assert collect_sorted_rows(sinks.ledger.read().select("outcome", "messages")) == [
        ("expired", 2),
        ("keyed", 1),
    ]


def test_ingests_json_lines_log(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "events.jsonl").write_bytes(
        b"\n".join([click(1), b"\xff{", click(2, "B")])
    )
    sinks = ingest(spark, tmp_path, json_lines=True)
    assert products(sinks) == ["B", "A"]
    assert collect_sorted_rows(sinks.quarantine.read().select("payload")) == [
        (b"\xff{",)
    ]


def test_keeps_latest_json_line_per_key(spark, tmp_path):
    def add_file(name: str, *versions: str) -> None:
        lines = [
            click(second, version) for version in versions for second in range(100)
        ]
        (tmp_path / "log" / name).write_bytes(b"\n".join(lines))

    (tmp_path / "log").mkdir()
    add_file("1.jsonl", "first", "second")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert products(ingest(spark, tmp_path, json_lines=True)) == ["second"] * 100
    add_file("2.jsonl", "third", "fourth")
    add_file("3.jsonl", "fifth")
    assert products(ingest(spark, tmp_path, json_lines=True)) == ["fifth"] * 100


def test_three_producers_share_a_log(spark, tmp_path):
    sinks, counts = run_with_three_producers(
        generate_ad_events(spark, 90), str(tmp_path)
    )
    assert len(counts) == 3 and min(counts.values()) > 15
    assert (
        sum(counts.values())
        == sinks.history.read().count()
        == sinks.store.read().count() / 3
        == 90
    )


def test_converts_kafka_records_to_messages_in_offset_order(spark):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    records = frame(
        spark,
        [(b"c", 0, 1, MONDAY), (b"a", 0, 0, MONDAY), (None, 1, 0, MONDAY)],
        schema,
    )
    assert [
        payload for _, _, payload in collect_sorted_rows(from_kafka_records(records))
    ] == [b"a", b"", b"c"]


def test_batches_respect_count_and_byte_limits_and_isolate_oversized_messages(spark):
    payload_sizes = [1] * 7 + [6, 4, 1, 11, 0, 10]
    batched = with_batch_ids(
        make_messages(spark, [b"x" * n for n in payload_sizes]).coalesce(1),
        max_messages=3,
        max_bytes=10,
    )
    batches = defaultdict(list)
    for _, _, payload, batch_id in collect_sorted_rows(batched):
        batches[batch_id].append(len(payload))
    assert list(batches.values()) == [
        [1, 1, 1],
        [1, 1, 1],
        [1, 6],
        [4, 1],
        [11],
        [0, 10],
    ]


def test_publish_appends_and_returns_message_count(spark, tmp_path):
    counts = [
        publish_messages(make_messages(spark, ["{}"] * size), f"{tmp_path}/log")
        for size in (3, 2)
    ]
    assert (
        counts,
        read_messages(spark, f"{tmp_path}/log", streaming=False).count(),
    ) == ([3, 2], 5)


def test_streaming_producer_counts_events_and_publishes_exactly_once(spark, tmp_path):
    def publish() -> list[int]:
        events = stream_files(
            spark, f"{tmp_path}/events", schemas.EVENTS_SCHEMA, batch_bytes=1
        )
        query = publish_stream(
            events, f"{tmp_path}/log", f"{tmp_path}/checkpoint", interval=None
        )
        query.awaitTermination()
        observed_metrics = [
            progress.observedMetrics for progress in query.recentProgress
        ]
        return [
            metrics[PUBLISHED_METRIC]["events"]
            for metrics in observed_metrics
            if metrics
        ]

    events = collect_sorted_rows(generate_ad_events(spark, 5))
    for batch in (events[:3], events[3:]):
        append_file(tmp_path / "events", batch, schemas.EVENTS_SCHEMA)
    assert publish() == [3, 2]
    delete_last_commit(tmp_path / "checkpoint")
    publish()
    assert count_sink_rows(ingest(spark, tmp_path, "ingest-checkpoint")) == [
        5,
        15,
        0,
        1,
    ]


def test_streaming_and_batch_generators_produce_same_events(spark, tmp_path):
    query = publish_stream(
        generate_ad_events(spark, None), f"{tmp_path}/log", f"{tmp_path}/checkpoint"
    )
    try:
        for _ in range(120):
            if query.awaitTermination(0.5) or any(
                progress.numInputRows for progress in query.recentProgress
            ):
                break
    finally:
        query.stop()
    published = parse_events(read_messages(spark, f"{tmp_path}/log", streaming=False))
    events = collect_sorted_rows(published.select(*schemas.EVENTS_SCHEMA.names))
    assert events and events == collect_sorted_rows(
        generate_ad_events(spark, len(events))
    )
