"""Test that all message log readers accept valid JSON exceeding Spark's parser limits. The payloads are synthetic."""

import pytest

from adtrail import schemas
from adtrail.operators.messages import parse_events
from adtrail.plans.messages.archive import ArchiveSinks, load_archive
from adtrail.plans.messages.monitoring import (
    find_duplicate_messages,
    compute_publish_lag,
    compute_schema_drift,
)
from adtrail.sources.datasets import stream_files
from adtrail.streaming.windows import maintain_product_windows, product_windows_table
from tests.support import MONDAY, append_file, make_messages, collect_sorted_rows

LONG_KEY = "k" * 60_000
EXTRAS = [
    '"small": true',
    f'"{LONG_KEY}": null',
    f'"deep": {"[" * 1100}{"]" * 1100}',
    f'"long": {"1" * 1200}',
]


def clicks(timestamp: str = f"{MONDAY.timestamp():.0f}") -> list[str]:
    """Return payloads for a single click: one per field in EXTRAS, plus a truncated copy."""
    event = f'"event_id": "e", "user_id": "u", "event_type": "click", "product_id": "A", "event_timestamp": {timestamp}'
    valid_payloads = [f'{{{event}, "revenue": 0.25, {extra}}}' for extra in EXTRAS]
    return [*valid_payloads, valid_payloads[1][:-1]]


def test_monitoring_reports_count_oversized_messages(spark):
    messages = make_messages(spark, clicks())
    assert collect_sorted_rows(find_duplicate_messages(messages)) == [
        ("e", 4, 4, 0, 3, 0.0)
    ]
    assert collect_sorted_rows(compute_publish_lag(messages)) == [
        (MONDAY, 4, 0, 0, 0, 0)
    ]
    fields = collect_sorted_rows(
        compute_schema_drift(messages).select("field_name", "json_type", "share")
    )
    extra_fields = [
        ("deep", "array"),
        (LONG_KEY, "null"),
        ("long", "number"),
        ("small", "boolean"),
    ]
    assert [field for field in fields if field[2] < 1] == [
        (*extra, 0.25) for extra in extra_fields
    ]
    assert len(fields) == len(schemas.WIRE_FIELDS) + len(extra_fields)


def test_parses_long_numbers_and_deep_nesting_around_parser_limits(spark):
    numbers = ["0." + "25" * 600, "1" * 1200, "1e-" + "9" * 1200, "0." + "0" * 1200]
    payloads = [f'{{"event_timestamp": {number}}}' for number in numbers]
    payloads += [
        f'{{"event_timestamp": 1, "deep": {"[" * depth}{"]" * depth}}}'
        for depth in range(995, 1003)
    ]
    actual = collect_sorted_rows(
        parse_events(make_messages(spark, payloads)).select("seq", "event_timestamp")
    )
    assert actual == list(enumerate([*map(float, numbers), *[1.0] * 8]))


def test_load_archive_accepts_oversized_messages(spark, tmp_path):
    day_dir = tmp_path / "archive" / "day"
    day_dir.mkdir(parents=True)
    (day_dir / "lines.json").write_text("\n".join(clicks()))
    sinks = ArchiveSinks.at(
        spark, *(f"{tmp_path}/{name}" for name in ("history", "quarantine", "report"))
    )
    load_archive(spark, str(day_dir.parent), sinks)
    assert collect_sorted_rows(sinks.report.read()) == [("day", 5, 1, 4, 1, 1.0)]
    assert (
        collect_sorted_rows(sinks.history.read())
        == [("u", "click", "A", MONDAY, 0.25)] * 4
    )
    assert [row[1:] for row in collect_sorted_rows(sinks.quarantine.read())] == [
        ("malformed_json", clicks()[-1].encode())
    ]


def test_product_windows_count_oversized_messages_across_restart(spark, tmp_path):
    windows = product_windows_table(spark, f"{tmp_path}/windows")
    for seq in range(2):
        append_file(
            tmp_path / "log",
            [(seq, MONDAY, payload.encode()) for payload in clicks()],
            schemas.MESSAGES_SCHEMA,
        )
        messages = stream_files(spark, f"{tmp_path}/log", schemas.MESSAGES_SCHEMA)
        maintain_product_windows(
            messages, windows, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert collect_sorted_rows(windows.read()) == [(MONDAY, "A", 8, 0, 8, 0, 2.0)]
