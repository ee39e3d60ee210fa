"""End-to-end CLI tests, from event generation to user erasure. All users are synthetic."""

import json

import pytest

from adtrail import schemas
from adtrail.cli import main
from adtrail.operators.profiles import RESPONSES_SCHEMA
from adtrail.sources.history import History
from adtrail.sources.tables import Table
from adtrail.streaming.serving import VERSIONED_RESPONSES_SCHEMA
from tests.support import (
    MONDAY,
    append_file,
    simulate_previous_run,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that sets each named path option to tmp_path/<name> and returns the captured stdout."""

    def run_command(command: str, *path_options: str) -> str:
        main(
            [
                *command.split(),
                *(f"--{name}={tmp_path}/{name}" for name in path_options),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_event_generation_to_user_erasure(spark, run, tmp_path):
    assert run("generate --size 200", "log") == "published 200 events\n"
    append_file(
        tmp_path / "events",
        [(200, "e", "ann", "click", "A", 1.0, 0.5)],
        schemas.EVENTS_SCHEMA,
    )
    run("publish", "events", "log")
    for job in ("ingest", "replay"):
        run(job, "log", "checkpoint", "history", "store", "quarantine")
    assert History(spark, f"{tmp_path}/history").read().count() == 201

    for job in ("repair", "consolidate"):
        run(job, "history", "store")
    for job in ("compact", "trim"):
        run(job, "store")
    assert "matched" in run(
        f"reconcile --output {tmp_path}/discrepancies", "history", "store"
    )
    profile = json.loads(run("profile ann", "store"))
    assert profile["recent_events"][0]["row_key"] == "ann#32503679999000"
    exported = spark.read.text(run("export", "store", "output").strip())
    assert profile in [json.loads(line) for (line,) in collect_sorted_rows(exported)]

    append_file(
        tmp_path / "requests",
        [(1, "ann", MONDAY), (2, "bob", MONDAY)],
        schemas.REQUESTS_SCHEMA,
    )
    run("lookup", "requests", "store", "responses")
    run(
        f"serve --responses {tmp_path}/served --checkpoint {tmp_path}/progress",
        "requests",
        "store",
    )
    for name, schema in (
        ("responses", RESPONSES_SCHEMA),
        ("served", VERSIONED_RESPONSES_SCHEMA),
    ):
        assert collect_sorted_rows(
            Table(spark, f"{tmp_path}/{name}", schema).read().select("status")
        ) == [(200,), (404,)]

    main(
        [
            "sql",
            "SELECT count(*) FROM history -- all",
            f"--history={tmp_path}/history",
            f"--output={tmp_path}/answer",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [(201,)]

    with simulate_previous_run(), pytest.raises(
        SystemExit, match="delete these folders"
    ):
        run(f"erase --users {tmp_path}/requests", "history", "store")
    with pytest.raises(SystemExit, match="no events for this user"):
        run("profile ann", "store")


def test_backfill_loads_archive_into_history(spark, run, tmp_path):
    (tmp_path / "archive" / "monday").mkdir(parents=True)
    (tmp_path / "archive" / "monday" / "part.jsonl").write_text('{"user_id": "ann"}')
    run("backfill", "archive", "history", "quarantine", "report")
    assert collect_sorted_rows(History(spark, f"{tmp_path}/history").read()) == [
        ("ann", None, None, None, None)
    ]


def test_runs_query_by_name(spark, run, awkward_dir, tmp_path):
    run(f"query history_quality_report --data-dir {awkward_dir}", "output")
    assert spark.read.parquet(f"{tmp_path}/output").count() == 7
