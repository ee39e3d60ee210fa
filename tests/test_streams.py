"""Test that every streaming job matches its reference SQL across micro-batches, restarts and batch replays."""

import random

import pytest

from adtrail import schemas
from adtrail.operators.profiles import RESPONSES_SCHEMA, lookup_profiles
from adtrail.plans.maintenance.store_upkeep import compact
from adtrail.sources.datasets import SCHEMAS, read_table, stream_files, table_path
from adtrail.sources.keyed_store import KeyedStore
from adtrail.sources.tables import Snapshot, Table
from adtrail.sql import get_query_sql
from adtrail.streaming import (
    arrivals,
    journeys,
    pacing,
    scoring,
    serving,
    user_state,
    windows,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    timestamp_at,
    append_file,
    assert_same_result,
    delete_last_commit,
    collect_sorted_rows,
    run_sql,
)

NUM_BATCHES = 3


@pytest.fixture
def feed(spark, tmp_path):
    """Feed a table's rows to a job in micro-batches, restarting it for each one. The second batch is replayed."""

    def run_batches(
        name: str, start_query, rows: list[tuple] | None = None, in_order: bool = False
    ) -> None:
        rows = rows or generate_edge_case_tables(seed=1)[name]
        if in_order:
            rows = sorted(rows, key=lambda row: row[0])
        for batch_id in range(NUM_BATCHES):
            batch_rows = rows[
                batch_id
                * len(rows)
                // NUM_BATCHES : (batch_id + 1)
                * len(rows)
                // NUM_BATCHES
            ]
            append_file(
                tmp_path / "input",
                random.Random(batch_id).sample(batch_rows, len(batch_rows)),
                SCHEMAS[name],
            )
            start_query(
                stream_files(spark, f"{tmp_path}/input", SCHEMAS[name]),
                f"{tmp_path}/checkpoint",
            ).awaitTermination()
            if batch_id == 1:
                delete_last_commit(tmp_path / "checkpoint")

    return run_batches


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def expect(awkward_dir):
    return lambda result, query: assert_same_result(
        result, run_sql(get_query_sql(query), awkward_dir)
    )


def test_recent_events(spark, feed, output, expect):
    pages = user_state.pages_table(spark, output)
    feed(
        "ad_events",
        lambda events, checkpoint: user_state.maintain_recent_events(
            events, pages, checkpoint
        ),
    )
    expect(user_state.explode_pages(pages), user_state.stream_recent_events)


def test_profile_totals_with_compaction_between_batches(
    spark, feed, output, expect, awkward_dir
):
    def start_query(events, checkpoint):
        totals.start_from(read_table(spark, awkward_dir, "ad_history"))
        compact(totals.store)
        return totals.maintain(events, checkpoint)

    totals = user_state.ProfileTotals(spark, output)
    feed("ad_events", start_query)
    expect(totals.read(), user_state.stream_profile_totals)


def test_product_windows(spark, feed, output, expect):
    table = windows.product_windows_table(spark, output)
    feed(
        "ad_messages",
        lambda messages, checkpoint: windows.maintain_product_windows(
            messages, table, checkpoint
        ),
    )
    expect(table.read(), windows.stream_product_windows)


def test_trending_products(spark, feed, output, expect):
    top_products = windows.top_products_table(spark, output)
    feed(
        "ad_events",
        lambda events, checkpoint: windows.maintain_trending_products(
            events, top_products, checkpoint
        ),
    )
    expect(top_products.read(), windows.stream_trending_products)


def test_sessions(spark, feed, output, expect):
    sessions = journeys.sessions_table(spark, output)
    feed(
        "ad_events",
        lambda events, checkpoint: journeys.maintain_sessions(
            events, sessions, checkpoint
        ),
    )
    expect(sessions.read(), journeys.stream_sessions)


def test_late_event_merges_two_sessions_across_midnight(spark, feed, output):
    sessions = journeys.sessions_table(spark, output)
    rows = [
        (0, None, "u", "click", "A", timestamp_at(second).timestamp(), 0.5)
        for second in (-1800, 1800, 0)
    ]
    feed(
        "ad_events",
        lambda events, checkpoint: journeys.maintain_sessions(
            events, sessions, checkpoint
        ),
        rows,
    )
    assert collect_sorted_rows(sessions.read()) == [
        ("u", timestamp_at(-1800), timestamp_at(1800), 3, 1.5)
    ]


def test_click_matches(spark, feed, output, expect, as_at_scale):
    matcher = journeys.ClickMatcher(spark, output)
    feed("ad_events", matcher.start)
    expect(matcher.matches(), journeys.stream_click_conversion_join)


def test_late_conversions_and_clicks_are_matched_across_midnight(spark, feed, output):
    events = [("click", -3600), ("conversion", 0), ("click", -1)]
    rows = [
        (n, None, "u", kind, "A", timestamp_at(second).timestamp(), 0.0)
        for n, (kind, second) in enumerate(events)
    ]
    matcher = journeys.ClickMatcher(spark, output)
    feed("ad_events", matcher.start, rows)
    assert collect_sorted_rows(matcher.matches()) == [
        (0, "u", "A", 1, 3600.0),
        (2, "u", "A", 1, 1.0),
    ]


def test_deduplication(spark, feed, output, expect):
    sink = Table(spark, output, schemas.EVENTS_SCHEMA)
    feed(
        "ad_events",
        lambda events, checkpoint: arrivals.deduplicate_events(
            events, sink, checkpoint
        ),
        in_order=True,
    )
    expect(arrivals.billable(sink.read()), arrivals.stream_dedup_events)


def test_new_users(spark, feed, output, expect, awkward_dir):
    def start_query(events, checkpoint):
        return arrivals.detect_new_users(events, known_users, new_users, checkpoint)

    known_users = arrivals.materialize_known_users(
        read_table(spark, awkward_dir, "ad_history")
    )
    new_users = Table(spark, output, arrivals.NEW_USERS_SCHEMA)
    feed("ad_events", start_query, in_order=True)
    expect(new_users.read(), arrivals.stream_new_users)


def test_frequency_cap(spark, feed, output, expect):
    def start_query(events, checkpoint):
        return arrivals.alert_on_frequency_cap(events, alerts, checkpoint)

    alerts = Table(spark, output, arrivals.CAP_ALERTS_SCHEMA)
    feed("ad_events", start_query, in_order=True)
    expect(alerts.read(), arrivals.stream_frequency_cap)


def test_budget_pacing(spark, feed, output, expect, awkward_dir):
    pacer = pacing.BudgetPacer(
        pacing.compute_daily_budgets(read_table(spark, awkward_dir, "product_budgets")),
        output,
    )
    feed("ad_events", pacer.start, in_order=True)
    assert pacer.alerts.read().count() > 5
    expect(pacer.alerts.read(), pacing.stream_budget_pacing)


def test_lookups(spark, feed, output, expect, awkward_dir):
    cells = read_table(spark, awkward_dir, "store_cells")
    responses = Table(spark, output, RESPONSES_SCHEMA)
    feed(
        "profile_requests",
        lambda requests, checkpoint: serving.serve_static_store(
            requests, cells, responses, checkpoint
        ),
    )
    expect(
        serving.summarize_responses(responses.read()), serving.stream_profile_lookups
    )


def test_click_scores(spark, feed, output, awkward_dir, tmp_path):
    model_path = f"{tmp_path}/model"
    scores = Table(spark, output, scoring.CLICK_SCORES_SCHEMA)
    scoring.train_conversion_model(
        read_table(spark, awkward_dir, "ad_history"), model_path
    )
    feed(
        "ad_events",
        lambda events, checkpoint: scoring.score_clicks(
            events, model_path, scores, checkpoint
        ),
    )
    assert_same_result(
        scores.read(), scoring.stream_conversion_scoring(spark, awkward_dir).toArrow()
    )


def test_lookups_during_ingestion_read_consistent_snapshots(
    spark, awkward_dir, output, tmp_path
):
    store = KeyedStore(spark, output)
    store.attach(table_path(awkward_dir, "store_cells"))
    messages, requests = (
        read_table(spark, awkward_dir, name)
        for name in ("ad_messages", "profile_requests")
    )
    responses = collect_sorted_rows(
        serving.serve_while_ingesting(
            messages, requests, output, str(tmp_path), NUM_BATCHES
        )
    )
    assert [row[0] for row in responses] == [
        row[0] for row in collect_sorted_rows(requests)
    ]

    versions = {row[-1] for row in responses}
    assert len(versions) > 1
    for version in versions:
        cells = store.read(Snapshot(folders=store.snapshot().folders[:version]))
        expected = {
            row[0]: row for row in collect_sorted_rows(lookup_profiles(requests, cells))
        }
        assert all(
            row[:-1] == expected[row[0]] for row in responses if row[-1] == version
        )
