"""Test reports on small inputs against hand-computed results."""

from datetime import date

import pytest

from adtrail import schemas
from adtrail.operators.profiles import lookup_profiles_as_of
from adtrail.plans.audiences.retargeting import (
    AUDIENCE_CHANGES_SCHEMA,
    export_audience_changes,
)
from adtrail.plans.fraud.billing import compute_billable_clicks
from adtrail.plans.journeys.attribution import compute_linear_attribution
from adtrail.plans.journeys.delays import compute_delay_curves
from adtrail.plans.journeys.response import (
    compute_click_rate_by_frequency,
    count_conversion_paths,
)
from adtrail.plans.models.evaluation import compute_classifier_metrics
from adtrail.sources.tables import Table
from tests.support import timestamp_at, frame, collect_sorted_rows

EVENT_TYPES = {"i": "impression", "c": "click", "$": "conversion"}
HOUR, DAY = 3600, 86_400


def make_history(spark, journeys: dict[str, str]):
    """Build a history from a map of "user product" to events, each an ``EVENT_TYPES`` code plus a time in seconds."""
    events = (
        (*key.split(), event)
        for key, journey in journeys.items()
        for event in journey.split()
    )
    rows = [
        (user, EVENT_TYPES[event[0]], product, timestamp_at(int(event[1:])), 0.5)
        for user, product, event in events
    ]
    return frame(spark, rows, schemas.HISTORY_SCHEMA)


def test_linear_attribution(spark):
    journeys = {
        "u A": f"i-1 i0 i0 c10 ${DAY}",
        "u B": f"c{DAY} ${DAY + 5} i{DAY + 6}",
        "v A": "$0 i1",
    }
    # The first conversion credits three touchpoints and the second credits two of those. The third is unattributed.
    assert collect_sorted_rows(
        compute_linear_attribution(make_history(spark, journeys))
    ) == [
        ("A", "click", 1, 1, pytest.approx(1 / 3 + 1 / 2)),
        ("A", "impression", 3, 1, pytest.approx(1 / 3)),
        ("B", "click", 1, 1, pytest.approx(1 / 3 + 1 / 2)),
        ("B", "impression", 1, 0, 0),
    ]


def test_click_rate_by_frequency(spark):
    # User u's click is attributed to the second exposure; v's is just inside the click window and w's just outside.
    journeys = {
        "u A": "i0 i0 i100 c100 c101 i900 i2000",
        "v A": "c-1 i0 c300",
        "w A": "i0 c301",
    }
    result_df = compute_click_rate_by_frequency(make_history(spark, journeys), top=3)
    assert collect_sorted_rows(result_df) == [
        ("A", 1, 3, 3, 1, 1 / 3),
        ("A", 2, 1, 1, 1, 1),
        ("A", 3, 2, 1, 0, 0),
    ]


def test_conversion_paths(spark):
    journeys = {"u A": "c1 i2 $3 c3 i3 $4 i5", "v A": "i1 i1 c2 $3", "v B": "c0 $9"}
    result_df = count_conversion_paths(make_history(spark, journeys), length=2)
    assert collect_sorted_rows(result_df) == [
        ("", 1, 1, 0, 0.25),
        ("click", 1, 1, 1, 0.25),
        ("impression>click", 2, 2, 3, 0.5),
    ]


def test_billable_clicks(spark):
    events = [
        ("u", "impression", 0, 0.0),
        ("u", "click", 1, 1.0),
        ("u", "click", 1, 1.0),
        ("u", "click", 2, 9.0),
    ]
    events += [
        ("v", "click", 1, 0.5),
        ("v", "impression", 2, 0.0),
        ("v", "click", 2, 0.25),
    ]
    rows = [
        (user, event_type, "A", timestamp_at(second), revenue)
        for user, event_type, second, revenue in events
    ]
    assert collect_sorted_rows(
        compute_billable_clicks(frame(spark, rows, schemas.HISTORY_SCHEMA))
    ) == [(date(2025, 3, 3), "A", 5, 1, 1, 1, 2, 11.75, 1.25)]


def test_point_in_time_profile_lookup(spark):
    writes = [("u#2", "first", 10), ("u#2", "corrected", 20), ("u#1", "newer", 30)]
    cells = [
        (key, "u", "event_data", "product_id", value, timestamp_at(ts), ts)
        for key, value, ts in writes
    ]
    requests = [(ts, "u", timestamp_at(ts)) for ts in (9, 10, 29, 30)] + [
        (99, "", timestamp_at(99))
    ]
    result_df = lookup_profiles_as_of(
        frame(spark, requests, schemas.REQUESTS_SCHEMA),
        frame(spark, cells, schemas.CELLS_SCHEMA),
    )
    assert collect_sorted_rows(result_df) == [
        (9, 404, None),
        (10, 200, [("u#2", None, "first", None)]),
        (29, 200, [("u#2", None, "corrected", None)]),
        (30, 200, [("u#1", None, "newer", None), ("u#2", None, "corrected", None)]),
        (99, 400, None),
    ]


def test_audience_changes_export_is_idempotent(spark, tmp_path):
    journeys = {
        "u A": f"c0 ${DAY} c{DAY + 1}",
        "v A": f"c0 ${2 * DAY}",
        "w A": "c5 $5",
        "x B": f"i{8 * DAY}",
    }
    for _ in range(2):
        export_audience_changes(make_history(spark, journeys), str(tmp_path))
    table = Table(spark, str(tmp_path), AUDIENCE_CHANGES_SCHEMA)
    assert collect_sorted_rows(table.read().select(*table.schema.names)) == [
        ("A", "u", date(2025, 3, 3), "added", 2),
        ("A", "u", date(2025, 3, 11), "expired", 0),
        ("A", "v", date(2025, 3, 3), "added", 2),
        ("A", "v", date(2025, 3, 5), "converted", 1),
    ]


def test_delay_curves(spark):
    # User w's click is right-censored after two hours, so it is no longer at risk when v converts in the sixth hour.
    journeys = {
        "u A": "$-5 c0 c9 $3599",
        "v A": f"c0 ${5 * HOUR}",
        "w A": f"c{8 * HOUR}",
        "x A": f"c0 ${10 * HOUR}",
    }
    result_df = compute_delay_curves(
        make_history(spark, journeys), until=timestamp_at(10 * HOUR)
    )
    assert collect_sorted_rows(result_df) == [
        ("A", 0, 4, 1, 0.25),
        ("A", 5, 2, 1, 0.625),
    ]


def test_auc_distinguishes_close_scores(spark):
    predictions = [
        (0.5, False),
        (0.5 + 1e-9, True),
        (0.5 + 1e-9, False),
        (0.5 + 2e-9, True),
    ]
    assert (
        compute_classifier_metrics(
            frame(spark, predictions, "probability double, hit boolean"), "hit"
        )["auc"]
        == 3.5 / 4
    )
