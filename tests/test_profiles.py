"""Test profile lookups on a small example store with a row key collision, a late event and a duplicate."""

import json

import pytest

from adtrail import schemas
from adtrail.operators.cells import to_cells, to_keyed_rows, with_row_key
from adtrail.operators.profiles import (
    lookup_profiles,
    scan_from,
    scan_user,
    get_user_profile,
)
from adtrail.plans.profiles.export import write_profile_export
from tests.support import MONDAY, frame, collect_sorted_rows

# Product IDs are 1-based list positions. Events 6 and 7 share a millisecond, 9 is late, and 11 duplicates 10's row key.
ARRIVALS = [
    ("user_100", second) for second in (0.0, 1.5, 2.25, 3.0, 4.0, 5.0001, 5.0009)
]
ARRIVALS += [
    ("user_101", 10.0),
    ("user_101", -10_000.0),
    ("user_103", 20.0),
    ("user_103", 20.0),
]

USER_103_PROFILE = {
    "user_id": "user_103",
    "event_count": 1,
    "recent_events": [
        {
            "row_key": "user_103#30803679980000",
            "event_type": "click",
            "product_id": "11",
            "revenue": "1.5",
        }
    ],
}


@pytest.fixture
def cells(spark):
    events = [
        (n, None, user, "click", str(n), 1.7e9 + second, 1.5)
        for n, (user, second) in enumerate(ARRIVALS, 1)
    ]
    return to_cells(
        to_keyed_rows(with_row_key(frame(spark, events, schemas.EVENTS_SCHEMA)))
    )


def get_arrival_indices(page) -> list[int]:
    return [
        int(product)
        for _, product in collect_sorted_rows(page.select("position", "product_id"))
    ]


@pytest.mark.parametrize(
    ("user", "own", "from_start_key"),
    [
        ("user_100", [7, 5, 4, 3, 2], [7, 5, 4, 3, 2]),
        ("user_101", [8, 9], [8, 9, 11]),
        ("user_102", [], [11]),
        ("user_10", [], [7, 5, 4, 3, 2]),
        ("user_999", [], []),
    ],
)
def test_only_range_scan_crosses_user_boundaries(cells, user, own, from_start_key):
    assert get_arrival_indices(scan_user(cells, user)) == own
    assert get_arrival_indices(scan_from(cells, f"{user}#")) == from_start_key


@pytest.mark.parametrize("user", [None, ""])
def test_scan_user_requires_user_id(cells, user):
    with pytest.raises(ValueError, match="user_id is required"):
        scan_user(cells, user)


def test_get_user_profile_returns_json_or_none(cells):
    assert json.loads(get_user_profile(cells, "user_103")) == USER_103_PROFILE
    assert get_user_profile(cells, "user_102") is None


def test_lookup_returns_status_and_body_for_every_request(spark, cells):
    users = ["user_103", "user_100", "user_10", " ", "", None]
    requests = frame(
        spark,
        [(i, user, MONDAY) for i, user in enumerate(users)],
        schemas.REQUESTS_SCHEMA,
    )
    responses = collect_sorted_rows(lookup_profiles(requests, cells, limit=2))
    assert [row[2:4] for row in responses] == [
        (200, 1),
        (200, 2),
        (404, None),
        (404, None),
        (400, None),
        (400, None),
    ]
    bodies = [json.loads(row[-1]) for row in responses]
    assert bodies[0] == USER_103_PROFILE and all(
        list(body) == ["error"] for body in bodies[2:]
    )


def test_export_overwrites_previous_export(spark, cells, tmp_path):
    write_profile_export(cells, str(tmp_path))
    export = write_profile_export(cells.filter("user_id = 'user_103'"), str(tmp_path))
    assert [
        json.loads(line)
        for (line,) in collect_sorted_rows(spark.read.text(export.locations()))
    ] == [USER_103_PROFILE]
