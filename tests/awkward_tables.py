"""Small edge-case tables covering ties, boundary values, nulls and hot keys.

All ids and corrupt payloads are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq

from adtrail.sources.datasets import SCHEMAS, table_path
from tests.support import timestamp_at, arrow_table

USERS = ["user_1"] * 8 + [None, "", " ", "None", "a", "A", "a#b", "a b"]
USERS += ["é", "🙂", "ｚ", 'q"\\', "user_10", "user_2\n"]
PRODUCTS = ["PROD-A"] * 5 + [
    None,
    "",
    "prod-a",
    "🙂",
    "ｚ",
    *(f"PROD-{letter}" for letter in "BCDEFGHIJ"),
]
EVENT_TYPES = (
    ["impression"] * 5 + ["click"] * 5 + ["conversion"] * 2 + [None, "", "Click"]
)
REVENUES = [
    0.0,
    0.0,
    0.01,
    0.25,
    1.5,
    1.5001,
    0.0001,
    -0.75,
    120.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]

# Offsets in seconds that match the time thresholds used by the jobs.
BOUNDARIES = [0, 0, 0, 1, 60, 300, 900, 1800, 3600, 86_400, 3 * 86_400, 7 * 86_400]

CORRUPT_PAYLOADS = [
    b"",
    b" ",
    b"\xff",
    b'{"user_id": "us\xe9r"}',
    b"null",
    b"42",
    b'"{}"',
    b"[{}]",
    b"{},{}",
    b"{}{}",
    b"{}]",
    b"{} x",
    b'{"a": 1,}',
    b"{'a': 1}",
    b'{"revenue": NaN}',
    b'{"user_id": "u"',
    b'{"user_id": "line\nbreak"}',
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        return timestamp_at(
            rng.choice(BOUNDARIES),
            days=rng.randrange(4),
            microseconds=rng.choice([0, 0, 0, 1, -1, 1000]),
        )

    def random_client_timestamp() -> datetime | None:
        edge_cases = [
            None,
            datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC),
            datetime(2035, 1, 1, tzinfo=UTC),
        ]
        return rng.choice(edge_cases) if rng.random() < 0.05 else random_timestamp()

    def random_epoch_seconds() -> float | None:
        edge_cases = [
            None,
            math.nan,
            math.inf,
            -1.0005,
            0.0,
            1.001,
            1.741e12,
            1.741e18,
            253_402_300_800.0,
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.1
            else random_timestamp().timestamp()
        )

    def random_event() -> tuple:
        event_id = rng.choice(
            [None, "", "busy", "busy", *(f"e{rng.randrange(300)}" for _ in range(6))]
        )
        user = rng.choice([*USERS, "newcomer", "Newcomer"])
        return (
            event_id,
            user,
            rng.choice(EVENT_TYPES),
            rng.choice(PRODUCTS),
            random_epoch_seconds(),
            rng.choice(REVENUES),
        )

    def random_payload() -> bytes:
        if rng.random() < 0.08:
            return rng.choice(CORRUPT_PAYLOADS)
        values = [
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in random_event()
        ]
        fields = [
            pair
            for pair in zip(SCHEMAS["ad_events"].names[1:], values)
            if rng.random() < 0.93
        ]
        timestamps = [
            "2025-03-03T10:00:00.25Z",
            "2025-03-03T10:00:00",
            "2025-03-03T10:00:00-05:30",
            "2025-02-30T00:00:00Z",
        ]
        timestamps += [
            "1741000000.9999",
            "1741000000123",
            "soon",
            True,
            1_741_000_000_123_456_789,
            10**11,
            [1],
        ]
        extra_fields = [
            ("user_id", 7),
            ("event_id", 5),
            ("revenue", "1.07"),
            ("revenue", "n/a"),
            ("revenue", 1),
        ]
        extra_fields += [
            ("User_Id", "x"),
            ("context", {"user_id": "inner"}),
            ("", None),
            ("é", []),
            ("end", 0),
        ]
        fields += rng.sample(
            extra_fields + [("event_timestamp", ts) for ts in timestamps],
            rng.choice([0, 0, 1, 3]),
        )
        rng.shuffle(fields)
        ensure_ascii = rng.random() < 0.5
        separator = rng.choice([":", ": ", " :\r\n"])
        json_fields = (
            separator.join(json.dumps(part, ensure_ascii=ensure_ascii) for part in pair)
            for pair in fields
        )
        return f" {{{','.join(json_fields)}}}\n".encode()

    def random_cells(seq: int) -> list[tuple]:
        user = rng.choice([user for user in USERS if user not in (None, "A")])
        cell_ts = random_timestamp()
        clock_skew_ms = rng.choice(
            [0, 300_000, 300_001, -365 * 86_400_000, -365 * 86_400_000 - 1]
        )
        suffix = 32_503_680_000_000 - int(cell_ts.timestamp() * 1000) - clock_skew_ms
        suffix = rng.choice(
            [suffix] * 8 + [30_762_720_000_000] * 4 + [-rng.randrange(3), "x", "1" * 19]
        )
        cells = [
            ("event_data", "event_type", rng.choice(EVENT_TYPES)),
            ("event_data", "product_id", rng.choice(PRODUCTS)),
        ]
        cells += [("event_data", "revenue", rng.choice([*REVENUES, "1", "1.0", "n/a"]))]
        cells += [("profile_agg", rng.choice(["revenue", "channel"]), "remark")] * (
            rng.random() < 0.1
        )
        sampled = [cell for cell in cells if rng.random() < 0.85] * rng.choice(
            [1, 1, 1, 2]
        )
        return [
            (f"{user}#{suffix}", user, family, name, str(value), cell_ts, seq)
            for family, name, value in sampled
        ]

    history = [
        (
            rng.choice(USERS),
            rng.choice(EVENT_TYPES),
            rng.choice(PRODUCTS),
            random_client_timestamp(),
            rng.choice(REVENUES),
        )
        for _ in range(1500)
    ]
    tables = {
        "ad_history": history + rng.choices(history, k=200),
        "ad_events": [(3 * seq - 50, *random_event()) for seq in range(900)],
        "ad_messages": [
            (3 * seq - 50, random_timestamp(), random_payload()) for seq in range(900)
        ],
        "store_cells": [cell for seq in range(300) for cell in random_cells(seq)],
        "profile_requests": [
            (seq - 5, rng.choice([*USERS, "user_", "zz", "🚀"]), random_timestamp())
            for seq in range(200)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    days = [None, *(timestamp_at(days=day).date() for day in range(5))]
    tables["product_budgets"] = [
        (n, *map(rng.choice, (PRODUCTS, days, REVENUES))) for n in range(90)
    ]
    return tables
