"""Test payload decoding, row keys and cell values against known cases and Python's JSON parser.

All corrupt payloads are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import clock
from adtrail.functions.numbers import format_float
from adtrail.functions.row_keys import HORIZON_MS
from adtrail.operators.messages import classify_messages, encode_events, parse_events
from adtrail.plans.messages.parsing import parse_with_schema_diff
from tests.awkward_tables import CORRUPT_PAYLOADS
from tests.support import frame, make_messages, collect_sorted_rows

PAYLOAD_TEMPLATE = '{"event_id": "e", "user_id": "u", "event_type": "t", "product_id": "P", "event_timestamp": %s, "revenue": %s}'

DECODE_CASES = [
    (
        '{"user_id":"u","event_timestamp":1,"revenue":1.50,"x":9}',
        "keyed",
        "u#32503679999000",
        "1.5",
    ),
    ('{"user_id":"u","event_timestamp":2}', "keyed", "u#32503679998000", "0.0"),
    (
        '{"user_id":"u","event_timestamp":3,"revenue":null}',
        "keyed",
        "u#32503679997000",
        "None",
    ),
    ('{"event_timestamp":4,"revenue":1}', "keyed", "None#32503679996000", "1"),
    ('{"user_id":7,"event_timestamp":1.001}', "keyed", "7#32503679999000", "0.0"),
    (
        '{"user_id":"a","user_id":"b","event_timestamp":5}',
        "keyed",
        "b#32503679995000",
        "0.0",
    ),
    (
        '{"user_id":"u","event_timestamp":6,"revenue":"abc"}',
        "keyed",
        "u#32503679994000",
        "abc",
    ),
    (
        '{"user_id":"u","event_timestamp":1700000000000}',
        "keyed",
        "u#-1667496320000000",
        "0.0",
    ),
    ("{}", "unkeyable", None, "0.0"),
    (
        '{"user_id":"u","event_timestamp":"2024-01-01T00:00:00Z"}',
        "unkeyable",
        None,
        "0.0",
    ),
    ('{"user_id":"u","event_timestamp":"17"}', "unkeyable", None, "0.0"),
    ('{"user_id":"u","event_timestamp":true}', "unkeyable", None, "0.0"),
    ('{"user_id":"u","event_timestamp":1.7e18}', "unkeyable", None, "0.0"),
]


def reference_decode(payload: bytes) -> tuple:
    """Return the expected outcome for a payload, plus its row key and cell values if it is keyed."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        event = json.loads(payload.decode(), parse_constant=reject_constant)
    except UnicodeDecodeError:
        return ("invalid_utf8",)
    except ValueError:
        return ("malformed_json",)
    if not isinstance(event, dict):
        return ("not_object",)
    seconds = event.get("event_timestamp")
    if type(seconds) not in (int, float) or not math.isfinite(seconds * 1000.0):
        return ("unkeyable",)
    suffix = HORIZON_MS - math.trunc(seconds * 1000.0)
    if suffix not in range(-(2**63), 2**63):
        return ("unkeyable",)
    fields = {"user_id": None, **schemas.CELL_DEFAULTS, **event}
    return (
        "keyed",
        f"{fields['user_id']}#{suffix}",
        *(str(fields[name]) for name in schemas.EVENT_QUALIFIERS),
    )


def assert_decoding_matches_reference(spark, payloads: list[bytes]) -> None:
    cell_columns = [f"{name}_cell" for name in schemas.EVENT_QUALIFIERS]
    actual = collect_sorted_rows(
        classify_messages(make_messages(spark, payloads)).select(
            "seq", "outcome", "row_key", *cell_columns
        )
    )
    for payload, row in zip(payloads, actual, strict=True):
        expected = reference_decode(payload)
        assert row[1 : len(expected) + 1] == expected, payload


def test_decodes_known_cases(spark):
    classified = classify_messages(
        make_messages(spark, [case[0] for case in DECODE_CASES])
    )
    actual = collect_sorted_rows(
        classified.select("seq", "outcome", "row_key", "revenue_cell")
    )
    assert [row[1:] for row in actual] == [case[1:] for case in DECODE_CASES]


def test_json_injection_cannot_escape_payload_wrapper(spark):
    injections = [
        '{},{"end":0}',
        '{},{"end":0}]}',
        '{}],"items":[{}',
        '{},{"\\u0065nd":0}]}',
    ]
    injections += ['{"end":0}', '{"a":"', "{},0]"]
    assert_decoding_matches_reference(
        spark,
        [*CORRUPT_PAYLOADS, *(text.encode() for text in injections), b"\xef\xbb\xbf{}"],
    )


def test_decodes_number_formats_in_canonical_payload(spark):
    numbers = [
        "0",
        "1",
        "01",
        "-1",
        "1.",
        ".5",
        "0.0",
        "0.00",
        "1.50",
        "0.0001",
        "0.00001",
        "999999.9999",
    ]
    numbers += [
        "1743401536.363507",
        "12345678.5",
        "0.1000000000000000055",
        "9999999999999.5",
    ]
    numbers += ["1e3", "1E9", "1.7E9", "1e999", "+1"]
    assert_decoding_matches_reference(
        spark,
        [
            (PAYLOAD_TEMPLATE % (ts, revenue)).encode()
            for ts in numbers
            for revenue in numbers
        ],
    )


def test_decodes_single_edit_mutations_of_canonical_payload(spark):
    canonical = (PAYLOAD_TEMPLATE % ("1743401536.5", "0.25")).encode()
    tokens = [
        b"",
        b" ",
        b"\n",
        b"\0",
        b'"',
        b"\\",
        b'\\"',
        b"\\\\",
        b",",
        b"}",
        b"0",
        b"$1",
        b"\xff",
        "é".encode(),
    ]
    mutations = {
        canonical[:i] + token + canonical[i + skip :]
        for i in range(len(canonical) + 1)
        for token in tokens
        for skip in (0, 1)
    }
    assert_decoding_matches_reference(spark, sorted(mutations))


SCALARS = st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=6)
OBJECTS = st.dictionaries(
    st.sampled_from([*schemas.WIRE_FIELDS, "end", " user_id"]), SCALARS, min_size=3
)


# Shrinking is disabled because every example runs a Spark job.
@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(events=st.lists(OBJECTS, min_size=20, max_size=40), escaped=st.booleans())
def test_decodes_objects_with_arbitrary_scalar_values(spark, events, escaped):
    assert_decoding_matches_reference(
        spark, [json.dumps(event, ensure_ascii=escaped).encode() for event in events]
    )


def test_long_values_are_not_truncated(spark):
    long_value = 'x"\\é' * 50_000
    payloads = [
        json.dumps({"product_id": long_value, "event_timestamp": 1}),
        (PAYLOAD_TEMPLATE % (1, 0.5)).replace("P", "P" * 200_000),
    ]
    assert_decoding_matches_reference(spark, [payload.encode() for payload in payloads])


def test_distinguishes_absent_fields_from_null_fields(spark):
    payload = '{"user_id": null, "revenue": 1, "Revenue": 2, "z": {"event_id": "inner"}, "z": 1}'
    parsed = parse_with_schema_diff(make_messages(spark, [payload])).select(
        "event_id", "absent_fields", "extra_fields"
    )
    assert collect_sorted_rows(parsed) == [
        (
            None,
            ["event_id", "event_timestamp", "event_type", "product_id"],
            ["Revenue", "z"],
        )
    ]


def test_encode_and_parse_round_trip(spark):
    texts = ["plain", None, "", " ", 'q"\\', "tab\t\n\0", "é🙂", "17", "null"]
    numbers = [
        0.0,
        None,
        1743401536.363507,
        -1.5,
        1e-7,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        0.0001,
    ]
    events = [(seq, *[text] * 4, *[numbers[seq]] * 2) for seq, text in enumerate(texts)]
    parsed = parse_events(encode_events(frame(spark, events, schemas.EVENTS_SCHEMA)))
    assert collect_sorted_rows(parsed.select(*schemas.EVENTS_SCHEMA.names)) == events


def test_format_float_matches_python_str(spark):
    rng = random.Random(5)
    values = [
        0.0,
        -0.0,
        1e-4,
        1e-5,
        1e7,
        1e15,
        1e16,
        2e23,
        -2.028815210431239e16,
        5e-324,
    ]
    values += [math.nan, math.inf, -math.inf]
    values += [
        float(f"{rng.uniform(-10, 10):.4f}e{exponent}")
        for exponent in range(-12, 16)
        for _ in range(10)
    ]
    formatted = frame(spark, list(enumerate(values)), "id int, value double").select(
        "id", format_float(F.col("value"))
    )
    assert [text for _, text in collect_sorted_rows(formatted)] == list(
        map(str, values)
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2025-03-03T10:00:00", datetime(2025, 3, 3, 10, tzinfo=UTC)),
        ("2025-03-03 10:00:00.25+02:00", datetime(2025, 3, 3, 8, 0, 0, 250_000, UTC)),
        ("20250303T1000Z", datetime(2025, 3, 3, 10, tzinfo=UTC)),
        ("2025-02-30T00:00:00Z", None),
        ("0001-01-01T00:00:00+01:00", None),
        ("2025", None),
    ],
)
def test_iso_timestamp_defaults_to_utc_without_offset(spark, text, expected):
    assert collect_sorted_rows(
        spark.range(1).select(clock.from_iso_text(F.lit(text)))
    ) == [(expected,)]
