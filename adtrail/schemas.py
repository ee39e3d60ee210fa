"""Schemas and constants shared by all jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IMPRESSION = "impression"
CLICK = "click"
CONVERSION = "conversion"
EVENT_TYPES = (IMPRESSION, CLICK, CONVERSION)

# Minimum and maximum valid revenue for a click. Other event types generate no revenue.
CLICK_REVENUE_RANGE = (0.01, 1.50)

# Keys of an event's JSON object, in the order in which producers write them.
WIRE_FIELDS = (
    "event_id",
    "user_id",
    "event_type",
    "product_id",
    "event_timestamp",
    "revenue",
)

# Column families of the keyed store.
EVENT_FAMILY = "event_data"
TOTALS_FAMILY = "profile_agg"

# Qualifiers written for each event, with the default value stored when the field is missing.
CELL_DEFAULTS = {"event_type": "", "product_id": "", "revenue": "0.0"}
EVENT_QUALIFIERS = tuple(CELL_DEFAULTS)

# Sentinel for a JSON null in the keyed store, also used as the user id of anonymous events.
NULL_TEXT = "None"


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MESSAGES_SCHEMA = _columns(
    seq=LongType(), publish_ts=TimestampType(), payload=BinaryType()
)

EVENTS_SCHEMA = _columns(
    seq=LongType(),
    event_id=StringType(),
    user_id=StringType(),
    event_type=StringType(),
    product_id=StringType(),
    event_timestamp=DoubleType(),
    revenue=DoubleType(),
)

HISTORY_SCHEMA = _columns(
    user_id=StringType(),
    event_type=StringType(),
    product_id=StringType(),
    event_timestamp=TimestampType(),
    revenue=DoubleType(),
)

CELLS_SCHEMA = _columns(
    row_key=StringType(),
    user_id=StringType(),
    column_family=StringType(),
    qualifier=StringType(),
    cell_value=StringType(),
    cell_ts=TimestampType(),
    seq=LongType(),
)

REQUESTS_SCHEMA = _columns(
    request_id=LongType(), user_id=StringType(), request_ts=TimestampType()
)

BUDGETS_SCHEMA = _columns(
    budget_id=LongType(), product_id=StringType(), day=DateType(), budget=DoubleType()
)

QUARANTINE_SCHEMA = _columns(
    seq=LongType(), stage=StringType(), reason=StringType(), payload=BinaryType()
)
