"""Shared preprocessing for the analyses: event time normalization and user-product interactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from adtrail.functions import clock
from adtrail.functions.measures import is_event_type
from adtrail.operators.timeline import RunningAggregate, Timeline
from adtrail.schemas import CLICK

USER_PRODUCT = ("user_id", "product_id")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def with_event_time(events: DataFrame, *required_columns: str) -> DataFrame:
    """Add the event time as epoch microseconds ``at``, dropping rows where it or a required column is null.

    ``event_timestamp`` may be a timestamp from the history table or epoch seconds from a producer.
    """
    event_time = F.col("event_timestamp")
    if not isinstance(events.schema["event_timestamp"].dataType, TimestampType):
        event_time = clock.from_epoch_seconds(event_time)
    return filter_not_null(
        events.withColumn("at", F.unix_micros(event_time)), "at", *required_columns
    )


def event_type_flags(*event_types: str) -> list[Column]:
    """Return one boolean aggregate per event type, named after it, that is true if the group contains that type."""
    return [_has_event_type(name).alias(name) for name in event_types]


def _has_event_type(event_type: str) -> Column:
    return F.bool_or(is_event_type(event_type))


def build_interaction_timeline(
    history: DataFrame, event_types: Sequence[str], **measures: RunningAggregate
) -> DataFrame:
    """Build a timeline of the given event types for each user and product.

    The result has one row per user, product and timestamp ``at``, even if events are duplicated. It contains a boolean
    flag for each event type and the running ``measures``, which may reference those flags.
    """
    events = with_event_time(history, *USER_PRODUCT).filter(is_event_type(*event_types))
    timeline = Timeline(events, USER_PRODUCT, ["at"])
    event_flags = timeline.merge_positions(
        events, **{name: _has_event_type(name) for name in event_types}
    )
    return timeline.running(event_flags, **measures)


def event_time_for_type(event_type: str) -> Column:
    """Return ``at`` for timeline rows flagged with ``event_type``, and null otherwise."""
    return F.when(F.col(event_type), F.col("at"))


def get_click_edges(history: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, product_id)`` pairs with a click."""
    return (
        filter_not_null(history, *USER_PRODUCT)
        .filter(is_event_type(CLICK))
        .select(*USER_PRODUCT)
        .distinct()
    )
