"""Aggregate expressions for ad reports. Event types are matched exactly, so ``Click`` does not count as ``click``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.numbers import finite_or_null
from adtrail.schemas import EVENT_TYPES


def is_event_type(*event_types: str) -> Column:
    """Return whether ``event_type`` is one of the given types."""
    return F.col("event_type").isin(*event_types)


def revenue_or_zero() -> Column:
    """Return ``revenue`` with null, NaN and infinite values replaced by 0."""
    return F.coalesce(finite_or_null(F.col("revenue")), F.lit(0.0))


def event_count() -> Column:
    """Count the rows in a group, aliased as ``events``."""
    return F.count("*").alias("events")


def event_type_counts(*event_types: str) -> list[Column]:
    """Return a count aggregate per given event type, defaulting to ``impressions``, ``clicks`` and ``conversions``."""
    return [
        F.count_if(is_event_type(name)).alias(f"{name}s")
        for name in event_types or EVENT_TYPES
    ]


def revenue_sum() -> Column:
    """Sum the revenue of a group, aliased as ``revenue``."""
    return F.sum(revenue_or_zero()).alias("revenue")


def sum_columns(*column_names: str) -> list[Column]:
    """Return a sum aggregate per column, keeping its name and defaulting to 0 for empty or all-null input."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in column_names]
