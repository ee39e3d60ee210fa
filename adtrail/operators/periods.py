"""Prune table scans to the time ranges around a batch of events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions import clock
from adtrail.functions.numbers import floor_div

# Pruning is skipped for batches with events on more distinct days than this.
MAX_LISTED_DAYS = 100


def time_overlap_condition(
    events: DataFrame, start: Column, end: Column, margin: int
) -> Column:
    """Build a predicate for stored rows whose time range, ``start`` to ``end``, is near the given events.

    It matches at least the rows within ``margin`` microseconds of an event's ``at``. It only compares against literals,
    so it is pushed down to the file scan and the cost of a batch doesn't grow with the age of the table.
    """
    days = (
        events.select(floor_div(F.col("at"), clock.DAY).alias("day"))
        .distinct()
        .take(MAX_LISTED_DAYS + 1)
    )
    if len(days) > MAX_LISTED_DAYS:
        return F.lit(True)
    event_days = {row["day"] for row in days}
    range_starts, range_ends = (
        sorted(day for day in event_days if day + step not in event_days)
        for step in (-1, 1)
    )
    overlaps = F.lit(False)
    for first_day, last_day in zip(range_starts, range_ends):
        earliest = first_day * clock.DAY - margin
        latest = (last_day + 1) * clock.DAY + margin
        overlaps |= (end >= F.timestamp_micros(F.lit(earliest))) & (
            start <= F.timestamp_micros(F.lit(latest))
        )
    return overlaps
