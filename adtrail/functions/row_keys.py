"""Row keys for the keyed store: ``<user>#<milliseconds until the year 3000>``.

The reverse timestamp sorts a user's latest event first, so the most recent event has the smallest row key. The suffix
is not zero-padded. Clients that send milliseconds instead of seconds get a negative suffix, which sorts first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.numbers import truncating_div
from adtrail.schemas import NULL_TEXT

SEPARATOR = "#"

# 3000-01-01 00:00 UTC in epoch milliseconds.
HORIZON_MS = 32_503_680_000_000

_BIGINT_END = 2**63


def key_user_id(user_id: Column) -> Column:
    """Return the user ID used in row keys, substituting ``NULL_TEXT`` for null."""
    return F.coalesce(user_id, F.lit(NULL_TEXT))


def key_prefix(user_id: Column) -> Column:
    """Return the prefix shared by all of a user's row keys."""
    return F.concat(user_id, F.lit(SEPARATOR))


def reverse_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a reverse timestamp, or vice versa; null on 64-bit overflow."""
    return F.try_subtract(F.lit(HORIZON_MS), millis)


def key_from_millis(user_id: Column, millis: Column) -> Column:
    """Build a row key from integer epoch milliseconds."""
    return _build_row_key(user_id, reverse_millis(millis))


def key_from_timestamp(user_id: Column, timestamp: Column) -> Column:
    """Build a row key from a timestamp, truncated toward zero to milliseconds."""
    return key_from_millis(user_id, truncating_div(F.unix_micros(timestamp), 1000))


def key_from_seconds(user_id: Column, seconds: Column) -> Column:
    """Build a row key from client-supplied epoch seconds; null if they are not finite or the suffix overflows 64 bits.

    Seconds are multiplied by 1000 in double precision and truncated toward zero, so 1.001 s becomes 1000 ms.
    """
    millis = seconds * 1000.0
    # Milliseconds slightly above the bigint maximum still produce a suffix that is in range.
    overflow_suffix = F.try_subtract(
        F.lit(HORIZON_MS - _BIGINT_END),
        (millis - float(_BIGINT_END)).try_cast("bigint"),
    )
    suffix = F.when(
        millis < float(_BIGINT_END), reverse_millis(millis.try_cast("bigint"))
    ).otherwise(overflow_suffix)
    return _build_row_key(user_id, suffix)


def key_millis(row_key: Column) -> Column:
    """Decode epoch milliseconds from the integer after a row key's last separator; null if there is none."""
    return reverse_millis(
        F.regexp_extract(row_key, rf"{SEPARATOR}(-?[0-9]+)\z", 1).try_cast("bigint")
    )


def _build_row_key(user_id: Column, suffix: Column) -> Column:
    return F.concat(key_prefix(key_user_id(user_id)), suffix.cast("string"))
