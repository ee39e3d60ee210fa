"""Event-time helpers. Calendar units are computed arithmetically in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.binding import bind
from adtrail.functions.numbers import floor_div

# Durations in microseconds, the unit of every ``at`` column.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch seconds at the start of years 1 and 10000.
MIN_EPOCH_SECOND = -62_135_596_800
END_EPOCH_SECOND = 253_402_300_800

# Capture groups: year, month, day, hour, minute, second, fraction, offset.
_ISO_DATE_TIME = r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d{1,6})\d*)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to microseconds; null for NaN or outside years 1 to 9999."""
    micros = seconds * float(SECOND)
    truncated = micros.try_cast("bigint")
    # Doubling the remainder rounds half away from zero and avoids the decimal conversion in F.round.
    rounded = truncated + ((micros - truncated) * 2).try_cast("bigint")
    return F.when(
        (seconds >= MIN_EPOCH_SECOND) & (seconds < END_EPOCH_SECOND),
        F.timestamp_micros(rounded),
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert integer epoch milliseconds to a timestamp; null outside years 1 to 9999."""
    return F.timestamp_millis(
        F.when(
            (millis >= MIN_EPOCH_SECOND * 1000) & (millis < END_EPOCH_SECOND * 1000),
            millis,
        )
    )


def from_iso_text(text: Column) -> Column:
    """Parse an ISO-8601 datetime string as a timestamp, assuming UTC if it has no offset; null for invalid input."""
    return F.when(text.rlike(_ISO_DATE_TIME), bind(text, _parse_iso_timestamp))


def _parse_iso_timestamp(text: Column) -> Column:
    second = F.lpad(F.regexp_extract(text, _ISO_DATE_TIME, 6), 2, "0")
    fraction = F.rpad(F.regexp_extract(text, _ISO_DATE_TIME, 7), 6, "0")
    offset = F.regexp_replace(F.regexp_extract(text, _ISO_DATE_TIME, 8), r"\A\z", "Z")
    minute_prefix = F.regexp_replace(text, _ISO_DATE_TIME, "$1-$2-$3T$4:$5:")
    timestamp = F.concat(minute_prefix, second, F.lit("."), fraction, offset).try_cast(
        "timestamp"
    )
    return F.when(
        F.unix_seconds(timestamp).between(MIN_EPOCH_SECOND, END_EPOCH_SECOND - 1),
        timestamp,
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_micros(F.unix_micros(timestamp))


def date_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(micros, DAY).cast("int"))


def period_start(timestamp: Column, period_micros: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period of ``period_micros`` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
