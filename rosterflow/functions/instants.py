"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.numbers import floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000

_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_UTC_OFFSET_PATTERN}\z"
)
# Match a calendar date and a time at any precision. Each must use either all of its separators or none.
_DATE_PATTERN = r"(\d{4})(?!\d\d(?:-|\z)|-\d{3})(?:-?(\d\d)(?:-?(\d\d)|\z)|\z)"
_TIME_PATTERN = r"(\d\d)(?!\d\d:|:\d{3})(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
_ISO_8601_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)?\z"
)


def period_index(instant: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the epoch and ``instant``."""
    return floor_div(F.unix_seconds(instant), period_seconds)


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(index * period_seconds)


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the UTC month containing ``instant``."""
    return F.trunc(utc_date(instant), "month")


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` as a UTC datetime."""
    return datetime.combine(day, time(), timezone.utc)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1000)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null if the value is out of range."""
    return F.when(
        seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 calendar date and time, assuming UTC if it has no offset. Return null for other input.

    Supports the basic and extended formats at any precision, with a decimal point or comma. A plain cast
    handles only some of these, uses the session time zone, and assigns today's date to time-only values.
    """
    normalized = F.regexp_replace(text, _ISO_8601_PATTERN, "$1-$2-$3T$4:$5:$6.$7\\0$8")
    for pattern, replacement in [
        (r"-(?=[-T])", "-01"),
        (r"[T:](?=[:.])", "$0\\00"),
        (r"\.\d+\z", "$0Z"),
    ]:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return (
        F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_8601_PATTERN), normalized)
        .try_cast("timestamp")
    )
