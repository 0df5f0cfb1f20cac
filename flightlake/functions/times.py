"""Date, local time and timestamp functions. All are independent of the session time zone.

A local date-time is represented as *local seconds*: seconds since 1970-01-01 00:00 in the same local time. This
makes subtraction exact and grouping cheap.
"""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    make_date,
    pmod,
    sequence,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from flightlake.functions import ColumnOrName, as_column
from flightlake.functions.numbers import extract_number

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MINUTES_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_MINUTE

# Capture groups: days, hours, minutes and seconds. Years and months have no fixed length and must be zero.
_DURATION_PATTERN = r"^P(?=.*\d)(?:0Y)?(?:0M)?(?:(\d{1,9})D)?(?:T(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})(?:\.0+)?S)?)?\z"


def is_time_of_day(text: ColumnOrName) -> Column:
    """Check whether a string is a valid ``HH:mm:ss`` time from 00:00:00 to 23:59:59."""
    text = as_column(text)
    return text.rlike(r"^\d\d:[0-5]\d:[0-5]\d\z") & (text < "24")


def _parse_two_digits(text: ColumnOrName, position: int) -> Column:
    return substring(text, position, 2).try_cast("int")


def parse_minute_of_day(text: ColumnOrName) -> Column:
    """Parse a strict ``HH:mm`` string into minutes since midnight. Return null for any other input."""
    is_valid_time = as_column(text).rlike(r"^([01]\d|2[0-3]):[0-5]\d\z")
    return when(
        is_valid_time, _parse_two_digits(text, 1) * 60 + _parse_two_digits(text, 4)
    )


def time_of_day_diff_minutes(
    later: ColumnOrName, earlier: ColumnOrName, lowest: int
) -> Column:
    """Return the minutes between two times of day, wrapped into the range ``[lowest, lowest + 1440)``."""
    return (
        pmod(as_column(later) - as_column(earlier) - lowest, MINUTES_PER_DAY) + lowest
    ).cast("int")


def to_local_seconds(day: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine a date and an ``HH:mm:ss`` string into local seconds. Return null if either is invalid."""
    second_of_day = (
        _parse_two_digits(time, 1) * SECONDS_PER_HOUR
        + _parse_two_digits(time, 4) * SECONDS_PER_MINUTE
        + _parse_two_digits(time, 7)
    )
    return when(
        is_time_of_day(time),
        unix_date(day).cast("bigint") * SECONDS_PER_DAY + second_of_day,
    )


def local_seconds_to_timestamp_ntz(seconds: ColumnOrName) -> Column:
    """Convert local seconds to a timestamp without time zone."""
    return lit("1970-01-01").cast("timestamp_ntz") + as_column(seconds).cast(
        "interval second"
    )


def seconds_to_date(seconds: ColumnOrName) -> Column:
    return date_from_unix_date(floor(as_column(seconds) / SECONDS_PER_DAY).cast("int"))


def local_seconds_to_utc(seconds: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert local seconds in ``zone`` to a UTC timestamp.

    Nonexistent or ambiguous local times, such as at a DST transition, use the offset in effect before the transition.
    """
    return to_utc_timestamp(timestamp_seconds(seconds), as_column(zone))


def utc_date(timestamp: ColumnOrName) -> Column:
    return seconds_to_date(unix_seconds(timestamp))


def local_date(timestamp: ColumnOrName, zone: ColumnOrName) -> Column:
    return utc_date(from_utc_timestamp(timestamp, as_column(zone)))


def ceil_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds, rounding up."""
    return unix_seconds(
        timestamp_micros(unix_micros(timestamp) + (MICROS_PER_SECOND - 1))
    )


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the time bucket that contains the timestamp, for buckets ``seconds`` wide."""
    return floor(unix_seconds(timestamp) / seconds)


def add_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, fractional number of minutes from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / (
        SECONDS_PER_MINUTE * MICROS_PER_SECOND
    )


def parse_duration_seconds(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 duration such as ``PT1H5M`` into whole seconds. Return null for any other input."""
    units = enumerate((SECONDS_PER_DAY, SECONDS_PER_HOUR, SECONDS_PER_MINUTE, 1), 1)
    components = (
        zeroifnull(extract_number(text, _DURATION_PATTERN, group)) * unit
        for group, unit in units
    )
    return when(as_column(text).rlike(_DURATION_PATTERN), sum(components))


def date_range(start: date, days: int) -> Column:
    """Return an array of ``days`` consecutive dates, or an empty array if ``days`` is not positive."""
    offsets = F.slice(sequence(lit(0), lit(days)), 1, max(days, 0))
    return transform(offsets, lambda offset: date_add(lit(start), offset))


def iso_date(day: ColumnOrName) -> Column:
    return as_column(day).cast("string")


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Map a calendar month to a sequential index, so that month arithmetic is integer arithmetic."""
    return as_column(year).cast("bigint") * 12 + as_column(month) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    index = as_column(index)
    return make_date(floor(index / 12), pmod(index, 12) + 1, lit(1))


@cache
def _list_timezone_names() -> list[str]:
    java = SparkSession.active()._jvm.java
    jvm_zones = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    # The JVM resolves a few IANA names without listing them, and lists some that IANA has dropped.
    unlisted_zones = {"EST", "GMT+0", "GMT-0", "HST", "MST"}
    return sorted(
        unlisted_zones | {name for name in jvm_zones if not name.startswith("SystemV/")}
    )


def valid_timezone_or_null(column: str) -> Column:
    """Return the column's value if it is an IANA time zone name, otherwise null. Spark raises on unknown zones."""
    quoted_names = ", ".join(f"'{name}'" for name in _list_timezone_names())
    return expr(f"CASE WHEN `{column}` IN ({quoted_names}) THEN `{column}` END")
