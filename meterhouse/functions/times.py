"""Timestamp parsing and bucketing.

These helpers use epoch arithmetic instead of Spark's calendar functions, so results are
in UTC regardless of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Validate with regexes because Spark's casts accept formats that devices must not send (a bare year, zone names).
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?"


def parse_event_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp (`T` or space separator), defaulting to UTC. Returns null if invalid."""
    text = trim(text)
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(
        text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"),
        text_with_offset.try_cast("timestamp"),
    )


def parse_date(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd` date, ignoring surrounding spaces. Returns null if invalid."""
    text = trim(text)
    return when(text.rlike(rf"{_DATE_PATTERN}\z"), text.try_cast("date"))


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the epoch-based index of the bucket containing `time`. `width` must be a whole number of seconds."""
    return floor(unix_seconds(time) / (width // SECOND))


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    return timestamp_seconds(bucket * (width // SECOND))


def hour_start(time: Column | str) -> Column:
    return time_bucket_start(time_bucket(time, HOUR), HOUR)


def day_bucket_to_date(day_bucket: Column) -> Column:
    """Convert a daily bucket index to a date."""
    return date_from_unix_date(day_bucket.cast("int"))


def utc_date(time: Column | str) -> Column:
    return day_bucket_to_date(time_bucket(time, DAY))


def utc_week(time: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return trunc(utc_date(time), "week")


def hour_of_day(time: Column | str) -> Column:
    return pmod(time_bucket(time, HOUR), lit(24)).cast("int")
