"""Date and duration helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the precision of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add exactly ``duration`` to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds elapsed from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / DAY.total_seconds())
    return date_from_unix_date(epoch_days.cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")
