"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tillflow.functions.numbers import floor_divide

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp`` as elapsed time, unaffected by local clock changes such as DST."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def interval_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned interval of length ``duration`` that contains ``timestamp``."""
    return floor_divide(unix_micros(timestamp), to_micros(duration))


def interval_start(timestamp: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(interval_index(timestamp, duration) * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(interval_index(timestamp, HOUR), lit(24)).cast("int")
