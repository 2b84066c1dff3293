"""UTC dates and fixed-width time buckets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers exactly, even when they exceed the precision of a double."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def time_bucket(timestamp: Column, width_micros: Column | int) -> Column:
    """Return the index of the time bucket containing `timestamp`, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), width_micros)


def time_bucket_start(bucket: Column, width_micros: Column | int) -> Column:
    return timestamp_micros(bucket * width_micros)


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add elapsed hours, unaffected by daylight saving time transitions."""
    return timestamp_micros(unix_micros(timestamp) + lit(hours).cast("long") * HOUR)
