"""Timestamp arithmetic with microsecond precision, in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
)

MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole ``seconds``-long buckets between the Unix epoch and the timestamp."""
    return floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def time_bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate the timestamp to the start of its ``seconds``-long bucket."""
    return timestamp_seconds(time_bucket_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp as ISO 8601 UTC with milliseconds. ``date_format`` would use the session time zone."""
    units = ((HOUR, 24), (MINUTE, 60), (1, 60))
    time_parts = [
        pmod(time_bucket_index(timestamp, seconds), lit(modulus))
        for seconds, modulus in units
    ]
    millis = pmod(unix_millis(timestamp), lit(1000))
    return format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        utc_date(timestamp).cast("string"),
        *time_parts,
        millis,
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to the timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractions; negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
