"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    make_dt_interval,
    timestamp_add,
    unix_micros,
)

from musterroll.schemas import TIME

_EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Build a timestamp literal; a plain date is interpreted as midnight."""
    return lit(value.isoformat()).cast(TIME)


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant, such as a file modification time, to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), timestamp_literal(_EPOCH))


def interval_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    seconds = duration.seconds + duration.microseconds / 1e6
    return make_dt_interval(days=lit(duration.days), secs=lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the fixed-width bucket index of ``timestamp``; it is non-decreasing over time."""
    return floor(
        (timestamp - timestamp_literal(_EPOCH)).cast("long") / width.total_seconds()
    )
