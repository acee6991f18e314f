"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_interval(days: Column | int) -> Column:
    """Return an interval of whole days."""
    return F.make_dt_interval(F.lit(days))


def month_end(timestamp: Column) -> Column:
    """Return the last day of the month, preserving the time of day."""
    return timestamp + day_interval(F.datediff(F.last_day(timestamp), timestamp))


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def hour_number(timestamp_col: str) -> Column:
    """Return the number of whole wall-clock hours since 1970-01-01."""
    return F.unix_date(F.col(timestamp_col).cast("date")).cast("bigint") * 24 + F.hour(
        timestamp_col
    )


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`month_number` value."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


def month_label(timestamp: Column) -> Column:
    """Format the timestamp as ``yyyy-MM``, or ``undated`` if it is null."""
    return F.coalesce(
        F.substring_index(timestamp.cast("date").cast("string"), "-", 2), F.lit(UNDATED)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def as_event_time(timestamp: Column) -> Column:
    """Interpret the wall-clock time as UTC. Watermarks require an instant, and UTC has no daylight saving time."""
    return F.timestamp_seconds(
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)
    )
