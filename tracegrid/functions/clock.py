"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` use the session time zone, where DST transitions can
skip or repeat an hour. These expressions do not, so results are independent of the session time zone.

A *period index* numbers clock-aligned periods of a fixed length: the indices of consecutive minutes differ by one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracegrid.functions.numbers import ColumnOrName, as_column, integer_divide

MINUTE = 60
HOUR = 3600
DAY = 86400
MINUTES_PER_DAY = 1440

# Precedes any real timestamp, so period indices are never negative and integer division rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def duration(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def period_index(time: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the period of length ``period_seconds`` that contains the timestamp."""
    return integer_divide(as_column(time) - F.expr(_ORIGIN), duration(period_seconds))


def period_start(index: ColumnOrName, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index; the inverse of :func:`period_index`."""
    return F.expr(_ORIGIN) + duration(period_seconds) * as_column(index)


def floor_time(time: ColumnOrName, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period of length ``period_seconds``."""
    return period_start(period_index(time, period_seconds), period_seconds)


def to_microseconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to integer microseconds since ``_ORIGIN``, without losing precision."""
    return integer_divide(
        as_column(time) - F.expr(_ORIGIN), F.expr("INTERVAL 1 MICROSECOND")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return (
        integer_divide(
            as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
        )
        / 1e6
    )


def add_hours(time: ColumnOrName, hours: ColumnOrName) -> Column:
    """Shift a timestamp by a signed, possibly fractional number of hours."""
    return as_column(time) + duration(HOUR) * as_column(hours)


def day_of(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.substring(day_of(time).cast("string"), 1, 7)


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(time), "month")


def day_start(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def month_sequence(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return the month start dates from ``first`` to ``last`` inclusive, or null if ``first`` is in a later month."""
    start, end = month_start(first), month_start(last)
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))


def parse_time(text: ColumnOrName, fractions: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, optionally with up to six fractional digits. Invalid input returns null."""
    text = as_column(text)
    fraction_pattern = r"(\.\d{1,6})?" if fractions else ""
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}{fraction_pattern}\z"),
        text.try_cast("timestamp_ntz"),
    )
