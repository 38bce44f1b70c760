"""Helpers for TIMESTAMP_NTZ values, independent of the session time zone and daylight saving."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quitanda.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 24 * SECONDS_PER_HOUR * _MICROS_PER_SECOND

# A cast validates the digits and the date, but also accepts short fields, fractional seconds, time
# zones and padding. Checking the length and a few bytes enforces yyyy-MM-dd HH:mm:ss at a fraction
# of the cost of a regex.
_STANDARD_TIME_SQL = """
    CASE WHEN octet_length({text}) = 19
        AND substring(binary({text}), 5, 1) = binary('-')
        AND substring(binary({text}), 11, 1) = binary(' ')
        AND substring(binary({text}), 14, 1) = binary(':')
        AND substring(binary({text}), 17, 1) = binary(':')
        AND substring(binary({text}), 19, 1) >= binary('0')
        AND substring(binary({text}), 19, 1) <= binary('9')
        AND {text} >= '0001'
    THEN try_cast({text} AS TIMESTAMP_NTZ) END
"""


def parse_time(column: str, time_format: str | None = None) -> Column:
    """Strictly parse a string column as timestamps; invalid or malformed values become null."""
    if time_format is None:
        return F.expr(_STANDARD_TIME_SQL.format(text=column))
    pattern = F.lit(time_format)
    is_valid = F.year(F.try_to_timestamp(column, pattern)).between(1, 9999)
    return F.when(is_valid, F.to_timestamp_ntz(column, pattern))


def _elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    interval = as_column(end) - as_column(start)
    return F.call_function("div", interval, F.expr("INTERVAL 1 MICROSECOND"))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return _elapsed_micros(start, end) / _MICROS_PER_SECOND


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return elapsed_seconds(start, end) / SECONDS_PER_HOUR


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed 24-hour days, rounded down: -1 hour gives -1 and 23 hours gives 0."""
    return F.floor(_elapsed_micros(start, end) / _MICROS_PER_DAY)


def add_hours(timestamp: ColumnOrName, hours: Column) -> Column:
    """Add fractional hours to a timestamp, rounded to the nearest microsecond."""
    return as_column(timestamp) + F.expr("INTERVAL 1 HOUR") * hours


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as yyyy-MM."""
    return F.substring_index(day_of(timestamp).cast("string"), "-", 2)


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month, for date arithmetic."""
    return F.trunc(day_of(timestamp), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
