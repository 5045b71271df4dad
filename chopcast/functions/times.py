"""UTC date and time helpers for epoch milliseconds, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from chopcast.functions.numeric import as_column, floor_div

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Matches the date format used in file names. A cast is still needed to validate the date.
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_timestamp(timestamp_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return F.timestamp_micros(F.try_multiply(timestamp_ms, F.lit(1000)))


def utc_date(timestamp_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if out of range."""
    return F.date_from_unix_date(floor_div(timestamp_ms, DAY_MS).try_cast("int"))


def interval_start(timestamp_ms: Column | str, width_ms: int) -> Column:
    """Truncate epoch milliseconds to the start of the enclosing ``width_ms`` interval."""
    return F.try_subtract(as_column(timestamp_ms), F.pmod(timestamp_ms, width_ms))


def month_number(date_col: Column | str) -> Column:
    """Return the month as a yyyyMM partition value, such as 202501, or 0 for a null date."""
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(0))


def epoch_ms(dt: datetime) -> int:
    """Convert a Python datetime to epoch milliseconds, treating naive datetimes as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def midnight_ms(day: date) -> int:
    """Return UTC midnight in epoch milliseconds, which unlike a date allows predicate pushdown."""
    return epoch_ms(datetime.combine(day, time.min))
