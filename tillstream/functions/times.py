"""UTC time arithmetic.

All functions operate on epoch microseconds, so results don't depend on the session or system time zone,
and a day always has 24 hours. String arguments are column names.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _floor_micros(epoch_micros: Column, unit: timedelta) -> Column:
    return epoch_micros - F.pmod(epoch_micros, F.lit(micros(unit)))


def floor_timestamp(time: Column | str, unit: timedelta) -> Column:
    """Round `time` down to the start of the half-open period of length `unit` that contains it."""
    return F.timestamp_micros(_floor_micros(F.unix_micros(time), unit))


def event_time(epoch_micros: str) -> Column:
    """Convert a row image's epoch microseconds to a timestamp truncated to milliseconds."""
    return F.timestamp_micros(_floor_micros(F.col(epoch_micros), MILLISECOND))


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + micros(offset))


def to_period_index(time: Column | str, unit: timedelta) -> Column:
    """Return the number of whole `unit` periods between the epoch and `time`. `unit` must be at least a second."""
    return F.floor(F.unix_seconds(time) / unit.total_seconds())


def to_utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(to_period_index(time, DAY).cast("int"))


def to_utc_midnight(date: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * (DAY // SECOND))


def month_start(time: Column | str) -> Column:
    """Return the first day of the UTC month of `time` as a date."""
    return F.trunc(to_utc_date(time), "month")


def month_key(time: Column | str) -> Column:
    """Return the UTC month of `time` as a yyyyMM integer, such as 202401."""
    date = to_utc_date(time)
    return F.year(date) * 100 + F.month(date)


def week_key(time: Column | str) -> Column:
    return to_period_index(time, WEEK).cast("int")
