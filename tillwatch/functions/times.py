"""Duration and date-part helpers. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH_WEEKDAY = 3  # 1 January 1970 was a Thursday.
_NULL_TIME_SENTINEL = 2**63 - 1


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed fractional minutes from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_MINUTE


def hour_of_day(time: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    micros_since_midnight = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_DAY))
    return (micros_since_midnight / MICROS_PER_HOUR).cast("int")


def day_of_week(time: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    micros_since_monday = F.unix_micros(time) + _EPOCH_WEEKDAY * MICROS_PER_DAY
    return (
        F.pmod(micros_since_monday, F.lit(7 * MICROS_PER_DAY)) / MICROS_PER_DAY
    ).cast("int")


def start_of_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def time_key_nulls_last(time: Column) -> Column:
    """Return a chronological sort key that orders null timestamps last."""
    return F.coalesce(F.unix_micros(time), F.lit(_NULL_TIME_SENTINEL))
