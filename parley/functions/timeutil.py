"""UTC calendar arithmetic on TIMESTAMP columns.

Spark's ``to_date`` and ``date_trunc`` follow the session time zone; these
helpers work on epoch microseconds instead, so results are UTC whatever the
session zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def floor_to(ts, micros: int) -> Column:
    """Start of the fixed-length bucket (aligned to the epoch) holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_hour(ts) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_minute(ts) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def whole_seconds_between(later, earlier) -> Column:
    """``later - earlier`` in whole seconds, truncated toward zero."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    # Remainder keeps the dividend's sign, so this truncates toward zero exactly.
    whole = diff - diff % F.lit(MICROS_PER_SECOND)
    return (whole / F.lit(MICROS_PER_SECOND)).cast("long")


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with microsecond precision (double)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff.cast("double") / F.lit(float(MICROS_PER_SECOND))
