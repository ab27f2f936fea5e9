"""Time bucketing that does not depend on the session time zone.

All buckets are computed on epoch microseconds, so hours, minutes, days and
windows are UTC and epoch-aligned whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts: Column | str, micros: int) -> Column:
    """Timestamp rounded down to a multiple of ``micros`` since the epoch."""
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(u / F.lit(micros)).cast("bigint") * F.lit(micros))


def utc_hour(ts: Column | str) -> Column:
    return floor_time(ts, MICROS_PER_HOUR)


def utc_minute(ts: Column | str) -> Column:
    return floor_time(ts, MICROS_PER_MINUTE)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    u = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(u / F.lit(MICROS_PER_DAY)).cast("int"))


def delay_ms(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in milliseconds, keeping microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1000.0)


def window_start(ts: Column | str, size_micros: int = MICROS_PER_MINUTE) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_micros`` holding ``ts``."""
    return floor_time(ts, size_micros)


def add_micros(ts: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(micros))
