"""Time expressions on epoch milliseconds and timestamps.

All of them work on epoch arithmetic, so they are independent of the session
time zone and floor correctly before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_MS = 1_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(value: str | Column, width: int) -> Column:
    """Largest multiple of ``width`` that is <= value (exact on BIGINT)."""
    v = col(value)
    return v - F.pmod(v, F.lit(width).cast("bigint"))


def window_start_ms(ts_ms: str | Column, width_ms: int = 10_000) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts_ms``."""
    return floor_to(ts_ms, width_ms)


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated (floored) to whole ms."""
    return F.unix_millis(col(ts))


def epoch_us(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def ms_to_timestamp(ms: str | Column) -> Column:
    return F.timestamp_millis(col(ms))


def truncate_ts(ts: str | Column, width_seconds: int) -> Column:
    """Epoch-aligned floor of a timestamp to ``width_seconds`` (UTC)."""
    width_us = width_seconds * 1_000_000
    return F.timestamp_micros(floor_to(F.unix_micros(col(ts)), width_us))


def utc_day_of_ms(ts_ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds; null where no date exists
    (over five million years from 1970)."""
    return F.date_from_unix_date(F.floor(col(ts_ms) / F.lit(MS_PER_DAY)).try_cast("int"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(MS_PER_DAY * US_PER_MS)).cast("int")
    )


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero."""
    diff_us = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return (diff_us / F.lit(US_PER_MS)).cast("bigint")
