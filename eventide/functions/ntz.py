"""Expressions on wall-clock timestamps without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.time import col

_EPOCH = dt.datetime(1970, 1, 1)


def wall_epoch_us(ts_ntz: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ, reading the
    wall time as UTC (no session time zone is involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col(ts_ntz))


def wall_epoch_ms(ts_ntz: str | Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC, floored."""
    return F.floor(wall_epoch_us(ts_ntz) / F.lit(1000)).cast("bigint")
