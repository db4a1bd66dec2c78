"""Tumbling windows and window aggregates.

Windows are epoch-aligned ``[start, start + width)``. Event-time windows are
computed on BIGINT epoch milliseconds; arrival-time windows on timestamps.
Both are plain ``groupBy`` aggregates, which Spark plans as partial
aggregation, a shuffle on (key, window) and a final aggregation: a hot key
contributes one partial row per map task and window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.time import col, truncate_ts, window_start_ms

# Gets a window's key, its start and all its records; returns any number of
# rows, as a frame or as a dict of columns, where a scalar holds for all rows.
WindowFunction = Callable[[tuple, int, pd.DataFrame], pd.DataFrame | dict | None]


def exact_sum(value: str | Column) -> Column:
    """BIGINT sum that fails only if the total itself is out of range, however
    the rows are ordered: partial sums are kept as decimals."""
    return F.sum(col(value).cast("decimal(20,0)")).cast("bigint")


def with_window(df: DataFrame, ts_ms: str = "ts_ms", width_ms: int = 10_000, name: str = "window_start_ms") -> DataFrame:
    """Add the start of the epoch-aligned event-time window of ``ts_ms``."""
    return df.withColumn(name, window_start_ms(ts_ms, width_ms))


def window_sum(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    ts_ms: str = "ts_ms",
    value: str = "trade",
    width_ms: int = 10_000,
    with_end: bool = True,
    with_count: bool = True,
) -> DataFrame:
    """Per key and event-time window: exact BIGINT sum of ``value``.

    An overflowing sum raises an error under ANSI mode.
    Output: keys, window_start_ms, [window_end_ms], trade_sum, [trade_count].
    """
    start = window_start_ms(ts_ms, width_ms).alias("window_start_ms")
    aggs: list[Column] = [exact_sum(value).alias("trade_sum")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("trade_count"))
    out = df.groupBy(*keys, start).agg(*aggs)
    cols: list[str | Column] = [*keys, "window_start_ms"]
    if with_end:
        cols.append((F.col("window_start_ms") + F.lit(width_ms)).alias("window_end_ms"))
    cols.append("trade_sum")
    if with_count:
        cols.append("trade_count")
    return out.select(*cols)


def arrival_window_sum(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    arrival: str = "ingested_at",
    value: str = "trade",
    width_seconds: int = 10,
) -> DataFrame:
    """Per key and arrival-time (processing-time) window: sum and count.

    The record's own event time is not looked at.
    """
    start = truncate_ts(arrival, width_seconds).alias("window_start")
    out = df.groupBy(*keys, start).agg(
        exact_sum(value).alias("trade_sum"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return out.select(
        *keys,
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {int(width_seconds)} SECONDS")).alias("window_end"),
        "trade_sum",
        "trade_count",
    )


def window_apply(
    df: DataFrame,
    keys: Sequence[str] = ("country",),
    ts_ms: str = "ts_ms",
    value: str = "trade",
    width_ms: int = 3_600_000,
) -> DataFrame:
    """Whole-window function: every value of a (key, window) at once.

    Returns per group the count, exact sum, min, max, median and the sorted
    list of values. The list is the feature (the window function sees all
    its records), so one group's values must fit in a task; count, sum, min
    and max come from the partial aggregate, not from the list.
    """
    start = window_start_ms(ts_ms, width_ms).alias("window_start_ms")
    v = F.col(value).cast("bigint")
    grouped = df.groupBy(*keys, start).agg(
        F.count(F.lit(1)).alias("trade_count"),
        exact_sum(v).alias("trade_sum"),
        F.min(v).alias("trade_min"),
        F.max(v).alias("trade_max"),
        F.sort_array(F.collect_list(v)).alias("trades"),
    )
    n = F.size("trades")
    lo = F.element_at("trades", F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at("trades", F.floor(n / 2).cast("int") + 1)
    median = (lo.cast("double") + hi.cast("double")) / 2
    return grouped.select(
        *keys,
        "window_start_ms",
        "trade_count",
        "trade_sum",
        "trade_min",
        "trade_max",
        median.alias("trade_median"),
        "trades",
    )


def window_process(
    df: DataFrame,
    fn: WindowFunction,
    schema: str,
    keys: Sequence[str] = ("country",),
    ts_ms: str = "ts_ms",
    width_ms: int = 10_000,
) -> DataFrame:
    """Whole-window callback: ``fn(key, window_start_ms, records)`` sees all
    records of a key and event-time window and returns 0..n rows that hold
    the columns of ``schema``, or None for no row. One window's records must
    fit in a task; use ``window_sum``
    or ``window_apply`` where built-in aggregates suffice."""
    from eventide.session import ship_package

    ship_package(df.sparkSession)
    names = StructType.fromDDL(schema).names

    group = [*keys, "window_start_ms"]
    spread = with_window(df, ts_ms, width_ms).repartition(*group).sortWithinPartitions(*group)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for records in _whole_groups(batches, group):
            starts = np.flatnonzero(_changes(records, group))
            of_window = records[group].iloc[starts].itertuples(index=False, name=None)
            rest = records.drop(columns="window_start_ms")
            found = [
                fn(tuple(key), int(window), rest.iloc[a:b])
                for (*key, window), a, b in zip(of_window, starts, [*starts[1:], len(records)], strict=True)
            ]
            found = [rows for rows in found if rows is not None]
            if found:
                sizes = [max(np.size(rows[name]) for name in names) for rows in found]
                yield pd.DataFrame({name: _end_to_end([rows[name] for rows in found], sizes) for name in names})

    return spread.mapInPandas(run, schema)


def _end_to_end(parts: list, sizes: list[int]) -> np.ndarray:
    """One column from the parts of many windows; a scalar fills its part."""
    return np.concatenate([np.broadcast_to(np.asarray(part), n) for part, n in zip(parts, sizes, strict=True)])


def _changes(records: pd.DataFrame, group: Sequence[str]) -> np.ndarray:
    """Whether each row begins another group than the row before it."""
    number = records.groupby(list(group), sort=False, dropna=False).ngroup().to_numpy()
    return np.append(True, number[1:] != number[:-1])[: len(records)]


def _whole_groups(batches: Iterator[pd.DataFrame], group: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches, cut so that no group spans two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and _changes(pd.concat([held[-1].tail(1), batch.head(1)]), group)[1]:
            yield pd.concat(held, ignore_index=True)
            held = []
        last = int(np.flatnonzero(_changes(batch, group))[-1])
        if last:
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def far_from_median(factor: int = 10, value: str = "trade") -> WindowFunction:
    """A function for ``window_process``: the records whose distance from the
    window's median is over ``factor`` times the median of these distances.

    Adds ``window_median`` and ``window_mad``. Medians of an even number of
    values are halves, so all comparisons are made on whole multiples.
    """

    def middle(values: np.ndarray) -> int:
        """Twice the median."""
        ordered = np.sort(values)
        return ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]

    def outliers(key: tuple, window_start_ms: int, records: pd.DataFrame) -> dict | None:
        values = records[value].to_numpy()
        if len(values) and max(abs(int(values.min())), abs(int(values.max()))) * 16 * max(1, factor) >= 1 << 63:
            values = values.astype(object)  # whole numbers of any size
        median = middle(values)
        distances = abs(2 * values - median)  # doubled
        spread = middle(distances)  # four times the median distance
        far = (2 * distances > factor * spread).astype(bool)
        if not far.any():
            return None
        found = {name: records[name].to_numpy()[far] for name in records.columns}
        return found | {"window_start_ms": window_start_ms, "window_median": median / 2, "window_mad": spread / 4}

    return outliers


def with_event_time(df: DataFrame, ts_ms: str = "ts_ms", name: str = "event_time") -> DataFrame:
    """Event-time column (TIMESTAMP) from epoch milliseconds."""
    return df.withColumn(name, F.timestamp_millis(F.col(ts_ms)))


def with_watermark(df: DataFrame, event_time: str = "event_time", delay_seconds: int = 20) -> DataFrame:
    """Declare a bounded-disorder watermark on a stream's event-time column:
    it trails the largest event time seen by ``delay_seconds``."""
    return df.withWatermark(event_time, f"{int(delay_seconds)} seconds")


def tumble(df: DataFrame, keys: Sequence[str], event_time: str, width_seconds: int = 10):
    """Group by keys and an epoch-aligned tumbling window of ``event_time``
    (works on tables and, after ``with_watermark``, on streams)."""
    return df.groupBy(*keys, F.window(event_time, f"{int(width_seconds)} seconds"))
