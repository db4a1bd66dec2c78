"""Keyed processing with state and timers on a live stream.

``process_with_timers`` calls a function for the new records of a key, and
again when the watermark passes the time that the function asked to be woken
at. Between the calls it keeps a small state per key in Spark's state store,
so a restarted query knows what it was waiting for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import ship_package
from eventide.sources.tables import read_stream
from eventide.streaming.state import stream_session

# Gets the key, its new records in time order (None when a timer fires) and
# its state (None at first). Returns output rows, the new state and when to be
# woken, in epoch ms of event time (None: only by new records).
TimedFunction = Callable[[tuple, pd.DataFrame | None, tuple | None], tuple[list[tuple], tuple, int | None]]


def process_with_timers(
    stream: DataFrame, key: str, time: str, fn: TimedFunction, schema: str, state: str, delay_seconds: int = 1
) -> DataFrame:
    """Run ``fn`` over a stream, keyed by ``key``; ``schema`` and ``state``
    are the DDL of its output and of the state it keeps.

    The watermark trails the largest ``time`` by ``delay_seconds``; records
    behind it are dropped. ``fn`` also finds ``time`` as ``_ms``.
    """
    ship_package(stream.sparkSession)
    names = [part.split()[0] for part in schema.split(",")]

    def run(group: tuple, batches: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        known = held.get if held.exists else None
        if held.hasTimedOut:
            rows, after, wake = fn(group, None, known)
        else:
            records = pd.concat(list(batches), ignore_index=True).sort_values("_ms", kind="stable")
            rows, after, wake = fn(group, records, known)
        held.update(after)
        if wake is not None:
            held.setTimeoutTimestamp(max(wake, held.getCurrentWatermarkMs() + 1))
        if rows:
            yield pd.DataFrame(rows, columns=names)

    timed = stream.withColumn("_ms", F.unix_millis(time)).withWatermark(time, f"{int(delay_seconds)} seconds")
    return timed.groupBy(key).applyInPandasWithState(run, schema, state, "append", GroupStateTimeout.EventTimeTimeout)


def falls_silent(limit_ms: int) -> TimedFunction:
    """Report a key once when over ``limit_ms`` have passed since its last
    record: the key and the time of that record. Reports again only after the
    key has sent something new."""

    def watch(key: tuple, records: pd.DataFrame | None, state: tuple | None) -> tuple[list[tuple], tuple, int | None]:
        if records is None:
            last, _ = state
            return [(*key, last)], (last, True), None
        rows = []
        last, reported = state or (None, False)
        for now in records["_ms"].tolist():
            if last is not None and not reported and now - last > limit_ms:
                rows.append((*key, last))
            last, reported = now, False
        return rows, (last, False), last + limit_ms

    return watch


TICK_SILENCE_SCHEMA = "source_instance int, last_tick_ms bigint"


def start_tick_silence_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    limit_seconds: int = 86_400,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start watching the tick files in ``source``: every source instance that
    sends nothing for ``limit_seconds`` is written to ``sink`` once."""
    spark = stream_session(spark, state_partitions)
    ticks = read_stream(spark, source, "ticks", max_files_per_trigger).select("source_instance", "emitted_at")
    silent = process_with_timers(
        ticks, "source_instance", "emitted_at", falls_silent(limit_seconds * 1000), TICK_SILENCE_SCHEMA, "last bigint, reported boolean"
    )
    writer = silent.writeStream.queryName("tick_silences").format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(sink)
