"""Streaming event-time window sums with a bounded-disorder watermark.

The trade stream is deduplicated by event id (first arrival), then each
micro-batch is processed by ``foreachBatch`` with the watermark rule applied
per record: a trade is late when its window's end plus the delay is at or
below the largest event time among trades that arrived strictly before it,
including earlier trades of the same micro-batch. Late trades go to a side
table; the other trades are added to the open windows, and every window the
watermark has passed is appended to the named result sink once and never
revised.

State between batches is the largest event time seen so far and the partial
sums of the open windows (one row per key and open window), kept by
``BatchState``; Spark's checkpoint keeps the source progress and the dedup
state. A replayed batch rewrites its own output folders.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import floor_to
from eventide.operators.ordered import materialize, running_max_before
from eventide.operators.windows import exact_sum, tumble, with_event_time, with_watermark
from eventide.session import passing_scratch, path_exists
from eventide.sources.tables import read_stream
from eventide.streaming.dedup import first_arrival_state, new_first_arrivals
from eventide.streaming.state import BatchState, stream_session

TRADE_COLUMNS = ["country", "trade", "ts_ms", "ingested_at"]
OPEN_SCHEMA = "country int, window_start_ms bigint, trade_sum bigint, trade_count bigint"


def window_batch_processor(
    spark: SparkSession,
    state_root: str,
    sink: str,
    late_sink: str,
    window_ms: int,
    delay_ms: int,
):
    """The ``foreachBatch`` function of the event-time window job."""
    state = BatchState(spark, state_root)

    def process(updated: DataFrame, batch_id: int) -> None:
        with passing_scratch(spark):
            trades = valid_first_arrivals(updated)
            step = advance_windows(state, trades, batch_id, window_ms, delay_ms)
            late = step.late.select("event_id", "country", "trade", "ts_ms", "ingested_at", "window_start_ms")
            late.write.mode("overwrite").parquet(f"{late_sink}/batch={batch_id:010d}")
            emitted = step.closed.select(
                "country",
                "window_start_ms",
                (F.col("window_start_ms") + F.lit(window_ms)).alias("window_end_ms"),
                "trade_sum",
                "trade_count",
            )
            emitted.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:010d}")
            state.commit(batch_id, max_ts=step.max_ts)
            state.prune(batch_id)

    return process


def valid_first_arrivals(updated: DataFrame) -> DataFrame:
    """The new trades of a micro-batch that have a country, amount and time."""
    new = new_first_arrivals(updated, "event_id", TRADE_COLUMNS)
    return new.where("country is not null and trade is not null and ts_ms is not null")


class WindowStep(NamedTuple):
    """What one micro-batch does to the windows: its late trades, the windows
    it closes, and the largest event time after it."""

    late: DataFrame
    closed: DataFrame
    max_ts: int | None


def advance_windows(state: BatchState, trades: DataFrame, batch_id: int, window_ms: int, delay_ms: int) -> WindowStep:
    """Add a micro-batch of trades to the open windows kept in ``state``. The
    caller commits the batch, with ``max_ts``, once its output is written."""
    prev = state.latest_before(batch_id)
    prev_max = prev.get("max_ts") if prev else None  # unset until a valid trade arrives
    # Written before the scan, which samples its input to cut it in order: the
    # stream's input is computed, and its state updated, only once.
    trades = materialize(trades)
    scanned = materialize(running_max_before(trades, ["ingested_at", "event_id"], "ts_ms", "_local_before"))
    before = F.greatest(F.col("_local_before"), F.lit(prev_max).cast("bigint"))
    closes_at = F.col("window_start_ms") + F.lit(window_ms + delay_ms)
    flagged = scanned.withColumn("window_start_ms", floor_to("ts_ms", window_ms)).withColumn(
        "_late", F.coalesce(before >= closes_at, F.lit(False))
    )
    on_time = flagged.where(~F.col("_late")).groupBy("country", "window_start_ms").agg(
        exact_sum("trade").alias("trade_sum"), F.count(F.lit(1)).alias("trade_count")
    )
    opened = state.read("open", prev["batch_id"]) if prev else trades.sparkSession.createDataFrame([], OPEN_SCHEMA)
    merged = opened.unionByName(on_time).groupBy("country", "window_start_ms").agg(
        exact_sum("trade_sum").alias("trade_sum"), F.sum("trade_count").alias("trade_count")
    )
    seen = [v for v in (prev_max, scanned.agg(F.max("ts_ms")).first()[0]) if v is not None]
    max_ts = max(seen, default=None)
    closed = F.coalesce(closes_at <= F.lit(max_ts).cast("bigint"), F.lit(False))
    state.write(merged.withColumn("_closed", closed), "merged", batch_id)
    merged = state.read("merged", batch_id)
    state.write(merged.where(~F.col("_closed")).drop("_closed"), "open", batch_id)
    return WindowStep(flagged.where("_late").drop("_late", "_local_before"), merged.where("_closed").drop("_closed"), max_ts)


def start_event_time_window_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    late_sink: str,
    checkpoint: str,
    window_ms: int = 10_000,
    delay_ms: int = 20_000,
    name: str = "event_time_window_sums",
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the event-time window job over the trade files in ``source``.

    ``sink`` receives the closed windows (append-only), ``late_sink`` the
    trades dropped as late; ``checkpoint`` holds source progress, dedup
    state and the window state. Restarting with the same checkpoint resumes
    after the last committed batch.
    """
    spark = stream_session(spark, state_partitions)
    stream = read_stream(spark, source, "trade_events", max_files_per_trigger)
    first = first_arrival_state(stream, "event_id", ["ingested_at"], TRADE_COLUMNS)
    processor = window_batch_processor(
        spark, f"{checkpoint}/windows", sink, late_sink, window_ms, delay_ms
    )
    writer = (
        first.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/query")
        .foreachBatch(processor)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_results(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows appended to a per-batch sink folder so far."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, sink):
        return empty
    return spark.read.schema(empty.schema).parquet(sink).select(*empty.columns)


WINDOW_RESULT_SCHEMA = (
    "country int, window_start_ms bigint, window_end_ms bigint, trade_sum bigint, trade_count bigint"
)


def start_native_window_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    width_seconds: int = 10,
    delay_seconds: int = 20,
    name: str = "native_event_time_windows",
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Event-time window sums with Spark's built-in watermark handling.

    ``withWatermark`` on the event time, ``groupBy(country, window)`` and an
    append-mode file sink: each window is written once, after the watermark
    (largest event time minus the delay, advanced once per micro-batch) has
    passed its end. Spark judges lateness per micro-batch, so a trade in the
    batch right after the one that closed its window can still be counted;
    ``start_event_time_window_stream`` applies the per-record rule instead.
    Rows are not deduplicated here.
    """
    spark = stream_session(spark, state_partitions)
    stream = read_stream(spark, source, "trade_events", max_files_per_trigger).where(
        F.col("country").isNotNull() & F.col("trade").isNotNull() & F.col("ts_ms").isNotNull()
    )
    writer = (
        native_window_sums(stream, width_seconds, delay_seconds)
        .writeStream.queryName(name)
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(sink)


def native_window_sums(trades: DataFrame, width_seconds: int = 10, delay_seconds: int = 20) -> DataFrame:
    """Window sums of a stream of trades (``country``, ``trade``, ``ts_ms``)
    that close under Spark's own watermark."""
    timed = with_watermark(with_event_time(trades, "ts_ms"), "event_time", delay_seconds)
    sums = tumble(timed, ["country"], "event_time", width_seconds).agg(
        exact_sum("trade").alias("trade_sum"), F.count(F.lit(1)).alias("trade_count")
    )
    return sums.select(
        "country",
        F.unix_millis(F.col("window.start")).alias("window_start_ms"),
        F.unix_millis(F.col("window.end")).alias("window_end_ms"),
        "trade_sum",
        "trade_count",
    )
