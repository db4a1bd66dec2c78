"""Window sums that are corrected while the trade stream runs.

A window is published when the first trade, of any country, reaches its end
plus the delay. Every trade that arrives later withdraws the sum published
last and publishes a new one. The result is a log of changes: a consumer that
applies them in order of ``version`` always holds the newest sums, and the
last ones are those of all trades.

Between batches the open windows are kept as in the event-time window job.
The log itself is the memory of the published sums: a batch with late trades
looks up only the days of event time that these fall on. Every batch writes
its own folder, which a replay writes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import floor_to
from eventide.operators.ordered import materialize, window_close_arrivals
from eventide.session import passing_scratch, path_exists
from eventide.sources.tables import read_stream
from eventide.streaming.dedup import first_arrival_state
from eventide.streaming.state import BatchState, stream_session
from eventide.streaming.windows import TRADE_COLUMNS, advance_windows, valid_first_arrivals

CHANGES = (
    "country int, window_start_ms bigint, version bigint, old_sum bigint, new_sum bigint, caused_by bigint"
)
_KEYS = ["country", "window_start_ms"]
_DAY_MS = 86_400_000


def read_changes(spark: SparkSession, log: str) -> DataFrame:
    """All changes published so far, with the ``batch`` and ``day`` (start in
    epoch milliseconds) they are filed under."""
    schema = f"{CHANGES}, batch bigint, day bigint"
    if not path_exists(spark, log):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log)


def corrections(late: DataFrame, published: DataFrame) -> DataFrame:
    """One change per late trade, in order of arrival, on top of the latest
    ``published`` version of its window, if it has one."""
    latest = published.groupBy(*_KEYS).agg(
        F.max("version").alias("_version"), F.max_by("new_sum", "version").alias("_sum")
    )
    arrivals = Window.partitionBy(*_KEYS).orderBy("ingested_at", "event_id")
    # Sums are taken as decimals, so only a sum that is itself out of range fails.
    added = F.sum(F.col("trade").cast("decimal(20,0)")).over(arrivals.rowsBetween(Window.unboundedPreceding, 0))
    numbered = late.withColumn("_nth", F.row_number().over(arrivals)).withColumn("_added", added)
    joined = numbered.join(latest, _KEYS, "left")
    total = F.coalesce("_sum", F.lit(0)) + F.col("_added")
    first = F.col("_version").isNull() & (F.col("_nth") == 1)
    return joined.select(
        *_KEYS,
        (F.coalesce("_version", F.lit(0)) + F.col("_nth")).cast("bigint").alias("version"),
        F.when(~first, total - F.col("trade")).cast("bigint").alias("old_sum"),
        total.cast("bigint").alias("new_sum"),
        F.col("event_id").alias("caused_by"),
    )


def change_publisher(spark: SparkSession, state_root: str, log: str, window_ms: int = 10_000, delay_ms: int = 20_000):
    """The ``foreachBatch`` function that publishes the changes of a batch."""
    state = BatchState(spark, state_root)

    def publish(updated: DataFrame, batch_id: int) -> None:
        with passing_scratch(spark):
            trades = materialize(valid_first_arrivals(updated))
            step = advance_windows(state, trades, batch_id, window_ms, delay_ms)
            closed = window_close_arrivals(trades, step.closed, window_ms=window_ms, delay_ms=delay_ms)
            first = materialize(
                closed.select(
                    *_KEYS,
                    F.lit(1).cast("bigint").alias("version"),
                    F.lit(None).cast("bigint").alias("old_sum"),
                    F.col("trade_sum").alias("new_sum"),
                    F.col("_close_key.event_id").alias("caused_by"),
                )
            )
            day = floor_to("window_start_ms", _DAY_MS)
            days = [row[0] for row in step.late.select(day).distinct().collect()]  # one row per day
            earlier = read_changes(spark, log).where((F.col("batch") < batch_id) & F.col("day").isin(days))
            published = earlier.select(*first.columns).unionByName(first)
            changes = first.unionByName(corrections(step.late, published)).withColumn("day", day)
            changes.write.mode("overwrite").partitionBy("day").parquet(f"{log}/batch={batch_id:010d}")
            state.commit(batch_id, max_ts=step.max_ts)
            state.prune(batch_id)

    return publish


def start_window_change_stream(
    spark: SparkSession,
    source: str,
    log: str,
    checkpoint: str,
    window_ms: int = 10_000,
    delay_ms: int = 20_000,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start publishing window sums and their corrections to ``log`` from the
    trade files that arrive in ``source``; ``read_changes`` reads them."""
    spark = stream_session(spark, state_partitions)
    stream = read_stream(spark, source, "trade_events", max_files_per_trigger)
    writer = (
        first_arrival_state(stream, "event_id", ["ingested_at"], TRADE_COLUMNS)
        .writeStream.queryName("window_result_changes")
        .outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/query")
        .foreachBatch(change_publisher(spark, f"{checkpoint}/windows", log, window_ms, delay_ms))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
