"""The windowed trade job on a live source of its own.

Trades come from the cyclic trade generator as a stream, so the job runs
without any input files and gives the same windows every time, also when it
is stopped and started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.session import scratch_path
from eventide.sources import generators
from eventide.sources.tables import read_table
from eventide.streaming.state import stream_session
from eventide.streaming.windows import native_window_sums


def start_simulated_window_stream(
    spark: SparkSession,
    sink: str,
    checkpoint: str,
    cycles: int,
    origin_ms: int,
    seed: int = 0,
    cycles_per_batch: int = 10_000,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start totalling ``cycles`` 10-second cycles of simulated trades per
    country and window; each window is appended to ``sink`` once it closes.

    With ``available_now`` the query stops after one micro-batch of cycles,
    and the next start goes on from there.
    """
    spark = stream_session(spark, state_partitions)
    trades = generators.trades(spark, cycles, origin_ms, seed, live=cycles_per_batch)
    writer = (
        native_window_sums(trades)
        .writeStream.queryName("simulated_window_sums")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(sink)


def simulated_window_job(spark: SparkSession, root: str, seed: int = 0, starts: int = 3) -> DataFrame:
    """Closed window sums of a simulated feed with as many trades as
    ``trade_events`` has rows, run in ``starts`` parts from one checkpoint."""
    size = read_table(spark, root, "trade_events").agg(F.count("*").alias("n"), F.min(F.unix_millis("ingested_at")).alias("ms")).first()
    cycles = -(-size["n"] // len(generators.TRADE_SLOTS))
    origin = (size["ms"] or 0) // generators.CYCLE_MS * generators.CYCLE_MS
    run = scratch_path(spark, "simulated-windows")
    # The last start finds no trades left and closes what the watermark allows.
    for _ in range(starts + 1):
        start_simulated_window_stream(
            spark, f"{run}/windows", f"{run}/checkpoint", cycles, origin, seed,
            cycles_per_batch=max(1, -(-cycles // starts)), available_now=True, state_partitions=8,
        ).awaitTermination()
    schema = "country int, window_start_ms bigint, trade_sum bigint"
    return spark.read.schema(schema).parquet(f"{run}/windows")
