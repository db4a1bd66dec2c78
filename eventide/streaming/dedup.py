"""Streaming removal of repeated and redelivered records.

A streaming aggregation keyed by id keeps, in Spark's state store, the
earliest arrival of every id (``min`` of a struct led by the arrival time)
and the micro-batch time at which the id was first and last seen. Run in
update mode, each micro-batch emits the ids it touched; an id is new exactly
when it was first seen in this micro-batch, and only then is its first
arrival passed on. Redeliveries may come hours later and are still dropped,
since the state has no expiry. Everything runs in the JVM.

``new_first_arrivals`` turns a micro-batch of that aggregation into the rows
to pass on; jobs call it inside ``foreachBatch`` and write per batch id, so
a replayed batch rewrites the same output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from eventide.streaming.state import stream_session


def first_arrival_state(
    stream: DataFrame, id_col: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Streaming aggregation: per id, the earliest row by ``order`` and the
    batch times it was first and last seen. Use with output mode update."""
    picked = [c for c in columns if c not in order]
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy(id_col).agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in picked])).alias("_first"),
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"),
    )


def new_first_arrivals(updated: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Rows of ids first seen in this micro-batch, as their first arrival."""
    new = updated.where(F.col("_first_seen") == F.col("_last_seen"))
    return new.select(id_col, *[F.col(f"_first.{c}").alias(c) for c in columns])


TRADE_COLUMNS = ["country", "trade", "ts_ms", "ingested_at", "producer", "memo"]


def start_trade_dedup_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    name: str = "trade_dedup",
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the live dedup job: each event of the trade files in ``source``
    is appended to ``sink`` once, at its first arrival, in one folder per
    micro-batch. Source progress and the seen ids live in ``checkpoint``."""
    spark = stream_session(spark, state_partitions)
    from eventide.sources.tables import read_stream

    stream = read_stream(spark, source, "trade_events", max_files_per_trigger)
    state = first_arrival_state(stream, "event_id", ["ingested_at"], TRADE_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = new_first_arrivals(batch, "event_id", TRADE_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:010d}")

    writer = (
        state.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
