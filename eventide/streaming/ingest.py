"""Continuous ingestion of the raw trade message log.

Two queries read the same log folder. One parses messages with the declared
payload schema, keeps valid ones, and inserts each id once into the trade
table: the earliest delivery by (received_at, msg_offset), remembered in
Spark's state store so redeliveries minutes later are dropped. The other
appends invalid messages, with a reason, to the quarantine table. Both write
one folder per micro-batch, so a replayed batch rewrites its own output, and
both resume from their checkpoints after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.messages import parse_messages
from eventide.sources.tables import read_stream
from eventide.streaming.dedup import first_arrival_state, new_first_arrivals
from eventide.streaming.state import stream_session

TRADE_FIELDS = ["country", "trade", "ts_ms", "received_at", "msg_offset"]
TRADE_SCHEMA = (
    "id bigint, country int, trade bigint, ts_ms bigint, received_at timestamp, msg_offset bigint"
)
QUARANTINE_SCHEMA = (
    "msg_offset bigint, topic string, partition_no int, payload string, received_at timestamp, reason string"
)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")


def start_trade_ingest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the ingestion and quarantine queries over the log in ``source``."""
    spark = stream_session(spark, state_partitions)
    parsed = parse_messages(read_stream(spark, source, "trade_messages", max_files_per_trigger))
    valid = parsed.where("is_valid")
    state = first_arrival_state(valid, "id", ["received_at", "msg_offset"], TRADE_FIELDS)

    def insert_new(batch: DataFrame, batch_id: int) -> None:
        rows = new_first_arrivals(batch, "id", TRADE_FIELDS)
        rows.write.mode("overwrite").parquet(f"{target}/batch={batch_id:010d}")

    trades = _trigger(
        state.writeStream.queryName("trade_ingest")
        .outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/trades")
        .foreachBatch(insert_new),
        available_now,
    ).start()

    invalid = parsed.where(~F.col("is_valid")).select(
        "msg_offset", "topic", "partition_no", "payload", "received_at", "reason"
    )
    rejects = _trigger(
        invalid.writeStream.queryName("trade_quarantine")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/quarantine"),
        available_now,
    ).start(quarantine)
    return [trades, rejects]
