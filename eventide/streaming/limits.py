"""Alerts for trades above the limit in force, while limits keep changing.

Each trade is judged once, at its first arrival, by the limit that the job
had received by then and that was in force at the trade's event time. A limit
that is received later neither adds nor withdraws an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.config import live_value_asof
from eventide.sources.tables import read_stream
from eventide.streaming.dedup import first_arrival_state, new_first_arrivals
from eventide.streaming.enrich import read_config
from eventide.streaming.state import stream_session

TRADE_COLUMNS = ["country", "trade", "ts_ms", "ingested_at"]
ALERT_SCHEMA = "event_id bigint, country int, trade bigint, ts_ms bigint, ingested_at timestamp, max_trade bigint"


def trades_over_limit(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Trades above the value that the limit's ``updates`` gave them, with
    that value as ``max_trade``; trades without a limit never exceed it."""
    lowest = updates.agg(F.min("value")).first()[0]
    # No trade at or below the lowest limit ever set can raise an alert.
    candidates = trades.where(F.col("trade") > F.lit(lowest))
    judged = live_value_asof(candidates, "ts_ms", "ingested_at", updates, "max_trade")
    return judged.where(F.col("trade") > F.col("max_trade"))


def start_trade_limit_alert_stream(
    spark: SparkSession,
    source: str,
    config_source: str,
    sink: str,
    checkpoint: str,
    setting: str = "max_trade",
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start watching the trade files in ``source``. Every micro-batch reads
    the updates that ``config_source`` holds by then, and writes its alerts
    to its own folder in ``sink``, which a replay writes again."""
    spark = stream_session(spark, state_partitions)
    stream = read_stream(spark, source, "trade_events", max_files_per_trigger)
    state = first_arrival_state(stream, "event_id", ["ingested_at"], TRADE_COLUMNS)

    def alert(updated: DataFrame, batch_id: int) -> None:
        new = new_first_arrivals(updated, "event_id", TRADE_COLUMNS)
        trades = new.where("country is not null and trade is not null and ts_ms is not null")
        updates = read_config(spark, config_source)
        if updates is None:
            alerts = trades.limit(0).withColumn("max_trade", F.lit(None).cast("bigint"))
        else:
            alerts = trades_over_limit(trades, updates.where(F.col("name") == setting))
        alerts.select("event_id", *TRADE_COLUMNS, "max_trade").write.mode("overwrite").parquet(f"{sink}/batch={batch_id:010d}")

    writer = (
        state.writeStream.queryName("trade_limit_alerts")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(alert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
