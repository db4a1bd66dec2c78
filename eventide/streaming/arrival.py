"""Live processing-time windows over the arriving trade stream.

Each trade is stamped with the micro-batch clock when it is read and summed
per country into 10-second wall-clock windows, emitted in append mode once
the clock has passed their end (a zero watermark on the arrival stamp). An
idle input would stop the clock's watermark, so a heartbeat from Spark's
``rate`` source is unioned in before stamping; heartbeat rows carry no
country and no amount, and groups holding only heartbeats are removed after
aggregation with ``max(is_data)``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.windows import exact_sum
from eventide.sources.tables import read_stream
from eventide.streaming.state import stream_session

RESULT_SCHEMA = (
    "country int, window_start timestamp, window_end timestamp, trade_sum bigint, trade_count bigint"
)


def start_processing_time_window_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    width_seconds: int = 10,
    trigger_seconds: int = 1,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the wall-clock window job over the trade files in ``source``."""
    spark = stream_session(spark, state_partitions)
    trades = (
        read_stream(spark, source, "trade_events", max_files_per_trigger)
        .where(F.col("country").isNotNull() & F.col("trade").isNotNull())
        .select("country", "trade", F.lit(True).alias("is_data"))
    )
    heartbeat = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", 1)
        .load()
        .select(
            F.lit(None).cast("int").alias("country"),
            F.lit(None).cast("bigint").alias("trade"),
            F.lit(False).alias("is_data"),
        )
    )
    stamped = trades.unionByName(heartbeat).withColumn("arrival", F.current_timestamp())
    windows = (
        stamped.withWatermark("arrival", "0 seconds")
        .groupBy("country", F.window("arrival", f"{width_seconds} seconds"))
        .agg(
            exact_sum("trade").alias("trade_sum"),
            F.count("trade").alias("trade_count"),
            F.max("is_data").alias("has_data"),
        )
    )
    out = windows.where("has_data").select(
        "country",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "trade_sum",
        "trade_count",
    )
    return (
        out.writeStream.queryName("processing_time_windows")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start(sink)
    )
