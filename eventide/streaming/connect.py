"""Two connected streams counted per side and minute.

The counter stream and the token stream are connected (tagged union, each
side keeping its own columns) and counted per side and minute of emission
time. The aggregation runs in update mode with no watermark: every
micro-batch emits the new totals of the minutes it touched, so neither
side's pace holds back the other side's minutes, and no row is ever dropped
as late. State is one row per side and minute (bounded by the time span).
Each micro-batch writes its updated totals to its own folder; the table is
the latest total per key (``latest_totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import truncate_ts
from eventide.operators.process import connect
from eventide.session import path_exists
from eventide.sources.tables import read_stream
from eventide.streaming.state import stream_session

RESULT_SCHEMA = "side int, window_start timestamp, rows bigint, null_values bigint"


def start_connect_window_counts_stream(
    spark: SparkSession,
    counter_source: str,
    token_source: str,
    sink: str,
    checkpoint: str,
    width_seconds: int = 60,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    spark = stream_session(spark, state_partitions)
    counters = read_stream(spark, counter_source, "counter_values", max_files_per_trigger).select(
        F.col("seq_id").alias("id"), F.col("value").alias("int_value"), "emitted_at"
    )
    tokens = read_stream(spark, token_source, "tokens", max_files_per_trigger).select(
        F.col("token_id").alias("id"), F.col("token").alias("str_value"), "emitted_at"
    )
    both = connect(counters, tokens)
    missing = F.when(F.col("side") == 1, F.col("int_value").isNull()).otherwise(F.col("str_value").isNull())
    totals = both.groupBy(
        F.col("side").cast("int").alias("side"), truncate_ts("emitted_at", width_seconds).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(missing, 1)).alias("null_values"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:010d}")

    writer = (
        totals.writeStream.queryName("connect_window_counts")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def latest_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The latest total per side and minute over all written micro-batches."""
    empty = spark.createDataFrame([], RESULT_SCHEMA)
    if not path_exists(spark, sink):
        return empty
    written = spark.read.parquet(sink)
    latest = written.groupBy("side", "window_start").agg(
        F.max_by(F.struct("rows", "null_values"), "batch").alias("_t")
    )
    return latest.select("side", "window_start", "_t.rows", "_t.null_values")
