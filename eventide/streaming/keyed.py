"""The keyed counter job as a stream.

Counter records stream in; exact repeated rows (same seq_id) are passed on
once (streaming first-arrival state), records with a null value are set
aside, and each record is keyed by the composite (count, type) by value.
Every micro-batch is redistributed by that key over ``consumers`` writer
tasks, so all records of one key are handled by one consumer, and written to
its own folder (a replayed batch rewrites it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.keys import composite_key
from eventide.sources.tables import read_stream
from eventide.streaming.dedup import first_arrival_state, new_first_arrivals
from eventide.streaming.state import stream_session

RESULT_SCHEMA = "seq_id bigint, value int, key_count int, key_type int, emitted_at timestamp"


def start_keyed_counter_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    consumers: int = 2,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    spark = stream_session(spark, state_partitions)
    stream = read_stream(spark, source, "counter_values", max_files_per_trigger)
    state = first_arrival_state(stream, "seq_id", ["emitted_at"], ["value", "emitted_at"])

    def write(updated: DataFrame, batch_id: int) -> None:
        records = new_first_arrivals(updated, "seq_id", ["value", "emitted_at"]).where(
            F.col("value").isNotNull()
        )
        keyed = records.withColumns(composite_key("value")).select(
            "seq_id", "value", "key_count", "key_type", "emitted_at"
        )
        keyed.repartition(consumers, "key_count", "key_type").write.mode("overwrite").parquet(
            f"{sink}/batch={batch_id:010d}"
        )

    writer = (
        state.writeStream.queryName("keyed_counter")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
