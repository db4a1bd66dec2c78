"""Live enrichment of the data stream with the broadcast config.

The data records stream in arrival order. Config updates keep arriving in
their own folder while the job runs; every micro-batch re-reads that folder,
so it sees the updates that exist by then (a stream-static join would not
see files added after the query started). Each record gets, per setting,
the latest update in force at its emission time among those received by
its own arrival, so an update that arrives later never revises a record
already written. Output is written per micro-batch id; a replayed batch
rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.config import prepare_live_lookup, truth_and_live
from eventide.session import path_exists
from eventide.sources.tables import SCHEMAS, read_stream
from eventide.streaming.state import stream_session

OUTPUT_SCHEMA = (
    "record_id bigint, payload string, emitted_at timestamp, received_at timestamp, "
    "config map<string,bigint>"
)


def live_config(records: DataFrame, config: DataFrame, prepared=None) -> DataFrame:
    """Records with ``config``: the map of live values per setting
    (cleared or unknown settings absent, an empty map as null)."""
    pairs = truth_and_live(records, "record_id", "emitted_at", "received_at", config, prepared=prepared)
    maps = pairs.where(F.col("live_value").isNotNull()).groupBy("record_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "live_value"))).alias("config")
    )
    return records.join(maps, "record_id", "left")


def read_config(spark: SparkSession, path: str) -> DataFrame | None:
    """The config updates whose files exist now; None without any."""
    if not path_exists(spark, path):
        return None
    config = spark.read.schema(SCHEMAS["config_updates"]).parquet(path)
    return config.select(*[f.name for f in spark.createDataFrame([], SCHEMAS["config_updates"]).schema])


def start_broadcast_enrich_stream(
    spark: SparkSession,
    source: str,
    config_source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the live enrichment of the data files in ``source`` with the
    config files that exist in ``config_source`` at each micro-batch."""
    spark = stream_session(spark, state_partitions)
    records = read_stream(spark, source, "data_records", max_files_per_trigger).select(
        "record_id", "payload", "emitted_at", "received_at"
    )

    # Snapshots and version chain of the config files seen so far; rebuilt
    # only when the set of config files changes.
    lookup: dict = {}

    def enrich(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            config = read_config(spark, config_source)
            if config is None or config.isEmpty():
                out = batch.withColumn("config", F.lit(None).cast("map<string,bigint>"))
            else:
                files = tuple(sorted(config.inputFiles()))
                if lookup.get("files") != files:
                    lookup["files"] = files
                    lookup["prepared"] = prepare_live_lookup(config)
                out = live_config(batch, config, lookup["prepared"])
            out.select("record_id", "payload", "emitted_at", "received_at", "config").write.mode(
                "overwrite"
            ).parquet(f"{sink}/batch={batch_id:010d}")
        finally:
            batch.unpersist()

    writer = (
        records.writeStream.queryName("broadcast_enrich")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(enrich)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
