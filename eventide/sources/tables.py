"""Readers for the input tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. The declared
schemas are used for streaming reads, which cannot infer a schema, and
document the column types the operators expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "trade_events": (
        "event_id BIGINT, country INT, trade BIGINT, ts_ms BIGINT, "
        "ingested_at TIMESTAMP, producer STRING, memo STRING"
    ),
    "trade_messages": (
        "msg_offset BIGINT, topic STRING, partition_no INT, msg_key STRING, "
        "payload STRING, received_at TIMESTAMP"
    ),
    "config_updates": (
        "update_id BIGINT, name STRING, value BIGINT, valid_from TIMESTAMP, "
        "seq BIGINT, received_at TIMESTAMP"
    ),
    "data_records": (
        "record_id BIGINT, payload STRING, emitted_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "counter_values": "seq_id BIGINT, value INT, emitted_at TIMESTAMP",
    "tokens": "token_id BIGINT, token STRING, emitted_at TIMESTAMP",
    "ticks": "tick_id BIGINT, source_instance INT, tick STRING, emitted_at TIMESTAMP",
    "job_params": "profile INT, name STRING, value STRING",
    "country_codes": "country INT, code STRING, label STRING, region STRING",
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
        "value DOUBLE, props STRING"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(root, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming read of a folder of Parquet files holding rows of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )
