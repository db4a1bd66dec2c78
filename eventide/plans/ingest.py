"""Ingestion of the raw trade message log into a clean trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.operators.windows import window_sum
from eventide.plans.oracle import floor_expr
from eventide.sources.messages import first_delivery, parse_messages
from eventide.sources.tables import read_table


def parsed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the log with its parsed fields, validity and reason."""
    return parse_messages(read_table(spark, root, "trade_messages"))


def trade_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean trades: valid messages, one per id (first delivery)."""
    parsed = parsed_messages(spark, root)
    return first_delivery(parsed.where("is_valid"))


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Invalid messages with their offset and the first reason found."""
    parsed = parsed_messages(spark, root)
    return parsed.where(~F.col("is_valid")).select(
        "msg_offset", "topic", "partition_no", "payload", "received_at", "reason"
    )


def write_trade_ingest(spark: SparkSession, root: str, out: str) -> None:
    """Write the clean trade table to ``out/trades`` and invalid messages to
    ``out/quarantine``."""
    trade_ingest(spark, root).write.mode("overwrite").parquet(f"{out}/trades")
    quarantined_messages(spark, root).write.mode("overwrite").parquet(f"{out}/quarantine")


# Valid messages of the log with their parsed fields (DuckDB JSON functions).
MESSAGES_CTE = """
json_only AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM trade_messages),
checked AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT'
      AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.id') AS BIGINT) IS NOT NULL
      AND json_type(j, '$.trade') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.trade') AS BIGINT) IS NOT NULL
      AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) IS NOT NULL
      AND json_type(j, '$.country') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.country') AS INTEGER) IS NOT NULL,
      false) AS ok
  FROM json_only),
valid AS (
  SELECT msg_offset, topic, received_at,
         CAST(json_extract(j, '$.id') AS BIGINT) AS id,
         CAST(json_extract(j, '$.country') AS INTEGER) AS country,
         CAST(json_extract(j, '$.trade') AS BIGINT) AS trade,
         CAST(json_extract(j, '$.timestamp') AS BIGINT) AS ts_ms
  FROM checked WHERE ok),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, msg_offset) AS rn FROM valid)
  WHERE rn = 1)
"""

TRADE_INGEST_SQL = f"""
WITH {MESSAGES_CTE}
SELECT id, country, trade, ts_ms, received_at, msg_offset FROM kept
"""


def message_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """End to end from the message log: ingest, then total per country per
    10-second event-time window (every window, none dropped as late)."""
    trades = trade_ingest(spark, root)
    return window_sum(trades, ("country",), "ts_ms", "trade", 10_000)


MESSAGE_WINDOW_SUMS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT country, {floor_expr('ts_ms', 10000)} AS window_start_ms,
       {floor_expr('ts_ms', 10000)} + 10000 AS window_end_ms,
       CAST(sum(trade) AS BIGINT) AS trade_sum, count(*) AS trade_count
FROM kept GROUP BY 1, 2
"""


def message_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of valid, invalid and redelivered messages per topic."""
    parsed = parsed_messages(spark, root)
    kept = first_delivery(parsed.where("is_valid")).select("id", F.col("msg_offset").alias("_kept"))
    # Kept has one row per id; the join is planned from measured sizes and
    # skewed ids are split at run time.
    marked = parsed.join(kept, "id", "left").withColumn(
        "_redelivered", F.col("is_valid") & (F.col("msg_offset") != F.col("_kept"))
    )
    return marked.groupBy("topic", utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("invalid"),
        F.count(F.when(F.col("_redelivered"), 1)).alias("redelivered"),
    )


MESSAGE_QUALITY_REPORT_SQL = f"""
WITH {MESSAGES_CTE},
marked AS (
  SELECT c.topic, c.received_at, c.ok,
         c.ok AND c.msg_offset NOT IN (SELECT msg_offset FROM kept) AS redelivered
  FROM checked c)
SELECT topic, CAST(make_timestamp(CAST(floor(epoch_us(received_at) / 86400000000.0) * 86400000000 AS BIGINT)) AS DATE) AS day,
       count(*) AS messages, count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE NOT ok) AS invalid,
       count(*) FILTER (WHERE redelivered) AS redelivered
FROM marked GROUP BY 1, 2
"""


def write_message_window_sums(spark: SparkSession, root: str, out: str) -> None:
    """Write the window result table to ``out/windows`` and the invalid
    messages to ``out/quarantine``."""
    message_window_sums(spark, root).write.mode("overwrite").parquet(f"{out}/windows")
    quarantined_messages(spark, root).write.mode("overwrite").parquet(f"{out}/quarantine")
