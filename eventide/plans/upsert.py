"""Window result table kept up to date one arrival day at a time.

The table holds, per arrival day, the day's share of every country and
10-second window, in one partition per day. Merging a day replaces that
day's partition and no other file, so

* running a day again leaves the table as it was,
* a stopped job goes on with the days that have no partition yet,
* the cost of a day does not grow with the table.

Readers add up the shares of a window (``window_results``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_day, window_start_ms
from eventide.operators.dedup import valid_trades
from eventide.operators.windows import exact_sum
from eventide.session import path_exists, scratch_path
from eventide.sources.tables import read_table

SHARES = "country int, window_start_ms bigint, trade_sum bigint, trade_count bigint, arrival_day date"


def day_shares(trade_events: DataFrame) -> DataFrame:
    """Sum and count per arrival day, country and window. An event counts on
    the UTC day of its first arrival only."""
    trades = valid_trades(trade_events).withColumn("arrival_day", utc_day("ingested_at"))
    return trades.groupBy("country", window_start_ms("ts_ms", 10_000).alias("window_start_ms"), "arrival_day").agg(
        exact_sum("trade").alias("trade_sum"), F.count(F.lit(1)).alias("trade_count")
    )


def _shares(spark: SparkSession, location: str) -> DataFrame:
    if not path_exists(spark, location):
        return spark.createDataFrame([], SHARES)
    return spark.read.schema(SHARES).parquet(location)


def merged_days(spark: SparkSession, location: str) -> list[dt.date]:
    """Arrival days that the table holds, in order (one row per day)."""
    days = _shares(spark, location).select("arrival_day").distinct().orderBy("arrival_day")
    return [row["arrival_day"] for row in days.collect()]


def merge_days(trade_events: DataFrame, location: str, days: Sequence[dt.date] | None = None) -> None:
    """Merge the given arrival days into the table at ``location``; without
    ``days``, all that it does not hold yet."""
    shares = day_shares(trade_events)
    if days is None:
        wanted = ~F.col("arrival_day").isin(merged_days(trade_events.sparkSession, location))
    else:
        wanted = F.col("arrival_day").isin(list(days))
    # Few files a day; a day with many rows is split by its measured size.
    spread = shares.where(wanted).hint("rebalance", "arrival_day")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(location)


def window_results(spark: SparkSession, location: str) -> DataFrame:
    """The table's content: one row per country and window, with the first
    and last arrival day of its trades."""
    return _shares(spark, location).groupBy("country", "window_start_ms").agg(
        exact_sum("trade_sum").alias("trade_sum"),
        F.sum("trade_count").alias("trade_count"),
        F.min("arrival_day").alias("first_day"),
        F.max("arrival_day").alias("last_day"),
    )


def window_results_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Window results after merging all arrival days into a new table under
    the checkpoint folder."""
    location = scratch_path(spark, "window-results")
    merge_days(read_table(spark, root, "trade_events"), location)
    return window_results(spark, location)
