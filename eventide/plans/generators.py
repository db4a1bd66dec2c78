"""Stand-in feeds sized from the recorded tables.

Each job measures a recorded table (row count and first timestamp, one
aggregate row) and generates a synthetic feed of the same length over the
same span with the distributed generators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_us
from eventide.sources import generators as gen
from eventide.sources.tables import read_table


def _size(spark: SparkSession, root: str, table: str, ts_col: str) -> tuple[int, int | None]:
    row = read_table(spark, root, table).agg(
        F.count(F.lit(1)).alias("n"), F.min(epoch_us(ts_col)).alias("origin")
    ).collect()[0]
    return int(row["n"]), row["origin"]


def counter_generator(spark: SparkSession, root: str, period_ms: int = 2000) -> DataFrame:
    """Counter feed 0, 1, 2, ... as long as counter_values, from its first
    emission, one value every ``period_ms``."""
    n, origin = _size(spark, root, "counter_values", "emitted_at")
    return gen.counter(spark, n, origin or 0, period_ms)


def numeric_string_generator(spark: SparkSession, root: str) -> DataFrame:
    """Numeric-string feed as long as data_records, one per second."""
    n, origin = _size(spark, root, "data_records", "emitted_at")
    return gen.numeric_strings(spark, n, origin or 0)


def config_feed_generator(spark: SparkSession, root: str, name: str = "config") -> DataFrame:
    """Config feed 0, 5, 10, ... as long as config_updates, every 5 s."""
    n, origin = _size(spark, root, "config_updates", "valid_from")
    return gen.config_feed(spark, n, origin or 0, name)


def tick_generator(spark: SparkSession, root: str) -> DataFrame:
    """Clock ticks every 5 s, as many as the ticks table holds, starting at
    its first emission truncated to whole milliseconds."""
    n, origin = _size(spark, root, "ticks", "emitted_at")
    origin_ms_us = ((origin or 0) // 1000) * 1000
    return gen.ticks(spark, n, origin_ms_us)


def random_string_generator(
    spark: SparkSession, root: str, seed: int = 0, alphabet: str = gen.DEFAULT_ALPHABET
) -> DataFrame:
    """Random 4-character strings every 3 s, as many as tokens holds."""
    n, origin = _size(spark, root, "tokens", "emitted_at")
    return gen.random_strings(spark, n, origin or 0, seed, alphabet)


def trade_generator(spark: SparkSession, root: str, seed: int = 0, variant: str = "event") -> DataFrame:
    """Cyclic trade feed over the event-time span of trade_events."""
    span = read_table(spark, root, "trade_events").agg(
        F.min(F.when(F.col("ts_ms") > 0, F.col("ts_ms"))).alias("lo"), F.max("ts_ms").alias("hi")
    ).collect()[0]
    if span["lo"] is None:
        return gen.trades(spark, 0, 0, seed, variant)
    origin = span["lo"] - span["lo"] % gen.CYCLE_MS
    n_cycles = (span["hi"] - origin) // gen.CYCLE_MS + 1
    return gen.trades(spark, int(n_cycles), int(origin), seed, variant)
