"""Keying and redistribution.

``key_by`` and ``bucket_key`` attach key columns; ``redistribute`` spreads
rows over n partitions (by hash of a key, or round-robin without one);
``partition_profile`` and ``key_skew`` report how keys spread, to expose hot
keys before keyed processing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.keys import java_mod, strict_int
from eventide.functions.time import col


def key_by(df: DataFrame, **keys: str | Column) -> DataFrame:
    """Attach named key columns computed from the row."""
    return df.withColumns({name: col(expr) for name, expr in keys.items()})


def composite_key(value: str | Column, modulus: int = 10) -> dict[str, Column]:
    """The (count, type) key of a counter value: the value itself and its
    remainder modulo ``modulus`` with the sign of the value kept. Keys
    compare by value."""
    v = col(value)
    return {"key_count": v, "key_type": java_mod(v, modulus).cast("int")}


def bucket_key(payload: str | Column, modulus: int = 10) -> Column:
    """Bucket of a numeric-string record: its strict integer value modulo
    ``modulus`` with the sign kept; null when the text is not an integer."""
    return java_mod(strict_int(payload), modulus).cast("int")


def redistribute(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Spread rows over ``n`` partitions: by hash of ``keys`` so that all rows
    of a key meet in one partition, or round-robin when no key is given."""
    return df.repartition(n, *keys) if keys else df.repartition(n)


def pack_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Add ``writer`` (0 to n - 1): whole keys packed so that the rows are
    shared about evenly, the largest keys first and each to the writer with
    the fewest rows so far. The fullest writer then holds at most 4/3 of what
    the best packing would give it.

    Keys with under 1/64 of a writer's share are packed in groups, dealt by
    hash, so at most 128 sizes per writer are seen by the driver.
    """
    groups = 64 * n
    own, group = F.xxhash64(key), F.pmod(F.xxhash64(key), F.lit(groups))
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = sizes.agg(F.sum("_rows")).first()[0] or 0
    packed = F.when(F.col("_rows") * groups >= total, own).otherwise(group).alias("_pack")
    packs = sizes.groupBy(packed).agg(F.sum("_rows").alias("n")).orderBy(F.desc("n"), "_pack").collect()
    loads, placed = [0] * n, []
    for r in packs:
        writer = loads.index(min(loads))
        loads[writer] += r["n"]
        placed.append((r["_pack"], writer))
    places = df.sparkSession.createDataFrame(placed, "_pack long, _writer int")
    large = F.broadcast(places.select(F.col("_pack").alias("_own"), F.col("_writer").alias("_alone")))
    dealt = df.withColumns({"_own": own, "_pack": group}).join(large, "_own", "left").join(F.broadcast(places), "_pack", "left")
    return dealt.select(*df.columns, F.coalesce("_alone", "_writer").alias("writer"))


def partition_profile(df: DataFrame, key: str, n: int) -> DataFrame:
    """Which of ``n`` hash partitions holds each key, and its row count.

    Rows are counted per key first (partial aggregation keeps hot keys
    cheap), then the per-key counts are redistributed with the same hash
    partitioner a full ``repartition(n, key)`` uses, so the reported
    partition is the one that would hold every row of the key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("trade_count"))
    placed = counts.repartition(n, key).withColumn("partition", F.spark_partition_id())
    return placed.select(key, "partition", "trade_count")


def key_skew(df: DataFrame, key: str, raw: DataFrame | None = None) -> DataFrame:
    """Rows per key, each key's share of all rows and its rank by size.

    ``raw`` optionally supplies the table before cleaning, whose row count per
    key is reported as ``raw_rows``. The ranking runs over one row per key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("trade_count"))
    everything = Window.partitionBy()
    ranked = counts.select(
        key,
        "trade_count",
        (F.col("trade_count") / F.sum("trade_count").over(everything)).alias("share"),
        F.row_number()
        .over(Window.orderBy(F.desc("trade_count"), F.asc(key)))
        .cast("int")
        .alias("rank"),
    )
    if raw is None:
        return ranked
    raw_counts = raw.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    return ranked.join(raw_counts, key, "left")


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties broken by the
    order columns themselves; ranks are not shared)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
