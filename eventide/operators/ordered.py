"""Order-dependent operators: arrival-order lateness and as-of lookups.

Both need "the largest value so far" or "the latest version so far" along a
global order, which a plain ``Window.orderBy`` would compute in a single
task. Two exact, distributed formulations are used instead:

* **Threshold lookup.** "Some earlier arrival has event time >= x" is
  decided by the earliest arrival key among rows with event time >= x. That
  is a suffix minimum over event-time buckets: one partial aggregate per
  bucket, then a chunked scan over one row per bucket, joined back on the
  threshold bucket.

* **Chunked scan.** The rows are cut into chunks along the whole order, so
  chunks hold similar numbers of rows whatever the skew in time, also when a
  bulk load gives many rows one instant. A window runs within each chunk, and
  a carry from all earlier chunks (a scan over one row per chunk) completes
  it. Only rows that are equal in every order column stay together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import col, floor_to

CHUNK_COL = "_chunk"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder
    and read it back.

    The ordered operators read their input several times (quantiles, the
    per-chunk scan, the carry summary); materialising it first means the
    upstream work (typically a deduplicating shuffle of a large table) runs
    once, in a single pass, and the lineage is cut so a lost executor
    recomputes from the written table.
    """
    from eventide.session import scratch_path

    spark = df.sparkSession
    path = scratch_path(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)


def default_chunks(df: DataFrame) -> int:
    """Number of order chunks: a few per shuffle partition."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, parts * 2)


def with_order_chunks(df: DataFrame, order_value: str | Column, n_chunks: int | None = None) -> DataFrame:
    """Add ``_chunk``: the quantile chunk of a numeric order value.

    Boundaries come from ``percentile_approx`` (a bounded list of numbers
    sent to the driver); each row finds its chunk by binary search. Rows with
    a null order value go to the first chunk.
    """
    from pyspark.ml.feature import Bucketizer

    n = n_chunks or default_chunks(df)
    keyed = df.withColumn("_order_value", col(order_value).cast("double"))
    if n <= 1:
        return keyed.withColumn(CHUNK_COL, F.lit(0)).drop("_order_value")
    probs = [i / n for i in range(1, n)]
    # A SQL aggregate: per-partition summaries are merged in a task and one
    # row of n - 1 boundaries reaches the driver.
    row = keyed.agg(F.percentile_approx("_order_value", probs, 4 * n).alias("_q")).collect()[0]
    bounds = row["_q"] or []
    splits = sorted({b for b in bounds if b is not None and not math.isnan(b)})
    if not splits:
        # Empty input or no non-null order values: one chunk holds it all.
        return keyed.withColumn(CHUNK_COL, F.lit(0)).drop("_order_value")
    splits = [-math.inf, *splits, math.inf]
    filled = keyed.withColumn("_order_value", F.coalesce("_order_value", F.lit(-math.inf)))
    bucketed = Bucketizer(
        splits=splits, inputCol="_order_value", outputCol="_chunk_d", handleInvalid="keep"
    ).transform(filled)
    return bucketed.withColumn(CHUNK_COL, F.col("_chunk_d").cast("int")).drop(
        "_order_value", "_chunk_d"
    )


def cut_in_order(df: DataFrame, order: Sequence[str], n_chunks: int | None = None) -> DataFrame:
    """Write ``df`` in chunks along ``order`` and read it back with ``_chunk``,
    which grows along the order; rows equal in ``order`` share a chunk.

    Without ``n_chunks`` there are as many chunks as the rows need by size.
    """
    columns = [F.col(c) for c in order]
    spread = df.repartitionByRange(n_chunks, *columns) if n_chunks else df.repartitionByRange(*columns)
    return materialize(spread.withColumn(CHUNK_COL, F.spark_partition_id()))


def running_max_before(
    df: DataFrame, order: Sequence[str], value: str, out: str, n_chunks: int | None = None
) -> DataFrame:
    """Add ``out`` = the largest ``value`` among rows strictly earlier in
    ``order`` (null for the first row), which must be unique per row."""
    chunked = cut_in_order(df, order, n_chunks)
    earlier = (
        Window.partitionBy(CHUNK_COL)
        .orderBy(*[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = chunked.withColumn("_local_max", F.max(value).over(earlier))
    per_chunk = chunked.groupBy(CHUNK_COL).agg(F.max(value).alias("_chunk_max"))
    carry = per_chunk.select(
        CHUNK_COL,
        F.max("_chunk_max")
        .over(Window.orderBy(CHUNK_COL).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    # One row per chunk: the chunk count is bounded by the shuffle partitions.
    joined = local.join(F.broadcast(carry), CHUNK_COL, "left")
    return joined.withColumn(out, F.greatest("_local_max", "_carry")).drop(
        "_local_max", "_carry", CHUNK_COL
    )


def last_before(
    df: DataFrame, order: Sequence[str], values: dict[str, Column], n_chunks: int | None = None
) -> DataFrame:
    """Add, for every name in ``values``, its last non-null value among rows
    strictly earlier in ``order`` (null before the first one).

    ``order`` must be unique per row. All values are carried in one scan.
    """
    held = {f"_v{k}": value for k, value in enumerate(values.values())}
    chunked = cut_in_order(df.withColumns(held), order, n_chunks)
    earlier = (
        Window.partitionBy(CHUNK_COL)
        .orderBy(*[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    place = F.struct(*[F.col(c) for c in order])
    local = chunked.withColumns({f"_l{c}": F.last(c, ignorenulls=True).over(earlier) for c in held})
    ends = chunked.groupBy(CHUNK_COL).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_e{c}") for c in held]
    )
    before = Window.orderBy(CHUNK_COL).rowsBetween(Window.unboundedPreceding, -1)
    # One row per chunk: the chunk count is bounded by the shuffle partitions.
    carry = ends.select(CHUNK_COL, *[F.last(f"_e{c}", ignorenulls=True).over(before).alias(f"_c{c}") for c in held])
    joined = local.join(F.broadcast(carry), CHUNK_COL, "left")
    found = {out: F.coalesce(f"_l{c}", f"_c{c}") for out, c in zip(values, held, strict=True)}
    return joined.select(*df.columns, *[value.alias(out) for out, value in found.items()])


def position_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, n_chunks: int | None = None
) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... along ``order`` among the rows of the same
    ``keys``; a hot key is numbered chunk by chunk."""
    chunked = cut_in_order(df, order, n_chunks)
    inside = Window.partitionBy(*keys, CHUNK_COL).orderBy(*[F.col(c) for c in order])
    before = Window.partitionBy(*keys).orderBy(CHUNK_COL).rowsBetween(Window.unboundedPreceding, -1)
    sizes = chunked.groupBy(*keys, CHUNK_COL).agg(F.count(F.lit(1)).alias("_n"))
    carry = sizes.select(*keys, CHUNK_COL, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    joined = chunked.withColumn("_inside", F.row_number().over(inside)).join(carry, [*keys, CHUNK_COL])
    return joined.select(*df.columns, (F.col("_before") + F.col("_inside")).alias(out))


def _bucket_width(window_ms: int, delay_ms: int) -> int:
    return math.gcd(window_ms, window_ms + delay_ms)


def earliest_arrival_reaching(
    df: DataFrame,
    ts: str,
    arrival_key: Column,
    thresholds: DataFrame | None,
    threshold_col: str,
    granularity_ms: int,
    offset_ms: int = 0,
    window_ms: int | None = None,
) -> DataFrame:
    """For each threshold x (a multiple of ``granularity_ms``) the earliest
    ``arrival_key`` among rows with ``ts >= x``; null when there is none.

    The thresholds are the distinct values of ``threshold_col`` in
    ``thresholds``, or, when it is None, the window starts (at
    ``window_ms``) of the rows' own buckets plus ``offset_ms``, taken from
    the bucket table rather than from the rows again. Returns one row per
    threshold with ``_first_key``.
    """
    buckets = df.groupBy(floor_to(ts, granularity_ms).alias("_b")).agg(
        F.min(arrival_key).alias("_first_key")
    )
    if thresholds is None:
        wanted = buckets.select(
            (floor_to("_b", window_ms or granularity_ms) + F.lit(offset_ms)).alias("_b")
        ).distinct()
    else:
        wanted = thresholds.select(F.col(threshold_col).alias("_b")).distinct()
    points = buckets.unionByName(
        wanted.withColumn("_first_key", F.lit(None).cast(buckets.schema["_first_key"].dataType))
    )
    chunked = cut_in_order(points, ["_b"])
    inside = Window.partitionBy(CHUNK_COL).orderBy(F.desc("_b")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy(F.desc(CHUNK_COL)).rowsBetween(Window.unboundedPreceding, -1)
    ends = chunked.groupBy(CHUNK_COL).agg(F.min("_first_key").alias("_end"))
    # One row per chunk: the chunk count is bounded by the shuffle partitions.
    carry = F.broadcast(ends.select(CHUNK_COL, F.min("_end").over(after).alias("_later")))
    scanned = chunked.withColumn("_inside", F.min("_first_key").over(inside)).join(carry, CHUNK_COL)
    resolved = scanned.groupBy("_b").agg(F.min(F.least("_inside", "_later")).alias("_first_key"))
    return resolved.withColumnRenamed("_b", threshold_col)


def arrival_key(order: Sequence[str]) -> Column:
    """Struct of the arrival-order columns; structs compare field by field."""
    return F.struct(*[F.col(c) for c in order])


def flag_late(
    df: DataFrame,
    ts: str = "ts_ms",
    order: Sequence[str] = ("ingested_at", "event_id"),
    window_ms: int = 10_000,
    delay_ms: int = 20_000,
) -> DataFrame:
    """Add ``window_start_ms`` and ``is_late``.

    A row is late when its window's end plus the delay is <= the largest
    event time among rows strictly earlier in arrival ``order``: its window
    had already been closed by the watermark when it arrived. Being behind
    the watermark alone is not enough.
    """
    g = _bucket_width(window_ms, delay_ms)
    rows = materialize(
        df.withColumn("window_start_ms", floor_to(ts, window_ms)).withColumn(
            "_threshold", F.col("window_start_ms") + F.lit(window_ms + delay_ms)
        )
    )
    key = arrival_key(order)
    reach = earliest_arrival_reaching(rows, ts, key, None, "_threshold", g, window_ms + delay_ms, window_ms)
    joined = rows.join(reach, "_threshold", "left")
    late = F.coalesce(F.col("_first_key") < key, F.lit(False))
    return joined.withColumn("is_late", late).drop("_threshold", "_first_key")


def window_close_arrivals(
    df: DataFrame,
    windows: DataFrame,
    ts: str = "ts_ms",
    order: Sequence[str] = ("ingested_at", "event_id"),
    window_ms: int = 10_000,
    delay_ms: int = 20_000,
) -> DataFrame:
    """For each row of ``windows`` (with ``window_start_ms``), the arrival key
    of the row after which the running largest event time first reaches the
    window's end plus the delay: the moment the watermark closes it.

    Adds ``_close_key`` (null when the window never closes).
    """
    g = _bucket_width(window_ms, delay_ms)
    w = windows.withColumn("_threshold", F.col("window_start_ms") + F.lit(window_ms + delay_ms))
    reach = earliest_arrival_reaching(df, ts, arrival_key(order), w, "_threshold", g)
    return (
        w.join(reach, "_threshold", "left")
        .withColumnRenamed("_first_key", "_close_key")
        .drop("_threshold")
    )


def latest_version_asof(
    probes: DataFrame,
    probe_time_us: Column,
    versions: DataFrame,
    version_time_us: Column,
    version: Column,
    out: str,
    n_chunks: int | None = None,
) -> DataFrame:
    """As-of lookup: add ``out`` = the greatest ``version`` struct among
    versions whose time is <= the probe's time (null if there is none).

    ``version`` must be a struct whose first field is the version time, so
    that the greatest struct is the latest version; later fields break ties
    at one instant. Versions at exactly the probe's time apply to it.
    Neither side is broadcast; both are cut into the same chunks of time, scanned per chunk, and completed with a carry from earlier chunks.
    """
    vtype = versions.select(version.alias("v")).schema["v"].dataType
    # Many probes may share one instant; a hash deals them over chunks.
    p = probes.withColumns(
        {"_t": probe_time_us, "_kind": F.lit(1), "_deal": F.xxhash64(*probes.columns), "_v": F.lit(None).cast(vtype)}
    )
    v = versions.select(
        version_time_us.alias("_t"), F.lit(0).alias("_kind"), F.lit(0).cast("bigint").alias("_deal"), version.alias("_v")
    )
    for c in probes.columns:
        v = v.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    chunked = cut_in_order(p.unionByName(v), ["_t", "_kind", "_deal"], n_chunks)
    upto = (
        Window.partitionBy(CHUNK_COL)
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = chunked.withColumn("_local", F.max("_v").over(upto))
    per_chunk = chunked.groupBy(CHUNK_COL).agg(F.max("_v").alias("_chunk_v"))
    carry = per_chunk.select(
        CHUNK_COL,
        F.max("_chunk_v")
        .over(Window.orderBy(CHUNK_COL).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    probed = scanned.where(F.col("_kind") == 1)
    # One row per chunk: the chunk count is a bounded parameter.
    joined = probed.join(F.broadcast(carry), CHUNK_COL, "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).select(*probes.columns, out)


def neighbor_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    direction: str = "previous",
    n_chunks: int | None = None,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous (or next) row of the same
    ``keys`` in ``order``; null at the start (or end) of each key.

    Equivalent to ``lag``/``lead`` over ``Window.partitionBy(keys)``, but a
    hot key is split into chunks along ``order``; the first (last) row of each
    chunk takes its neighbour from a scan over one row per key and chunk.
    """
    chunked = cut_in_order(df.withColumn("_nv", value), order, n_chunks)
    w = Window.partitionBy(*keys, CHUNK_COL).orderBy(*[F.col(c) for c in order])
    step = F.lag("_nv") if direction == "previous" else F.lead("_nv")
    edge_flag = F.lag(F.lit(1)) if direction == "previous" else F.lead(F.lit(1))
    local = chunked.withColumn("_local", step.over(w)).withColumn("_inner", edge_flag.over(w))
    order_struct = F.struct(*[F.col(c) for c in order], F.col("_nv").alias("_v"))
    if direction == "previous":
        summary = chunked.groupBy(*keys, CHUNK_COL).agg(F.max(order_struct).alias("_edge"))
        frame = Window.partitionBy(*keys).orderBy(CHUNK_COL).rowsBetween(Window.unboundedPreceding, -1)
        carry = summary.select(*keys, CHUNK_COL, F.max("_edge").over(frame).alias("_carry"))
    else:
        summary = chunked.groupBy(*keys, CHUNK_COL).agg(F.min(order_struct).alias("_edge"))
        frame = Window.partitionBy(*keys).orderBy(CHUNK_COL).rowsBetween(1, Window.unboundedFollowing)
        carry = summary.select(*keys, CHUNK_COL, F.min("_edge").over(frame).alias("_carry"))
    # The carry table has one row per key and chunk; its size is measured
    # at run time and it is broadcast only when small.
    joined = local.join(carry, [*keys, CHUNK_COL], "left")
    result = F.when(F.col("_inner").isNotNull(), F.col("_local")).otherwise(F.col("_carry._v"))
    return joined.withColumn(out, result).drop("_nv", "_local", "_inner", "_carry", CHUNK_COL)
