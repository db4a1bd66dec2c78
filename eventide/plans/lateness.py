"""Watermark jobs: which trades arrive after their window closed, what the
watermark made wrong, and when windows would be emitted.

Arrival order is ``(ingested_at, event_id)`` of the first arrival of each
event. The watermark trails the largest event time seen so far by the
delay; a 10-second window closes once the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import truncate_ts, window_start_ms
from eventide.operators.dedup import valid_trades
from eventide.operators.ordered import flag_late, materialize, running_max_before, window_close_arrivals
from eventide.operators.params import resolve_profile, whole_seconds
from eventide.operators.windows import exact_sum
from eventide.plans.oracle import TRADES_CTE, floor_expr
from eventide.sources.tables import read_table

ARRIVAL = ("ingested_at", "event_id")
WINDOW_MS = 10_000
DELAY_MS = 20_000


def _trades(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return valid_trades(read_table(spark, root, "trade_events"), extra=list(extra))


def late_trade_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every trade with the largest event time that arrived before it and
    whether its window had closed by then (20 s delay, 10 s windows)."""
    trades = _trades(spark, root)
    scanned = running_max_before(trades, ARRIVAL, "ts_ms", "max_before_ms")
    start = window_start_ms("ts_ms", WINDOW_MS)
    late = F.coalesce(
        F.col("max_before_ms") - F.lit(DELAY_MS) >= start + F.lit(WINDOW_MS), F.lit(False)
    )
    return scanned.select(
        "event_id", "country", "ts_ms", "ingested_at",
        start.alias("window_start_ms"), "max_before_ms", late.alias("is_late"),
    )


# Arrival-ordered trades with the largest earlier event time.
ORDERED_CTE = f"""{TRADES_CTE},
ordered AS (
  SELECT *, {floor_expr('ts_ms', 10000)} AS window_start_ms,
         max(ts_ms) OVER (ORDER BY ingested_at, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before_ms
  FROM trades),
flagged AS (
  SELECT *, coalesce(window_start_ms + 30000 <= max_before_ms, false) AS is_late FROM ordered)
"""

LATE_TRADE_FLAGS_SQL = f"""
WITH {ORDERED_CTE}
SELECT event_id, country, ts_ms, ingested_at, window_start_ms, max_before_ms, is_late FROM flagged
"""


def late_trades_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Side output of the streaming window job: trades dropped as late, per
    country and window, with their count, value and first arrival."""
    flagged = flag_late(_trades(spark, root), "ts_ms", ARRIVAL, WINDOW_MS, DELAY_MS)
    return flagged.where("is_late").groupBy("country", "window_start_ms").agg(
        F.count(F.lit(1)).alias("late_count"),
        exact_sum("trade").alias("late_sum"),
        F.min("ingested_at").alias("first_late_at"),
    )


LATE_TRADES_BY_WINDOW_SQL = f"""
WITH {ORDERED_CTE}
SELECT country, window_start_ms, count(*) AS late_count, CAST(sum(trade) AS BIGINT) AS late_sum,
       min(ingested_at) AS first_late_at
FROM flagged WHERE is_late GROUP BY 1, 2
"""


def late_correction_report(spark: SparkSession, root: str) -> DataFrame:
    """Windows whose streamed sum differs from the full recomputation
    because the watermark dropped late trades, and by how much."""
    flagged = flag_late(_trades(spark, root), "ts_ms", ARRIVAL, WINDOW_MS, DELAY_MS)
    on_time = F.when(~F.col("is_late"), F.col("trade"))
    per_window = flagged.groupBy("country", "window_start_ms").agg(
        exact_sum(on_time).alias("streamed_sum"),
        exact_sum("trade").alias("full_sum"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_count"),
    )
    return per_window.where(F.col("late_count") > 0).select(
        "country", "window_start_ms", "streamed_sum", "full_sum",
        (F.col("full_sum") - F.coalesce("streamed_sum", F.lit(0))).alias("missing_sum"),
        "late_count",
    )


LATE_CORRECTION_REPORT_SQL = f"""
WITH {ORDERED_CTE}
SELECT country, window_start_ms,
       CAST(sum(trade) FILTER (WHERE NOT is_late) AS BIGINT) AS streamed_sum,
       CAST(sum(trade) AS BIGINT) AS full_sum,
       CAST(sum(trade) - coalesce(sum(trade) FILTER (WHERE NOT is_late), 0) AS BIGINT) AS missing_sum,
       count(*) FILTER (WHERE is_late) AS late_count
FROM flagged GROUP BY 1, 2 HAVING count(*) FILTER (WHERE is_late) > 0
"""


def watermark_progress(spark: SparkSession, root: str) -> DataFrame:
    """Watermark position and late-trade count at the end of every arrival
    minute."""
    flagged = flag_late(_trades(spark, root), "ts_ms", ARRIVAL, WINDOW_MS, DELAY_MS)
    minutes = flagged.groupBy(truncate_ts("ingested_at", 60).alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.max("ts_ms").alias("_max_ts"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
    )
    # One row per arrival minute: bounded by the time span, not the rows.
    upto = Window.orderBy("arrival_minute").rowsBetween(Window.unboundedPreceding, 0)
    return minutes.select(
        "arrival_minute",
        "arrived",
        (F.max("_max_ts").over(upto) - F.lit(DELAY_MS)).alias("watermark_ms"),
        "late",
    )


WATERMARK_PROGRESS_SQL = f"""
WITH {ORDERED_CTE},
minutes AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingested_at) / 60000000.0) * 60000000 AS BIGINT)) AS arrival_minute,
         count(*) AS arrived, max(ts_ms) AS max_ts, count(*) FILTER (WHERE is_late) AS late
  FROM flagged GROUP BY 1)
SELECT arrival_minute, arrived,
       max(max_ts) OVER (ORDER BY arrival_minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 20000 AS watermark_ms,
       late
FROM minutes
"""


def closed_window_sums(
    trades: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS
) -> DataFrame:
    """What an append-mode event-time stream emits after reading all trades
    in arrival order: per country, closed windows with their non-late sums.

    A window is closed once its end plus the delay is <= the largest event
    time of all trades; late trades are excluded.
    """
    flagged = flag_late(trades, "ts_ms", ARRIVAL, window_ms, delay_ms).where(~F.col("is_late"))
    # One row per key and window, written once: the closing test needs the
    # overall largest event time, a single number.
    sums = materialize(
        flagged.groupBy("country", "window_start_ms").agg(
            exact_sum("trade").alias("trade_sum"),
            F.count(F.lit(1)).alias("trade_count"),
            F.max("ts_ms").alias("_max_ts"),
        )
    )
    overall = sums.agg(F.max("_max_ts")).collect()[0][0]
    if overall is None:
        closed = sums.where(F.lit(False))
    else:
        closed = sums.where(F.col("window_start_ms") + F.lit(window_ms + delay_ms) <= F.lit(overall))
    return closed.select(
        "country",
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(window_ms)).alias("window_end_ms"),
        "trade_sum",
        "trade_count",
    )


def event_time_window_results(spark: SparkSession, root: str) -> DataFrame:
    """Batch statement of the streaming window job's final output."""
    return closed_window_sums(_trades(spark, root))


def closed_window_sums_sql(window_ms: int, delay_ms: int, select_prefix: str = "") -> str:
    """SQL for the closed, non-late window sums under window and delay."""
    w, d = window_ms, delay_ms
    return f"""
WITH {TRADES_CTE},
ordered AS (
  SELECT *, {floor_expr('ts_ms', w)} AS window_start_ms,
         max(ts_ms) OVER (ORDER BY ingested_at, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before_ms
  FROM trades),
kept AS (SELECT * FROM ordered WHERE NOT coalesce(window_start_ms + {w + d} <= max_before_ms, false))
SELECT {select_prefix}country, window_start_ms, window_start_ms + {w} AS window_end_ms,
       CAST(sum(trade) AS BIGINT) AS trade_sum, count(*) AS trade_count
FROM kept GROUP BY country, window_start_ms
HAVING window_start_ms + {w + d} <= (SELECT max(ts_ms) FROM trades)
"""


EVENT_TIME_WINDOW_STREAM_SQL = closed_window_sums_sql(WINDOW_MS, DELAY_MS)


def window_emit_times(spark: SparkSession, root: str) -> DataFrame:
    """When each closed window would be emitted under the watermark, in
    arrival time, and the latency from the window's end."""
    trades = materialize(_trades(spark, root))
    flagged = flag_late(trades, "ts_ms", ARRIVAL, WINDOW_MS, DELAY_MS).where(~F.col("is_late"))
    windows = flagged.select("country", "window_start_ms").distinct()
    closing = window_close_arrivals(trades, windows, "ts_ms", ARRIVAL, WINDOW_MS, DELAY_MS)
    emitted = closing.where(F.col("_close_key").isNotNull())
    end = F.col("window_start_ms") + F.lit(WINDOW_MS)
    emit_at = F.col("_close_key.ingested_at")
    return emitted.select(
        "country",
        "window_start_ms",
        end.alias("window_end_ms"),
        emit_at.alias("emit_at"),
        (F.unix_millis(emit_at) - end).alias("latency_ms"),
    )


WINDOW_EMIT_TIMES_SQL = f"""
WITH {ORDERED_CTE},
windows AS (SELECT DISTINCT country, window_start_ms FROM flagged WHERE NOT is_late),
running AS (SELECT ingested_at, event_id,
                   max(ts_ms) OVER (ORDER BY ingested_at, event_id ROWS UNBOUNDED PRECEDING) AS running_max
            FROM trades),
closes AS (
  SELECT w.country, w.window_start_ms,
         (SELECT min(r.ingested_at) FROM running r WHERE r.running_max >= w.window_start_ms + 30000) AS emit_at
  FROM windows w)
SELECT country, window_start_ms, window_start_ms + 10000 AS window_end_ms, emit_at,
       CAST(floor(epoch_us(emit_at) / 1000.0) AS BIGINT) - (window_start_ms + 10000) AS latency_ms
FROM closes WHERE emit_at IS NOT NULL
"""


def param_window_sums(spark: SparkSession, root: str, profile: int = 3) -> DataFrame:
    """Closed event-time window sums with window length and watermark delay
    read from a job-parameter profile (10 s and 20 s when unset)."""
    params = resolve_profile(read_table(spark, root, "job_params"), profile)
    window_s = whole_seconds(params, "window_seconds", 10)
    delay_s = whole_seconds(params, "delay_seconds", 20, least=0)
    sums = closed_window_sums(_trades(spark, root), window_s * 1000, delay_s * 1000)
    return sums.select(F.lit(profile).cast("int").alias("profile"), *sums.columns)


PARAM_WINDOW_SUMS_SQL = closed_window_sums_sql(3_600_000, 0, "CAST(3 AS INTEGER) AS profile, ")


def producer_late_share(spark: SparkSession, root: str) -> DataFrame:
    """Per producer: trades, trades that arrived after their 10-second
    window had closed under the 20-second delay, and their share. Feeds
    with a high share are the ones that would need a longer delay."""
    flagged = flag_late(_trades(spark, root, ("producer",)), "ts_ms", ARRIVAL, WINDOW_MS, DELAY_MS)
    per_producer = flagged.groupBy("producer").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_trades"),
    )
    return per_producer.withColumn("late_share", F.col("late_trades") / F.col("trades"))


PRODUCER_LATE_SHARE_SQL = f"""
WITH {TRADES_CTE},
ordered AS (
  SELECT *, max(ts_ms) OVER (ORDER BY ingested_at, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before_ms
  FROM trades),
flagged AS (
  SELECT producer, coalesce({floor_expr('ts_ms', 10000)} + 30000 <= max_before_ms, false) AS is_late
  FROM ordered)
SELECT producer, count(*) AS trades, count(*) FILTER (WHERE is_late) AS late_trades,
       count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM flagged GROUP BY producer
"""
