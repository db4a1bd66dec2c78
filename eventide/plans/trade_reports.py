"""Reports over the trade feed: deduplication, validation, key skew,
distributions and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import magnitude
from eventide.functions.time import epoch_us, truncate_ts, utc_day_of_ms, window_start_ms
from eventide.operators.dedup import first_arrival_rows, first_arrivals, valid_trades
from eventide.operators.keys import key_skew, partition_profile as profile_partitions, top_n_per_group
from eventide.operators.ordered import materialize
from eventide.operators.quality import quarantine
from eventide.operators.sinks import write_balanced
from eventide.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from eventide.operators.windows import exact_sum
from eventide.plans.oracle import TRADES_CTE, floor_expr
from eventide.session import scratch_path
from eventide.sources.tables import read_table

TRADE_COLUMNS = ["event_id", "country", "trade", "ts_ms", "ingested_at", "producer", "memo"]


def balanced_trade_export(spark: SparkSession, root: str, writers: int = 4) -> DataFrame:
    """Export all trades through writers that share them evenly, each country
    through one writer, and report what the published files hold."""
    out = scratch_path(spark, "trade-export")
    write_balanced_trades(spark, root, out, writers)
    written = spark.read.schema("event_id bigint, country int, trade bigint, ts_ms bigint, writer int").parquet(out)
    return written.groupBy("country", "writer").agg(
        F.count(F.lit(1)).alias("trade_count"), exact_sum("trade").alias("trade_sum")
    )


def write_balanced_trades(spark: SparkSession, root: str, out: str, writers: int = 4) -> None:
    """Write every trade with its id, country, amount and event time to
    ``out``, all files at once or none."""
    trades = valid_trades(read_table(spark, root, "trade_events")).select("event_id", "country", "trade", "ts_ms")
    write_balanced(materialize(trades), out, "country", writers)


def trade_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id, invalid rows included: the first arrival's
    columns unchanged plus the number of copies received."""
    events = read_table(spark, root, "trade_events")
    first = first_arrival_rows(events, "event_id", "ingested_at")
    return first.select(*TRADE_COLUMNS, F.col("_copies").alias("copies"))


TRADE_DEDUP_SQL = """
SELECT event_id, country, trade, ts_ms, ingested_at, producer, memo, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn,
         count(*) OVER (PARTITION BY event_id) AS copies
  FROM trade_events) WHERE rn = 1
"""


def write_trade_dedup(spark: SparkSession, root: str, out: str) -> None:
    """Write the deduplicated trade table to ``out``."""
    trade_dedup(spark, root).write.mode("overwrite").parquet(out)


# Trade events before this instant (2000-01-01 UTC) are treated as bogus.
EPOCH_MS_2000 = 946_684_800_000


def trade_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every event whose first arrival fails a check, with all reasons."""
    events = read_table(spark, root, "trade_events")
    first = first_arrivals(events, "event_id", "ingested_at", ["country", "trade", "ts_ms"])
    codes = read_table(spark, root, "country_codes").select(
        "country", F.lit(True).alias("_known")
    ).dropDuplicates(["country"])
    joined = first.join(codes, "country", "left")
    checks = [
        ("null_country", F.col("country").isNull()),
        ("null_trade", F.col("trade").isNull()),
        ("null_ts", F.col("ts_ms").isNull()),
        ("unknown_country", F.col("country").isNotNull() & F.col("_known").isNull()),
        ("ts_before_2000", F.col("ts_ms") < F.lit(EPOCH_MS_2000)),
        ("ts_ahead", F.col("ts_ms") > F.unix_millis("ingested_at")),
    ]
    flagged = quarantine(joined, checks, ["event_id", "ingested_at"])
    return flagged.select("event_id", "reasons", "ingested_at")


def write_trade_quarantine(spark: SparkSession, root: str, out: str) -> None:
    """Write the quarantine table to ``out``."""
    trade_quarantine(spark, root).write.mode("overwrite").parquet(out)


TRADE_QUARANTINE_SQL = """
WITH first_arrival AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
    FROM trade_events) WHERE rn = 1),
checked AS (
  SELECT f.event_id, f.ingested_at, list_filter([
      CASE WHEN f.country IS NULL THEN 'null_country' END,
      CASE WHEN f.trade IS NULL THEN 'null_trade' END,
      CASE WHEN f.ts_ms IS NULL THEN 'null_ts' END,
      CASE WHEN f.country IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM country_codes c WHERE c.country = f.country) THEN 'unknown_country' END,
      CASE WHEN f.ts_ms < 946684800000 THEN 'ts_before_2000' END,
      CASE WHEN f.ts_ms > CAST(floor(epoch_us(f.ingested_at) / 1000.0) AS BIGINT) THEN 'ts_ahead' END], lambda x: x IS NOT NULL) AS reasons
  FROM first_arrival f)
SELECT event_id, reasons, ingested_at FROM checked WHERE len(reasons) > 0
"""


def trade_magnitude_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Trades per country by power-of-ten magnitude (number of digits of the absolute amount minus one)."""
    trades = valid_trades(read_table(spark, root, "trade_events"))
    return trades.groupBy("country", magnitude("trade").alias("magnitude")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        exact_sum("trade").alias("trade_sum"),
        F.count(F.when(F.col("trade") < 0, 1)).alias("negative_count"),
    )


TRADE_MAGNITUDE_HISTOGRAM_SQL = f"""
WITH {TRADES_CTE}
SELECT country,
       CASE WHEN trade = 0 THEN NULL ELSE length(CAST(abs(CAST(trade AS HUGEINT)) AS VARCHAR)) - 1 END AS magnitude,
       count(*) AS trade_count, CAST(sum(trade) AS BIGINT) AS trade_sum,
       count(*) FILTER (WHERE trade < 0) AS negative_count
FROM trades GROUP BY 1, 2
"""


# More than this many milliseconds between event time and arrival marks a
# trade as a late arrival in the daily summary.
LATE_ARRIVAL_MS = 30_000


def daily_country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-country trade summary labelled from the country dimension.

    Countries missing from the dimension keep their rows with null labels.
    Trades whose event time is no calendar date are left out.
    """
    trades = valid_trades(read_table(spark, root, "trade_events"), extra=["producer"])
    trades = trades.where(utc_day_of_ms("ts_ms").isNotNull())
    late = epoch_us("ingested_at") > (F.col("ts_ms").cast("decimal(20,0)") + LATE_ARRIVAL_MS) * 1000
    daily = trades.groupBy("country", utc_day_of_ms("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        exact_sum("trade").alias("trade_sum"),
        F.min("trade").alias("trade_min"),
        F.max("trade").alias("trade_max"),
        F.count_distinct("producer").alias("producers"),
        F.count(F.when(late, 1)).alias("late_arrivals"),
    )
    codes = read_table(spark, root, "country_codes").dropDuplicates(["country"])
    labelled = daily.join(codes, "country", "left")
    return labelled.select(
        "country", "day", "code", "label", "region", "trade_count", "trade_sum",
        "trade_min", "trade_max", "producers", "late_arrivals",
    )


DAILY_COUNTRY_SUMMARY_SQL = f"""
WITH {TRADES_CTE}
SELECT t.country, CAST(make_timestamp(CAST(floor(t.ts_ms / 86400000.0) * 86400000000 AS BIGINT)) AS DATE) AS day,
       any_value(c.code) AS code, any_value(c.label) AS label, any_value(c.region) AS region,
       count(*) AS trade_count, CAST(sum(t.trade) AS BIGINT) AS trade_sum,
       min(t.trade) AS trade_min, max(t.trade) AS trade_max,
       count(DISTINCT t.producer) AS producers,
       count(*) FILTER (WHERE epoch_us(t.ingested_at) - t.ts_ms * 1000 > 30000000) AS late_arrivals
FROM trades t LEFT JOIN country_codes c ON c.country = t.country
GROUP BY 1, 2
"""


def key_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Trades per country, share of all trades, rank by size and raw rows."""
    events = read_table(spark, root, "trade_events")
    trades = valid_trades(events)
    return key_skew(trades, "country", raw=events).select(
        "country", "trade_count", "share", "rank", "raw_rows"
    )


KEY_SKEW_REPORT_SQL = f"""
WITH {TRADES_CTE},
counts AS (SELECT country, count(*) AS trade_count FROM trades GROUP BY 1),
raw AS (SELECT country, count(*) AS raw_rows FROM trade_events WHERE country IS NOT NULL GROUP BY 1)
SELECT c.country, c.trade_count, c.trade_count / sum(c.trade_count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY c.trade_count DESC, c.country) AS INTEGER) AS rank,
       r.raw_rows
FROM counts c LEFT JOIN raw r USING (country)
"""


def partition_profile(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Partition of ``n`` that holds each country's trades when the feed is
    redistributed by country, with the number of trades per country."""
    trades = valid_trades(read_table(spark, root, "trade_events"))
    return profile_partitions(trades, "country", n)


def top_countries_per_window(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` countries with the largest trade sum per one-hour window."""
    trades = valid_trades(read_table(spark, root, "trade_events"))
    sums = trades.groupBy(window_start_ms("ts_ms", 3_600_000).alias("window_start_ms"), "country").agg(
        exact_sum("trade").alias("trade_sum")
    )
    top = top_n_per_group(sums, ["window_start_ms"], [F.desc("trade_sum"), F.asc("country")], n)
    return top.select("window_start_ms", "rank", "country", "trade_sum")


TOP_COUNTRIES_PER_WINDOW_SQL = f"""
WITH {TRADES_CTE},
sums AS (SELECT {floor_expr('ts_ms', 3600000)} AS window_start_ms, country,
                CAST(sum(trade) AS BIGINT) AS trade_sum FROM trades GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start_ms
                  ORDER BY trade_sum DESC, country) AS INTEGER) AS rank FROM sums)
SELECT window_start_ms, rank, country, trade_sum FROM ranked WHERE rank <= 3
"""


def producer_input_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rows received per producer per arrival minute, copies included."""
    events = read_table(spark, root, "trade_events")
    return events.groupBy("producer", truncate_ts("ingested_at", 60).alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_distinct("event_id").alias("distinct_events"),
    )


PRODUCER_INPUT_RATES_SQL = """
SELECT producer,
       make_timestamp(CAST(floor(epoch_us(ingested_at) / 60000000.0) * 60000000 AS BIGINT)) AS arrival_minute,
       count(*) AS received, count(DISTINCT event_id) AS distinct_events
FROM trade_events GROUP BY 1, 2
"""


def approx_trade_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 trade per country (rank error far
    below 1% of the group)."""
    trades = valid_trades(read_table(spark, root, "trade_events"))
    return approx_quantiles(
        trades, ["country"], "trade", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "trade_count"
    )


def approx_arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate arrival-lag quantiles per producer, to size the watermark
    delay. Lag is arrival epoch ms minus event ms and may be negative."""
    trades = valid_trades(read_table(spark, root, "trade_events"), extra=["producer"])
    lagged = trades.withColumn("lag_ms", F.unix_millis("ingested_at") - F.col("ts_ms"))
    return approx_quantiles(
        lagged, ["producer"], "lag_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, "trades"
    )


def approx_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and estimated distinct events per country and UTC day,
    without deduplicating first. Event times that are no date are left out."""
    events = read_table(spark, root, "trade_events").where(
        F.col("country").isNotNull() & F.col("ts_ms").isNotNull()
    )
    dated = events.withColumn("day", utc_day_of_ms("ts_ms")).where("day is not null")
    return approx_distinct(dated, ["country", "day"], "event_id", rsd=0.01).select(
        "country", "day", "raw_rows", "distinct_events"
    )


def heavy_country_detection(spark: SparkSession, root: str, phi: float = 0.05) -> DataFrame:
    """Countries holding at least a share ``phi`` of all trades."""
    trades = valid_trades(read_table(spark, root, "trade_events"))
    return heavy_hitters(trades, "country", phi)
