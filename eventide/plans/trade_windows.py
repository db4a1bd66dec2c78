"""Window jobs over the trade feed.

The trade feed is the ``trade_events`` table: one row per delivery, with
copies and redeliveries. Every job first reduces it to one trade per event
(the first arrival) and sets aside trades without country, amount or time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedup import first_arrivals, rejected_trades, valid_trades
from eventide.operators.windows import arrival_window_sum, far_from_median, window_apply, window_process, window_sum
from eventide.plans.oracle import TRADES_CTE, floor_expr
from eventide.sources.tables import read_table


def event_time_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Total trade per country per 10-second event-time window.

    Every window is returned, open or closed, and no trade counts as late:
    this is the full recomputation that streamed results are checked
    against. Unknown country keys stay as they are.
    """
    trades = valid_trades(read_table(spark, root, "trade_events"))
    return window_sum(trades, ("country",), "ts_ms", "trade", 10_000)


EVENT_TIME_WINDOW_SUMS_SQL = f"""
WITH {TRADES_CTE}
SELECT country, {floor_expr('ts_ms', 10000)} AS window_start_ms,
       {floor_expr('ts_ms', 10000)} + 10000 AS window_end_ms,
       CAST(sum(trade) AS BIGINT) AS trade_sum, count(*) AS trade_count
FROM trades GROUP BY 1, 2
"""


def write_event_time_window_sums(spark: SparkSession, root: str, out: str) -> None:
    """Write the window result table to ``out/windows`` and the set-aside
    trades (first arrivals without country, trade or ts_ms) to
    ``out/rejected``."""
    event_time_window_sums(spark, root).write.mode("overwrite").parquet(f"{out}/windows")
    rejected_trades(read_table(spark, root, "trade_events")).write.mode("overwrite").parquet(
        f"{out}/rejected"
    )


def processing_time_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Total trade per country per 10-second arrival-time window.

    The window is taken from ``ingested_at`` of the first arrival; the
    record's event time is ignored, so trades with a null or odd ts_ms still
    count, and a later redelivery never counts again in a later window.
    """
    events = read_table(spark, root, "trade_events")
    first = first_arrivals(events, "event_id", "ingested_at", ["country", "trade"])
    trades = first.where(F.col("country").isNotNull() & F.col("trade").isNotNull())
    return arrival_window_sum(trades, ("country",), "ingested_at", "trade", 10)


PROCESSING_TIME_WINDOW_SUMS_SQL = """
WITH first_arrival AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
    FROM trade_events) WHERE rn = 1 AND country IS NOT NULL AND trade IS NOT NULL)
SELECT country,
       make_timestamp(CAST(floor(epoch_us(ingested_at) / 10000000.0) * 10000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(epoch_us(ingested_at) / 10000000.0) * 10000000 AS BIGINT) + 10000000) AS window_end,
       CAST(sum(trade) AS BIGINT) AS trade_sum, count(*) AS trade_count
FROM first_arrival GROUP BY 1, 2, 3
"""


def window_trade_details(spark: SparkSession, root: str, length_seconds: int = 3600) -> DataFrame:
    """Whole-window function over one-hour event-time windows per country:
    count, sum, min, max, median and the sorted trade amounts."""
    trades = valid_trades(read_table(spark, root, "trade_events"))
    return window_apply(trades, ("country",), "ts_ms", "trade", length_seconds * 1000)


WINDOW_TRADE_DETAILS_SQL = f"""
WITH {TRADES_CTE}
SELECT country, {floor_expr('ts_ms', 3600000)} AS window_start_ms,
       count(*) AS trade_count, CAST(sum(trade) AS BIGINT) AS trade_sum,
       min(trade) AS trade_min, max(trade) AS trade_max,
       CAST(median(trade) AS DOUBLE) AS trade_median,
       list(trade ORDER BY trade) AS trades
FROM trades GROUP BY 1, 2
"""


def write_processing_time_window_sums(spark: SparkSession, root: str, out: str) -> None:
    """Write the arrival-time window result table to ``out``."""
    processing_time_window_sums(spark, root).write.mode("overwrite").parquet(out)


def window_trade_outliers(spark: SparkSession, root: str, window_seconds: int = 3600, factor: int = 10) -> DataFrame:
    """Trades far from the median of their country's one-hour window, found
    by a function that sees each window as a whole."""
    trades = valid_trades(read_table(spark, root, "trade_events")).select("event_id", "country", "trade", "ts_ms")
    schema = (
        "event_id bigint, country int, window_start_ms bigint, trade bigint, window_median double, window_mad double"
    )
    return window_process(trades, far_from_median(factor), schema, width_ms=window_seconds * 1000)


WINDOW_TRADE_OUTLIERS_SQL = f"""
WITH {TRADES_CTE},
w AS (SELECT event_id, country, CAST(trade AS HUGEINT) AS trade, {floor_expr('ts_ms', 3600000)} AS window_start_ms FROM trades),
m AS (
  SELECT country, window_start_ms, list_sort(list(trade)) AS v FROM w GROUP BY ALL),
med AS (SELECT country, window_start_ms, v[(len(v) + 1) // 2] + v[len(v) // 2 + 1] AS twice FROM m),
d AS (SELECT w.*, med.twice, abs(2 * w.trade - med.twice) AS far FROM w JOIN med USING (country, window_start_ms)),
s AS (
  SELECT country, window_start_ms, f[(len(f) + 1) // 2] + f[len(f) // 2 + 1] AS fourfold
  FROM (SELECT country, window_start_ms, list_sort(list(far)) AS f FROM d GROUP BY ALL))
SELECT event_id, country, window_start_ms, CAST(trade AS BIGINT) AS trade,
       CAST(twice AS DOUBLE) / 2 AS window_median, CAST(fourfold AS DOUBLE) / 4 AS window_mad
FROM d JOIN s USING (country, window_start_ms) WHERE 2 * far > 10 * fourfold
"""
