import pytest
from pyspark.sql import functions as F

from eventide.plans import trade_reports as tr
from tests.helpers import assert_same_rows, duck_rows, spark_rows

SQL_CHECKED = [
    ("trade_dedup", tr.trade_dedup, tr.TRADE_DEDUP_SQL),
    ("trade_quarantine", tr.trade_quarantine, tr.TRADE_QUARANTINE_SQL),
    ("trade_magnitude_histogram", tr.trade_magnitude_histogram, tr.TRADE_MAGNITUDE_HISTOGRAM_SQL),
    ("daily_country_summary", tr.daily_country_summary, tr.DAILY_COUNTRY_SUMMARY_SQL),
    ("key_skew_report", tr.key_skew_report, tr.KEY_SKEW_REPORT_SQL),
    ("top_countries_per_window", tr.top_countries_per_window, tr.TOP_COUNTRIES_PER_WINDOW_SQL),
    ("producer_input_rates", tr.producer_input_rates, tr.PRODUCER_INPUT_RATES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
def test_matches_sql(spark, sf001, duck001, name, fn, sql):
    assert_same_rows(spark_rows(fn(spark, sf001)), duck_rows(duck001, sql), name)


TRADES = """
WITH first_arrival AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) rn
                 FROM trade_events) WHERE rn = 1)
SELECT * FROM first_arrival WHERE country IS NOT NULL AND trade IS NOT NULL AND ts_ms IS NOT NULL
"""


def _check_rank_error(values, n, q, got):
    values = sorted(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks, f"{got} is not a value of the group"
    assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_trade_quantiles_rank_error(spark, sf001, duck001):
    got = tr.approx_trade_quantiles(spark, sf001).collect()
    groups = {}
    for country, trade in duck001.execute(f"SELECT country, trade FROM ({TRADES})").fetchall():
        groups.setdefault(country, []).append(trade)
    assert {r.country for r in got} == set(groups)
    for r in got:
        vals = groups[r.country]
        assert r.trade_count == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _check_rank_error(vals, len(vals), q, v)


def test_approx_arrival_lag_quantiles_rank_error(spark, sf001, duck001):
    got = tr.approx_arrival_lag_quantiles(spark, sf001).collect()
    groups = {}
    rows = duck001.execute(f"SELECT producer, CAST(floor(epoch_us(ingested_at) / 1000.0) AS BIGINT) - ts_ms FROM ({TRADES})").fetchall()
    for producer, lag in rows:
        groups.setdefault(producer, []).append(lag)
    assert {r.producer for r in got} == set(groups)
    for r in got:
        vals = groups[r.producer]
        assert r.trades == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            _check_rank_error(vals, len(vals), q, v)


def test_approx_distinct_events_error(spark, sf001, duck001):
    got = {(r.country, r.day): r for r in tr.approx_distinct_events(spark, sf001).collect()}
    want = duck001.execute(
        "SELECT country, CAST(make_timestamp(CAST(floor(ts_ms / 86400000.0) * 86400000000 AS BIGINT)) AS DATE),"
        " count(*), count(DISTINCT event_id) FROM trade_events"
        " WHERE country IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(want)
    for country, day, raw, distinct in want:
        r = got[(country, day)]
        assert r.raw_rows == raw
        assert abs(r.distinct_events - distinct) <= (2 if distinct < 40 else 0.05 * distinct)


def test_heavy_country_detection_bounds(spark, sf001, duck001):
    counts = dict(duck001.execute(f"SELECT country, count(*) FROM ({TRADES}) GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.country: r.est_count for r in tr.heavy_country_detection(spark, sf001).collect()}
    for c, k in counts.items():
        if k >= 0.05 * n:
            assert c in got
        if k < 0.04 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.005 * n


def test_partition_profile_one_partition_per_country(spark, sf001, duck001):
    df = tr.partition_profile(spark, sf001, 4)
    rows = df.collect()
    counts = dict(duck001.execute(f"SELECT country, count(*) FROM ({TRADES}) GROUP BY 1").fetchall())
    assert len(rows) == len(counts) == len({r.country for r in rows})
    assert all(0 <= r.partition < 4 for r in rows)
    assert {r.country: r.trade_count for r in rows} == counts
    # The reported partition is where a full redistribution puts the rows.
    from eventide.operators.dedup import valid_trades
    from eventide.sources.tables import read_table

    trades = valid_trades(read_table(spark, sf001, "trade_events"))
    actual = (
        trades.repartition(4, "country")
        .select("country", F.spark_partition_id().alias("p"))
        .distinct()
        .collect()
    )
    assert {(r.country, r.p) for r in actual} == {(r.country, r.partition) for r in rows}
