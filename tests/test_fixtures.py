"""Golden cases: event-time and processing-time traces recorded from running
windowed jobs, and edge cases, replayed through the operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.keys import strict_int
from eventide.functions.time import window_start_ms
from eventide.operators.keys import bucket_key
from eventide.operators.ordered import flag_late, latest_version_asof
from eventide.operators.windows import arrival_window_sum, window_sum
from eventide.plans.lateness import closed_window_sums

UTC = dt.timezone.utc

# Event-time trace (2022-11-26, log times stand in for event times).
F1 = """18:11:41.882,1,1000 18:11:43.887,2,2000 18:11:46.893,3,3000 18:11:47.898,4,4000
18:11:51.906,1,100 18:11:53.907,2,200 18:11:56.908,3,300 18:11:57.910,4,400
18:12:01.916,1,10000 18:12:03.921,2,20000 18:12:06.926,3,30000 18:12:07.928,4,40000
18:12:11.937,1,1000000000 18:12:13.941,2,2000000000 18:12:16.946,3,3000000000 18:12:17.952,4,4000000000
18:12:21.958,1,10 18:12:23.964,2,20 18:12:26.967,3,30 18:12:27.971,4,40
18:12:31.980,1,100000000 18:12:33.985,2,200000000 18:12:36.988,3,300000000 18:12:37.993,4,400000000
18:12:42.002,1,10 18:12:44.005,2,20 18:12:47.010,3,30 18:12:48.016,4,40
18:12:52.021,1,100 18:12:54.025,2,200 18:12:57.028,3,300 18:12:58.034,4,400
18:13:02.041,1,1000000 18:13:04.045,2,2000000 18:13:07.047,3,3000000 18:13:08.052,4,4000000
18:13:12.062,1,10000000 18:13:14.067,2,20000000 18:13:17.072,3,30000000 18:13:18.076,4,40000000
18:13:22.087,1,1000000 18:13:24.090,2,2000000"""

# Processing-time trace (2022-11-27), including the unlogged second trade of
# country 1 in every cycle.
F2 = """15:40:46.251,1,10000000 15:40:46.251,1,50000000 15:40:48.254,2,20000000 15:40:51.259,3,30000000
15:40:52.265,4,40000000 15:40:56.275,1,10 15:40:56.275,1,50 15:40:58.280,2,20 15:41:01.286,3,30
15:41:02.291,4,40 15:41:06.296,1,1000000000 15:41:06.296,1,5000000000 15:41:08.299,2,2000000000
15:41:11.301,3,3000000000 15:41:12.306,4,4000000000 15:41:16.316,1,100000000 15:41:16.316,1,500000000
15:41:18.321,2,200000000 15:41:21.325,3,300000000 15:41:22.329,4,400000000 15:41:26.335,1,1
15:41:26.335,1,5 15:41:28.339,2,2 15:41:31.344,3,3 15:41:32.348,4,4 15:41:36.357,1,100 15:41:36.357,1,500
15:41:38.361,2,200 15:41:41.366,3,300 15:41:42.368,4,400 15:41:46.373,1,1000000 15:41:46.373,1,5000000
15:41:48.378,2,2000000 15:41:51.381,3,3000000 15:41:52.387,4,4000000 15:41:56.394,1,1000000000
15:41:56.394,1,5000000000 15:41:58.397,2,2000000000"""


def _trace(text, day):
    rows = []
    for i, item in enumerate(text.split()):
        clock, country, trade = item.split(",")
        t = dt.datetime.strptime(f"{day} {clock}", "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=UTC)
        rows.append((i, int(country), int(trade), int(t.timestamp() * 1000), t))
    return rows


def _trades(spark, text, day):
    return spark.createDataFrame(
        _trace(text, day), "event_id bigint, country int, trade bigint, ts_ms bigint, ingested_at timestamp"
    )


def _ms(day, clock):
    return int(dt.datetime.strptime(f"{day} {clock}", "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC).timestamp() * 1000)


F1_SUMS = {
    "18:11:40": [1000, 2000, 3000, 4000],
    "18:11:50": [100, 200, 300, 400],
    "18:12:00": [10000, 20000, 30000, 40000],
    "18:12:10": [1000000000, 2000000000, 3000000000, 4000000000],
    "18:12:20": [10, 20, 30, 40],
    "18:12:30": [100000000, 200000000, 300000000, 400000000],
    "18:12:40": [10, 20, 30, 40],
    "18:12:50": [100, 200, 300, 400],
    "18:13:00": [1000000, 2000000, 3000000, 4000000],
    "18:13:10": [10000000, 20000000, 30000000, 40000000],
    "18:13:20": [1000000, 2000000],
}


def _expected(table, day, closed_only=False):
    out = set()
    for i, (clock, sums) in enumerate(table.items()):
        if closed_only and i >= 8:
            continue
        for country, s in enumerate(sums, start=1):
            out.add((country, _ms(day, clock), s))
    return out


def test_event_time_trace_all_windows(spark):
    got = window_sum(_trades(spark, F1, "2022-11-26"), with_end=False, with_count=False).collect()
    assert {tuple(r) for r in got} == _expected(F1_SUMS, "2022-11-26")
    assert len(got) == 42


def test_event_time_trace_closed_windows(spark):
    got = closed_window_sums(_trades(spark, F1, "2022-11-26")).collect()
    assert {(r.country, r.window_start_ms, r.trade_sum) for r in got} == _expected(
        F1_SUMS, "2022-11-26", closed_only=True
    )
    assert len(got) == 32


F2_SUMS = {
    "15:40:40": [60000000, 20000000],
    "15:40:50": [60, 20, 30000000, 40000000],
    "15:41:00": [6000000000, 2000000000, 30, 40],
    "15:41:10": [600000000, 200000000, 3000000000, 4000000000],
    "15:41:20": [6, 2, 300000000, 400000000],
    "15:41:30": [600, 200, 3, 4],
    "15:41:40": [6000000, 2000000, 300, 400],
    "15:41:50": [6000000000, 2000000000, 3000000, 4000000],
}


def test_processing_time_trace(spark):
    trades = _trades(spark, F2, "2022-11-27").withColumn("ts_ms", F.lit(None).cast("bigint"))
    got = arrival_window_sum(trades).collect()
    want = set()
    for clock, sums in F2_SUMS.items():
        for country, s in enumerate(sums, start=1):
            start = dt.datetime.strptime(f"2022-11-27 {clock}", "%Y-%m-%d %H:%M:%S")
            want.add((country, start, s))
    assert {(r.country, r.window_start.replace(tzinfo=None), r.trade_sum) for r in got} == want


def test_late_records_strict_rule(spark):
    # (arrival position, country, trade, event time ms), one batch per step.
    rows = [(0, 1, 1, 1000), (1, 2, 1, 35000), (2, 1, 10, 2000), (3, 1, 100, 3000), (4, 1, 1000, 12000), (5, 2, 1, 100000)]
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame(
        [(i, c, t, ms, base + dt.timedelta(seconds=i)) for i, c, t, ms in rows],
        "event_id bigint, country int, trade bigint, ts_ms bigint, ingested_at timestamp",
    )
    flags = {r.event_id: r.is_late for r in flag_late(df).collect()}
    assert flags == {0: False, 1: False, 2: True, 3: True, 4: False, 5: False}
    got = {(r.country, r.window_start_ms, r.trade_sum) for r in closed_window_sums(df).collect()}
    assert got == {(1, 0, 1), (1, 10000, 1000), (2, 30000, 1)}


def test_config_enrichment_as_of(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)

    def at(ms):
        return base + dt.timedelta(milliseconds=ms)

    versions = spark.createDataFrame(
        [(at(1000), 0, 0), (at(6000), 1, 5), (at(11000), 2, 10), (at(11000), 3, 15)],
        "valid_from timestamp, seq bigint, value bigint",
    )
    data = spark.createDataFrame(
        [("100000", at(0)), ("100001", at(1000)), ("100005", at(5999)), ("100006", at(6000)), ("100011", at(11000))],
        "payload string, emitted_at timestamp",
    ).withColumn("bucket", bucket_key("payload"))
    out = latest_version_asof(
        data, F.unix_micros("emitted_at"), versions, F.unix_micros("valid_from"),
        F.struct("valid_from", "seq", "value"), "v", n_chunks=3,
    ).collect()
    got = {r.payload: (r.bucket, r.v.value if r.v else None) for r in out}
    assert got == {"100000": (0, None), "100001": (1, 0), "100005": (5, 0), "100006": (6, 5), "100011": (1, 15)}


def test_bucket_keys_and_invalid_payloads(spark):
    texts = ["-13", "+7", "", "1.5", " 12 ", "2147483648", "-2147483648", "0007", "１２", "12e3", None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [tuple(r) for r in df.select(strict_int("p"), bucket_key("p")).collect()]
    assert got == [
        (-13, -3), (7, 7), (None, None), (None, None), (None, None), (None, None),
        (-2147483648, -8), (7, 7), (12, 2), (None, None), (None, None),
    ]


def test_sum_overflow_raises(spark):
    df = spark.createDataFrame(
        [(1, 1, 9223372036854775807, 0), (2, 1, 1, 1)], "event_id bigint, country int, trade bigint, ts_ms bigint"
    )
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW|overflow"):
        window_sum(df).collect()


def test_window_start_floors_before_epoch(spark):
    df = spark.createDataFrame([(-1,), (9999,), (10000,)], "t bigint")
    assert [r[0] for r in df.select(window_start_ms("t")).collect()] == [-10000, 0, 10000]


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "event_id bigint, country int, trade bigint, ts_ms bigint")
    out = window_sum(df)
    assert out.count() == 0
    assert out.columns == ["country", "window_start_ms", "window_end_ms", "trade_sum", "trade_count"]
