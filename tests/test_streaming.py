"""Streaming jobs on small made-up feeds: one file per micro-batch, a stop
and restart from the checkpoint, and a replayed micro-batch."""

import datetime as dt
import random
import time
from pathlib import Path

from pyspark.sql import functions as F

from eventide.session import checkpoint_root
from eventide.sources.tables import SCHEMAS
from eventide.streaming.changes import change_publisher, read_changes
from eventide.streaming.dedup import start_trade_dedup_stream
from eventide.streaming.windows import (
    WINDOW_RESULT_SCHEMA,
    read_results,
    start_event_time_window_stream,
    window_batch_processor,
)

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _write_batch(spark, folder, k, rows):
    # Made-up trade deliveries: (event_id, country, trade, ts_ms, seconds after BASE).
    df = spark.createDataFrame(
        [(e, c, t, ms, BASE + dt.timedelta(seconds=s), "feed-a", None) for e, c, t, ms, s in rows],
        SCHEMAS["trade_events"],
    )
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/slice={k:05d}")
    time.sleep(0.05)


def test_event_time_stream_strict_rule_and_restart(spark, tmp_path):
    run = str(tmp_path)
    src = f"{run}/in"

    def start():
        return start_event_time_window_stream(spark, src, f"{run}/out", f"{run}/late", f"{run}/ck")

    # Batch 0 holds a trade that moves the watermark and, after it, a trade
    # of an already closed window: late within the same micro-batch.
    _write_batch(spark, src, 0, [(1, 1, 1, 1000, 0), (2, 2, 1, 35000, 1), (3, 1, 10, 2000, 2)])
    _write_batch(spark, src, 1, [(4, 1, 100, 3000, 3), (5, 1, 1000, 12000, 4), (1, 1, 1, 1000, 5)])
    start().awaitTermination()
    _write_batch(spark, src, 2, [(6, 2, 1, 100000, 6), (2, 2, 1, 35000, 7)])
    start().awaitTermination()
    got = {(r.country, r.window_start_ms, r.trade_sum, r.trade_count) for r in read_results(spark, f"{run}/out", WINDOW_RESULT_SCHEMA).collect()}
    assert got == {(1, 0, 1, 1), (1, 10000, 1000, 1), (2, 30000, 1, 1)}
    late = {r.event_id for r in spark.read.parquet(f"{run}/late").collect()}
    assert late == {3, 4}


def test_replayed_batch_rewrites_its_output(spark, tmp_path):
    run = str(tmp_path)
    process = window_batch_processor(spark, f"{run}/state", f"{run}/out", f"{run}/late", 10_000, 20_000)
    updated = spark.createDataFrame(
        [(1, (BASE, 1, 5, 1000), BASE, BASE), (2, (BASE, 1, 7, 45000), BASE, BASE)],
        "event_id bigint, _first struct<ingested_at:timestamp,country:int,trade:bigint,ts_ms:bigint>, "
        "_first_seen timestamp, _last_seen timestamp",
    )
    process(updated, 0)
    process(updated, 0)
    rows = read_results(spark, f"{run}/out", WINDOW_RESULT_SCHEMA).collect()
    assert [(r.country, r.window_start_ms, r.trade_sum) for r in rows] == [(1, 0, 5)]


def test_dedup_stream_passes_each_event_once(spark, tmp_path):
    run = str(tmp_path)
    src = f"{run}/in"

    def start():
        return start_trade_dedup_stream(spark, src, f"{run}/out", f"{run}/ck")

    _write_batch(spark, src, 0, [(1, 1, 5, 1000, 0), (1, 1, 5, 1000, 0), (2, None, 3, 2000, 1), (1, 1, 5, 1000, 3)])
    start().awaitTermination()
    _write_batch(spark, src, 1, [(1, 1, 5, 1000, 9), (3, 4, 1, 5000, 10), (2, None, 3, 2000, 11)])
    start().awaitTermination()
    rows = spark.read.parquet(f"{run}/out").select(
        "event_id", "country", F.unix_micros("ingested_at").alias("us")
    ).collect()
    assert sorted((r.event_id, r.country) for r in rows) == [(1, 1), (2, None), (3, 4)]
    first = {r.event_id: r.us for r in rows}
    assert first[1] == int(BASE.timestamp()) * 1_000_000


def test_native_watermark_stream_judges_per_batch(spark, tmp_path):
    from eventide.streaming.windows import start_native_window_stream

    run = str(tmp_path)
    src = f"{run}/in"
    batches = [
        [(1, 1, 1, 1000, 0)],
        [(2, 2, 1, 35000, 1)],
        [(3, 1, 10, 2000, 2)],
        [(4, 1, 100, 3000, 3), (5, 1, 1000, 12000, 3)],
        [(6, 2, 1, 100000, 4)],
    ]
    for k, rows in enumerate(batches):
        _write_batch(spark, src, k, rows)
    q = start_native_window_stream(spark, src, f"{run}/out", f"{run}/ck")
    q.awaitTermination()
    got = {(r.country, r.window_start_ms, r.trade_sum) for r in spark.read.parquet(f"{run}/out").collect()}
    # Spark accepts the trade sent right after the batch that moved the
    # watermark (sum 11), where the per-record rule drops it.
    assert got == {(1, 0, 11), (1, 10000, 1000), (2, 30000, 1)}


def test_event_time_trace_as_a_stream_with_restart(spark, tmp_path):
    from tests.test_fixtures import F1, F1_SUMS, _expected, _trace

    run = str(tmp_path)
    src = f"{run}/in"
    rows = _trace(F1, "2022-11-26")

    def write(k, part):
        df = spark.createDataFrame(
            [(e, c, t, ms, at, "feed", None) for e, c, t, ms, at in part], SCHEMAS["trade_events"]
        )
        df.coalesce(1).write.mode("overwrite").parquet(f"{src}/slice={k:05d}")
        time.sleep(0.05)

    def start():
        return start_event_time_window_stream(spark, src, f"{run}/out", f"{run}/late", f"{run}/ck")

    write(0, rows[:14])
    write(1, rows[14:28])
    start().awaitTermination()
    write(2, rows[28:])
    start().awaitTermination()
    got = {(r.country, r.window_start_ms, r.trade_sum) for r in read_results(spark, f"{run}/out", WINDOW_RESULT_SCHEMA).collect()}
    assert got == _expected(F1_SUMS, "2022-11-26", closed_only=True)
    assert len(got) == 32


def test_stream_session_leaves_caller_settings_alone(spark):
    from eventide.streaming.state import stream_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    session = stream_session(spark, 3)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert stream_session(spark, None) is spark


def _delivered(spark, rows):
    # Made-up trades: (event_id, country, trade, ts_ms, seconds after BASE), each seen for the first time.
    return spark.createDataFrame(
        [(e, (BASE + dt.timedelta(seconds=s), c, t, ms), BASE, BASE) for e, c, t, ms, s in rows],
        "event_id bigint, _first struct<ingested_at:timestamp,country:int,trade:bigint,ts_ms:bigint>, "
        "_first_seen timestamp, _last_seen timestamp",
    )


def _changes(trades):
    """Every trade in turn, by the definition."""
    sums, closed, log, latest = {}, {}, [], None
    for e, c, t, ms, _ in sorted(trades, key=lambda r: (r[4], r[0])):
        if None in (c, t, ms):
            continue
        for key in [k for k in sums if k not in closed and ms >= k[1] + 30_000]:
            closed[key] = 1
            log.append((*key, 1, None, sums[key], e))
        key = c, ms // 10_000 * 10_000
        late = latest is not None and latest >= key[1] + 30_000
        old = sums.get(key)
        sums[key] = (old or 0) + t
        if late:
            closed[key] = closed.get(key, 0) + 1
            log.append((*key, closed[key], old, sums[key], e))
        latest = ms if latest is None else max(latest, ms)
    return log


def test_changes_equal_one_trade_at_a_time(spark, tmp_path):
    rng = random.Random(3)
    trades = []
    for i in range(160):
        at = i * 1500 + rng.choice([0, 0, 0, -20_000, -60_000, -100_000_000])
        trades.append((i, rng.choice([1, 1, 2, 3, None]), rng.randint(-9, 9), at, i // 2))
    expected = _changes(trades)
    for name, cuts in (("few", [0, 90, 160]), ("many", [0, 1, 30, 31, 80, 80, 120, 160])):
        publish = change_publisher(spark, f"{tmp_path}/{name}/state", f"{tmp_path}/{name}/log")
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            publish(_delivered(spark, trades[a:b]), k)
            if k == 1:  # replayed by a new run after a stop
                publish = change_publisher(spark, f"{tmp_path}/{name}/state", f"{tmp_path}/{name}/log")
                publish(_delivered(spark, trades[a:b]), k)
        found = [tuple(r)[:6] for r in read_changes(spark, f"{tmp_path}/{name}/log").collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_state_folders_stay_level(spark, tmp_path):
    process = window_batch_processor(spark, f"{tmp_path}/state", f"{tmp_path}/out", f"{tmp_path}/late", 10_000, 20_000)
    scratch = Path(checkpoint_root(spark).removeprefix("file:"))
    before, counts = set(scratch.iterdir()), []
    for k in range(6):
        process(_delivered(spark, [(k, 1, 5, k * 10_000, k)]), k)
        counts.append(len(list(Path(tmp_path, "state").glob("*/*=*"))))
    assert counts[2:] == [counts[1]] * 4 and set(scratch.iterdir()) == before


def test_a_window_batch_computes_its_trades_once(spark, tmp_path):
    from eventide.streaming.state import BatchState
    from eventide.streaming.windows import advance_windows

    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    columns = "id as event_id, 1 as country, id as trade, id * 1000 as ts_ms, timestamp_seconds(id) as ingested_at"
    trades = spark.range(500).selectExpr(*columns.split(", "))
    advance_windows(BatchState(spark, str(tmp_path)), trades.mapInArrow(counted, trades.schema), 0, 10_000, 20_000)
    assert seen.value == 500
