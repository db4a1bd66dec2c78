"""Timers, limit alerts, simulated feeds and balanced writers on small feeds
made up for these tests."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.config import latest_received, live_value_asof
from eventide.operators.keys import pack_keys
from eventide.operators.ordered import materialize
from eventide.operators.windows import far_from_median, window_process
from eventide.plans import feeds
from eventide.sources import generators
from eventide.sources.tables import SCHEMAS
from eventide.streaming.simulated import start_simulated_window_stream
from eventide.streaming.timers import TICK_SILENCE_SCHEMA, start_tick_silence_stream

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_silent_instances_are_reported_once_also_after_a_restart(spark, tmp_path):
    # (instance, second); 1 falls silent twice, 2 never, 3 until the end.
    batches = [[(1, 0), (2, 5), (3, 6)], [(2, 60), (2, 120)], [(1, 130), (2, 170), (2, 230)], [(2, 290)]]
    rows = [(k, i, None, at(s)) for k, (i, s) in enumerate(itertools.chain(*batches))]
    spark.createDataFrame(rows, SCHEMAS["ticks"]).write.parquet(f"{tmp_path}/ticks.parquet")
    taken = iter(rows)
    for k, batch in enumerate(batches):
        part = [next(taken) for _ in batch]
        spark.createDataFrame(part, SCHEMAS["ticks"]).coalesce(1).write.parquet(f"{tmp_path}/in/slice={k}")
        start_tick_silence_stream(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint", limit_seconds=100, state_partitions=2
        ).awaitTermination()
    found = spark.read.schema(TICK_SILENCE_SCHEMA).parquet(f"{tmp_path}/out")
    found = sorted((r["source_instance"], r["last_tick_ms"] / 1000 - BASE.timestamp()) for r in found.collect())
    assert found == [(1, 0), (1, 130), (3, 6)]
    table = feeds.tick_silences(spark, str(tmp_path), limit_seconds=100).collect()
    assert sorted((r["source_instance"], r["last_tick_ms"] / 1000 - BASE.timestamp()) for r in table) == found


def test_limits_are_those_in_force_and_received(spark):
    rng = random.Random(7)
    updates = [(i, "max_trade", rng.choice([None, *range(9)]), at(rng.randrange(50)), i % 4, at(rng.randrange(60))) for i in range(60)]
    trades = [(i, int(BASE.timestamp() + rng.randrange(-5, 60)) * 1000, at(rng.randrange(60))) for i in range(80)] + [(99, 2**62, at(70))]
    found = live_value_asof(
        spark.createDataFrame(trades, "event_id long, ts_ms long, ingested_at timestamp"),
        "ts_ms",
        "ingested_at",
        spark.createDataFrame(updates, SCHEMAS["config_updates"]),
        "limit",
        n_chunks=3,
    )
    for r in found.collect():
        _, ts, arrived = next(t for t in trades if t[0] == r["event_id"])
        known = [(u[3], u[4], u[0], u[2]) for u in updates if u[5] <= arrived and u[3].timestamp() * 1000 <= ts]
        assert r["limit"] == (max(known)[3] if known else None)
    assert found.count() == len(trades)


def test_a_long_run_of_late_updates_takes_few_steps(spark, monkeypatch):
    from eventide.operators import config

    written = []
    monkeypatch.setattr(config, "materialize", lambda df: written.append(1) or materialize(df))
    ranked = spark.range(1, 1101).select(F.lit("a").alias("name"), F.col("id").alias("position"), (F.col("id") > 50).alias("received_at"))
    pending = spark.createDataFrame([("a", 1100, False), ("a", 50, False), ("a", 0, False)], "name string, position long, arrival boolean")
    found = latest_received(pending, ranked, "arrival").collect()
    assert sorted(r["position"] for r in found) == [0, 50, 50]
    assert len(written) < 40


def test_simulated_windows_equal_the_generated_table(spark, tmp_path):
    for _ in range(4):
        start_simulated_window_stream(
            spark, f"{tmp_path}/out", f"{tmp_path}/checkpoint", 50, 20_000, seed=3, cycles_per_batch=20, available_now=True, state_partitions=2
        ).awaitTermination()
    found = spark.read.schema("country int, window_start_ms bigint, trade_sum bigint").parquet(f"{tmp_path}/out").collect()
    table = generators.trades(spark, 50, 20_000, 3).where("cycle < 47")
    assert sorted(map(tuple, found)) == sorted((r["country"], 20_000 + 10_000 * r["cycle"], r["trade"]) for r in table.collect())


@pytest.mark.parametrize("n", [1, 3, 5])
def test_whole_keys_are_shared_evenly(spark, n):
    sizes = {None: 400, 1: 900, **{k: 7 * k for k in range(2, 40)}}
    rows = [(k,) for k, size in sizes.items() for _ in range(size)]
    placed = pack_keys(spark.createDataFrame(rows, "k int"), "k", n).groupBy("k").agg(F.collect_set("writer").alias("w"), F.count("*").alias("n"))
    loads = [0] * n
    for r in placed.collect():
        assert len(r["w"]) == 1 and r["n"] == sizes[r["k"]]
        loads[r["w"][0]] += r["n"]
    assert max(loads) <= 4 / 3 * max(max(sizes.values()), -(-len(rows) // n))
    assert pack_keys(spark.createDataFrame([], "k int"), "k", n).count() == 0


def test_outliers_are_compared_without_rounding(spark):
    far = 2**61
    windows = {1: [5], 2: [1, 2], 3: [0, 1, 2, 3, 26], 4: [far, far + 1, far + 3, far + 100], 5: [4, 4, 4, 5]}
    rows = [(k, 0, v) for k, values in windows.items() for v in values]
    schema = "country int, window_start_ms long, trade long, window_median double, window_mad double"
    found = window_process(spark.createDataFrame(rows, "country int, ts_ms long, trade long"), far_from_median(10), schema)
    found = sorted((r["country"], r["trade"], r["window_mad"]) for r in found.collect())
    assert found == [(3, 26, 1.0), (4, far + 100, 1.5), (5, 5, 0.0)]
