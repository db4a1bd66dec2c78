"""Chunked ordered operators against brute force on random small inputs,
for several chunk counts, with ties and repeated order values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.ordered import flag_late, latest_version_asof, neighbor_in_order, running_max_before

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

rows_strategy = st.lists(
    st.tuples(st.integers(0, 40), st.integers(-5, 60)), min_size=1, max_size=40
)


def _trades(spark, rows):
    # Made-up arrivals: (arrival second, event time in seconds); ids are unique.
    data = [(i, BASE + dt.timedelta(seconds=a), t * 1000) for i, (a, t) in enumerate(rows)]
    return spark.createDataFrame(data, "event_id bigint, ingested_at timestamp, ts_ms bigint"), data


@SETTINGS
@given(rows=rows_strategy, chunks=st.integers(1, 5))
def test_running_max_before_matches_brute_force(spark, rows, chunks):
    df, data = _trades(spark, rows)
    got = {
        r.event_id: r.m
        for r in running_max_before(
            df, ["ingested_at", "event_id"], "ts_ms", "m", chunks
        ).collect()
    }
    order = sorted(data, key=lambda r: (r[1], r[0]))
    best = None
    want = {}
    for e, _, ts in order:
        want[e] = best
        best = ts if best is None else max(best, ts)
    assert got == want


@SETTINGS
@given(rows=rows_strategy, window=st.sampled_from([10, 20]), delay=st.sampled_from([0, 5, 20]))
def test_flag_late_matches_brute_force(spark, rows, window, delay):
    df, data = _trades(spark, rows)
    w, d = window * 1000, delay * 1000
    got = {r.event_id: r.is_late for r in flag_late(df, "ts_ms", ("ingested_at", "event_id"), w, d).collect()}
    order = sorted(data, key=lambda r: (r[1], r[0]))
    best = None
    want = {}
    for e, _, ts in order:
        start = ts - ts % w
        want[e] = best is not None and start + w + d <= best
        best = ts if best is None else max(best, ts)
    assert got == want


@SETTINGS
@given(
    probes=st.lists(st.integers(-5, 50), min_size=1, max_size=25),
    versions=st.lists(st.tuples(st.integers(0, 45), st.integers(0, 3), st.one_of(st.none(), st.integers(0, 9))), max_size=20),
    chunks=st.integers(1, 4),
)
def test_latest_version_asof_matches_brute_force(spark, probes, versions, chunks):
    p = spark.createDataFrame([(i, t) for i, t in enumerate(probes)], "pid bigint, t bigint")
    v = spark.createDataFrame(
        [(t, s, i, val) for i, (t, s, val) in enumerate(versions)] or [(0, 0, 0, 0)],
        "vt bigint, seq bigint, uid bigint, value bigint",
    )
    if not versions:
        v = v.where("false")
    out = latest_version_asof(p, F.col("t"), v, F.col("vt"), F.struct("vt", "seq", "uid", "value"), "o", chunks)
    got = {r.pid: (None if r.o is None else (r.o.vt, r.o.seq, r.o.uid, r.o.value)) for r in out.collect()}
    want = {}
    for i, t in enumerate(probes):
        cands = [(vt, s, j, val) for j, (vt, s, val) in enumerate(versions) if vt <= t]
        want[i] = max(cands) if cands else None
    assert got == want


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30)), min_size=1, max_size=40),
    chunks=st.integers(1, 5),
    direction=st.sampled_from(["previous", "next"]),
)
def test_neighbor_in_order_matches_brute_force(spark, rows, chunks, direction):
    df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rows)], "rid bigint, k string, t bigint")
    out = neighbor_in_order(df, ["k"], ["t", "rid"], F.col("rid"), "n", direction, chunks)
    got = {r.rid: r.n for r in out.collect()}
    want = {}
    for key in {k for k, _ in rows}:
        seq = sorted((t, i) for i, (k, t) in enumerate(rows) if k == key)
        for pos, (_, i) in enumerate(seq):
            j = pos - 1 if direction == "previous" else pos + 1
            want[i] = seq[j][1] if 0 <= j < len(seq) else None
    assert got == want


def test_empty_and_all_null_order_values(spark):
    schema = "event_id bigint, ingested_at timestamp, ts_ms bigint"
    empty = spark.createDataFrame([], schema)
    assert running_max_before(empty, ["ingested_at", "event_id"], "ts_ms", "m", 4).count() == 0
    assert flag_late(empty).count() == 0
    nulls = spark.createDataFrame([(1, None, 5), (2, None, 7)], schema)
    got = {
        r.event_id: r.m
        for r in running_max_before(nulls, ["ingested_at", "event_id"], "ts_ms", "m", 4).collect()
    }
    assert got == {1: None, 2: 5}
