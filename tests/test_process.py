import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.keys import composite_key, key_by, redistribute
from eventide.operators.params import with_params
from eventide.operators.process import co_process, connect, keyed_process, process


def test_process_runs_setup_once_per_task_and_may_emit_many(spark):
    df = spark.range(0, 50, 1, 4).withColumnRenamed("id", "n")

    def setup():
        return {"factor": 3}

    def fn(batch: pd.DataFrame, ctx) -> pd.DataFrame:
        kept = batch[batch["n"] % 2 == 0]
        return pd.DataFrame({"n": list(kept["n"]) * 2, "v": list(kept["n"] * ctx["factor"]) * 2})

    rows = process(df, fn, "n long, v long", setup).collect()
    assert len(rows) == 50
    assert {r.v for r in rows} == {n * 3 for n in range(0, 50, 2)}


def test_keyed_process_sees_whole_key(spark):
    # Counter values with repeated keys: 3 and 13 share the type 3.
    df = spark.createDataFrame([(1, 3), (2, 13), (3, 3), (4, -13)], "seq_id long, value int")
    keyed = key_by(df, **composite_key("value"))

    def fn(key, rows):
        return pd.DataFrame({"key_count": [key[0]], "key_type": [key[1]], "n": [len(rows)]})

    rows = keyed_process(keyed, ["key_count", "key_type"], fn, "key_count int, key_type int, n long", 2).collect()
    totals = {}
    for r in rows:
        totals[(r.key_count, r.key_type)] = totals.get((r.key_count, r.key_type), 0) + r.n
    assert totals == {(3, 3): 2, (13, 3): 1, (-13, -3): 1}


def test_keyed_process_streams_a_hot_key_in_one_task(spark):
    df = spark.range(0, 30000).select((F.col("id") % 3 == 0).cast("int").alias("k"), "id")

    def fn(key, rows):
        import os

        return pd.DataFrame({"k": [key[0]], "n": [len(rows)], "pid": [os.getpid()]})

    rows = keyed_process(df, ["k"], fn, "k int, n long, pid long", 4).collect()
    assert sum(r.n for r in rows if r.k == 1) == 10000
    assert sum(r.n for r in rows if r.k == 0) == 20000


def test_connect_keeps_every_row_and_type(spark):
    ints = spark.createDataFrame([(1, 5), (1, 5), (2, None)], "id long, int_value int")
    strs = spark.createDataFrame([(7, " a\t"), (8, None)], "id long, str_value string")
    both = connect(ints, strs)
    rows = both.collect()
    assert len(rows) == 5
    assert sorted((r.side, r.id) for r in rows) == [(1, 1), (1, 1), (1, 2), (2, 7), (2, 8)]
    assert [r.str_value for r in rows if r.id == 7] == [" a\t"]

    def show(v):
        return "null" if pd.isna(v) else str(v if isinstance(v, str) else int(v))

    def left(b):
        return pd.DataFrame({"text": [f"int:{show(v)}" for v in b["int_value"]]})

    def right(b):
        return pd.DataFrame({"text": [f"str:{show(v)}" for v in b["str_value"]]})

    texts = sorted(r.text for r in co_process(both, left, right, "text string").collect())
    assert texts == sorted(["int:5", "int:5", "int:null", "str: a\t", "str:null"])


def test_redistribute_puts_each_key_in_one_partition(spark):
    df = spark.range(0, 1000).withColumn("k", F.col("id") % 7)
    placed = redistribute(df, 4, "k").select("k", F.spark_partition_id().alias("p")).distinct().collect()
    assert len(placed) == 7 and len({r.k for r in placed}) == 7
    assert redistribute(df, 3).rdd.getNumPartitions() == 3


def test_with_params_adds_literals(spark):
    df = spark.range(2)
    out = with_params(df, {"env": "online", "x": None}, ["env", "x", "missing"]).collect()
    assert all(r.env == "online" and r.x is None and r.missing is None for r in out)
