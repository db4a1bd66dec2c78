"""Hand-worked rows for clauses that the larger tables do not exercise. All
rows are made up for these tests."""

import datetime as dt
import glob
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.functions.keys import strict_int
from eventide.operators.params import whole_seconds
from eventide.operators.sinks import write_each
from eventide.operators.sketches import approx_quantiles
from eventide.operators.windows import window_process, window_sum
from eventide.plans.config_jobs import enriched_window_sums
from eventide.plans.feeds import counter_gap_check, param_profile_switch
from eventide.plans.trade_reports import approx_distinct_events, daily_country_summary
from eventide.sources.messages import parse_messages
from eventide.sources.tables import SCHEMAS


def test_sum_that_fits_does_not_depend_on_row_order(spark):
    big = 2**62
    for trades in ([big, big, -big], [big, -big, big]):
        df = spark.createDataFrame([(1, 5, t) for t in trades], "country int, ts_ms long, trade long").coalesce(1)
        assert window_sum(df).first()["trade_sum"] == big


def test_line_breaks_are_not_part_of_an_integer(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12\r\n",)], "t string")
    assert [r[0] for r in df.select(strict_int("t")).collect()] == [12, None, None]


def test_text_after_the_object_makes_a_message_invalid(spark):
    good = '{"id":1,"country":2,"trade":3,"timestamp":4}'
    tails = ["", " ", "]", "] junk", '], [{"id":2}', "}", "x"]
    df = spark.createDataFrame([(i, good + t) for i, t in enumerate(tails)], "n int, payload string")
    assert [r["n"] for r in parse_messages(df).where("is_valid").orderBy("n").collect()] == [0, 1]


def test_window_lengths_must_be_whole_seconds():
    assert whole_seconds({"w": None}, "w", 10) == whole_seconds({}, "w", 10) == 10
    for bad in ("abc", "1.5", "0", "-5", ""):
        with pytest.raises(ValueError):
            whole_seconds({"w": bad}, "w", 10)


def test_gap_between_the_smallest_and_largest_int(spark, tmp_path):
    rows = [(1, -(2**31), None), (2, 2**31 - 1, None)]
    spark.createDataFrame(rows, "seq_id long, value int, emitted_at timestamp").write.parquet(f"{tmp_path}/counter_values.parquet")
    assert counter_gap_check(spark, str(tmp_path)).first()["n"] == 2**32 - 2


def test_quantiles_above_double_precision_are_values_of_the_group(spark):
    values = [2**60 + 1, 2**60 + 3, 2**60 + 5]
    df = spark.createDataFrame([(1, v) for v in values], "country int, trade long")
    assert approx_quantiles(df, ["country"], "trade", {"median": 0.5}).first()["median"] in values


def test_each_key_has_one_writer_and_a_rerun_replaces_the_batch(spark, tmp_path):
    df = spark.range(400).select((F.col("id") % 50).alias("k"), "id")
    for writers in (4, 2):
        write_each(df, f"{tmp_path}/out", writers, keys=["k"])
        files = glob.glob(f"{tmp_path}/out/batch=0/part-*")
        held = [{json.loads(line)["k"] for line in open(f)} for f in files]
        assert sum(map(len, held)) == len(set().union(*held)) == 50
    assert spark.read.text(f"{tmp_path}/out").count() == 400


def test_window_callback_returns_any_number_of_rows(spark):
    df = spark.createDataFrame([(1, 0, 5), (1, 9_999, 7), (2, 10_000, 1)], "country int, ts_ms long, trade long")

    def large(key, start, records):
        chosen = records[records["trade"] > 4]
        return pd.DataFrame({"country": key[0], "start": start, "trade": chosen["trade"]})

    rows = window_process(df, large, "country int, start long, trade long").collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 5), (1, 0, 7)]


def test_every_profile_runs_and_a_conflict_fails_alone(spark, tmp_path):
    spark.createDataFrame([(1, 0, "5", None), (2, 0, "now", None)], "tick_id long, source_instance int, tick string, emitted_at timestamp").write.parquet(f"{tmp_path}/ticks.parquet")
    params = [(0, "env", "test"), (1, "env", "online"), (1, "env", "online"), (2, "x", "1"), (3, "env", None), (3, "env", "a")]
    spark.createDataFrame(params, "profile int, name string, value string").write.parquet(f"{tmp_path}/job_params.parquet")
    assert sorted(map(tuple, param_profile_switch(spark, str(tmp_path)).collect())) == [
        (0, "test", "test", "test", 2, False),
        (1, "online", "online", "online", 2, False),
        (2, None, None, None, 2, False),
        (3, None, None, None, 0, True),
    ]


def test_event_times_far_out_of_range_stop_no_job(spark, tmp_path):
    # Made-up trades, one with its event time in nanoseconds.
    arrived = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(1, 1, 5, 1_772_409_600_000, arrived, "a", None), (2, 1, 7, 1_772_409_600_000_000_000, arrived, "a", None)]
    spark.createDataFrame(rows, SCHEMAS["trade_events"]).write.parquet(f"{tmp_path}/trade_events.parquet")
    updates = [(1, "multiplier", 2, arrived - dt.timedelta(days=9), 1, arrived)]
    spark.createDataFrame(updates, SCHEMAS["config_updates"]).write.parquet(f"{tmp_path}/config_updates.parquet")
    codes = spark.createDataFrame([(1, "AAA", "a", "r")], SCHEMAS["country_codes"])
    codes.write.parquet(f"{tmp_path}/country_codes.parquet")
    sums = enriched_window_sums(spark, str(tmp_path)).collect()
    assert sorted((r["trade_sum"], r["adjusted_sum"]) for r in sums) == [(5, 10), (7, 14)]
    assert [r["trade_sum"] for r in daily_country_summary(spark, str(tmp_path)).collect()] == [5]
    assert [r["raw_rows"] for r in approx_distinct_events(spark, str(tmp_path)).collect()] == [1]
