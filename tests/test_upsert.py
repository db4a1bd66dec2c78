import datetime as dt
from pathlib import Path

from eventide.plans import trade_windows
from eventide.plans.upsert import merge_days, merged_days, window_results
from eventide.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows, spark_rows


def files(location):
    return {p: p.stat().st_mtime_ns for p in Path(location).glob("arrival_day=*/*.parquet")}


def test_days_merge_alone_in_any_order_and_again(spark, sf001, tmp_path):
    location = str(tmp_path / "windows")
    events = read_table(spark, sf001, "trade_events")
    days = [dt.date(2026, 3, d) for d in (9, 4, 5)]
    for day in days:
        before = files(location)
        merge_days(events, location, [day])
        assert before.items() <= files(location).items()  # other days' files stay untouched
    assert merged_days(spark, location) == sorted(days)
    merge_days(events, location)
    final, before = spark_rows(window_results(spark, location)), files(location)
    merge_days(events, location)  # nothing is left to do
    assert files(location) == before
    merge_days(events, location, days[:1])
    assert_same_rows(spark_rows(window_results(spark, location)), final, "a day merged again")
    sums = spark_rows(trade_windows.event_time_window_sums(spark, sf001).drop("window_end_ms"))
    assert_same_rows([r[:4] for r in final], sums, "upsert totals")
    assert all(r[4] <= r[5] for r in final)


def test_no_trades_make_an_empty_table(spark, tmp_path):
    merge_days(spark.createDataFrame([], SCHEMAS["trade_events"]), str(tmp_path / "t"))
    assert merged_days(spark, str(tmp_path / "t")) == [] and window_results(spark, str(tmp_path / "t")).count() == 0
