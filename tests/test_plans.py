"""Plan shape and law checks for the main jobs."""

from pyspark.sql import functions as F

from eventide.operators.dedup import valid_trades
from eventide.operators.windows import window_sum
from eventide.plans import config_jobs, trade_windows
from eventide.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_sum_is_partial_aggregate_without_python(spark, sf001):
    plan = _plan(trade_windows.event_time_window_sums(spark, sf001))
    assert "partial_sum" in plan and "partial_min_by" in plan
    assert "SortAggregate" not in plan
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    # Only the columns the job needs are read from the file.
    assert "ReadSchema: struct<event_id:bigint,country:int,trade:bigint,ts_ms:bigint,ingested_at:timestamp>" in plan


def test_filters_reach_the_scan(spark, sf001):
    df = read_table(spark, sf001, "trade_events").where(F.col("country") == 7).select("event_id")
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,7)]" in _plan(df)


def test_window_totals_and_partitioning_do_not_change_results(spark, sf001):
    events = read_table(spark, sf001, "trade_events")
    trades = valid_trades(events)
    total = trades.agg(F.sum("trade")).collect()[0][0]
    one = window_sum(valid_trades(events.repartition(1)))
    many = window_sum(valid_trades(events.repartition(7, "producer")))
    assert one.agg(F.sum("trade_sum")).collect()[0][0] == total
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_enrichment_neither_drops_nor_repeats_records(spark, sf001):
    out = config_jobs.broadcast_config_enrich(spark, sf001)
    n = read_table(spark, sf001, "data_records").count()
    assert out.count() == n
    assert out.select("record_id").distinct().count() == n
