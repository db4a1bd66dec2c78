from eventide.plans import trade_windows as tw
from tests.helpers import assert_same_rows, duck_rows, spark_rows


def test_event_time_window_sums_match_sql(spark, sf001, duck001):
    got = spark_rows(tw.event_time_window_sums(spark, sf001))
    want = duck_rows(duck001, tw.EVENT_TIME_WINDOW_SUMS_SQL)
    assert_same_rows(got, want, "event_time_window_sums")


def test_processing_time_window_sums_match_sql(spark, sf001, duck001):
    got = spark_rows(tw.processing_time_window_sums(spark, sf001))
    want = duck_rows(duck001, tw.PROCESSING_TIME_WINDOW_SUMS_SQL)
    assert_same_rows(got, want, "processing_time_window_sums")


def test_window_trade_details_match_sql(spark, sf001, duck001):
    got = spark_rows(tw.window_trade_details(spark, sf001))
    want = duck_rows(duck001, tw.WINDOW_TRADE_DETAILS_SQL)
    assert_same_rows(got, want, "window_trade_details")
