import pytest

from eventide.plans import lateness as lt
from tests.helpers import assert_same_rows, duck_rows, spark_rows

SQL_CHECKED = [
    ("late_trade_flags", lt.late_trade_flags, lt.LATE_TRADE_FLAGS_SQL),
    ("late_trades_by_window", lt.late_trades_by_window, lt.LATE_TRADES_BY_WINDOW_SQL),
    ("late_correction_report", lt.late_correction_report, lt.LATE_CORRECTION_REPORT_SQL),
    ("watermark_progress", lt.watermark_progress, lt.WATERMARK_PROGRESS_SQL),
    ("event_time_window_results", lt.event_time_window_results, lt.EVENT_TIME_WINDOW_STREAM_SQL),
    ("window_emit_times", lt.window_emit_times, lt.WINDOW_EMIT_TIMES_SQL),
    ("param_window_sums", lt.param_window_sums, lt.PARAM_WINDOW_SUMS_SQL),
    ("producer_late_share", lt.producer_late_share, lt.PRODUCER_LATE_SHARE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
def test_matches_sql(spark, sf001, duck001, name, fn, sql):
    assert_same_rows(spark_rows(fn(spark, sf001)), duck_rows(duck001, sql), name)
