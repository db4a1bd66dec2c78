"""Every job with a SQL statement of its result, over the small tables with
nulls, repeated rows and repeated keys."""

import os

import pytest

from eventide.plans import config_jobs, feeds, ingest, lateness, trade_reports, trade_windows
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = []
for module in (trade_windows, trade_reports, lateness, config_jobs, ingest, feeds):
    for attr in dir(module):
        if attr.endswith("_SQL") and attr.isupper():
            job = attr[: -len("_SQL")].lower()
            if hasattr(module, job):
                CASES.append((job, getattr(module, job), getattr(module, attr)))
    # The batch statement of the stream job is named after the stream.
    if module is lateness:
        CASES.append(("event_time_window_results", lateness.event_time_window_results, lateness.EVENT_TIME_WINDOW_STREAM_SQL))


@pytest.fixture(scope="module")
def odd():
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return root, duck(root)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_sql(spark, odd, name, fn, sql):
    root, con = odd
    assert_same_rows(spark_rows(fn(spark, root)), duck_rows(con, sql), name)
