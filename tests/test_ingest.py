import pytest

from eventide.plans import ingest as ig
from eventide.sources.messages import parse_messages
from tests.helpers import assert_same_rows, duck_rows, spark_rows

SQL_CHECKED = [
    ("trade_ingest", ig.trade_ingest, ig.TRADE_INGEST_SQL),
    ("message_window_sums", ig.message_window_sums, ig.MESSAGE_WINDOW_SUMS_SQL),
    ("message_quality_report", ig.message_quality_report, ig.MESSAGE_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
def test_matches_sql(spark, sf001, duck001, name, fn, sql):
    assert_same_rows(spark_rows(fn(spark, sf001)), duck_rows(duck001, sql), name)


# Payloads made up for the test, covering each way a message can be invalid.
PAYLOADS = [
    ('{"id": 1, "country": 2, "trade": 3, "timestamp": 4}', True),
    ('{\n "timestamp": 4,\n "trade": 3,\n "id": 1,\n "country": 2\n}', True),
    ('{"id": 1, "country": 2, "trade": 3, "timestamp": 4, "note": "größe [x] {y}"}', True),
    ('{"id": 1, "country": 2, "trade": -0, "timestamp": 4}', True),
    ('{"id": 1, "country": 2, "trade": "3", "timestamp": 4}', False),
    ('{"id": 1, "country": 2, "trade": 3.5, "timestamp": 4}', False),
    ('{"id": 1, "country": 2, "trade": 1e3, "timestamp": 4}', False),
    ('{"id": 1, "country": 2, "trade": 3, "timestamp": "2026-03-17T10:00:00Z"}', False),
    ('{"id": 1, "country": null, "trade": 3, "timestamp": 4}', False),
    ('{"id": 1, "country": 2, "timestamp": 4}', False),
    ('{"id": 1, "country": 2147483648, "trade": 3, "timestamp": 4}', False),
    ('{"id": 9223372036854775808, "country": 2, "trade": 3, "timestamp": 4}', False),
    ('{"id": 1, "country": 2, "trade": 3, "timestamp": 4} trailing', False),
    ('{"id": 1, "country": 2, "trade": 3, "timestamp": 4}{"id": 2}', False),
    ("{'id': 1, 'country': 2, 'trade': 3, 'timestamp': 4}", False),
    ('[{"id": 1, "country": 2, "trade": 3, "timestamp": 4}]', False),
    ('{"id": 54975', False),
    ("", False),
    ("   ", False),
]


def test_payload_validation_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "k int, payload string")
    got = {r.k: (r.is_valid, r.reason) for r in parse_messages(df).collect()}
    for i, (payload, ok) in enumerate(PAYLOADS):
        assert got[i][0] is ok, (payload, got[i])
        assert (got[i][1] is None) is ok


def test_valid_messages_are_parsed_once(spark):
    messages = spark.createDataFrame([("{}",), ("[",)], "payload string").repartition(2)
    plan = parse_messages(messages).where("is_valid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # as a list and as a field
