import json
import os

import pytest

from eventide.plans import feeds as fd
from tests.helpers import assert_same_rows, duck_rows, spark_rows

SQL_CHECKED = [
    ("keyed_counter_process", fd.keyed_counter_process, fd.KEYED_COUNTER_PROCESS_SQL),
    ("keyed_counter_summary", fd.keyed_counter_summary, fd.KEYED_COUNTER_SUMMARY_SQL),
    ("counter_gap_check", fd.counter_gap_check, fd.COUNTER_GAP_CHECK_SQL),
    ("connect_counter_tokens", fd.connect_counter_tokens, fd.CONNECT_COUNTER_TOKENS_SQL),
    ("connect_window_counts", fd.connect_window_counts, fd.CONNECT_WINDOW_COUNTS_SQL),
    ("tick_spacing", fd.tick_spacing, fd.TICK_SPACING_SQL),
    ("param_tick_job", fd.param_tick_job, fd.PARAM_TICK_JOB_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
def test_matches_sql(spark, sf001, duck001, name, fn, sql):
    assert_same_rows(spark_rows(fn(spark, sf001)), duck_rows(duck001, sql), name)


def test_job_param_profiles(spark, sf001):
    rows = {r.profile: r for r in fd.job_param_profiles(spark, sf001).collect()}
    assert rows[0].params == {"env": "test"} and rows[0].conflicts == []
    assert rows[1].params == {"env": "online"}
    assert rows[3].params["window_seconds"] == "3600"
    assert rows[4].params == {"env": None}


def test_job_param_conflicts(spark):
    df = spark.createDataFrame(
        [(7, "env", "a"), (7, "env", None), (7, "b", "x"), (7, "b", "x"), (7, "Zed", "1"), (7, "Zed", "2")],
        "profile int, name string, value string",
    )
    from eventide.operators.params import ConflictingParameter, profiles, resolve_profile

    (row,) = profiles(df).collect()
    assert row.params == {"b": "x"}
    assert row.conflicts == ["Zed", "env"]
    with pytest.raises(ConflictingParameter):
        resolve_profile(df, 7)
    assert resolve_profile(df, 99) == {}


def test_param_tick_writers_are_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "ticks")
    fd.write_param_tick_job(spark, sf001, out)
    fd.write_param_tick_job(spark, sf001, out)
    files = sorted(f for f in os.listdir(f"{out}/batch=0") if f.startswith("part-"))
    assert len(files) == 4
    rows = [json.loads(line) for f in files for line in open(os.path.join(out, "batch=0", f))]
    assert len(rows) == spark.read.parquet(f"{sf001}/ticks.parquet").count()
    assert {r["env"] for r in rows} == {"online"} and {r["result"] for r in rows} == {23}
