"""Shared test utilities: DuckDB views over the input tables and a
row-set comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "trade_events", "trade_messages", "config_updates", "data_records",
    "counter_values", "tokens", "ticks", "job_params", "country_codes", "events",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, np.ndarray):
        v = list(v)
    if isinstance(v, (list, tuple)):
        items = [_norm(x) for x in v]
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items) and isinstance(v, list) and _looks_like_map(v):
            return tuple(sorted(items))
        return tuple(items)
    return v


def _looks_like_map(v) -> bool:
    return all(isinstance(x, tuple) and len(x) == 2 and isinstance(x[0], str) for x in v)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    rel = con.execute(sql)
    rows = rel.fetchall()
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a = sorted(actual, key=lambda r: repr(r))
    e = sorted(expected, key=lambda r: repr(r))
    if a != e:
        sa, se = set(a), set(e)
        only_a = [r for r in a if r not in se][:5]
        only_e = [r for r in e if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected\n"
            f"only in result: {only_a}\nonly in expected: {only_e}"
        )
