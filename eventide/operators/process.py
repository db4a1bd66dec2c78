"""Per-record, per-key and two-sided processing with Python callbacks.

Prefer Column expressions (``select``/``where``/``explode``): they stay in
the JVM. These operators are for logic that expressions cannot state. They
run on Arrow batches, never row by row through Spark, and call a setup hook
once per task before the first batch, the way a rich function's ``open``
runs before its elements.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package


def process(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, Any], pd.DataFrame],
    schema: str,
    setup: Callable[[], Any] | None = None,
) -> DataFrame:
    """Per-record transform: ``fn(batch, context)`` returns 0..n output rows
    per input row as a pandas frame of ``schema``. ``setup`` runs once per
    task and its result is passed to every call as ``context``."""

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup() if setup else None
        for batch in batches:
            yield fn(batch, context)

    return df.mapInPandas(run, schema)


def keyed_process(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: str,
    consumers: int | None = None,
) -> DataFrame:
    """Per-key transform: ``fn(key, records)`` sees records together with
    their key, and all records of one key are handled by one consumer task.

    Records are redistributed by hash of ``keys`` (into ``consumers``
    partitions, or the session default) and sorted by key within each
    partition; the function is called once per run of consecutive records
    of a key within an Arrow batch, so a key with many records is streamed
    through in several calls instead of being gathered in memory.
    """
    ship_package(df.sparkSession)
    key_list = list(keys)
    spread = df.repartition(consumers, *key_list) if consumers else df.repartition(*key_list)
    ordered = spread.sortWithinPartitions(*key_list)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            outs = [
                fn(key if isinstance(key, tuple) else (key,), rows)
                for key, rows in batch.groupby(key_list, sort=False, dropna=False)
            ]
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return ordered.mapInPandas(run, schema)


def connect(left: DataFrame, right: DataFrame, left_side: int = 1, right_side: int = 2) -> DataFrame:
    """Feed two differently typed inputs to one operator: a tagged union.

    Every row of both inputs is kept, nothing is matched or deduplicated,
    and each side keeps its own columns (the other side's are null). The
    ``side`` column tells them apart.
    """
    lhs = left.select(F.lit(left_side).alias("side"), *left.columns)
    rhs = right.select(F.lit(right_side).alias("side"), *right.columns)
    return lhs.unionByName(rhs, allowMissingColumns=True)


def co_process(
    connected: DataFrame,
    on_left: Callable[[pd.DataFrame], pd.DataFrame],
    on_right: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """One callback per side of a connected input, with a common output
    type; each may emit 0..n rows per input row."""

    ship_package(connected.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            side = batch["side"]
            parts = []
            if (side == 1).any():
                parts.append(on_left(batch[side == 1]))
            if (side != 1).any():
                parts.append(on_right(batch[side != 1]))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return connected.mapInPandas(run, schema)
