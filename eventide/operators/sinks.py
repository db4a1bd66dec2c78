"""Sinks: parallel writers with setup, and writers that share keys evenly.

Writers may be retried (a lost executor, a replayed micro-batch), so every
sink here is idempotent: a retried task or batch rewrites the same output
instead of adding to it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.keys import pack_keys
from eventide.session import ship_package


def write_each(
    df: DataFrame,
    path: str,
    writers: int,
    setup: Callable[[], Any] | None = None,
    render: Callable[[dict, Any], dict] | None = None,
    batch_id: int = 0,
    keys: Sequence[str] = (),
) -> None:
    """Write ``df`` as JSON lines with ``writers`` parallel writer tasks, each
    set up once (``setup()``) before its first record, like a sink's ``open``.

    All records with the same ``keys`` go to one writer; without keys, records
    are dealt evenly. Every writer has a file of its own in the batch's folder
    ``batch=<id>``. Spark's file committer publishes the folder as a whole, so
    a rerun replaces it, also with fewer writers.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = setup() if setup else None
        for batch in batches:
            records = batch.to_pylist()
            if render:
                records = [render(record, context) for record in records]
            written = [json.dumps(record, default=str, ensure_ascii=False) for record in records]
            yield pa.RecordBatch.from_arrays([pa.array(written, pa.string())], ["value"])

    lines = df.repartition(writers, *keys).mapInArrow(run, "value string")
    lines.write.mode("overwrite").text(f"{path}/batch={batch_id}")


def write_balanced(df: DataFrame, path: str, key: str, writers: int) -> None:
    """Write ``df`` through ``writers`` tasks that share the rows evenly,
    although all rows of a ``key`` go through one of them.

    Adds the partition column ``writer``. Spark's committer publishes all
    files together: a failed run leaves no row, a retried task none twice.
    """
    packed = pack_keys(df, key, writers)
    packed.repartitionById(writers, F.col("writer")).write.mode("overwrite").partitionBy("writer").parquet(path)
