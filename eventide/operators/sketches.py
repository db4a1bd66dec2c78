"""Approximate aggregates with stated error bounds.

All of them are single-pass mergeable sketches evaluated as partial and
final aggregates, so their memory per group is fixed and independent of the
number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_name: str = "n",
    size: int = 2_000,
) -> DataFrame:
    """Per group: exact row count and approximate quantiles of a BIGINT
    ``value``.

    Each quantile is a value of the group. With the default ``size`` of the
    summary its rank is within about 0.2% of the group's rows of ``q * n``.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), size).alias("_q"),
    )
    found = [F.kll_sketch_get_quantile_bigint("_q", F.lit(float(q))).alias(name) for name, q in quantiles.items()]
    return agg.select(*keys, count_name, *found)


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, rsd: float = 0.01) -> DataFrame:
    """Per group: exact row count and HyperLogLog++ estimate of distinct
    ``value`` with relative standard deviation ``rsd``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct(value, rsd).cast("bigint").alias("distinct_events"),
    )


def heavy_hitters(df: DataFrame, key: str, phi: float) -> DataFrame:
    """Keys holding at least a share ``phi`` of all rows, with their counts.

    Counts per key are exact: grouping pre-aggregates per map task, so only
    one partial count per key and task crosses the shuffle; the per-key
    table is written once and its total is a single number.
    """
    from eventide.operators.ordered import materialize

    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count")).collect()[0][0] or 0
    return counts.where(F.col("est_count") >= F.lit(phi * total)).select(key, "est_count")
