"""Deduplication of redelivered records.

A feed may deliver the same event several times: exact repeated rows and
redeliveries that carry the same id and values but a later arrival time.
The operators here keep the first arrival of every id.

They aggregate by id with ``min`` / ``min_by`` on the arrival time. For
fixed-width columns this plans as a hash aggregate with a map-side partial
aggregate, so a hot id with a huge number of copies is reduced to one row
per map task before the shuffle and never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRADE_VALUE_COLUMNS = ("country", "trade", "ts_ms")


def first_arrivals(
    df: DataFrame,
    id_col: str,
    arrival_col: str,
    columns: Sequence[str],
    copies_col: str | None = None,
) -> DataFrame:
    """One row per ``id_col``: ``columns`` taken from the earliest arrival.

    Rows that share the id and the earliest arrival time must be identical
    (copies), so it does not matter which of them supplies the values.
    ``copies_col`` adds the number of input rows per id.
    """
    aggs = [F.min(arrival_col).alias(arrival_col)]
    aggs += [F.min_by(c, arrival_col).alias(c) for c in columns]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    return df.groupBy(id_col).agg(*aggs)


def valid_trades(trade_events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Trades to aggregate: first arrival per ``event_id`` with a non-null
    country, trade and ts_ms.

    The null check is applied after picking the first arrival, so an event
    whose first copy is incomplete is set aside rather than replaced by a
    later copy. Result columns: event_id, ingested_at, country, trade, ts_ms
    and any ``extra`` columns.
    """
    first = first_arrivals(
        trade_events, "event_id", "ingested_at", [*TRADE_VALUE_COLUMNS, *extra]
    )
    return first.where(
        F.col("country").isNotNull() & F.col("trade").isNotNull() & F.col("ts_ms").isNotNull()
    )


def rejected_trades(trade_events: DataFrame) -> DataFrame:
    """First arrivals that lack a country, trade or ts_ms (the set-aside rows)."""
    first = first_arrivals(trade_events, "event_id", "ingested_at", TRADE_VALUE_COLUMNS)
    return first.where(
        F.col("country").isNull() | F.col("trade").isNull() | F.col("ts_ms").isNull()
    )


def first_arrival_rows(df: DataFrame, id_col: str, arrival_col: str) -> DataFrame:
    """Whole first-arrival rows, including variable-width columns.

    Uses ``min`` of a struct ordered by arrival time. Variable-width buffers
    plan as a sort-based aggregate; it still aggregates map-side before the
    shuffle, so hot ids stay bounded.
    """
    others = [c for c in df.columns if c not in (id_col, arrival_col)]
    picked = df.groupBy(id_col).agg(
        F.min(F.struct(F.col(arrival_col), *[F.col(c) for c in others])).alias("_first"),
        F.count(F.lit(1)).alias("_copies"),
    )
    return picked.select(
        id_col,
        *[F.col(f"_first.{c}").alias(c) for c in others],
        F.col(f"_first.{arrival_col}").alias(arrival_col),
        "_copies",
    )


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse exact repeated rows, identified by a key column.

    Rows that are equal in ``key`` are promised to be copies, so any one of
    them represents the group.
    """
    return df.dropDuplicates([key])
