"""Distributed stand-in feeds.

Each generator is a projection of a row index ``i`` from ``spark.range``:
the value and its timestamp are functions of ``i`` (and a seed), so the
output is the same at any partition count and every partition generates
its own rows. Pseudo-random choices hash ``(seed, i, ...)`` with xxhash64.

With ``live=k`` a generator is a stream instead, which emits k indices per
micro-batch. Its offsets are positions in the index, so a query that restarts
from its checkpoint goes on where it stopped, and a repeated micro-batch holds
the same rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000

# Default alphabet of the random-string feed: ASCII letters and digits.
DEFAULT_ALPHABET = string.ascii_letters + string.digits


def _ts(origin_us: int, i: Column, step_us: int) -> Column:
    return F.timestamp_micros(F.lit(origin_us) + i * F.lit(step_us))


def _index(spark: SparkSession, n: int, partitions: int | None, live: int | None) -> DataFrame:
    """The row indices 0 to n - 1 as ``id``, as a table or as a stream."""
    if live is None:
        return spark.range(0, n, 1, partitions)
    # The start is fixed, since a restarted query must find the same clock.
    source = spark.readStream.format("rate-micro-batch").options(rowsPerBatch=live, startTimestamp=0)
    if partitions:
        source = source.option("numPartitions", partitions)
    return source.load().select(F.col("value").alias("id")).where(F.col("id") < n)


def counter(spark: SparkSession, n: int, origin_us: int, period_ms: int, partitions: int | None = None, live: int | None = None) -> DataFrame:
    """Integers 0, 1, 2, ... one every ``period_ms``."""
    i = F.col("id")
    return _index(spark, n, partitions, live).select(
        i.cast("int").alias("value"), _ts(origin_us, i, period_ms * 1000).alias("ts")
    )


def numeric_strings(spark: SparkSession, n: int, origin_us: int, start: int = 100_000, partitions: int | None = None, live: int | None = None) -> DataFrame:
    """Decimal strings "100000", "100001", ... one per second."""
    i = F.col("id")
    return _index(spark, n, partitions, live).select(
        i.alias("i"),
        (i + F.lit(start)).cast("string").alias("value"),
        _ts(origin_us, i, US_PER_SECOND).alias("ts"),
    )


def config_feed(spark: SparkSession, n: int, origin_us: int, name: str = "config", partitions: int | None = None, live: int | None = None) -> DataFrame:
    """Config versions 0, 5, 10, ... one every five seconds."""
    i = F.col("id")
    return _index(spark, n, partitions, live).select(
        i.alias("seq"),
        F.lit(name).alias("name"),
        (i * F.lit(5)).alias("value"),
        _ts(origin_us, i, 5 * US_PER_SECOND).alias("valid_from"),
    )


def ticks(spark: SparkSession, n: int, origin_us: int, period_s: int = 5, partitions: int | None = None, live: int | None = None) -> DataFrame:
    """Clock ticks every ``period_s`` seconds carrying their epoch
    milliseconds as text."""
    i = F.col("id")
    ts = _ts(origin_us, i, period_s * US_PER_SECOND)
    return _index(spark, n, partitions, live).select(
        i.alias("i"), ts.alias("ts"), F.unix_millis(ts).cast("string").alias("tick")
    )


def random_strings(
    spark: SparkSession,
    n: int,
    origin_us: int,
    seed: int = 0,
    alphabet: str = DEFAULT_ALPHABET,
    length: int = 4,
    period_s: int = 3,
    partitions: int | None = None,
    live: int | None = None,
) -> DataFrame:
    """Reproducible random strings of ``length`` characters from
    ``alphabet``, each character chosen by hashing (seed, i, position)."""
    if not alphabet:
        raise ValueError("alphabet must not be empty")
    chars = F.array(*[F.lit(c) for c in alphabet])
    i = F.col("id")
    picks = [
        F.element_at(chars, (F.pmod(F.xxhash64(F.lit(seed), i, F.lit(pos)), F.lit(len(alphabet))) + 1).cast("int"))
        for pos in range(length)
    ]
    return _index(spark, n, partitions, live).select(
        i.alias("i"), F.concat(*picks).alias("value"), _ts(origin_us, i, period_s * US_PER_SECOND).alias("ts")
    )


# One 10-second trade cycle: (country, multiplier of the cycle's power of
# ten, offset in ms) for the four slots; the arrival-time variant adds a
# fifth slot for country 1 with five times the amount.
TRADE_SLOTS = [(1, 1, 1000), (2, 2, 3000), (3, 3, 6000), (4, 4, 7000)]
ARRIVAL_EXTRA_SLOT = (1, 5, 1000)
CYCLE_MS = 10_000


def trades(
    spark: SparkSession, n_cycles: int, origin_ms: int, seed: int = 0, variant: str = "event", partitions: int | None = None,
    live: int | None = None,
) -> DataFrame:
    """Cyclic trade feed: per 10-second cycle one power of ten ``10^k``
    (k in 0..9, drawn from (seed, cycle)) and one trade per slot."""
    slots = list(TRADE_SLOTS)
    if variant == "arrival":
        slots.append(ARRIVAL_EXTRA_SLOT)
    elif variant != "event":
        raise ValueError("variant must be 'event' or 'arrival'")
    slot_array = F.array(
        *[
            F.struct(F.lit(s).alias("slot"), F.lit(c).alias("country"), F.lit(m).alias("mult"), F.lit(o).alias("offset"))
            for s, (c, m, o) in enumerate(slots)
        ]
    )
    cycle = F.col("id")
    k = F.pmod(F.xxhash64(F.lit(seed), cycle), F.lit(10))
    power = F.pow(F.lit(10), k).cast("bigint")
    per_cycle = _index(spark, n_cycles, partitions, live).select(
        cycle.alias("cycle"), power.alias("_p"), F.explode(slot_array).alias("_s")
    )
    return per_cycle.select(
        "cycle",
        F.col("_s.slot").cast("int").alias("slot"),
        F.col("_s.country").cast("int").alias("country"),
        (F.col("_s.mult").cast("bigint") * F.col("_p")).alias("trade"),
        (F.lit(origin_ms) + F.col("cycle") * F.lit(CYCLE_MS) + F.col("_s.offset")).alias("ts_ms"),
    )
