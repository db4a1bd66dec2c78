"""Jobs over the counter, token and tick feeds and job-wide parameters."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_us, millis_between, truncate_ts
from eventide.operators.dedup import distinct_by_key
from eventide.operators.keys import composite_key
from eventide.operators.ordered import last_before, neighbor_in_order
from eventide.operators.params import ConflictingParameter, profiles, resolve_profile, with_params
from eventide.operators.process import connect, process
from eventide.operators.sinks import write_each
from eventide.session import scratch_path
from eventide.sources.tables import read_table


def _counters(spark: SparkSession, root: str) -> DataFrame:
    """Counter records: exact repeated rows (same seq_id) once, null values
    set aside."""
    values = distinct_by_key(read_table(spark, root, "counter_values"), "seq_id")
    return values.where(F.col("value").isNotNull())


def keyed_counter_process(spark: SparkSession, root: str) -> DataFrame:
    """Every counter record with its composite key (count, type), where
    equal values share one key whatever their seq_id."""
    keyed = _counters(spark, root).withColumns(composite_key("value"))
    return keyed.select("seq_id", "value", "key_count", "key_type", "emitted_at")


KEYED_COUNTER_PROCESS_SQL = """
SELECT DISTINCT seq_id, value, value AS key_count, CAST(value % 10 AS INTEGER) AS key_type, emitted_at
FROM counter_values WHERE value IS NOT NULL
"""


def write_keyed_counter_process(spark: SparkSession, root: str, out: str, consumers: int = 2) -> None:
    """Hand keyed records to ``consumers`` parallel writers; all records of
    one key go to the same writer."""
    keyed = keyed_counter_process(spark, root)
    write_each(keyed, out, consumers, keys=["key_count", "key_type"])


def keyed_counter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per key type: records, distinct counts, smallest and largest value."""
    keyed = _counters(spark, root).withColumns(composite_key("value"))
    return keyed.groupBy("key_type").agg(
        F.count_distinct("seq_id").alias("records"),
        F.count_distinct("value").alias("distinct_counts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


KEYED_COUNTER_SUMMARY_SQL = """
SELECT CAST(value % 10 AS INTEGER) AS key_type, count(DISTINCT seq_id) AS records,
       count(DISTINCT value) AS distinct_counts, min(value) AS min_value, max(value) AS max_value
FROM counter_values WHERE value IS NOT NULL GROUP BY 1
"""


def counter_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Values missing from the counter sequence, and values emitted under
    two or more seq_ids."""
    counters = _counters(spark, root).withColumn("value", F.col("value").cast("bigint"))
    per_value = counters.groupBy("value").agg(F.count(F.lit(1)).alias("ids"))
    with_prev = neighbor_in_order(
        per_value, [], ["value"], F.col("value"), "prev"
    )
    gaps = with_prev.where(F.col("value") - F.col("prev") > 1).select(
        F.lit("gap").alias("kind"),
        (F.col("prev") + 1).cast("bigint").alias("from_value"),
        (F.col("value") - 1).cast("bigint").alias("to_value"),
        (F.col("value") - F.col("prev") - 1).cast("bigint").alias("n"),
    )
    repeats = per_value.where(F.col("ids") >= 2).select(
        F.lit("repeat").alias("kind"),
        F.col("value").cast("bigint").alias("from_value"),
        F.col("value").cast("bigint").alias("to_value"),
        F.col("ids").cast("bigint").alias("n"),
    )
    return gaps.unionByName(repeats)


COUNTER_GAP_CHECK_SQL = """
WITH c AS (SELECT DISTINCT seq_id, value FROM counter_values WHERE value IS NOT NULL),
v AS (SELECT value, count(*) AS ids FROM c GROUP BY value),
w AS (SELECT value, lag(value) OVER (ORDER BY value) AS prev FROM v)
SELECT 'gap' AS kind, CAST(prev + 1 AS BIGINT) AS from_value, CAST(value - 1 AS BIGINT) AS to_value,
       CAST(value - prev - 1 AS BIGINT) AS n FROM w WHERE value - prev > 1
UNION ALL
SELECT 'repeat', CAST(value AS BIGINT), CAST(value AS BIGINT), CAST(ids AS BIGINT) FROM v WHERE ids >= 2
"""


def connected_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The counter feed (side 1) and the token feed (side 2) as one input."""
    counters = read_table(spark, root, "counter_values").select(
        F.col("seq_id").alias("id"), F.col("value").alias("int_value"), "emitted_at"
    )
    tokens = read_table(spark, root, "tokens").select(
        F.col("token_id").alias("id"), F.col("token").alias("str_value"), "emitted_at"
    )
    return connect(counters, tokens)


def connect_counter_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every row of both feeds, each keeping its own type."""
    return connected_feeds(spark, root).select(
        F.col("side").cast("int").alias("side"), "id", "int_value", "str_value", "emitted_at"
    )


CONNECT_COUNTER_TOKENS_SQL = """
SELECT 1 AS side, seq_id AS id, value AS int_value, CAST(NULL AS VARCHAR) AS str_value, emitted_at FROM counter_values
UNION ALL
SELECT 2, token_id, CAST(NULL AS INTEGER), token, emitted_at FROM tokens
"""


def connect_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute row and null counts of each side of the connected feeds."""
    both = connected_feeds(spark, root)
    value_missing = F.when(F.col("side") == 1, F.col("int_value").isNull()).otherwise(
        F.col("str_value").isNull()
    )
    return both.groupBy(
        F.col("side").cast("int").alias("side"), truncate_ts("emitted_at", 60).alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(value_missing, 1)).alias("null_values"),
    )


CONNECT_WINDOW_COUNTS_SQL = """
WITH both_sides AS (
  SELECT 1 AS side, emitted_at, value IS NULL AS missing FROM counter_values
  UNION ALL SELECT 2, emitted_at, token IS NULL FROM tokens)
SELECT side, make_timestamp(CAST(floor(epoch_us(emitted_at) / 60000000.0) * 60000000 AS BIGINT)) AS window_start,
       count(*) AS rows, count(*) FILTER (WHERE missing) AS null_values
FROM both_sides GROUP BY 1, 2
"""


def connect_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """The connected feeds with each record beside the latest record of the
    other side: counters with the last token, tokens with the last counter
    value. Rows without a value are left out; counters come first at equal
    times."""
    counters = distinct_by_key(read_table(spark, root, "counter_values"), "seq_id").where("value is not null")
    tokens = read_table(spark, root, "tokens").where("token is not null")
    both = connect(
        counters.select(F.col("seq_id").alias("id"), "emitted_at", F.col("value").alias("int_value")),
        tokens.select(F.col("token_id").alias("id"), "emitted_at", F.col("token").alias("str_value")),
    )
    before = {"_int": F.col("int_value"), "_str": F.col("str_value")}
    seen = last_before(both, ["emitted_at", "side", "id"], before)
    return seen.select(
        "side",
        "id",
        "emitted_at",
        F.coalesce("int_value", "_int").alias("int_value"),
        F.coalesce("str_value", "_str").alias("str_value"),
    )


CONNECT_LATEST_VALUES_SQL = """
WITH both_sides AS (
  SELECT 1 AS side, seq_id AS id, emitted_at, value AS int_value, NULL AS str_value
  FROM (SELECT DISTINCT * FROM counter_values) WHERE value IS NOT NULL
  UNION ALL SELECT 2, token_id, emitted_at, NULL, token FROM tokens WHERE token IS NOT NULL)
SELECT side, id, emitted_at, last_value(int_value IGNORE NULLS) OVER w AS int_value,
       last_value(str_value IGNORE NULLS) OVER w AS str_value
FROM both_sides
WINDOW w AS (ORDER BY emitted_at, side, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def feed_silences(spark: SparkSession, root: str, limit_seconds: int = 300) -> DataFrame:
    """Stretches in which a producer sent nothing for longer than the limit.

    Every received row is a sign of life. A producer that is silent when the
    table ends gets a last row with an open end.
    """
    events = read_table(spark, root, "trade_events").select("producer", "ingested_at")
    end = F.lit(events.agg(F.max(epoch_us("ingested_at"))).first()[0])
    arrivals = events.where("producer is not null").distinct()
    following = neighbor_in_order(
        arrivals, ["producer"], ["ingested_at", "producer"], F.col("ingested_at"), "silent_to", direction="next"
    )
    silent_us = F.coalesce(epoch_us("silent_to"), end) - epoch_us("ingested_at")
    return following.where(silent_us > limit_seconds * 1_000_000).select(
        "producer",
        F.col("ingested_at").alias("silent_from"),
        "silent_to",
        F.floor(silent_us / 1000).cast("bigint").alias("silent_ms"),
    )


FEED_SILENCES_SQL = """
WITH arrivals AS (SELECT DISTINCT producer, ingested_at FROM trade_events WHERE producer IS NOT NULL),
following AS (
  SELECT *, lead(ingested_at) OVER (PARTITION BY producer ORDER BY ingested_at) AS silent_to FROM arrivals),
measured AS (
  SELECT *, epoch_us(coalesce(silent_to, (SELECT max(ingested_at) FROM trade_events))) - epoch_us(ingested_at) AS us
  FROM following)
SELECT producer, ingested_at AS silent_from, silent_to, us // 1000 AS silent_ms FROM measured WHERE us > 300000000
"""


def tick_spacing(spark: SparkSession, root: str) -> DataFrame:
    """Milliseconds between consecutive ticks of each source instance."""
    ticks = read_table(spark, root, "ticks")
    prev = neighbor_in_order(
        ticks, ["source_instance"], ["emitted_at", "tick_id"], F.col("emitted_at"), "_prev"
    )
    return prev.select(
        "tick_id", "source_instance", "emitted_at",
        millis_between("emitted_at", "_prev").alias("gap_ms"),
    )


TICK_SPACING_SQL = """
SELECT tick_id, source_instance, emitted_at,
       CAST(trunc((epoch_us(emitted_at) - epoch_us(lag(emitted_at) OVER (
           PARTITION BY source_instance ORDER BY emitted_at, tick_id))) / 1000.0) AS BIGINT) AS gap_ms
FROM ticks
"""


def tick_silences(spark: SparkSession, root: str, limit_seconds: int = 86_400, delay_seconds: int = 1) -> DataFrame:
    """Source instances that sent no tick for longer than the limit, with
    their last tick before it: the batch statement of what the live watch
    reports. Time runs up to the largest tick less the delay."""
    ticks = read_table(spark, root, "ticks").select("source_instance", F.unix_millis("emitted_at").alias("last_tick_ms")).distinct()
    end = F.lit(ticks.agg(F.max("last_tick_ms")).first()[0]) - delay_seconds * 1000
    following = neighbor_in_order(
        ticks, ["source_instance"], ["last_tick_ms", "source_instance"], F.col("last_tick_ms"), "_next", direction="next"
    )
    silent = F.coalesce("_next", end) - F.col("last_tick_ms") > limit_seconds * 1000
    return following.where(silent).select("source_instance", "last_tick_ms")


def job_param_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each parameter profile as one immutable map, with conflicting names."""
    return profiles(read_table(spark, root, "job_params")).select("profile", "params", "conflicts")


# The constant every tick is mapped to by the parameterised job.
TICK_RESULT = 23


def param_tick_job(spark: SparkSession, root: str, profile: int = 1) -> DataFrame:
    """Map every tick to the constant 23 under the job-wide parameters of a
    profile. The parameters are resolved once, before processing, and the
    same ``env`` is seen by every stage (it is a literal of the plan)."""
    params = resolve_profile(read_table(spark, root, "job_params"), profile)
    env = params.get("env")
    ticks = read_table(spark, root, "ticks")
    return ticks.select(
        "tick_id",
        F.lit(TICK_RESULT).cast("bigint").alias("result"),
        F.lit(env).cast("string").alias("env"),
    )


PARAM_TICK_JOB_SQL = """
SELECT tick_id, CAST(23 AS BIGINT) AS result,
       (SELECT any_value(value) FROM job_params WHERE profile = 1 AND name = 'env') AS env
FROM ticks
"""


def write_param_tick_job(spark: SparkSession, root: str, out: str, profile: int = 1, writers: int = 4) -> None:
    """Write the tick results with ``writers`` parallel writers, each set up
    with the job parameters before its first record."""
    params = resolve_profile(read_table(spark, root, "job_params"), profile)

    def setup():
        return dict(params)

    def render(row, ctx):
        return {"tick_id": row["tick_id"], "result": row["result"], "env": ctx.get("env")}

    write_each(param_tick_job(spark, root, profile), out, writers, setup, render)


def param_profile_switch(spark: SparkSession, root: str, writers: int = 4) -> DataFrame:
    """The tick job once under every parameter profile: the ``env`` that its
    source, transform and sink saw, and the records its sink wrote. A profile
    that sets a name to two values fails; the others still run."""
    job_params = read_table(spark, root, "job_params")
    profiles = sorted(r["profile"] for r in job_params.select("profile").where("profile is not null").distinct().collect())
    out, results = scratch_path(spark, "profile-switch"), []
    for profile in profiles:
        try:
            params = resolve_profile(job_params, profile)
        except ConflictingParameter:
            results.append((profile, None, None, None, 0, True))
            continue
        env = params.get("env")

        def transform(batch: pd.DataFrame, context: dict) -> pd.DataFrame:
            seen = pd.Series([context.get("env")] * len(batch), dtype="object")
            return pd.DataFrame({"result": TICK_RESULT, "source_env": batch["source_env"], "transform_env": seen})

        def render(row: dict, context: dict) -> dict:
            return row | {"sink_env": context.get("env")}

        ticks = with_params(read_table(spark, root, "ticks").select("tick_id"), {"source_env": env})
        mapped = process(ticks, transform, "result int, source_env string, transform_env string", setup=lambda p=params: p)
        write_each(mapped, f"{out}/profile={profile}", writers, lambda p=params: p, render)
        written = spark.read.schema("source_env string, transform_env string, sink_env string").json(f"{out}/profile={profile}")
        seen = written.agg(F.count("*"), *[F.max(c) for c in ("source_env", "transform_env", "sink_env")]).first()
        results.append((profile, *(seen[1:] if seen[0] else (env, env, env)), seen[0], False))
    schema = "profile int, source_env string, transform_env string, sink_env string, written bigint, failed boolean"
    return spark.createDataFrame(results, schema)
