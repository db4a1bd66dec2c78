"""Jobs over the broadcast config feed and the numeric-string data feed.

``config_updates`` is the versioned config broadcast to all consumers;
``data_records`` is the data stream they enrich, keyed by the integer value
of its payload modulo 10.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import ASCII_DIGITS, UNICODE_DIGITS, strict_int
from eventide.functions.time import epoch_us, window_start_ms
from eventide.operators import config as cfg
from eventide.operators.dedup import valid_trades
from eventide.operators.keys import bucket_key
from eventide.operators.ordered import latest_version_asof, materialize
from eventide.operators.windows import exact_sum
from eventide.plans.oracle import TRADES_CTE, floor_expr
from eventide.sources.tables import read_table


def _config(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "config_updates")


def config_versions(spark: SparkSession, root: str) -> DataFrame:
    """Validity interval of every config update, for as-of lookups."""
    return cfg.versions(_config(spark, root))


CONFIG_VERSIONS_SQL = """
WITH u AS (SELECT DISTINCT * FROM config_updates)
SELECT update_id, name, seq, value, valid_from,
       lead(valid_from) OVER (PARTITION BY name ORDER BY valid_from, seq, update_id) AS valid_to
FROM u
"""


def config_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Full config snapshot at every instant any setting changes."""
    return cfg.snapshots(_config(spark, root))


# In-force value of every name at every distinct instant.
_INFORCE_CTE = """
u AS (SELECT DISTINCT * FROM config_updates),
instants AS (SELECT DISTINCT valid_from AS as_of FROM u),
ranked AS (
  SELECT i.as_of, u.name, u.value,
         row_number() OVER (PARTITION BY i.as_of, u.name
                            ORDER BY u.valid_from DESC, u.seq DESC, u.update_id DESC) AS rn
  FROM instants i JOIN u ON u.valid_from <= i.as_of),
maps AS (
  SELECT as_of, map_from_entries(list(struct_pack(k := name, v := value))
                                 FILTER (WHERE value IS NOT NULL)) AS config
  FROM ranked WHERE rn = 1 GROUP BY as_of)
"""

CONFIG_SNAPSHOTS_SQL = f"""
WITH {_INFORCE_CTE}
SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS valid_to,
       CASE WHEN cardinality(config) > 0 THEN config END AS config
FROM maps
"""


def config_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Effective config changes per setting, skipping no-op updates."""
    return cfg.change_log(_config(spark, root))


CONFIG_CHANGE_LOG_SQL = """
WITH u AS (SELECT DISTINCT * FROM config_updates),
eff AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY name, valid_from ORDER BY seq DESC, update_id DESC) AS rn
  FROM u) WHERE rn = 1),
walked AS (SELECT *, lag(value) OVER (PARTITION BY name ORDER BY valid_from) AS old_value FROM eff)
SELECT name, valid_from, seq, old_value, value AS new_value FROM walked
WHERE value IS DISTINCT FROM old_value
"""


def config_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """How late config updates reach consumers relative to taking effect."""
    return cfg.arrival_delays(_config(spark, root))


CONFIG_ARRIVAL_DELAY_SQL = """
WITH u AS (SELECT DISTINCT * FROM config_updates),
d AS (SELECT *, CAST(trunc((epoch_us(received_at) - epoch_us(valid_from)) / 1000.0) AS BIGINT) AS delay_ms FROM u)
SELECT name, count(*) AS updates, count(*) FILTER (WHERE delay_ms > 10000) AS late_updates,
       max(delay_ms) AS max_delay_ms, min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from
FROM d GROUP BY name
"""


def broadcast_config_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every data record with the config snapshot in force at emission."""
    config = _config(spark, root)
    records = read_table(spark, root, "data_records").select("record_id", "payload", "emitted_at")
    # Snapshots feed both the instant lookup and the join; write them once.
    enriched = cfg.attach_snapshot(records, "emitted_at", materialize(cfg.snapshots(config)))
    return enriched.select("record_id", "payload", "emitted_at", "config")


# Config map in force for every data record at its emission time.
_RECORD_CONFIG_CTE = """
u AS (SELECT DISTINCT * FROM config_updates),
ranked AS (
  SELECT d.record_id, u.name, u.value,
         row_number() OVER (PARTITION BY d.record_id, u.name
                            ORDER BY u.valid_from DESC, u.seq DESC, u.update_id DESC) AS rn
  FROM data_records d JOIN u ON u.valid_from <= d.emitted_at),
maps AS (
  SELECT record_id, map_from_entries(list(struct_pack(k := name, v := value))
                                     FILTER (WHERE value IS NOT NULL)) AS config
  FROM ranked WHERE rn = 1 GROUP BY record_id),
enriched AS (
  SELECT d.*, CASE WHEN cardinality(m.config) > 0 THEN m.config END AS config
  FROM data_records d LEFT JOIN maps m USING (record_id))
"""

BROADCAST_CONFIG_ENRICH_SQL = f"""
WITH {_RECORD_CONFIG_CTE}
SELECT record_id, payload, emitted_at, config FROM enriched
"""


def record_config_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every data record with the settings that changed since the record
    before it (null when a setting was cleared), so that consumers can keep
    their config current without full snapshots."""
    records = read_table(spark, root, "data_records").select("record_id", "emitted_at")
    changes = cfg.changes_between(records, "record_id", "emitted_at", _config(spark, root))
    return records.join(changes, "record_id", "left")


RECORD_CONFIG_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT * FROM config_updates),
ranked AS (
  SELECT d.record_id, u.name, u.value,
         row_number() OVER (PARTITION BY d.record_id, u.name
                            ORDER BY u.valid_from DESC, u.seq DESC, u.update_id DESC) AS rn
  FROM data_records d JOIN u ON u.valid_from <= d.emitted_at),
grid AS (
  SELECT d.record_id, d.emitted_at, n.name, r.value
  FROM data_records d CROSS JOIN (SELECT DISTINCT name FROM u) n
  LEFT JOIN ranked r ON r.record_id = d.record_id AND r.name = n.name AND r.rn = 1),
walked AS (SELECT *, lag(value) OVER (PARTITION BY name ORDER BY emitted_at, record_id) AS old FROM grid),
maps AS (
  SELECT record_id, map_from_entries(list(struct_pack(k := name, v := value))) AS changes
  FROM walked WHERE value IS DISTINCT FROM old GROUP BY record_id)
SELECT record_id, emitted_at, changes FROM data_records LEFT JOIN maps USING (record_id)
"""


def keyed_records(records: DataFrame) -> DataFrame:
    """Records with a valid integer payload and their bucket key."""
    return records.withColumn("bucket", bucket_key("payload")).where(F.col("bucket").isNotNull())


def unkeyable_records(records: DataFrame) -> DataFrame:
    """Records whose payload is null or not a strict integer (quarantine)."""
    return records.where(strict_int("payload").isNull())


def keyed_broadcast_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Valid numeric-string records with their bucket key and the config
    snapshot in force at emission (the config is not keyed by bucket)."""
    config = _config(spark, root)
    records = keyed_records(read_table(spark, root, "data_records"))
    enriched = cfg.attach_snapshot(records, "emitted_at", materialize(cfg.snapshots(config)))
    return enriched.select("record_id", "payload", "bucket", "emitted_at", "config")


def write_keyed_broadcast_enrich(spark: SparkSession, root: str, out: str, consumers: int = 2) -> None:
    """Write enriched records to ``out/records``, one bucket per writer task
    (the keyed consumer), and unkeyable records to ``out/quarantine``."""
    enriched = keyed_broadcast_enrich(spark, root)
    enriched.repartition(consumers, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
        f"{out}/records"
    )
    unkeyable_records(read_table(spark, root, "data_records")).write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )


def strict_int_sql(expr: str) -> str:
    """DuckDB SQL for the strict integer value of a payload (null if invalid)."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?\\p{{Nd}}+') "
        f"THEN TRY_CAST(translate({expr}, '{UNICODE_DIGITS}', '{ASCII_DIGITS}') AS INTEGER) END"
    )


KEYED_BROADCAST_ENRICH_SQL = f"""
WITH {_RECORD_CONFIG_CTE},
keyed AS (SELECT *, {strict_int_sql('payload')} AS v FROM enriched)
SELECT record_id, payload, CAST(v % 10 AS INTEGER) AS bucket, emitted_at, config
FROM keyed WHERE v IS NOT NULL
"""


def bucket_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per bucket key of the numeric-string feed, plus one null-bucket
    row counting the records that cannot be keyed."""
    records = read_table(spark, root, "data_records")
    return records.groupBy(bucket_key("payload").alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("emitted_at").alias("first_emitted_at"),
        F.max("emitted_at").alias("last_emitted_at"),
    )


BUCKET_KEY_PROFILE_SQL = f"""
SELECT CAST(({strict_int_sql('payload')}) % 10 AS INTEGER) AS bucket, count(*) AS records,
       min(emitted_at) AS first_emitted_at, max(emitted_at) AS last_emitted_at
FROM data_records GROUP BY 1
"""


# The setting whose value scales trades in the enriched window sums.
MULTIPLIER = "multiplier"


def enriched_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per-country 10-second window sums with trades scaled by the
    multiplier in force at each trade's event time."""
    trades = valid_trades(read_table(spark, root, "trade_events"))
    multipliers = cfg.distinct_updates(_config(spark, root)).where(F.col("name") == MULTIPLIER)
    version = F.struct("valid_from", "seq", "update_id", "value")
    matched = latest_version_asof(
        trades, F.col("ts_ms"), multipliers, F.ceil(epoch_us("valid_from") / 1000).cast("bigint"), version, "_m"
    ).withColumn("multiplier", F.col("_m.value"))
    return matched.groupBy("country", window_start_ms("ts_ms", 10_000).alias("window_start_ms")).agg(
        exact_sum("trade").alias("trade_sum"),
        F.count(F.lit(1)).alias("trade_count"),
        exact_sum(F.col("trade").cast("decimal(20,0)") * F.col("multiplier")).alias("adjusted_sum"),
        F.count(F.when(F.col("multiplier").isNull(), 1)).alias("unmatched"),
    )


ENRICHED_WINDOW_SUMS_SQL = f"""
WITH {TRADES_CTE},
m AS (SELECT DISTINCT * FROM config_updates WHERE name = 'multiplier'),
eff AS (SELECT * FROM (
  SELECT *, epoch_us(valid_from) AS vf_us,
         row_number() OVER (PARTITION BY valid_from ORDER BY seq DESC, update_id DESC) AS rn
  FROM m) WHERE rn = 1),
j AS (SELECT t.*, e.value AS mult FROM trades t ASOF LEFT JOIN eff e ON t.ts_ms * 1000 >= e.vf_us)
SELECT country, {floor_expr('ts_ms', 10000)} AS window_start_ms,
       CAST(sum(trade) AS BIGINT) AS trade_sum, count(*) AS trade_count,
       CAST(sum(trade * mult) AS BIGINT) AS adjusted_sum,
       count(*) FILTER (WHERE mult IS NULL) AS unmatched
FROM j GROUP BY 1, 2
"""


def late_config_impact(spark: SparkSession, root: str) -> DataFrame:
    """Records and settings for which a live enrichment (config received by
    the record's arrival) gave a different value than the as-of truth at
    the record's emission, because config or data arrived late."""
    records = read_table(spark, root, "data_records")
    pairs = cfg.truth_and_live(
        records, "record_id", "emitted_at", "received_at", _config(spark, root), unseen_only=True
    )
    return pairs.where(~F.col("truth_value").eqNullSafe(F.col("live_value"))).select(
        "record_id", "name", "truth_value", "live_value"
    )


LATE_CONFIG_IMPACT_SQL = """
WITH u AS (SELECT DISTINCT * FROM config_updates),
truth AS (
  SELECT d.record_id, u.name, u.value,
         row_number() OVER (PARTITION BY d.record_id, u.name
                            ORDER BY u.valid_from DESC, u.seq DESC, u.update_id DESC) AS rn
  FROM data_records d JOIN u ON u.valid_from <= d.emitted_at),
live AS (
  SELECT d.record_id, u.name, u.value,
         row_number() OVER (PARTITION BY d.record_id, u.name
                            ORDER BY u.valid_from DESC, u.seq DESC, u.update_id DESC) AS rn
  FROM data_records d JOIN u ON u.valid_from <= d.emitted_at AND u.received_at <= d.received_at),
t AS (SELECT record_id, name, value FROM truth WHERE rn = 1),
l AS (SELECT record_id, name, value FROM live WHERE rn = 1)
SELECT t.record_id, t.name, t.value AS truth_value, l.value AS live_value
FROM t LEFT JOIN l USING (record_id, name)
WHERE t.value IS DISTINCT FROM l.value
"""
