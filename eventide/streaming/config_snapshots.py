"""Config snapshots kept current while config updates stream in.

Every micro-batch publishes the snapshots that its updates add or revise. An
update changes nothing before the instant it takes effect, so a batch
recomputes only from the last known instant before its earliest update (that
snapshot gets a new ``valid_to``) and starts from the settings in force
there. Its rows replace all published ones from that instant on; the rows
before it stay where earlier batches wrote them.

A table folder holds, per batch id, the updates received, the snapshots
published and a commit record with the instant from which they count. A
replayed batch rewrites its own folders, so a restart neither loses nor
repeats an update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import epoch_us
from eventide.operators.config import distinct_updates, in_force_values, snapshot_versions
from eventide.session import path_exists
from eventide.sources.tables import read_stream
from eventide.streaming.state import BatchState, stream_session

VERSIONS_SCHEMA = (
    "as_of timestamp, valid_to timestamp, "
    "versions map<string,struct<value:bigint,update_id:bigint,received_at:timestamp>>"
)
_BEGINNING = -(2**63)


def _published(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Current snapshots with the updates in force, after all committed
    batches or only those before a batch id."""
    if not path_exists(spark, f"{table}/commits"):
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    commits = spark.read.schema("batch_id bigint, from_us bigint").json(f"{table}/commits")
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    # One row per micro-batch: what a later batch published again is void here.
    later = Window.orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    until = commits.select(F.col("batch_id").alias("batch"), F.min("from_us").over(later).alias("_until"))
    rows = spark.read.schema(f"{VERSIONS_SCHEMA}, batch bigint").parquet(f"{table}/snapshots").join(until, "batch")
    current = F.col("_until").isNull() | (epoch_us("as_of") < F.col("_until"))
    return rows.where(current).select("as_of", "valid_to", "versions")


def read_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """The published snapshots: ``as_of``, ``valid_to`` and ``config``, the
    map of in-force values (cleared settings absent, an empty map as null)."""
    return _published(spark, table).select("as_of", "valid_to", in_force_values("versions").alias("config"))


def snapshot_publisher(spark: SparkSession, table: str):
    """The ``foreachBatch`` function that publishes a batch of updates."""
    state = BatchState(spark, table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        state.write(distinct_updates(batch.where("valid_from is not null")), "updates", batch_id)
        first = state.read("updates", batch_id).agg(F.min(epoch_us("valid_from"))).first()[0]
        if first is None:
            return
        known = spark.read.parquet(f"{table}/updates").where(F.col("batch") <= batch_id).drop("batch")
        start = known.where(epoch_us("valid_from") < first).agg(F.max(epoch_us("valid_from"))).first()[0]
        if start is not None:
            in_force = _published(spark, table, batch_id).where(epoch_us("as_of") == start)
            in_force = in_force.select(F.col("as_of").alias("valid_from"), F.explode("versions").alias("name", "_v"))
            known = known.where(epoch_us("valid_from") > start).unionByName(
                in_force.select("name", "valid_from", F.lit(0).cast("bigint").alias("seq"), "_v.*"),
            )
        state.write(snapshot_versions(known), "snapshots", batch_id)
        state.commit(batch_id, from_us=_BEGINNING if start is None else start)

    return publish


def start_config_snapshot_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping the snapshots in ``table`` current with the config files
    that arrive in ``source``; ``read_snapshots`` reads them at any time."""
    spark = stream_session(spark, state_partitions)
    updates = read_stream(spark, source, "config_updates", max_files_per_trigger).select(
        "update_id", "name", "value", "valid_from", "seq", "received_at"
    )
    writer = (
        updates.writeStream.queryName("config_snapshots")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_publisher(spark, table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
