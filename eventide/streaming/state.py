"""Small versioned state for ``foreachBatch`` jobs.

A micro-batch job that keeps its own state writes, per batch id, its output
and its new state under folders named by the batch id, then a commit record
last. A replayed batch (after a failure or restart) overwrites the same
folders, so outputs are written exactly once; the next batch reads the state
of the latest committed batch before it. A replay starts at most one batch
back, so jobs whose folders hold nothing but state ``prune`` the older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import file_system, path_exists


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, int] = {}  # folders written by this object, by batch

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id:010d}"

    def latest_before(self, batch_id: int) -> dict | None:
        """Commit record of the latest committed batch before ``batch_id``."""
        if not path_exists(self.spark, f"{self.root}/commits"):
            return None
        commits = self.spark.read.json(f"{self.root}/commits")
        rows = commits.where(commits.batch_id < batch_id).orderBy(commits.batch_id.desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def read(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, batch_id))

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))
        self._written[self.path(name, batch_id)] = batch_id

    def commit(self, batch_id: int, **values) -> None:
        record = {"batch_id": batch_id, **values}
        schema = ", ".join(f"{k} {_sql_type(v)}" for k, v in record.items())
        path = f"{self.root}/commits/b={batch_id:010d}"
        self.spark.createDataFrame([tuple(record.values())], schema).coalesce(1).write.mode("overwrite").json(path)
        self._written[path] = batch_id

    def prune(self, batch_id: int) -> None:
        """Delete what this object wrote more than one batch before ``batch_id``."""
        for path in [p for p, written in self._written.items() if written < batch_id - 1]:
            fs, target = file_system(self.spark, path)
            fs.delete(target, True)
            del self._written[path]


def _sql_type(v) -> str:
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int) or v is None:
        return "bigint"
    return "string"


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session a streaming job runs in.

    The number of state partitions of a stateful query is fixed when its
    checkpoint is created, so jobs take it as an explicit parameter. When
    given, the job runs in a new session over the same SparkContext with
    ``spark.sql.shuffle.partitions`` set to it; the caller's session is left
    unchanged.
    """
    if not state_partitions:
        return spark
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    for key in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone"):
        value = spark.conf.get(key, None)
        if value is not None:
            session.conf.set(key, value)
    return session
