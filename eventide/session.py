"""Session helpers.

Operators in this package rely on two session settings:

* ``spark.sql.ansi.enabled=true`` (the Spark 4 default) so that a BIGINT sum
  that leaves the 64-bit range raises ``ARITHMETIC_OVERFLOW`` instead of
  wrapping or turning null;
* ``spark.sql.adaptive.enabled=true`` so that joins against tables that grow
  with the data are turned into broadcast joins only when their measured
  size is small, and skewed join partitions are split at run time.

Time arithmetic is done on epoch microseconds, so results do not depend on
``spark.sql.session.timeZone``; UTC is still set here for readable output.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "eventide",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialised intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one, else the
    SparkContext's checkpoint directory. Only when neither is set (local runs
    and tests) a fresh local folder is created and registered as the
    SparkContext's checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="eventide-ckpt-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its object."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = file_system(spark, path)
    return fs.exists(target)


_made: list[str] = []


def clean_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders that this process has made. Results that
    still read them must be written or collected first."""
    while _made:
        fs, target = file_system(spark, _made.pop())
        fs.delete(target, True)


_passing = threading.local()


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders that this thread makes inside the block at
    its end, as a micro-batch does once its output is written."""
    outer, _passing.made = getattr(_passing, "made", None), []
    try:
        yield
    finally:
        for path in _passing.made:
            fs, target = file_system(spark, path)
            fs.delete(target, True)
            _made.remove(path)
        _passing.made = outer


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root, which
    ``clean_scratch`` or the ``passing_scratch`` around it deletes."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    if getattr(_passing, "made", None) is not None:
        _passing.made.append(path)
    return path


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Operators that run Python in tasks (Arrow-batched scans, state
    functions, writers) call this once per application. It zips the package
    on the driver and registers the archive with ``addPyFile``, which Spark
    distributes to every executor; installing the package on the executors
    works just as well.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="eventide-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "eventide"), "zip", os.path.dirname(pkg_dir), os.path.basename(pkg_dir)
    )
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
