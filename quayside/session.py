"""Session helpers: building a session, and the shared work folder.

Intermediate data (staged batches, new table versions, stream checkpoints)
must live on storage that every executor and the driver can reach, so that a
lost executor never loses it.  The cluster names that folder in
``spark.checkpoint.dir``; this module reads it from the session and never
invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Runtime options the loader relies on: ANSI casts, UTC session time, AQE with
# skew-join splitting and partition coalescing, and bucketed scans.
LOADER_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
}


def apply_loader_conf(spark: SparkSession) -> None:
    """Set the runtime options that the loader's semantics depend on."""
    for key, value in LOADER_CONF.items():
        spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "quayside", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the loader's options and no web UI."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**LOADER_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of each write within as soon as it ends.

    Spark otherwise keeps them until its driver happens to collect garbage, so the
    files of many writes lie on disk together.  A write's shuffles serve no later query.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session has none: a loader must not fall back to a folder
    that only one machine can see.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before loading"
        )
    return root.rstrip("/")


def run_token() -> str:
    """A sortable, unique token for one run's folders and table names."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}_{uuid.uuid4().hex[:10]}"


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/quayside/{label}-{run_token()}"


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that this run created itself.

    Uses the Hadoop file system of the path, so it works on HDFS and object
    stores as well as local disks.  Callers pass only paths they made.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents where they are absent."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
