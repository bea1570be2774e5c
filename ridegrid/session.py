"""Session settings and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "ridegrid", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pickup times are UTC; hour and day fields must be read in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach); the
    library never falls back to a machine-local folder there.  In local mode,
    when nothing is configured, a fresh temporary folder is created and
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="ridegrid-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def versions(spark: SparkSession, path: str, written: str | None = None) -> list[int]:
    """Numbers of the folders ``<path>/v=<n>``; with ``written``, of those that hold this file."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [s.getPath() for s in fs.listStatus(root)]
    return sorted(int(f.getName()[2:]) for f in folders if f.getName().startswith("v=") and f.getName()[2:].isdigit()
                  and (written is None or fs.exists(hadoop.Path(f, written))))


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for a new version; a number left by a write that failed is not used again."""
    return f"{path.rstrip('/')}/v={max(versions(spark, path), default=-1) + 1}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")
