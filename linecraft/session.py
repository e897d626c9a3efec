"""Session settings and shared storage locations.

Every job in this package is a plain DataFrame program, so any SparkSession
works. ``build_session`` only bundles the settings the jobs are tuned for:
adaptive execution (coalescing small shuffles, splitting skewed join
partitions, runtime broadcast of small join sides), UTC as the session
time zone so that calendar days are never shifted, and the RocksDB state
store, which keeps streaming state (such as the delivered-row keys of a
deduplicating stream) on local disk rather than on the executor heap.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest number of rows a join side may have to be broadcast by this
# package; beyond it the join shuffles both sides.
MAX_BROADCAST_ROWS = 1_000_000


def build_session(master: str | None = None, app_name: str = "linecraft",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a SparkSession configured for the jobs of this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and persisted job state.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). Only
    a local-mode session without one gets a fresh private folder; on a cluster
    a missing setting is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="linecraft-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the shared storage root."""
    root = storage_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def _stored(spark: SparkSession, folder: str):
    """A folder as a Hadoop path, and the file system that it is on."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def entries(spark: SparkSession, folder: str) -> list[str]:
    """The names in a storage folder; none if it does not exist."""
    path, store = _stored(spark, folder)
    return [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []


def refuse_existing(spark: SparkSession, *folders: str) -> None:
    """Fail if any of the output ``folders`` exists, before any work is done."""
    for folder in folders:
        path, store = _stored(spark, folder)
        if store.exists(path):
            raise FileExistsError(f"output folder {folder} already exists")


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")
