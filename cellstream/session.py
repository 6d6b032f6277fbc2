"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# State store provider shipped with Spark that keeps state in RocksDB.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "cellstream",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so shuffles are sized at run time and skewed
    join partitions are split.  Streaming state (record de-duplication,
    running totals, latest readings) lives in RocksDB with changelog
    checkpoints, so state larger than executor memory spills to local disk and
    each batch uploads only its changes; the total row count of the state is
    not tracked, which saves a read before every write.  The Spark UI is off: jobs run
    unattended.  Settings in ``conf`` override these.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
               .config("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` when the cluster names one.  When it is
    unset, a folder under the session's warehouse directory is used and set as
    the checkpoint directory, since the warehouse is shared storage on a
    cluster as it is a local folder in a test.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc.sc()
        opt = jsc.getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_cellstream_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def table_path(base: str, name: str) -> str:
    """Path of a table stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"
