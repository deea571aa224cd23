"""Session and scratch-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  rocksdb_state: bool = True) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI.

    Adaptive query execution coalesces small shuffle partitions, splits
    skewed join partitions and turns joins with a small runtime side into
    broadcast joins, so reports leave those decisions to it. Coalescing
    aims at the advisory partition size rather than at keeping every core
    busy, so a large cluster does not cut a big shuffle into thousands of
    tiny tasks.

    Streaming state goes to the RocksDB state store by default: the stream
    jobs de-duplicate rows that may repeat at any time, so their state grows
    with the distinct rows and must not live on the executors' JVM heap. A
    stream keeps the store it was first started with, as recorded in its
    checkpoint.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass",
                                 ROCKSDB_STATE_STORE)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, checkpoints and job outputs.

    This is the cluster's ``spark.checkpoint.dir``, which also becomes the
    SparkContext's checkpoint folder if that is not set yet. Only a
    local-mode session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, because a machine-local folder is
    not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
    except Exception:  # sessions without a SparkContext handle
        sc, current = None, None
    if configured:
        if sc is not None and not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if sc is not None and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root`."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
