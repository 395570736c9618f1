"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the ledger jobs rely on: UTC dates, strict (ANSI) casts that raise on
# bad input and overflow, adaptive execution for skew and small-partition merging.
# Streams keep their state on disk, with a fixed share of memory, not on the heap.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "saldo", **conf: str) -> SparkSession:
    """Create or reuse a session with the ledger defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the ledger session settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir``, which a cluster points at storage all
    executors see.  Only a local session without that setting gets a fresh
    temporary folder of its own; a cluster session without it is an error,
    because a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="saldo-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd-checkpoints"))
    return _LOCAL_ROOTS[app]


# Scratch roots made for local sessions that name no checkpoint folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def new_workdir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
