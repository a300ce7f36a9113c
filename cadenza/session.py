"""Spark session settings and shared storage locations.

Jobs never pick a machine-local folder for intermediate data on a cluster:
lineage cuts, streaming checkpoints and job outputs go under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
that has no such setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "cadenza", **conf: str) -> SparkSession:
    """A session with the settings the jobs are designed for.

    AQE is on so joins switch to broadcast only when the runtime size of a
    side is known to be small, skewed shuffle partitions are split, and
    shuffle partitions are coalesced towards ``advisoryPartitionSizeInBytes``;
    with that, ``spark.sql.shuffle.partitions`` can be set high for the
    largest stage (for example a few thousand on a large cluster) without
    flooding small stages with tiny tasks. Scans split files into pieces of
    ``maxPartitionBytes``. Settings passed in ``conf`` win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session; only a local session without the setting gets a
    temporary folder of its own, which is then registered as its checkpoint
    directory.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="cadenza-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
