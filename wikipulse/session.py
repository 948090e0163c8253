"""Session helpers: tuned settings and the shared folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC so that payload instants and windows never move
# with the machine's zone, and adaptive execution to coalesce small shuffle
# partitions and split skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Batch and scheduled runs need no web UI; pass conf={"spark.ui.enabled": "true"} to get one.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "wikipulse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(total_cores: int, partition_bytes: str = "256m") -> dict:
    """Sizing for a large cluster: about three shuffle partitions per core, files
    split and shuffle partitions coalesced to ``partition_bytes`` so that each
    task's share fits executor memory, and adaptive execution splitting skewed
    partitions at run time.  Streaming state (live counts keep one entry per
    key for as long as the stream runs) goes to RocksDB off the JVM heap, with
    changelog checkpoints so each micro-batch uploads only what changed.  Pass
    the result as ``conf`` to :func:`build_session`.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(8, 3 * int(total_cores))),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder, so that single-machine runs work;
    a cluster session without it is an error, because a machine-local folder is
    not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="wikipulse-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
