"""Session helpers: the settings the operators expect, and shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "wardwatch.output.dir"


def build_session(master: str = "local[*]", app_name: str = "wardwatch", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the audit jobs rely on.

    Timestamps are wall-clock values without zone, so the session zone is
    pinned to UTC.  Adaptive execution re-plans joins and coalesces small
    shuffle partitions at run time.  Streaming state (one entry per
    delivered admission record for the duplicate check) lives in RocksDB,
    which spills to local disk and checkpoints changes incrementally,
    instead of executor memory.  Settings passed in ``conf`` win.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Reliable checkpoints and staged tables go under this folder so that they
    survive the loss of an executor.  The folder must be set by whoever runs
    the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a private folder serves.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardwatch-checkpoint-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder before running audit jobs"
        )
    return found.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Folder the audit jobs write their result files to.

    ``wardwatch.output.dir`` wins when set; otherwise results go to a fixed
    ``wardwatch-results`` folder under the checkpoint folder, so a rerun
    replaces them.
    """
    found = spark.conf.get(OUTPUT_DIR_CONF, None)
    if found:
        return found.rstrip("/")
    return f"{checkpoint_dir(spark)}/wardwatch-results"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run's staged data."""
    return f"{checkpoint_dir(spark)}/wardwatch-scratch/{purpose}-{uuid.uuid4().hex[:12]}"
