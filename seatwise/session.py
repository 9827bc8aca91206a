"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(app_name: str = "seatwise", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (adaptive execution coalesces small
    partitions and splits skewed ones at run time).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streaming aggregation state lives in RocksDB off the JVM heap, so
        # millions of groups (course titles x terms) do not pressure executors.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, state and ledgers under it. When the setting is
    missing on a local-mode session (tests, a laptop), a fresh local folder is
    made and recorded in the setting; on a cluster a missing setting is an
    error, because a machine-local folder would not survive an executor loss.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder for checkpoints and job state")
    root = tempfile.mkdtemp(prefix="seatwise-checkpoints-")
    spark.conf.set(CHECKPOINT_SETTING, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
