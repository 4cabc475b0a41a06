"""Session construction and the shared scratch area used by jobs.

Jobs that must fix intermediate results (a numbered delta, generated ids)
write them under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  A machine-local folder is only chosen
when the session runs in local mode and names no checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "snapflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are designed for.

    Adaptive execution stays on so joins pick broadcast or sort-merge from
    runtime sizes, skewed join partitions are split, and small shuffle
    partitions are coalesced.  Times are handled as UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; without it, jobs that must fix their
    intermediate results refuse to run rather than write to one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to fix "
            "intermediate results")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapflow-checkpoint-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used path under the checkpoint folder."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{checkpoint_root(spark)}/snapflow/{safe}-{uuid.uuid4().hex}"


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create a fresh database whose tables live under the checkpoint folder."""
    name = "snapflow_" + re.sub(r"[^a-z0-9_]+", "_", label.lower()) + "_" + uuid.uuid4().hex[:12]
    location = scratch_path(spark, f"db_{label}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
