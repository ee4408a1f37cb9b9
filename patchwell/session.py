"""Spark session defaults and the shared work folder for snapshots and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid as _uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # split a hot key's partition even when that costs an extra shuffle
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # checkpoints go once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A long-lived session (a stream, a sequence of runs) must not keep every plan it ran.
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

WORK_DIR_CONF = "spark.patchwell.workDir"


def build_session(app: str = "patchwell", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and skew-join splitting enabled."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    Only a local session without one gets a fresh private folder; a cluster session must name a
    shared folder, because executors cannot see a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.removeprefix("file:")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="patchwell-ckpt-")
    sc.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession) -> str:
    """The shared folder for run outputs: ``spark.patchwell.workDir``, else under checkpoints."""
    return spark.conf.get(WORK_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "runs")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, for one job's snapshots and reports."""
    return os.path.join(work_dir(spark), f"{name}-{_uuid.uuid4().hex[:12]}")


def fixed_dir(spark: SparkSession, name: str) -> str:
    """The folder that every run of one job uses, so that it finds what earlier ones stored."""
    return os.path.join(work_dir(spark), name)


def new_folder(place: str) -> str:
    """A folder below ``place`` that no earlier run used."""
    return os.path.join(place, f"run-{_uuid.uuid4().hex[:12]}")
