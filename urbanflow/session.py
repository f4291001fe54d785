"""Session helpers: a configured local session and the shared work folder for job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app_name: str = "urbanflow") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, index tables and keyed state.

    Taken from ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder).  Only
    a local session without that setting gets a fresh folder of its own, which is then
    recorded in the session so later jobs of the same session reuse it.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for job state")
    path = tempfile.mkdtemp(prefix="urbanflow-")
    spark.conf.set(CHECKPOINT_CONF, path)
    sc.setCheckpointDir(path)
    return path


STATE_VERSION_CONF = "urbanflow.state.version"

# Version of what the jobs keep between runs.  Raise it with any change to a job's output
# or to its state that earlier checkpoints and tables cannot be continued with.
STATE_VERSION = "4"


def state_version(spark: SparkSession) -> str:
    """Version of the job state: ``urbanflow.state.version`` if set, else that of the library.

    Checkpoints, index tables and keyed tables live under this version, so a new
    deployment continues them unless the version has changed.
    """
    return spark.conf.get(STATE_VERSION_CONF, None) or STATE_VERSION


def job_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for one job's state under the work folder."""
    return os.path.join(work_dir(spark), "urbanflow", state_version(spark), *parts)


def run_id() -> str:
    return uuid.uuid4().hex[:12]
