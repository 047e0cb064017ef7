"""Session settings and the shared work folder.

Jobs that write intermediate tables or outputs put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes (broadcasting only sides measured under
# the threshold, splitting skewed partitions), timestamps stay zone-free.
JOB_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings of :data:`JOB_CONF` on an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context); a
    job that needs one and finds none refuses to run rather than falling back
    to a machine-local folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder that all executors share")


def work_root(spark: SparkSession) -> str:
    """The checkpoint root, or the session's warehouse folder when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tessera-runs"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
