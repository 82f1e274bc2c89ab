"""Spark session set-up and the shared work folder.

Jobs that write tables (loads, rebuilds, streams) put them under the
cluster's shared checkpoint folder, `spark.checkpoint.dir`, so that every
executor sees them and a lost executor never takes data with it. The
folder is read from the session; it is only set here when nothing set it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quotestar",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    The session time zone is pinned to UTC: run dates and landing times
    are UTC instants and their calendar dates must not move with the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or `fallback` when none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/quotestar/{job}/{uuid.uuid4().hex}"
