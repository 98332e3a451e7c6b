"""Session helpers: building a session and finding shared work storage.

Jobs never hard-code storage. A lake root is either passed in or derived from
the session's checkpoint directory, which a cluster points at shared storage
(``spark.checkpoint.dir``). Only when that setting is missing, as on a laptop,
does :func:`work_root` fall back to a folder under the session's warehouse
directory and register it as the checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lakemart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, from the context or the conf."""
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for lakes, checkpoints and quarantine tables of a run.

    Uses ``spark.checkpoint.dir`` when the session names one. Otherwise it
    sets the checkpoint directory to ``<warehouse>/_lakemart`` so that
    ``DataFrame.checkpoint()`` and streaming checkpoints have a home.
    """
    existing = checkpoint_dir(spark)
    if existing:
        return existing.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_lakemart"
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
