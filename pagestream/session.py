"""Session settings the jobs rely on, and where jobs keep their own tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Every time in the data is UTC; hour truncation, dates and text formatting
# follow the session zone, so the jobs pin it.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
}

# Adaptive execution re-plans shuffles at run time: it coalesces small
# partitions and splits skewed join partitions (hot domains, bots, id 0).
_RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and make sure adaptive execution is on."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in _RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", None)
    if master is None:
        try:
            master = spark.sparkContext.master
        except Exception:
            master = ""
    return master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and stream state of the jobs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh scratch folder of its own; on a cluster
    the setting is required, because a machine-local folder would not survive
    the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; the jobs keep "
            "their tables and stream checkpoints there"
        )
    scratch = tempfile.mkdtemp(prefix="pagestream-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    try:
        spark.sparkContext.setCheckpointDir(scratch)
    except Exception:
        pass
    return scratch


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`work_root` for one run of job ``name``."""
    return os.path.join(work_root(spark), "pagestream", name, uuid.uuid4().hex)
