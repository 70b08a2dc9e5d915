"""Session settings the library relies on.

All instants are stored in UTC and business dates are derived explicitly with a
named zone, so the session time zone must be UTC. Adaptive execution re-plans
joins at runtime (broadcasting only sides measured to be small) and splits
skewed sort-merge join partitions.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job of this package expects; returns the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def work_folder(spark: SparkSession) -> str:
    """A folder for files a job writes: the one named by ``spark.checkpoint.dir``, or a fresh one in local mode.

    Jobs that cut lineage or keep state write below it, so every executor, and
    a replacement after a loss, can read what another one wrote. On a cluster
    the setting is therefore needed; without it the job stops rather than
    writing to one machine's disk. A local session without it gets a new
    temporary folder as its checkpoint folder, which later jobs use too.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        shared = tempfile.mkdtemp(prefix="sellerlake-")
        spark.sparkContext.setCheckpointDir(shared)
    return shared.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder ``<work folder>/<name>/<unique id>`` for one run of a job."""
    return f"{work_folder(spark)}/{name}/{uuid.uuid4().hex}"
