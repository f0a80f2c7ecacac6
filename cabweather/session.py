"""Spark session and shared work folder.

Jobs that store intermediate or published tables write them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage every
executor can reach.  When the setting is absent and Spark runs in local mode
(tests, a laptop), a fresh private folder is created and registered; on a
cluster a missing setting is an error rather than a silent local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "cabweather", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session.

    When the setting is absent and Spark runs locally, a private folder is
    created and registered as the context's checkpoint folder (the setting
    itself cannot change at run time); on a cluster that is an error.
    """
    sc = spark.sparkContext
    d = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if d:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    d = tempfile.mkdtemp(prefix="cabweather-")
    sc.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
