"""Session settings and shared work folders.

The jobs run on a session they are given.  ``prepare`` sets the options whose
values change results (UTC wall clock) and the ones that let the adaptive
planner handle skew and small dimensions at run time; it leaves sizing options
such as ``spark.sql.shuffle.partitions`` to the cluster's configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RESULT_SETTINGS = {
    # Every timestamp in the tables is UTC; casts to timestamp_ntz and
    # date arithmetic must use the UTC wall clock.
    "spark.sql.session.timeZone": "UTC",
}

PLANNER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Complaints are narrow rows: the default of 256 MB holds 15 million of one
    # busy customer, which take gigabytes in a task that sorts and counts them.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Tables in many parts and loads of many files name each path.  By default
    # every path is looked up by a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on and return the session."""
    for key, value in {**RESULT_SETTINGS, **PLANNER_SETTINGS}.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only when
    the session names none (a local session, as in tests) is a fresh local
    folder made for it.  The session's checkpoint folder is set to it when
    none is set yet.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = tempfile.mkdtemp(prefix="quibble-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
