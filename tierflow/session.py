"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can read and write, taken from ``spark.checkpoint.dir``.

    On a cluster this must be set (to HDFS, S3 or another shared store): job
    outputs, stream checkpoints and ``DataFrame.checkpoint`` all live there.
    Only a ``local`` session with no setting gets a private temporary folder,
    since there the driver and executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierflow-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tierflow-runs/{label}-{uuid.uuid4().hex[:12]}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"
