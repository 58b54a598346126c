"""Session helpers: the shared work folder and per-run folders inside it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder that jobs write intermediate tables to.

    The folder is the cluster's ``spark.checkpoint.dir``.  When none is set and
    Spark runs in local mode (tests, a laptop), a fresh temporary folder is
    created and registered as the checkpoint folder.  On a cluster an unset
    folder is an error, because a machine-local folder is not visible to the
    other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="clinlake-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df, eager: bool = True):
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
