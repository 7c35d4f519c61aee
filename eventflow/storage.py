"""Intermediate tables in the folder that the driver and all executors share.

A job that reads an intermediate result more than once, or loops over one,
writes it here as Parquet.  The files outlive the executors that wrote them, so
losing an executor never loses the result, and the plan that follows starts
from a plain scan.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import checkpoint_root


def is_single_machine(spark: SparkSession) -> bool:
    """True when the driver runs every task itself, so that its disk is everyone's disk."""
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh path for a job's intermediate output, under the cluster's checkpoint folder.

    What is written there is deleted when the driver's process ends.
    ``spark.checkpoint.dir`` names the shared folder.  Without it, a session on
    a single machine gets a private temporary folder; a cluster session raises
    ``ValueError``, because each executor would write to its own disk.
    """
    root = checkpoint_root(spark)
    if not root:
        if not is_single_machine(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="eventflow-")
        spark.sparkContext.setCheckpointDir(root)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex}")
    _WRITTEN[path] = spark
    return path


_WRITTEN: dict[str, SparkSession] = {}


def write_scratch(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a scratch table; returns the table read back and its path.

    The table is deleted when the driver's process ends, or earlier by
    ``drop_scratch`` once nothing reads it any more.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_scratch(path: str) -> None:
    """Delete what a job of this process wrote at a path from ``scratch_dir``; other paths are left alone."""
    spark = _WRITTEN.pop(path, None)
    if spark is not None and spark.sparkContext._jsc is not None:
        delete_folder(spark, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they wrote themselves in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


@atexit.register
def _drop_all() -> None:
    for path in list(_WRITTEN):
        try:
            drop_scratch(path)
        except Exception:  # the session's JVM may be gone already
            return
