"""Where jobs write: a folder under the cluster's shared checkpoint directory.

On a cluster, ``spark.checkpoint.dir`` names shared storage that every
executor can reach; stored tables, exports and stream checkpoints live
under it.  Only a local-mode session without that setting gets a fresh
local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new local folder only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="equitylens-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A stable folder for job ``name`` (replaced on rerun), or a fresh one per call."""
    base = f"{shared_root(spark)}/equitylens/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base
