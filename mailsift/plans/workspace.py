"""Working folders for jobs that write intermediate or output tables.

Jobs write under the session's reliable checkpoint folder
(``spark.checkpoint.dir``, shared by all executors), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of job ``name``."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it is."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the ``v=N`` folders under ``root`` that were written to the end, ascending."""
    if not path_exists(spark, root):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and path_exists(spark, os.path.join(root, n, "_SUCCESS")))
