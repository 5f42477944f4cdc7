"""Where jobs write their tables.

Jobs that publish tables write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and written
tables survive the loss of an executor.  Each job run takes a fresh folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return d.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``."""
    return f"{shared_root(spark)}/keelson/{name}-{uuid.uuid4().hex[:12]}"
