"""Where jobs write: a fresh folder under the cluster's shared checkpoint folder.

The folder comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``),
which on a cluster names shared storage that every executor can reach. On a
cluster a job never falls back to a machine-local temporary folder; only a
``local[...]`` session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if none is configured."""
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    path = path or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
