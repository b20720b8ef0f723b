"""Session-level helpers: the shared checkpoint folder and work folders in it."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a private folder; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="barlake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/barlake/{purpose}-{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """The folder under the shared checkpoint folder where each run over ``tables_dir`` puts the same outputs."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/barlake/{purpose}-{name}"
