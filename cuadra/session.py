"""Session-level helpers: where jobs keep checkpoints and stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stored tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session that names none
    gets a private folder, registered so every later ``checkpoint()`` and stored table of
    the run lands in the same place; on a cluster a machine-local folder would not be
    shared by the executors, so the setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cuadra-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "tables", "doctor_revenue")``."""
    return os.path.join(checkpoint_root(spark), "cuadra", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder, for one run's scratch output."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")
