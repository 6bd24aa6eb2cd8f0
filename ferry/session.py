"""Session helpers: where ferry keeps the files it writes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Loads, ledgers and stream checkpoints must survive the loss of any
    executor, so they live in the shared checkpoint folder, never on a
    machine-local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; ferry needs a shared folder for "
            "targets, ledgers and checkpoints"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run."""
    return f"{shared_root(spark)}/ferry/{label}-{uuid.uuid4().hex[:12]}"
