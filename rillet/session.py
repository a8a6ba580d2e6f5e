"""Session helpers: the shared work folder for checkpoints and job output.

Jobs that cut lineage, keep streaming checkpoints or write intermediate tables
put them under the folder the cluster names in ``spark.checkpoint.dir``.  Only
a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder,
    which is then registered as the checkpoint folder; a cluster session
    without it is an error, since a machine-local folder would not be seen by
    the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="rillet-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
