"""Where jobs put intermediate and scratch output.

Jobs write only to paths they are given. Convenience entry points that need a
place of their own take it from the shared folder the cluster names in
``spark.checkpoint.dir``, so nothing lands on a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when the session names no shared folder for job output."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh scratch folder, set as its
    checkpoint folder; a cluster session without one is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has one disk, so a scratch folder is shared.
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make checkpoint() usable: point the context at the shared folder if it has none yet."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/lakeward-runs/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared root and read it back, so that later steps do not compute it again."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def paths_overlap(a: str, b: str) -> bool:
    """True when one path lies inside the other."""
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)
