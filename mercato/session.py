"""Where jobs keep their working files.

Intermediate tables, stream checkpoints and lineage cuts go under the shared
folder the cluster names in ``spark.checkpoint.dir``. When the setting is unset
on a local-mode session (tests, a laptop), a fresh temporary folder is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up when a local session lacks one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="mercato-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/mercato/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Used where a frame is read several times or must not be recomputed
    differently (ordering scans, model inputs, staged candidates).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
