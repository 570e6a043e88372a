"""Where jobs put the tables they write when the caller names no output folder.

On a cluster the shared folder is the one the cluster names in
`spark.checkpoint.dir`; it is also the root for checkpoints. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session. Only when it is unset and the session runs in local
    mode (one machine, so a local folder is shared by every task) a new folder is
    made and set as the checkpoint folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no SparkContext; the setting must be in its conf.
        sc = None
    current = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if current:
        return current.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach "
            "before running jobs on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="arrivals-mart-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def input_name(root: str) -> str:
    """A folder name for what belongs to the input at `root`: its last part and a hash of the whole path."""
    path = root.rstrip("/")
    return f"{path.rpartition('/')[2] or 'input'}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output under the shared root; the same parts give the same folder."""
    clean = [p.strip("/").replace("/", "_") for p in parts if p]
    return "/".join([checkpoint_root(spark), "arrivals_mart", *clean])


def staged(rows: DataFrame) -> DataFrame:
    """`rows`, computed once and read back from a new folder under the shared root.

    Unlike a checkpoint, the folder holds compressed Parquet: a tenth of the size for wide arrival records.
    """
    spark = rows.sparkSession
    folder = job_folder(spark, "staged", uuid.uuid4().hex)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
