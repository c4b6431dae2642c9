"""Session-level helpers: shared work folders, lineage cuts and written lookup sides.

Jobs that write intermediate or output tables put them under the shared folder
the cluster names in ``spark.checkpoint.dir``. A session without that setting
gets a fresh local folder only when it runs in local mode (tests); on a
cluster the setting is required, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local tests if missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="transitlake-ckpt-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    base = shared_root(spark).rstrip("/")
    return f"{base}/transitlake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df reliably in the shared checkpoint folder and return it.

    A lost executor then re-reads the checkpoint rather than recomputing the
    whole lineage. The input is persisted while the checkpoint is taken:
    an eager checkpoint runs one job to evaluate the rows and another to
    write the files, and without it the second job would compute them again.
    """
    shared_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def written(df: DataFrame, name: str = "lookup_side") -> DataFrame:
    """Write a derived lookup side once to the shared folder and read it back.

    The size of its files tells Spark whether a join can broadcast it or has to
    shuffle both sides (spark.sql.autoBroadcastJoinThreshold), and every use
    reads the files instead of working the side out again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
