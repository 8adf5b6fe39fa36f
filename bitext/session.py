"""Session-level helpers: shared folders, size-checked broadcasts, lineage cuts.

The library never sets cluster configuration.  Durable intermediate state
(checkpoints, job outputs that a query reads back) lives under the shared
folder the cluster names in ``spark.checkpoint.dir``; ``bitext.work.dir`` can
point job outputs elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count the library broadcasts for small dimension tables
# (manifest, per-group targets, model tables); above it a shuffle join is used.
DEFAULT_BROADCAST_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; bitext needs a shared folder for "
            "checkpoints and job outputs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``bitext.work.dir`` or the checkpoint folder."""
    root = spark.conf.get("bitext.work.dir", None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/bitext"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path for one run of job ``name``."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark job has finished writing to ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage,
    so lost executors do not force a recomputation of everything before it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be at most
    ``max_rows``; otherwise leave the join strategy to Spark (shuffle join, or
    AQE's own size-checked broadcast at run time)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
