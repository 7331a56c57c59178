"""Session-level helpers: the shared checkpoint folder, and output folders.

Jobs never invent a machine-local folder. Checkpoints and job outputs live under the folder the
cluster names in ``spark.checkpoint.dir`` (read from the session); callers may pass explicit paths.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, or None."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    return sc_dir.rstrip("/") if sc_dir else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the session's checkpoint folder so ``DataFrame.checkpoint`` works."""
    folder = checkpoint_dir(spark)
    if folder is None:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/quire-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The checkpoint lies in the shared folder, so a lost executor does not force recomputation from the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    # A reliable checkpoint writes the data in a second job; reading it from the persisted copy
    # keeps the input from being computed twice.
    saved = kept.checkpoint(eager=True)
    kept.unpersist()
    return saved


def save_compact(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and keep it as Parquet in the shared folder: for large tables, a fraction of a checkpoint's size."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows. It is counted, so it should be computed already."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
