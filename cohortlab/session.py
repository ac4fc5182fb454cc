"""Where a study writes: a run folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """The session names no shared checkpoint directory to write intermediate tables to."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the one set on the SparkContext."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own scratch folder is visible to every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir()
    raise MissingCheckpointDir(
        "set spark.checkpoint.dir to a folder every executor can reach; the study writes its "
        "extract and result tables there"
    )


def new_run_dir(spark: SparkSession, name: str = "cohortlab") -> str:
    """A fresh folder for one run, so runs never overwrite each other's tables."""
    return os.path.join(checkpoint_dir(spark), name, uuid.uuid4().hex)


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused intermediate in memory, spilling to disk; lost blocks recompute from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: later steps see the same rows whatever is recomputed."""
    folder = new_run_dir(df.sparkSession, "steps")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
