"""Session settings the jobs rely on: the shared checkpoint folder and work paths.

Lineage is cut with ``DataFrame.checkpoint()`` or by writing a table under the
folder named by ``spark.checkpoint.dir``, which on a cluster is a shared store
every executor can reach.  The setting is read from the session; code here never
invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirUnset(RuntimeError):
    """No shared checkpoint folder is configured for the session."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set on the context from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise CheckpointDirUnset(
            "set spark.checkpoint.dir to a folder on shared storage before running this job"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one job's own files."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written once under the shared checkpoint folder and read from there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt over all shuffle partitions, for steps that make many rows of each.

    Spark sizes tasks by the rows it reads and would give such a step too few of them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
