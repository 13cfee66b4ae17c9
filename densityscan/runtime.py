"""Where intermediate results go, and how lineage is cut.

Iterative jobs (connected components, radius doubling) cut their lineage with
reliable checkpoints so that a lost executor costs one round, not the whole
history. The checkpoint folder is the one the cluster names in
``spark.checkpoint.dir``; it must be shared storage on a real cluster.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Taken from the context, else from ``spark.checkpoint.dir``. Without one it
    is a folder of its own under the warehouse, which all executors share.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(d or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        d = sc.getCheckpointDir()
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder, for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint (survives executor loss).

    The frame is cached while the checkpoint is written, so it is computed
    once rather than once for the count and again for the write.
    """
    checkpoint_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def persist(df: DataFrame) -> DataFrame:
    """Cache a result that several later steps read; lost blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
