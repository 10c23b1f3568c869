"""Session-level helpers: the shared work folder and lineage cutting."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, checkpoints and default outputs below it.
    On a cluster the setting must be present.  Only for a local master, where
    every task runs on this machine, a fresh folder is made when it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    local = tempfile.mkdtemp(prefix="workledger-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location below the shared folder for one job's output."""
    return f"{shared_dir(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Iterative jobs call this once per round so that plans stay small and a lost
    executor recomputes one round, not the whole loop.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_round(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in the shared folder and read it back, for loops of many joins.

    A checkpoint keeps the size that was estimated for its plan.  Joins multiply such
    estimates, so over many rounds they become numbers with millions of digits, which
    fill the driver's memory.  A table read from files has the size of its files.
    """
    path = new_work_path(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
