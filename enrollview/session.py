"""Where jobs keep their tables and progress.

Jobs that write (the snapshot, the ingested raw table, streaming state) put
their data under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``). Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="enrollview-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "enrollview", *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For small intermediate results that several reports of one plan read
    (per-company or per-learner aggregates): the reports scan the stored rows
    instead of each recomputing them from the enrollment table, and lineage
    is cut there, so a lost executor costs a re-read, not a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it from there.

    Unlike a plan that still has to run, a stored table has a size that Spark
    knows when it plans a join: a small one is broadcast, and if both sides are
    shuffled, Spark can split the partitions of keys that most rows have.
    """
    path = job_dir(df.sparkSession, "stored", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
