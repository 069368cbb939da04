"""Write-once folders made visible by an appended commit record.

Writers never replace or delete data. Each write goes to a new folder of its
own; only once that folder is complete is a one-row record appended to a
commit log beside it. Readers follow the records, never the folder listing:

- a crash before the record leaves an unreferenced folder that no reader
  sees (the operator may expire it);
- an appended record is a single file moved into place when its job commits,
  so readers see either the state before or the state after it;
- a replayed batch finds its record and is skipped, or, if it had not been
  recorded, writes a fresh attempt folder whose record supersedes nothing.

A record holds the batch id (or ``-1`` for writes outside a stream), the
attempt folder name, a label (such as a snapshot version) and the commit
time in nanoseconds, which orders records of the same batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id bigint, attempt string, label string, committed_at bigint"
NO_BATCH = -1
PATH_NOT_FOUND = "PATH_NOT_FOUND"


def new_attempt() -> str:
    """A fresh attempt folder name."""
    return f"a{uuid.uuid4().hex}"


def append_commit(spark: SparkSession, log_path: str, attempt: str, label: str = "", batch_id: int = NO_BATCH) -> None:
    """Record that the folder of ``attempt`` is complete."""
    record = spark.createDataFrame([(batch_id, attempt, label, time.time_ns())], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(log_path)


def read_commits(spark: SparkSession, log_path: str) -> DataFrame:
    """Every commit record (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(log_path)
    except AnalysisException as exc:
        if exc.getCondition() != PATH_NOT_FOUND:
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def latest_commits(commits: DataFrame) -> DataFrame:
    """The newest record of each batch id."""
    newest = commits.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at"))
    return commits.join(newest, ["batch_id", "committed_at"], "left_semi")


def last_commit(spark: SparkSession, log_path: str) -> DataFrame:
    """At most one row: the newest record of the highest batch id."""
    return read_commits(spark, log_path).orderBy(F.desc("batch_id"), F.desc("committed_at")).limit(1)


def is_committed(spark: SparkSession, log_path: str, batch_id: int) -> bool:
    return not read_commits(spark, log_path).filter(F.col("batch_id") == batch_id).isEmpty()


def committed_rows(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Rows of ``rows`` (partitioned by batch_id and attempt) whose attempt is the committed one."""
    return rows.join(latest_commits(commits).select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi")
