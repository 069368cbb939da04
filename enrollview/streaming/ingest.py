"""Continuous ingest of export archives landing in a folder.

A Structured Streaming ``binaryFile`` source picks up new ``.zip`` files;
each micro-batch unpacks its archives (the same executor-side scan as the
batch path). Everything the ingest writes lives under one output folder:

- ``rows``: the raw report rows, one folder per batch and attempt;
- ``failures``: archives without a usable report, with the reason;
- ``archives``: the ledger, one row per archive name taken;
- ``commits``: one record per finished batch, naming its attempt.

A batch writes its three folders under a fresh attempt and only then
appends its commit record, so readers (which keep only committed attempts)
never see a half-written batch, and nothing is ever overwritten or deleted.
A batch replayed after a restart finds its record and is skipped; one that
had not been recorded writes a new attempt, and the unrecorded one stays
invisible. An archive name already in the committed ledger is skipped, so
the same archive landing twice is ingested once; the check reads the
ledger, one row per archive, not the rows table.

A batch is bounded by the size of its archives, not by their number: each
batch has a fixed cost, and a few archives would keep only as many tasks busy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrollview.sources.archives import (
    RAW_SCHEMA,
    STATUS_OK,
    STATUS_SCHEMA,
    archive_status,
    binary_files_as_archives,
    scan_archives,
)
from enrollview.sources.commits import PATH_NOT_FOUND, append_commit, committed_rows, is_committed, new_attempt, read_commits

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
BATCH_COLUMNS = ", batch_id bigint, attempt string"
#: Most bytes of archives in a batch, which takes one archive at least.
BATCH_BYTES = 4 * 2**30


def _committed(spark: SparkSession, output_dir: str, part: str, schema: str) -> DataFrame:
    """The committed attempts' rows of one part of the output."""
    try:
        rows = spark.read.schema(schema + BATCH_COLUMNS).parquet(f"{output_dir}/{part}")
    except AnalysisException as exc:
        if exc.getCondition() != PATH_NOT_FOUND:
            raise
        rows = spark.createDataFrame([], schema + BATCH_COLUMNS)
    return committed_rows(rows, read_commits(spark, f"{output_dir}/commits"))


def _new_paths(batch: DataFrame, taken_before: DataFrame) -> DataFrame:
    """The files to read: the earliest of each archive name that no committed batch took."""
    first = batch.groupBy("archive_name").agg(F.min_by("path", F.struct("exported_at", "path")).alias("path"))
    return first.join(taken_before, "archive_name", "left_anti")


def write_batch(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Write the raw rows of the new archives of one micro-batch, exactly once."""
    spark = batch.sparkSession
    output_dir = output_dir.rstrip("/")
    if is_committed(spark, f"{output_dir}/commits", batch_id):
        return
    taken_before = _committed(spark, output_dir, "archives", "archive_name string").select("archive_name")
    attempt = new_attempt()
    folder = f"batch_id={batch_id}/attempt={attempt}"
    taken = f"{output_dir}/archives/{folder}"
    _new_paths(batch, taken_before).write.mode("errorifexists").parquet(taken)
    chosen = spark.read.schema("archive_name string, path string").parquet(taken).select("path")
    # Broadcast, so that the archives stay dealt out by size; rows that are only paths would be shuffled into one task.
    archives = batch.join(F.broadcast(chosen), "path", "left_semi").select("archive_name", "exported_at", "path")
    scan_archives(archives).write.mode("errorifexists").parquet(f"{output_dir}/rows/{folder}")
    failures = archive_status(archives).filter(F.col("status") != STATUS_OK)
    failures.write.mode("errorifexists").parquet(f"{output_dir}/failures/{folder}")
    append_commit(spark, f"{output_dir}/commits", attempt, batch_id=batch_id)


def start_archive_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when caught up.

    A batch takes archives of up to ``max_bytes_per_trigger``, or, if that is given,
    ``max_files_per_trigger`` archives of any size.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    archives = binary_files_as_archives(reader.load(landing_dir))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, output_dir)

    writer = archives.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The raw export rows of every committed batch."""
    return _committed(spark, output_dir.rstrip("/"), "rows", RAW_SCHEMA).drop("batch_id", "attempt")


def failed_archives(spark: SparkSession, output_dir: str) -> DataFrame:
    """Archives the ingest could not read a report from."""
    return _committed(spark, output_dir.rstrip("/"), "failures", STATUS_SCHEMA).drop("batch_id", "attempt")
