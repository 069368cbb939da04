"""Running enrollment counts per audience and month over a stream of rows.

Raw export rows arrive as files; each is cleaned with the per-row rules
(the activity flag needs the whole table and is not part of this view) and
counted by audience and enrollment month in a stateful streaming
aggregation. No watermark is set: late rows (old enrollment dates arriving
after newer ones) still count in their own month, and the state stays small
because it holds one entry per audience and month, not per row. Each batch
writes the whole (small) result under a new folder and then appends a
commit record naming it; readers take the newest record, so they never see
a half-written or missing result and no batch deletes an earlier one. The
checkpoint holds the counts and the progress, so a restart continues
without counting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions.dates import month_start
from enrollview.functions.rules import Domains
from enrollview.sources.commits import append_commit, is_committed, last_commit, new_attempt
from enrollview.operators.cleaning import clean_rows


def enrollment_counts(rows: DataFrame, consumer_domains: Domains, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Enrollments and completions per audience and enrollment month.

    Works on a batch or a streaming DataFrame of raw export rows.
    """
    cleaned = clean_rows(rows, consumer_domains, config)
    return (
        cleaned.filter(F.col("enrollment_date").isNotNull())
        .groupBy(
            F.when(F.col("is_internal"), F.lit("internal")).otherwise(F.lit("external")).alias("audience"),
            month_start("enrollment_date").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("enrollments"), F.count_if(F.col("status") == "Completed").alias("completed"))
    )


def start_running_counts(
    spark: SparkSession,
    source_dir: str,
    raw_schema: str,
    consumer_domains: Domains,
    table_path: str,
    checkpoint_path: str,
    config: ReportConfig = DEFAULT_CONFIG,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start counting rows of Parquet files arriving under ``source_dir``."""
    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    counts = enrollment_counts(stream, consumer_domains, config)

    root = table_path.rstrip("/")

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        if is_committed(spark, f"{root}/commits", epoch_id):
            return
        attempt = new_attempt()
        batch.coalesce(1).write.mode("errorifexists").parquet(f"{root}/epochs/{epoch_id}/{attempt}")
        append_commit(spark, f"{root}/commits", attempt, batch_id=epoch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COUNTS_SCHEMA = "audience string, month date, enrollments bigint, completed bigint"


def running_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest committed counts (empty before the first batch)."""
    root = table_path.rstrip("/")
    record = last_commit(spark, f"{root}/commits").first()
    if record is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.parquet(f"{root}/epochs/{record['batch_id']}/{record['attempt']}").select(
        "audience", "month", F.col("enrollments").cast("bigint"), F.col("completed").cast("bigint")
    )
