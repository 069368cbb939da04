"""Full refresh: newest usable export archive to snapshot to result documents.

1. Find the newest usable archive (a CSV report with the required headers;
   latest download first, ties to the greatest name), without opening older ones.
2. Unpack that archive, clean its rows (row id = record number) and publish
   them as the new snapshot version. When no archive is usable, or the
   newest one is already the current version, the current snapshot stays.
3. Compute every report from the stored snapshot and write the five JSON
   documents into a new folder, then append a commit record naming it;
   readers of the documents follow the newest record, so they switch from
   the previous five to the new five at once and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions.dates import ts_literal
from enrollview.functions.rules import Domains, Rule, domains_fingerprint
from enrollview.operators.cleaning import clean_enrollments
from enrollview.plans.dashboard import result_documents
from enrollview.sources.archives import STATUS_OK, archive_status, scan_archives
from enrollview.sources.commits import append_commit, last_commit, new_attempt
from enrollview.sources.snapshot import SnapshotStore, version_name

CLEAN_SCHEMA = (
    "row_id bigint, username string, email string, company string, course string, status string, "
    "progress double, mobile string, branch string, job_title string, enrollment_date timestamp_ntz, "
    "completion_date timestamp_ntz, last_access timestamp_ntz, is_internal boolean, is_active boolean, "
    "company_enriched string"
)


def newest_usable_archive(archives: DataFrame) -> Row | None:
    """(archive_name, exported_at, content_hash) of the archive to load, if any can be read.

    Archives are opened from the newest backwards, first one, then twice as many
    each time, until one is usable. Older ones are never read.
    """
    dated = archives.select("archive_name", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"), "content")
    newest_first = [F.desc("exported_at"), F.desc("archive_name")]
    older, n = dated, 1
    while True:
        names = older.select("archive_name", "exported_at").orderBy(*newest_first).limit(n).collect()
        if not names:
            return None
        opened = dated.filter(F.col("archive_name").isin([r["archive_name"] for r in names]))
        usable = archive_status(opened).filter(F.col("status") == STATUS_OK).orderBy(*newest_first).first()
        if usable is not None:
            chosen = dated.filter(F.col("archive_name") == usable["archive_name"])
            return chosen.select("archive_name", "exported_at", F.sha2("content", 256).alias("content_hash")).first()
        last, before = names[-1], F.col("archive_name") < names[-1]["archive_name"]
        if last["exported_at"] is None:
            older = dated.filter(F.col("exported_at").isNull() & before)
        else:
            day = ts_literal(last["exported_at"])
            older = dated.filter(F.col("exported_at").isNull() | (F.col("exported_at") < day) | (F.col("exported_at") == day) & before)
        n *= 2


def refresh_snapshot(
    archives: DataFrame,
    consumer_domains: Domains,
    store: SnapshotStore,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Replace the snapshot with the cleaned rows of the newest usable archive.

    Returns the current snapshot afterwards: the new one, or the previous
    one (possibly empty) when no archive is usable. When the newest usable
    archive is already published, cleaned with the same domains and settings,
    nothing is written.
    """
    chosen = newest_usable_archive(archives)
    if chosen is None:
        previous = store.read()
        return previous if previous is not None else store.spark.createDataFrame([], CLEAN_SCHEMA)
    name, exported_at = chosen["archive_name"], chosen["exported_at"]
    version = version_name(name, exported_at, repr((chosen["content_hash"], domains_fingerprint(consumer_domains), config)))
    if store.current_version() == version:
        return store.read()
    rows = scan_archives(archives.filter(F.col("archive_name") == name))
    cleaned = clean_enrollments(rows, consumer_domains, config, row_id="line_no")
    return store.publish(cleaned, version)


DOCUMENT_SCHEMA = "name string, json string"


def write_documents(documents: DataFrame, root: str) -> DataFrame:
    """Write ``documents`` as the new current set under ``root`` and read it back."""
    spark = documents.sparkSession
    attempt = new_attempt()
    folder = f"{root.rstrip('/')}/runs/{attempt}"
    documents.coalesce(1).write.mode("errorifexists").json(folder)
    append_commit(spark, f"{root.rstrip('/')}/commits", attempt)
    return spark.read.schema(DOCUMENT_SCHEMA).json(folder)


def current_documents(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed set of documents under ``root``, if any."""
    record = last_commit(spark, f"{root.rstrip('/')}/commits").first()
    if record is None:
        return None
    return spark.read.schema(DOCUMENT_SCHEMA).json(f"{root.rstrip('/')}/runs/{record['attempt']}")


def dashboard_refresh(
    spark: SparkSession,
    archives: DataFrame,
    consumer_domains: Domains,
    title_rules: tuple[Rule, ...],
    dept_rules: tuple[Rule, ...],
    store: SnapshotStore,
    documents_path: str,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Archive to snapshot to the five documents; returns the written documents."""
    snapshot = refresh_snapshot(archives, consumer_domains, store, config)
    return write_documents(result_documents(snapshot, title_rules, dept_rules, config), documents_path)
