"""Report jobs: each reads the tables of a folder and returns one report.

Every job takes ``(spark, tables_dir)``; ``tables_dir`` holds the Parquet
tables described in :mod:`enrollview.sources.tables`. Jobs are lazy: they
return a DataFrame plan that Spark runs when the caller writes or collects
it. They share one stored cleaned table (see :func:`cleaned`). The rule tables
are small configuration and are compiled into expressions (see
:mod:`enrollview.functions.rules`).
"""

from __future__ import annotations

import hashlib
import inspect
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions import dates, numbers, rules, text
from enrollview.functions.rules import Domains, load_rules
from enrollview.operators import (
    accounts,
    activity,
    anomalies,
    cleaning,
    cohorts,
    companies,
    directory,
    history,
    kpis,
    outlook,
    periods,
    profiles,
    publishing,
    quality,
    ranking,
    recommendations,
    segments,
    timeseries,
)
from enrollview.sources import erasure, tables
from enrollview.plans import dashboard, refresh
from enrollview.session import job_dir, materialize, stored
from enrollview.sources.archives import failed_exports as archive_failures
from enrollview.sources.archives import archive_status, scan_archives, scan_dated_archives, scan_report_files
from enrollview.sources.commits import new_attempt
from enrollview.sources.snapshot import SnapshotStore

REPORT_CONFIG = ReportConfig(as_of=periods.REPORT_DAY)


def consumer_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.CONSUMER_DOMAINS)


def title_rules(spark: SparkSession, tables_dir: str):
    return load_rules(tables.read_table(spark, tables_dir, tables.TITLE_RULES))


def dept_rules(spark: SparkSession, tables_dir: str):
    return load_rules(tables.read_table(spark, tables_dir, tables.DEPT_RULES))


def raw_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.ENROLLMENT_EXPORT)


def _cleaning_version(config: ReportConfig) -> str:
    """Changes with the settings and the code that cleaning depends on."""
    modules = (cleaning, dates, numbers, rules, text)
    settings = (config.cutover, config.internal_domain, config.missing_tokens)
    return repr(settings) + "".join(inspect.getsource(m) for m in modules)


def cleaned(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cleaned enrollment table, which all reports share.

    The first report that needs it cleans the export and stores the table in the
    shared folder. Later ones, in this session or another, read it from there as
    long as neither the export, the consumer domains, the settings nor the
    cleaning code have changed.
    """
    inputs = [tables.table_path(tables_dir, name) for name in (tables.ENROLLMENT_EXPORT, tables.CONSUMER_DOMAINS)]
    version = hashlib.sha256((tables.files_fingerprint(spark, *inputs) + _cleaning_version(config)).encode()).hexdigest()[:32]
    store = SnapshotStore(spark, _deployment_dir(spark, tables_dir, "cleaned"))
    found = store.read(version)
    if found is not None:
        return found
    return store.publish(cleaning.clean_enrollments(raw_export(spark, tables_dir), consumer_domains(spark, tables_dir), config), version)


def learners(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG, measures=()) -> DataFrame:
    """What learner reports read: one grouping of the rows by username, no join."""
    return segments.learner_facts(cleaned(spark, tables_dir, config), config, measures)


def course_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.value_counts(cleaned(spark, tables_dir), ["course"])


def company_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.value_counts(cleaned(spark, tables_dir), ["company_enriched"])


def month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.month_counts(cleaned(spark, tables_dir))


def department_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.department_counts(cleaned(spark, tables_dir), dept_rules(spark, tables_dir))


# Cleaning steps, each as its own view of the rows.


def clean_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cleaned table."""
    return cleaned(spark, tables_dir)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir).select(
        F.col("row_id").alias("row_no"), "enrollment_date", "completion_date", "last_access"
    )


def coerce_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir).select(F.col("row_id").alias("row_no"), "progress")


def clean_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir).select(F.col("row_id").alias("row_no"), "status", "mobile", "branch", "job_title")


def flag_internal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir).select(F.col("row_id").alias("row_no"), "is_internal")


def flag_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir).select(F.col("row_id").alias("row_no"), "username", "is_active")


def enrich_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir).select(F.col("row_id").alias("row_no"), "company_enriched")


def classify_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.classify_title(cleaned(spark, tables_dir), title_rules(spark, tables_dir))


def classify_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.classify_department(cleaned(spark, tables_dir), dept_rules(spark, tables_dir))


# Learners and segments.


def user_activity_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.user_activity_segments(learners(spark, tables_dir))


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.user_segments(learners(spark, tables_dir))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.user_profiles(learners(spark, tables_dir), title_rules(spark, tables_dir))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.dataset_summary(learners(spark, tables_dir))


def trailing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.trailing_window(cleaned(spark, tables_dir))


# Monthly series.


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.month_spine(learners(spark, tables_dir))


def monthly_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_enrollments(month_counts(spark, tables_dir))


def monthly_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_completions(month_counts(spark, tables_dir))


def monthly_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_in_progress(month_counts(spark, tables_dir))


def monthly_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_logins(learners(spark, tables_dir))


def external_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.external_monthly(month_counts(spark, tables_dir))


def overall_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.overall_monthly(month_counts(spark, tables_dir), learners(spark, tables_dir))


def department_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.department_monthly(department_counts(spark, tables_dir), learners(spark, tables_dir))


# Segment KPIs and rankings.


def external_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.external_kpis(company_counts(spark, tables_dir))


def internal_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.internal_kpis(learners(spark, tables_dir))


def overall_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.overall_kpis(learners(spark, tables_dir))


def profile_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.profile_kpis(learners(spark, tables_dir))


def department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.department_summary(department_counts(spark, tables_dir))


def external_top_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.external_top_courses(course_counts(spark, tables_dir))


def internal_top_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.internal_top_courses(course_counts(spark, tables_dir))


def overall_top_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.overall_top_courses(course_counts(spark, tables_dir))


def external_top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.external_top_companies(company_counts(spark, tables_dir))


def branch_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.branch_distribution(segments.value_counts(cleaned(spark, tables_dir), ["branch"]))


def completion_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.completion_histogram(user_profiles(spark, tables_dir))


def title_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.title_group_summary(user_profiles(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.top_users(user_profiles(spark, tables_dir))


# Zero-progress anomalies (whole table, no activity flag needed).


def zero_progress_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.zero_progress_kpis(cleaned(spark, tables_dir))


def zero_progress_top_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.zero_progress_top_courses(cleaned(spark, tables_dir))


def zero_progress_top_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.zero_progress_top_dates(cleaned(spark, tables_dir))


def bulk_enrolled_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.bulk_enrolled_users(cleaned(spark, tables_dir))


# Company view (not segmented, so no activity flag needed).


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_metrics(cleaned(spark, tables_dir))


def company_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir)


def company_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_totals(_metrics(spark, tables_dir))


def companies_by_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.companies_by_users(_metrics(spark, tables_dir))


def companies_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.companies_by_volume(_metrics(spark, tables_dir))


def companies_by_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.companies_by_rate(_metrics(spark, tables_dir))


def companies_by_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.companies_by_intensity(_metrics(spark, tables_dir))


def recent_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cleaned(spark, tables_dir)
    return companies.recent_companies(rows, companies.company_metrics(rows))


def top5_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.top5_concentration(_metrics(spark, tables_dir))


def company_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_insights(materialize(_metrics(spark, tables_dir)))


def company_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_windows(cleaned(spark, tables_dir))


def approx_company_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.approx_company_users(cleaned(spark, tables_dir))


def company_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and mail domains of each company, with their learners."""
    return directory.company_directory(cleaned(spark, tables_dir), consumer_domains(spark, tables_dir))


def completion_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completions of each month's enrollments by the months that they took."""
    return cohorts.completion_cohorts(cleaned(spark, tables_dir))


# Learners beyond the dashboard.


def learner_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts of each person, tied by e-mail addresses."""
    return accounts.learner_accounts(cleaned(spark, tables_dir))


def active_learners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, kept and returned learners of each month, from the export and all archived ones."""
    archived = scan_archives(tables.read_table(spark, tables_dir, tables.EXPORT_ARCHIVE))
    months = activity.activity_months(raw_export(spark, tables_dir)).union(activity.activity_months(archived)).distinct()
    return activity.active_learners(months)


def course_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.course_recommendations(cleaned(spark, tables_dir))


def completion_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each enrollment is to be completed."""
    return outlook.completion_outlook(cleaned(spark, tables_dir))


def shareable_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table for publishing, stored as the current version; its secret is drawn for this run and kept nowhere."""
    shown = publishing.shareable_enrollments(cleaned(spark, tables_dir), title_rules(spark, tables_dir))
    return SnapshotStore(spark, _deployment_dir(spark, tables_dir, "shareable")).publish(shown, "shareable")


def erase_learners(archives: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Write all archives without the learners of ``requests`` (username, email) to a new folder under ``folder``.

    Returns the cleared archives, stored. Archives that couldn't be searched are
    listed under ``folder``/unsearched: they may still hold personal data.
    """
    attempt = new_attempt()
    erased = stored(erasure.erase_learners(archives, requests, requests), "cleared-archives")
    erasure.write_archive_files(erased, f"{folder}/archives/{attempt}")
    archive_failures(archives).write.parquet(f"{folder}/unsearched/{attempt}")
    return erased


# Period comparison (reporting day fixed for repeatable reports).


def period_comparison(spark: SparkSession, tables_dir: str, config: ReportConfig = REPORT_CONFIG) -> DataFrame:
    return periods.period_comparison(learners(spark, tables_dir, config, periods.period_measures(config)), config)


def period_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six comparison ranges of every day on which an export was downloaded."""
    exported = tables.read_table(spark, tables_dir, tables.EXPORT_ARCHIVE)
    return periods.period_windows_by_day(exported.select(F.to_date("exported_at").alias("as_of")))


def last_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.last_login(learners(spark, tables_dir))


def segment_comparison(spark: SparkSession, tables_dir: str, config: ReportConfig = REPORT_CONFIG) -> DataFrame:
    return periods.segment_comparison(learners(spark, tables_dir, config, periods.period_measures(config)), config)


def zip_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_archives(tables.read_table(spark, tables_dir, tables.EXPORT_ARCHIVE))


def approx_user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.approx_user_segments(cleaned(spark, tables_dir))


# Whole-dashboard plans.


def _deployment_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Job output folder for the deployment whose tables live in ``tables_dir``."""
    path = tables_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9._-]", "_", path.rsplit("/", 1)[-1])
    return job_dir(spark, f"{name}-{hashlib.sha256(path.encode()).hexdigest()[:16]}", *parts)


def segment_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = dashboard.shared_aggregates(cleaned(spark, tables_dir), dept_rules(spark, tables_dir))
    return dashboard.segment_dashboard(facts, title_rules(spark, tables_dir))


def document_json_export(spark: SparkSession, tables_dir: str, config: ReportConfig = REPORT_CONFIG) -> DataFrame:
    return dashboard.result_documents(
        cleaned(spark, tables_dir), title_rules(spark, tables_dir), dept_rules(spark, tables_dir), config
    )


def snapshot_store(spark: SparkSession, tables_dir: str) -> SnapshotStore:
    return SnapshotStore(spark, _deployment_dir(spark, tables_dir, "snapshot"))


def snapshot_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the snapshot with the newest usable archive's cleaned rows."""
    return refresh.refresh_snapshot(
        tables.read_table(spark, tables_dir, tables.EXPORT_ARCHIVE),
        consumer_domains(spark, tables_dir),
        snapshot_store(spark, tables_dir),
    )


def dashboard_refresh(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Archive to snapshot to the five JSON documents (written and returned).

    Periods are compared as of the current day unless ``config`` names another.
    """
    return refresh.dashboard_refresh(
        spark,
        tables.read_table(spark, tables_dir, tables.EXPORT_ARCHIVE),
        consumer_domains(spark, tables_dir),
        title_rules(spark, tables_dir),
        dept_rules(spark, tables_dir),
        snapshot_store(spark, tables_dir),
        _deployment_dir(spark, tables_dir, "documents"),
        config,
    )


# All archived exports. Their reports name no companies, so no consumer domains are read.


def enrollment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all archived exports into a history of statuses, store it as the current table and read it."""
    raw = scan_dated_archives(tables.read_table(spark, tables_dir, tables.EXPORT_ARCHIVE))
    rows = cleaning.clean_rows(raw, (), row_id="line_no", keep=history.EXPORT_ORDER)
    return SnapshotStore(spark, _deployment_dir(spark, tables_dir, "history")).publish(history.enrollment_history(rows), "all-exports")


def refresh_history(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The headline figures of a dashboard refresh on the day of each archive."""
    archives = tables.read_table(spark, tables_dir, tables.EXPORT_ARCHIVE)
    rows = cleaning.clean_rows(scan_archives(archives), (), config, row_id="line_no", keep=("archive_name",))
    columns = ("archive_name", "username", "status", "enrollment_date", "completion_date", "last_access")
    return history.refresh_history(archive_status(archives), stored(rows.select(*columns), "archived-rows"), config)


def load_report_files(files: DataFrame, domains: Domains, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cleaned enrollment table of saved report CSV files (file_name, path), keyed by file_name and line_no.

    List a folder with :func:`enrollview.sources.archives.report_files`;
    :func:`enrollview.sources.archives.rejected_files` names the unusable ones.
    """
    raw = scan_report_files(files)
    clean = cleaning.clean_enrollments(raw, domains, config, row_id="line_no", keep=("file_name",))
    return clean.select("file_name", F.col("row_id").alias("line_no"), *[c for c in cleaning.CLEAN_COLUMNS if c != "row_id"])


# Data quality of the inputs.


def export_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present, missing and unparseable texts per raw export column."""
    return quality.export_quality(raw_export(spark, tables_dir))


def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export row numbers delivered more than once, with copies and contents."""
    return quality.repeated_rows(raw_export(spark, tables_dir))


def failed_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that yield no report rows, with the reason."""
    return archive_failures(tables.read_table(spark, tables_dir, tables.EXPORT_ARCHIVE))
