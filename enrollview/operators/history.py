"""What a series of exports shows over time: statuses of enrollments, and past states of the dashboard.

Both reports read the cleaned rows of all usable archives, each with its
``archive_name``. Exports are ordered by download time, then name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions.dates import MONTH_LABEL, ts_literal
from enrollview.functions.numbers import pct, round_decimal
from enrollview.sources.archives import STATUS_OK

ENROLLMENT = ("username", "course", "enrollment_date")
EXPORT_ORDER = ("exported_at", "archive_name")


def enrollment_history(rows: DataFrame) -> DataFrame:
    """One row per enrollment and unbroken run of exports that show the same status.

    ``rows`` also carry ``exported_at``. The last line of an enrollment within
    an export counts; exports without the enrollment end no run; rows without
    a username or course are left out. ``valid_to`` is null for the newest run.
    """
    shown = (
        rows.filter("username IS NOT NULL AND course IS NOT NULL")
        .groupBy(*ENROLLMENT, *EXPORT_ORDER)
        .agg(F.max(F.struct("row_id", "status", "progress")).alias("line"))
        .select(*ENROLLMENT, *EXPORT_ORDER, "line.status", "line.progress")
    )
    by_export = Window.partitionBy(*ENROLLMENT).orderBy(*EXPORT_ORDER)
    so_far = by_export.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = F.coalesce(F.col("status") != F.lag("status").over(by_export), F.lit(True))
    runs = (
        shown.withColumn("changed", changed.cast("bigint"))
        .withColumn("version", F.sum("changed").over(so_far))
        .groupBy(*ENROLLMENT, "version")
        .agg(
            F.first("status").alias("status"),
            F.min(F.struct(*EXPORT_ORDER)).alias("first"),
            F.max(F.struct(*EXPORT_ORDER, "progress")).alias("last"),
        )
    )
    return runs.select(
        *ENROLLMENT,
        "version",
        "status",
        "last.progress",
        "first.archive_name",
        F.col("first.exported_at").alias("valid_from"),
        F.lead("first.exported_at").over(Window.partitionBy(*ENROLLMENT).orderBy("version")).alias("valid_to"),
        F.col("last.exported_at").alias("last_seen"),
    )


def _refreshes(status: DataFrame) -> DataFrame:
    """Each archive's day and the last usable archive up to it.

    The one window over all archives sorts a name and a time for each, no rows of theirs.
    """
    usable = F.when(F.col("status") == STATUS_OK, F.col("archive_name"))
    so_far = Window.orderBy(*EXPORT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return status.select("archive_name", F.to_date("exported_at").alias("as_of"), F.last(usable, ignorenulls=True).over(so_far).alias("used_archive"))


def _events_by_day(rows: DataFrame, learners: DataFrame) -> DataFrame:
    """Enrollments, completions and latest logins of each archive by calendar day."""
    completed = F.when(F.col("status") == "Completed", F.to_date("completion_date"))

    def event(kind: str, day: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), day.alias("day"))

    events = rows.select("archive_name", F.inline(F.array(event("enrollment", F.to_date("enrollment_date")), event("completion", completed))))
    logins = learners.filter("username IS NOT NULL").select("archive_name", F.lit("login").alias("kind"), F.to_date("latest_access").alias("day"))
    return (
        events.unionByName(logins)
        .filter(F.col("day").isNotNull())
        .groupBy(F.col("archive_name").alias("used_archive"), "day")
        .agg(*[F.count_if(F.col("kind") == kind).alias(f"week_{kind}s") for kind in ("enrollment", "completion", "login")])
    )


def refresh_history(status: DataFrame, rows: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The headline figures that a refresh on the day of each archive would have shown.

    ``status`` has every archive (see :func:`enrollview.sources.archives.archive_status`),
    ``rows`` are stored rows, as they are read twice. An unusable archive shows
    the last usable one before it; before the first, all figures are 0. The
    week ends with the archive's own day, whichever archive is shown.
    """
    refreshes = _refreshes(status)
    learners = rows.groupBy("archive_name", "username").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        F.max("last_access").alias("latest_access"),
        F.min("enrollment_date").alias("first"),
        F.max("enrollment_date").alias("last"),
    )
    totals = learners.groupBy(F.col("archive_name").alias("used_archive")).agg(
        F.sum("rows").alias("rows"),
        F.count("username").alias("users"),
        F.count_if(F.col("username").isNotNull() & (F.col("latest_access") > ts_literal(config.cutover))).alias("active_users"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("completed").alias("completed"),
    )
    week = ("week_enrollments", "week_completions", "week_logins")
    days = refreshes.select("archive_name", "used_archive", F.explode(F.sequence(F.date_sub("as_of", 6), F.col("as_of"))).alias("day"))
    weeks = days.join(_events_by_day(rows, learners), ["used_archive", "day"]).groupBy("archive_name").agg(*[F.sum(c).alias(c) for c in week])
    span = F.concat(F.date_format("first", MONTH_LABEL), F.lit(" – "), F.date_format("last", MONTH_LABEL))
    counts = ("rows", "users", "active_users", "completed", *week)
    shown = refreshes.join(totals, "used_archive", "left").join(weeks, "archive_name", "left").fillna(0, subset=list(counts))
    return shown.select(
        "archive_name",
        "as_of",
        "used_archive",
        *counts[:3],
        F.coalesce(span, F.lit("")).alias("span"),
        "completed",
        round_decimal(pct(F.col("completed"), F.col("rows")), 1).alias("completion_rate"),
        *week,
    )
