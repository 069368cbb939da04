"""Monthly series on each segment's month spine, zero-filled.

The spine of a segment runs from the month of its first to the month of its
last enrollment (all rows of the segment, both audiences) with no gaps.
Series read :func:`month_counts`, made in one pass: each row contributes an
enrollment-month event and a completion-month event (``inline`` of a
two-element array, a narrow step before the partial aggregation). These counts
are fanned out to segments and left-joined from the spine. Logins read the
learner facts. Activity outside the spine is dropped, as on the dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollview.functions.dates import MONTH_LABEL, month_start
from enrollview.functions.sqltext import dept_sql, with_cleaned
from enrollview.operators.segments import additive_by_segment, fan_out

SERIES = ("enrollments", "completions", "in_progress")


def month_spine(spans: DataFrame) -> DataFrame:
    """Every month from each segment's first to last enrollment, labelled.

    ``spans`` has ``is_active``, ``first_enrollment`` and ``last_enrollment``,
    as learner facts do.
    """
    bounds = spans.groupBy("is_active").agg(F.min("first_enrollment").alias("lo"), F.max("last_enrollment").alias("hi"))
    per_segment = fan_out(bounds).groupBy("segment").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    months = per_segment.select(
        "segment",
        F.explode(F.sequence(month_start("lo"), month_start("hi"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return months.select("segment", "month", F.date_format("month", MONTH_LABEL).alias("label"))


def month_counts(clean: DataFrame) -> DataFrame:
    """Enrollments, completions and in-progress rows by activity, audience and month."""
    status = F.col("status")
    events = clean.select(
        "is_active",
        "is_internal",
        F.inline(
            F.array(
                F.struct(
                    month_start("enrollment_date").alias("month"),
                    F.lit(1).alias("enrollments"),
                    F.lit(0).alias("completions"),
                    (status == "In Progress").cast("int").alias("in_progress"),
                ),
                F.struct(
                    month_start("completion_date").alias("month"),
                    F.lit(0).alias("enrollments"),
                    (status == "Completed").cast("int").alias("completions"),
                    F.lit(0).alias("in_progress"),
                ),
            )
        ),
    ).filter(F.col("month").isNotNull())
    return events.groupBy("is_active", "is_internal", "month").agg(*[F.sum(c).alias(c) for c in SERIES])


def _counted_spine(months: DataFrame) -> DataFrame:
    """The spine of the months in which the month counts have an enrollment."""
    enrolled = months.filter(F.col("enrollments") > 0)
    return month_spine(enrolled.select("is_active", F.col("month").alias("first_enrollment"), F.col("month").alias("last_enrollment")))


def _logins(learners: DataFrame) -> DataFrame:
    """Learners per segment by the month of their latest access."""
    seen = learners.filter(F.col("username").isNotNull() & F.col("latest_access").isNotNull())
    return additive_by_segment(seen.withColumn("month", month_start("latest_access")), [F.count(F.lit(1)).alias("logins")], keys=["month"])


def _on_spine(spine: DataFrame, counts: DataFrame, columns: list[str]) -> DataFrame:
    out = spine.select("segment", "month").join(counts.select("segment", "month", *columns), ["segment", "month"], "left")
    return out.select(
        "segment", "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns]
    ).orderBy("segment", "month")


def _series(months: DataFrame, columns: list[str]) -> DataFrame:
    return additive_by_segment(months, [F.sum(c).alias(c) for c in columns], keys=["month"])


def monthly_enrollments(months: DataFrame) -> DataFrame:
    return _on_spine(_counted_spine(months), _series(months, ["enrollments"]), ["enrollments"])


def monthly_completions(months: DataFrame) -> DataFrame:
    return _on_spine(_counted_spine(months), _series(months, ["completions"]), ["completions"])


def monthly_in_progress(months: DataFrame) -> DataFrame:
    return _on_spine(_counted_spine(months), _series(months, ["in_progress"]), ["in_progress"])


def monthly_logins(learners: DataFrame) -> DataFrame:
    return _on_spine(month_spine(learners), _logins(learners), ["logins"])


def external_monthly(months: DataFrame) -> DataFrame:
    """External series on the spine of all the segment's rows."""
    return _on_spine(_counted_spine(months), _series(months.filter(~F.col("is_internal")), list(SERIES)), list(SERIES))


def overall_monthly(months: DataFrame, learners: DataFrame) -> DataFrame:
    """Enrollments, completions and last logins of both audiences."""
    counts = _series(months, ["enrollments", "completions"]).join(_logins(learners), ["segment", "month"], "full")
    return _on_spine(_counted_spine(months), counts, ["enrollments", "completions", "logins"])


def department_monthly(departments: DataFrame, spans: DataFrame) -> DataFrame:
    """Internal enrollments per department present and month of the spine of ``spans``."""
    per = additive_by_segment(departments, [F.sum("enrollments").alias("enrollments")], keys=["dept", "month"])
    present = per.select("segment", "dept").distinct()
    grid = present.join(month_spine(spans).select("segment", "month"), "segment")
    out = grid.join(per.filter(F.col("month").isNotNull()), ["segment", "dept", "month"], "left")
    return out.select(
        "segment", "dept", "month", F.coalesce(F.col("enrollments"), F.lit(0)).cast("bigint").alias("enrollments")
    ).orderBy("segment", "dept", "month")


_SPINE_SQL = """
spine AS (
  SELECT segment, CAST(m AS DATE) AS month FROM (
    SELECT segment, unnest(generate_series(CAST(date_trunc('month', min(enrollment_date)) AS DATE),
                                           CAST(date_trunc('month', max(enrollment_date)) AS DATE),
                                           INTERVAL 1 MONTH)) AS m
    FROM seg WHERE enrollment_date IS NOT NULL GROUP BY segment) x
)"""


def _series_sql(where: str, columns: list[str]) -> str:
    parts = []
    if "enrollments" in columns:
        parts.append(
            "(SELECT count(*) FROM seg x WHERE x.segment = spine.segment AND " + where.replace("$", "x.") +
            " AND CAST(date_trunc('month', x.enrollment_date) AS DATE) = spine.month) AS enrollments"
        )
    if "completions" in columns:
        parts.append(
            "(SELECT count(*) FROM seg x WHERE x.segment = spine.segment AND " + where.replace("$", "x.") +
            " AND x.status = 'Completed' AND CAST(date_trunc('month', x.completion_date) AS DATE) = spine.month) AS completions"
        )
    if "in_progress" in columns:
        parts.append(
            "(SELECT count(*) FROM seg x WHERE x.segment = spine.segment AND " + where.replace("$", "x.") +
            " AND x.status = 'In Progress' AND CAST(date_trunc('month', x.enrollment_date) AS DATE) = spine.month) AS in_progress"
        )
    if "logins" in columns:
        parts.append(
            "(SELECT count(*) FROM (SELECT segment, username, max(last_access) AS l FROM seg "
            "WHERE username IS NOT NULL AND last_access IS NOT NULL GROUP BY segment, username) u "
            "WHERE u.segment = spine.segment AND CAST(date_trunc('month', u.l) AS DATE) = spine.month) AS logins"
        )
    return with_cleaned(",\n" + _SPINE_SQL + "\nSELECT segment, month, " + ",\n  ".join(parts) + "\nFROM spine")


MONTH_SPINE_SQL = with_cleaned(",\n" + _SPINE_SQL + "\nSELECT segment, month, strftime(month, '%b %Y') AS label FROM spine")
MONTHLY_ENROLLMENTS_SQL = _series_sql("true", ["enrollments"])
MONTHLY_COMPLETIONS_SQL = _series_sql("true", ["completions"])
MONTHLY_IN_PROGRESS_SQL = _series_sql("true", ["in_progress"])
MONTHLY_LOGINS_SQL = _series_sql("true", ["logins"])
EXTERNAL_MONTHLY_SQL = _series_sql("NOT $is_internal", ["enrollments", "completions", "in_progress"])
OVERALL_MONTHLY_SQL = _series_sql("true", ["enrollments", "completions", "logins"])

DEPARTMENT_MONTHLY_SQL = with_cleaned(",\n" + _SPINE_SQL + f""",
dep AS (SELECT *, {dept_sql("email")} AS dept FROM seg WHERE is_internal)
SELECT p.segment, p.dept, spine.month,
  (SELECT count(*) FROM dep x WHERE x.segment = p.segment AND x.dept = p.dept
     AND CAST(date_trunc('month', x.enrollment_date) AS DATE) = spine.month) AS enrollments
FROM (SELECT DISTINCT segment, dept FROM dep) p JOIN spine ON p.segment = spine.segment
""")
