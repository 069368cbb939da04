"""Headline KPIs per segment for each audience, and departments.

Each KPI table has exactly three rows (``all``, ``active``, ``legacy``);
an empty segment reads as zeros. Row counts and distinct learners add up
across active and legacy (a learner is in exactly one of them), so they are
aggregated once by ``is_active`` and summed for ``all``. Distinct companies
do not add up and are counted after the fan-out, on the per-company
aggregate rather than on the rows. Learner KPIs read
:func:`~enrollview.operators.segments.learner_facts`, company KPIs
:func:`~enrollview.operators.segments.value_counts`.

Rates are percentages rounded to 1 decimal the way decimal formatting of the
exact binary value rounds; ``profile_kpis.avg_completions`` rounds half to
even instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions.dates import month_start
from enrollview.functions.numbers import pct, ratio, round_decimal, round_half_even
from enrollview.functions.rules import Rule
from enrollview.functions.sqltext import dept_sql, even_round_sql, pct_sql, py_round_sql, with_cleaned
from enrollview.operators.cleaning import with_department_label
from enrollview.operators.segments import additive_by_segment, all_segments, fan_out

def completed() -> Column:
    return F.col("status") == "Completed"


def external_kpis(counts: DataFrame) -> DataFrame:
    """Totals by status, completion rate and distinct companies, external rows.

    ``counts`` are value counts of ``company_enriched``; ``unique_companies``
    counts ``''`` (no company) as one company.
    """
    per_company = counts.filter(~F.col("is_internal") & (F.col("dimension") == "company_enriched"))
    totals = fan_out(per_company).groupBy("segment").agg(
        F.sum("enrollments").alias("total"),
        F.sum("completions").alias("completed"),
        F.sum("in_progress").alias("in_progress"),
        F.sum("enrolled_only").alias("enrolled_only"),
        F.count_distinct("value").alias("unique_companies"),
    )
    out = all_segments(totals, ["total", "completed", "in_progress", "enrolled_only", "unique_companies"])
    return out.select(
        "segment",
        F.col("total").cast("bigint").alias("total"),
        F.col("completed").cast("bigint").alias("completed"),
        F.col("in_progress").cast("bigint").alias("in_progress"),
        F.col("enrolled_only").cast("bigint").alias("enrolled_only"),
        round_decimal(pct(F.col("completed"), F.col("total")), 1).alias("completion_rate"),
        F.col("unique_companies").cast("bigint").alias("unique_companies"),
    )


def internal_kpis(learners: DataFrame) -> DataFrame:
    """Totals, completion rate, distinct staff and completions per staff member.

    ``avg_comp`` divides all completed rows, including rows without a
    username, by the distinct usernames.
    """
    int_total = F.col("total") - F.col("ext_total")
    totals = additive_by_segment(
        learners,
        [
            F.sum(int_total).alias("total"),
            F.sum(F.col("completed") - F.col("ext_completed")).alias("completed"),
            F.count_if(F.col("username").isNotNull() & (int_total > 0)).alias("unique_users"),
        ],
    )
    out = all_segments(totals, ["total", "completed", "unique_users"])
    return out.select(
        "segment",
        F.col("total").cast("bigint").alias("total"),
        F.col("completed").cast("bigint").alias("completed"),
        round_decimal(pct(F.col("completed"), F.col("total")), 1).alias("completion_rate"),
        F.col("unique_users").cast("bigint").alias("unique_users"),
        round_decimal(ratio(F.col("completed"), F.col("unique_users")), 2).alias("avg_comp"),
    )


def overall_kpis(learners: DataFrame) -> DataFrame:
    """Totals over both audiences, with the external and internal split."""
    totals = additive_by_segment(
        learners,
        [
            F.sum("total").alias("total"),
            F.sum("completed").alias("completed"),
            F.count("username").alias("unique_users"),
            F.sum("ext_total").alias("ext_total"),
            F.sum(F.col("total") - F.col("ext_total")).alias("int_total"),
        ],
    )
    out = all_segments(totals, ["total", "completed", "unique_users", "ext_total", "int_total"])
    return out.select(
        "segment",
        F.col("total").cast("bigint").alias("total"),
        F.col("completed").cast("bigint").alias("completed"),
        F.col("unique_users").cast("bigint").alias("unique_users"),
        round_decimal(pct(F.col("completed"), F.col("total")), 1).alias("completion_rate"),
        F.col("ext_total").cast("bigint").alias("ext_total"),
        F.col("int_total").cast("bigint").alias("int_total"),
    )


def profile_kpis(learners: DataFrame) -> DataFrame:
    """External learners, completions per learner and mobile usage.

    ``mobile_pct`` divides mobile *rows* by distinct *learners*, so it can
    exceed 100. ``avg_completions`` counts only completed rows that have a
    username.
    """
    named = F.col("username").isNotNull()
    totals = additive_by_segment(
        learners,
        [
            F.count_if(named & (F.col("ext_total") > 0)).alias("total_users"),
            F.sum(F.when(named, F.col("ext_completed"))).alias("user_completions"),
            F.sum("ext_mobile").alias("mobile_yes"),
        ],
    )
    out = all_segments(totals, ["total_users", "user_completions", "mobile_yes"])
    return out.select(
        "segment",
        F.col("total_users").cast("bigint").alias("total_users"),
        round_half_even(ratio(F.col("user_completions"), F.col("total_users")), 2).alias("avg_completions"),
        F.col("mobile_yes").cast("bigint").alias("mobile_yes"),
        round_decimal(pct(F.col("mobile_yes"), F.col("total_users")), 1).alias("mobile_pct"),
    )


def with_department(clean: DataFrame, dept_rules: tuple[Rule, ...], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Internal rows with their department."""
    return with_department_label(clean.filter(F.col("is_internal")), "email", dept_rules, config)


def classify_department(clean: DataFrame, dept_rules: tuple[Rule, ...], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Department of each internal row (row id and label)."""
    return with_department(clean, dept_rules, config).select(F.col("row_id").alias("row_no"), "dept")


def department_counts(clean: DataFrame, dept_rules: tuple[Rule, ...], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Internal enrollments and completions by activity, department and month of enrollment."""
    rows = with_department(clean, dept_rules, config).withColumn("month", month_start("enrollment_date"))
    return rows.groupBy("is_active", "dept", "month").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_if(completed()).alias("completions")
    )


def department_summary(departments: DataFrame) -> DataFrame:
    """Internal enrollments, completions and rate per department present."""
    sums = [F.sum(c).alias(c) for c in ("enrollments", "completions")]
    per = additive_by_segment(departments, sums, keys=["dept"])
    return per.select(
        "segment",
        "dept",
        F.col("enrollments").cast("bigint").alias("enrollments"),
        F.col("completions").cast("bigint").alias("completions"),
        round_decimal(pct(F.col("completions"), F.col("enrollments")), 1).alias("rate"),
    ).orderBy("segment", "dept")


EXTERNAL_KPIS_SQL = with_cleaned(f"""
SELECT s.segment,
  coalesce(t.total, 0) AS total, coalesce(t.completed, 0) AS completed,
  coalesce(t.in_progress, 0) AS in_progress, coalesce(t.enrolled_only, 0) AS enrolled_only,
  {py_round_sql(pct_sql("coalesce(t.completed, 0)", "coalesce(t.total, 0)"), 1)} AS completion_rate,
  coalesce(t.unique_companies, 0) AS unique_companies
FROM segments s LEFT JOIN (
  SELECT segment, count(*) AS total,
    count(*) FILTER (WHERE status = 'Completed') AS completed,
    count(*) FILTER (WHERE status = 'In Progress') AS in_progress,
    count(*) FILTER (WHERE status = 'Enrolled') AS enrolled_only,
    count(DISTINCT company_enriched) AS unique_companies
  FROM seg WHERE NOT is_internal GROUP BY segment) t ON s.segment = t.segment
""")

INTERNAL_KPIS_SQL = with_cleaned(f"""
SELECT s.segment,
  coalesce(t.total, 0) AS total, coalesce(t.completed, 0) AS completed,
  {py_round_sql(pct_sql("coalesce(t.completed, 0)", "coalesce(t.total, 0)"), 1)} AS completion_rate,
  coalesce(t.unique_users, 0) AS unique_users,
  {py_round_sql("(CASE WHEN coalesce(t.unique_users, 0) <> 0 THEN CAST(t.completed AS DOUBLE) / t.unique_users END)", 2)} AS avg_comp
FROM segments s LEFT JOIN (
  SELECT segment, count(*) AS total,
    count(*) FILTER (WHERE status = 'Completed') AS completed,
    count(DISTINCT username) AS unique_users
  FROM seg WHERE is_internal GROUP BY segment) t ON s.segment = t.segment
""")

OVERALL_KPIS_SQL = with_cleaned(f"""
SELECT s.segment,
  coalesce(t.total, 0) AS total, coalesce(t.completed, 0) AS completed,
  coalesce(t.unique_users, 0) AS unique_users,
  {py_round_sql(pct_sql("coalesce(t.completed, 0)", "coalesce(t.total, 0)"), 1)} AS completion_rate,
  coalesce(t.ext_total, 0) AS ext_total, coalesce(t.int_total, 0) AS int_total
FROM segments s LEFT JOIN (
  SELECT segment, count(*) AS total,
    count(*) FILTER (WHERE status = 'Completed') AS completed,
    count(DISTINCT username) AS unique_users,
    count(*) FILTER (WHERE NOT is_internal) AS ext_total,
    count(*) FILTER (WHERE is_internal) AS int_total
  FROM seg GROUP BY segment) t ON s.segment = t.segment
""")

PROFILE_KPIS_SQL = with_cleaned(f"""
SELECT s.segment,
  coalesce(t.total_users, 0) AS total_users,
  {even_round_sql("(CASE WHEN coalesce(t.total_users, 0) <> 0 THEN CAST(t.uc AS DOUBLE) / t.total_users END)", 2)} AS avg_completions,
  coalesce(t.mobile_yes, 0) AS mobile_yes,
  {py_round_sql(pct_sql("coalesce(t.mobile_yes, 0)", "coalesce(t.total_users, 0)"), 1)} AS mobile_pct
FROM segments s LEFT JOIN (
  SELECT segment, count(DISTINCT username) AS total_users,
    count(*) FILTER (WHERE status = 'Completed' AND username IS NOT NULL) AS uc,
    count(*) FILTER (WHERE mobile = 'YES') AS mobile_yes
  FROM seg WHERE NOT is_internal GROUP BY segment) t ON s.segment = t.segment
""")

CLASSIFY_DEPARTMENT_SQL = with_cleaned(f"""
SELECT row_id AS row_no, {dept_sql("email")} AS dept FROM cleaned WHERE is_internal
""")

DEPARTMENT_SUMMARY_SQL = with_cleaned(f"""
SELECT segment, dept, count(*) AS enrollments,
  count(*) FILTER (WHERE status = 'Completed') AS completions,
  {py_round_sql(pct_sql("count(*) FILTER (WHERE status = 'Completed')", "count(*)"), 1)} AS rate
FROM (SELECT *, {dept_sql("email")} AS dept FROM seg WHERE is_internal) d
GROUP BY segment, dept
""")
