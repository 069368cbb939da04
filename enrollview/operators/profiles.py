"""Learner profiles of the external audience and what is built on them.

A profile is one row per external learner: the company and job title of the
learner's first external row (smallest row id, deterministic even when an
export repeats a page), the role derived from that title, and enrollment and
completion counts, all taken from
:func:`~enrollview.operators.segments.learner_facts`.
Histogram, role summary and top learners aggregate the profiles, which are
far fewer than the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, SEGMENTS, ReportConfig
from enrollview.functions.numbers import pct, round_decimal
from enrollview.functions.rules import Rule
from enrollview.functions.sqltext import pct_sql, py_round_sql, title_group_sql, with_cleaned
from enrollview.operators.cleaning import with_title_group
from enrollview.operators.ranking import top_k
from enrollview.operators.segments import additive_by_segment, fan_out

# Completion buckets of the histogram: (order, label, lowest count, highest count).
COMPLETION_BUCKETS: tuple[tuple[int, str, int, int | None], ...] = (
    (1, "0 courses", 0, 0),
    (2, "1 course", 1, 1),
    (3, "2–3 courses", 2, 3),
    (4, "4–5 courses", 4, 5),
    (5, "6–10 courses", 6, 10),
    (6, "11+ courses", 11, None),
)


def classify_title(clean: DataFrame, title_rules: tuple[Rule, ...], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Role label of every row's job title."""
    return with_title_group(clean.select(F.col("row_id").alias("row_no"), "job_title"), "job_title", title_rules, config).select(
        "row_no", "title_group"
    )


def user_profiles(learners: DataFrame, title_rules: tuple[Rule, ...], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One profile per external learner with a username."""
    flat = learners.filter(F.col("username").isNotNull() & (F.col("ext_total") > 0)).select(
        "username",
        F.col("first_external.row_id").alias("first_row_id"),
        F.col("first_external.company_enriched").alias("company"),
        F.col("first_external.job_title").alias("job_title"),
        F.col("ext_total").alias("enrollments"),
        F.col("ext_completed").alias("completions"),
        "is_active",
    )
    return with_title_group(flat, "job_title", title_rules, config).select(
        "username", "first_row_id", "company", "job_title", "title_group", "enrollments", "completions", "is_active"
    )


def _bucket_order(completions):
    expr = None
    for order, _, lo, hi in COMPLETION_BUCKETS:
        cond = completions >= lo if hi is None else completions.between(lo, hi)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr


def _bucket_grid(spark) -> DataFrame:
    """All 18 (segment, bucket) pairs as a literal dimension."""
    cells = [
        F.struct(F.lit(s).alias("segment"), F.lit(i).alias("segment_order"), F.lit(o).alias("bucket_order"), F.lit(b).alias("bucket"))
        for i, s in enumerate(SEGMENTS)
        for o, b, _, _ in COMPLETION_BUCKETS
    ]
    return spark.range(1).select(F.inline(F.array(*cells)))


def completion_histogram(profiles: DataFrame) -> DataFrame:
    """External learners per completion bucket; all six buckets always present."""
    per = additive_by_segment(
        profiles.withColumn("bucket_order", _bucket_order(F.col("completions"))),
        [F.count(F.lit(1)).alias("users")],
        keys=["bucket_order"],
    )
    out = _bucket_grid(profiles.sparkSession).join(per, ["segment", "bucket_order"], "left")
    return out.select(
        "segment",
        F.col("bucket_order").cast("int").alias("bucket_order"),
        "bucket",
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
    ).orderBy("segment_order", "bucket_order")


def title_group_summary(profiles: DataFrame) -> DataFrame:
    """Learners, enrollments, completions and rate per role, ranked by learners."""
    per = additive_by_segment(
        profiles,
        [F.count(F.lit(1)).alias("users"), F.sum("enrollments").alias("enrollments"), F.sum("completions").alias("completions")],
        keys=["title_group"],
    )
    ranked = top_k(per, ["segment"], [F.desc("users"), F.asc("title_group")], None)
    return ranked.select(
        "segment",
        "rank",
        "title_group",
        F.col("users").cast("bigint").alias("users"),
        F.col("enrollments").cast("bigint").alias("enrollments"),
        F.col("completions").cast("bigint").alias("completions"),
        round_decimal(pct(F.col("completions"), F.col("enrollments")), 1).alias("rate"),
    )


def _blank_placeholder(c):
    return F.when(c.isin("nan", "None"), F.lit("")).otherwise(c)


def top_users(profiles: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top learners by completions; ties go to the learner seen first.

    Row ids may repeat in an export, so learners sharing a first row id are
    ordered by username.
    """
    order = [F.desc("completions"), F.asc("first_row_id"), F.asc("username")]
    ranked = top_k(fan_out(profiles), ["segment"], order, config.top_users)
    return ranked.select(
        "segment",
        "rank",
        "username",
        _blank_placeholder(F.col("company")).alias("company"),
        _blank_placeholder(F.col("job_title")).alias("job_title"),
        "completions",
        "enrollments",
    )


_PROFILES_SQL = f"""
profiles AS (
  SELECT username, first_row_id, company, job_title, {title_group_sql("job_title")} AS title_group,
         enrollments, completions, is_active
  FROM (
    SELECT username, min(row_id) AS first_row_id,
      arg_min(company_enriched, (row_id, company_enriched, job_title)) AS company,
      arg_min(job_title, (row_id, company_enriched, job_title)) AS job_title,
      count(*) AS enrollments, count(*) FILTER (WHERE status = 'Completed') AS completions,
      bool_or(is_active) AS is_active
    FROM cleaned WHERE NOT is_internal AND username IS NOT NULL GROUP BY username) p
),
pseg AS (
  SELECT 'all' AS segment, * FROM profiles UNION ALL
  SELECT CASE WHEN is_active THEN 'active' ELSE 'legacy' END AS segment, * FROM profiles
)"""

CLASSIFY_TITLE_SQL = with_cleaned(f"SELECT row_id AS row_no, {title_group_sql('job_title')} AS title_group FROM cleaned")

USER_PROFILES_SQL = with_cleaned(",\n" + _PROFILES_SQL + "\nSELECT username, first_row_id, company, job_title, title_group, enrollments, completions, is_active FROM profiles")

COMPLETION_HISTOGRAM_SQL = with_cleaned(",\n" + _PROFILES_SQL + """,
buckets(bucket_order, bucket, lo, hi) AS (VALUES (1, '0 courses', 0, 0), (2, '1 course', 1, 1),
  (3, '2–3 courses', 2, 3), (4, '4–5 courses', 4, 5), (5, '6–10 courses', 6, 10), (6, '11+ courses', 11, 1000000000))
SELECT s.segment, CAST(b.bucket_order AS INTEGER) AS bucket_order, b.bucket,
  (SELECT count(*) FROM pseg p WHERE p.segment = s.segment AND p.completions BETWEEN b.lo AND b.hi) AS users
FROM segments s, buckets b
""")

TITLE_GROUP_SUMMARY_SQL = with_cleaned(",\n" + _PROFILES_SQL + f"""
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, title_group ASC) AS BIGINT) AS rank,
  title_group, count(*) AS users, CAST(sum(enrollments) AS BIGINT) AS enrollments,
  CAST(sum(completions) AS BIGINT) AS completions,
  {py_round_sql(pct_sql("sum(completions)", "sum(enrollments)"), 1)} AS rate
FROM pseg GROUP BY segment, title_group
""")

TOP_USERS_SQL = with_cleaned(",\n" + _PROFILES_SQL + f"""
SELECT segment, rank, username,
  CASE WHEN company IN ('nan', 'None') THEN '' ELSE company END AS company,
  CASE WHEN job_title IN ('nan', 'None') THEN '' ELSE job_title END AS job_title,
  completions, enrollments
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY completions DESC, first_row_id ASC, username ASC) AS BIGINT) AS rank
      FROM pseg) t
WHERE rank <= {DEFAULT_CONFIG.top_users}
""")
