"""Reference SQL fragments (DuckDB dialect) for the cleaned enrollment table.

The reports' reference SQL is written against the raw tables, registered as
views under their table names, and starts from the cleaned rows defined
here. It restates the cleaning rules independently of the Spark code so the
two can be compared on the same input.
"""

from __future__ import annotations

from enrollview.config import DEFAULT_CONFIG, RAW_COLUMNS
from enrollview.functions.dates import TIMESTAMP_TEXT_PATTERN
from enrollview.functions.numbers import NUMBER_TEXT_PATTERN
from enrollview.functions.text import WHITESPACE_CLASS


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip_sql(expr: str) -> str:
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return f"regexp_replace({expr}, {quote(pattern)}, '', 'g')"


def ts_sql(expr: str) -> str:
    s = strip_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({s}, {quote(TIMESTAMP_TEXT_PATTERN)}) "
        f"AND NOT starts_with({s}, '0000') THEN TRY_CAST({s} AS TIMESTAMP) END"
    )


def py_round_sql(expr: str, k: int) -> str:
    """Round the exact binary value (decimal formatting), 0 when null."""
    return f"coalesce(CAST(printf('%.{k}f', {expr}) AS DOUBLE), 0.0)"


def even_round_sql(expr: str, k: int) -> str:
    """Scale, round half to even, unscale; 0 when null."""
    scale = 10**k
    return f"coalesce(round_even(({expr}) * {scale}, 0) / {scale}, 0.0)"


def pct_sql(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) * 100 END)"


_TOKENS = ", ".join(quote(t) for t in DEFAULT_CONFIG.missing_tokens)
_NULLED = ",\n    ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in RAW_COLUMNS)
_CUTOVER = DEFAULT_CONFIG.cutover.strftime("%Y-%m-%d %H:%M:%S")
_SUFFIX = quote("@" + DEFAULT_CONFIG.internal_domain)
_TYPED_COMPANY = strip_sql("company_name")
_MAIL_DOMAIN = "lower(split_part(email, '@', 2))"

# Cleaned rows without the activity flag.
CLEANED_ROWS_SQL = f"""
SELECT
  row_no AS row_id,
  username,
  email,
  company_name AS company,
  course_title AS course,
  {strip_sql("coalesce(enrollment_status, '')")} AS status,
  coalesce(CASE WHEN regexp_full_match({strip_sql("progress_pct")}, {quote(NUMBER_TEXT_PATTERN)})
           THEN TRY_CAST({strip_sql("progress_pct")} AS DOUBLE) END, 0.0) AS progress,
  upper({strip_sql("coalesce(mobile_access, 'No')")}) AS mobile,
  {strip_sql("coalesce(branch_name, 'Unspecified')")} AS branch,
  {strip_sql("coalesce(job_title, '')")} AS job_title,
  {ts_sql("enrollment_date")} AS enrollment_date,
  coalesce({ts_sql("completion_date")}, {ts_sql("course_last_access")}) AS completion_date,
  {ts_sql("user_last_access")} AS last_access,
  coalesce(ends_with(lower({strip_sql("email")}), {_SUFFIX}), false) AS is_internal,
  CASE
    WHEN {_TYPED_COMPANY} IS NOT NULL AND {_TYPED_COMPANY} NOT IN ('', 'nan', 'None') THEN {_TYPED_COMPANY}
    WHEN contains(email, '@') THEN
      CASE WHEN {_MAIL_DOMAIN} IN (SELECT domain FROM consumer_domains) THEN '' ELSE {_MAIL_DOMAIN} END
    ELSE ''
  END AS company_enriched
FROM (SELECT
    row_no,
    {_NULLED}
  FROM enrollment_export) AS nulled
"""

# The cleaned enrollment table, activity flag included.
CLEANED_ENROLLMENTS_SQL = f"""
SELECT
  r.row_id, r.username, r.email, r.company, r.course, r.status, r.progress, r.mobile, r.branch,
  r.job_title, r.enrollment_date, r.completion_date, r.last_access, r.is_internal,
  (a.username IS NOT NULL) AS is_active, r.company_enriched
FROM ({CLEANED_ROWS_SQL}) AS r
LEFT JOIN (
  SELECT username FROM ({CLEANED_ROWS_SQL}) AS u
  WHERE username IS NOT NULL
  GROUP BY username
  HAVING max(last_access) > TIMESTAMP '{_CUTOVER}'
) AS a ON r.username = a.username
"""


def title_group_sql(title: str) -> str:
    t = strip_sql(f"lower(coalesce({title}, ''))")
    return (
        f"CASE WHEN {t} IN ('', 'nan', 'none') THEN 'Not Specified' ELSE coalesce("
        f"(SELECT arg_min(tr.label, (tr.rule_order, tr.label)) FROM title_rules tr WHERE contains({t}, tr.keyword)), 'Other') END"
    )


def dept_sql(email: str) -> str:
    local = f"lower(split_part({email}, '@', 1))"
    return (
        f"coalesce((SELECT arg_min(dr.label, (dr.rule_order, dr.label)) FROM dept_rules dr WHERE contains({local}, dr.keyword)), "
        f"{quote(DEFAULT_CONFIG.department_fallback)})"
    )


def with_cleaned(body: str) -> str:
    """Prefix a query with the ``cleaned`` CTE and a ``seg`` fan-out CTE."""
    return (
        f"WITH cleaned AS ({CLEANED_ENROLLMENTS_SQL}),\n"
        "seg AS (SELECT 'all' AS segment, * FROM cleaned UNION ALL "
        "SELECT CASE WHEN is_active THEN 'active' ELSE 'legacy' END AS segment, * FROM cleaned),\n"
        "segments(segment) AS (VALUES ('all'), ('active'), ('legacy'))\n" + body
    )
