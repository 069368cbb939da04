"""Cleaning and enrichment of raw export rows into the enrollment table.

The raw rows carry every field as text under snake-case names (the layout of
``enrollment_export`` and of unpacked archives). Cleaning is a chain of
narrow column expressions, except for the activity flag, which needs each
learner's latest access over the whole table: one aggregation on
``username`` (combined map-side, so a learner with millions of rows costs one
partial row per task) joined back to the rows. Only active learners are kept,
and stored before the join: Spark broadcasts a small table, and otherwise
splits the partitions of usernames (or of rows without one) that are too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, RAW_COLUMNS, ReportConfig
from enrollview.functions.dates import parse_trimmed_timestamp, ts_literal
from enrollview.functions.numbers import trimmed_to_number
from enrollview.functions.rules import Domains, Rule, first_matching_label, flag_listed_domains
from enrollview.functions.text import null_missing_columns, strip
from enrollview.session import stored

CLEAN_COLUMNS: tuple[str, ...] = (
    "row_id",
    "username",
    "email",
    "company",
    "course",
    "status",
    "progress",
    "mobile",
    "branch",
    "job_title",
    "enrollment_date",
    "completion_date",
    "last_access",
    "is_internal",
    "is_active",
    "company_enriched",
)

# Values of a typed company that mean "no company".
BLANK_COMPANY_TEXTS = ("", "nan", "None")
# Values of a cleaned job title that mean "not given".
BLANK_TITLE_TEXTS = ("", "nan", "none")


def with_raw_defaults(raw: DataFrame) -> DataFrame:
    """Add any missing raw text column as all-null so later steps can rely on it."""
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    if not missing:
        return raw
    return raw.withColumns({c: F.lit(None).cast("string") for c in missing})


def null_missing_values(raw: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Null every raw text that equals a missing-value token."""
    return null_missing_columns(raw, RAW_COLUMNS, config.missing_tokens)


def status_expr(raw_status: Column) -> Column:
    return strip(F.coalesce(raw_status, F.lit("")))


def mobile_expr(raw_mobile: Column) -> Column:
    return F.upper(strip(F.coalesce(raw_mobile, F.lit("No"))))


def branch_expr(raw_branch: Column) -> Column:
    return strip(F.coalesce(raw_branch, F.lit("Unspecified")))


def job_title_expr(raw_title: Column) -> Column:
    return strip(F.coalesce(raw_title, F.lit("")))


def internal_expr(email: Column, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """True when the trimmed, lower-cased e-mail ends in ``@<internal domain>``."""
    suffix = "@" + config.internal_domain.lower()
    return F.coalesce(F.lower(strip(email)).endswith(F.lit(suffix)), F.lit(False))


def title_key(job_title: Column) -> Column:
    """The text title rules match against: lower-cased and trimmed."""
    return strip(F.lower(F.coalesce(job_title, F.lit(""))))


def title_group_of_key(key: Column, rules: tuple[Rule, ...], config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Role label of a :func:`title_key` (pass a column reference)."""
    return F.when(key.isin(list(BLANK_TITLE_TEXTS)), F.lit(config.title_unspecified)).otherwise(
        first_matching_label(key, rules, config.title_other)
    )


def with_title_group(
    df: DataFrame, job_title: str, rules: tuple[Rule, ...], config: ReportConfig = DEFAULT_CONFIG, out: str = "title_group"
) -> DataFrame:
    """Add the role label of column ``job_title`` as ``out``.

    The match key is projected once, so the keyword tests all read one
    column instead of re-deriving it.
    """
    keyed = df.withColumn("_title_key", title_key(F.col(job_title)))
    return keyed.withColumn(out, title_group_of_key(F.col("_title_key"), rules, config)).drop("_title_key")


def department_key(email: Column) -> Column:
    """The text department rules match against: the lower-cased local part."""
    return F.lower(F.substring_index(email, "@", 1))


def with_department_label(
    df: DataFrame, email: str, rules: tuple[Rule, ...], config: ReportConfig = DEFAULT_CONFIG, out: str = "dept"
) -> DataFrame:
    """Add the department of e-mail column ``email`` as ``out``."""
    keyed = df.withColumn("_dept_key", department_key(F.col(email)))
    return keyed.withColumn(out, first_matching_label(F.col("_dept_key"), rules, config.department_fallback)).drop("_dept_key")


def clean_rows(
    raw: DataFrame,
    consumer_domains: Domains,
    config: ReportConfig = DEFAULT_CONFIG,
    row_id: str = "row_no",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Per-row cleaning: every cleaned column except ``is_active``, then the columns to ``keep`` as they are.

    No row is shuffled while the consumer domains are few enough to be broadcast. Texts equal to a missing-value
    token become null first; then defaults, trimming, lenient parsing of
    numbers and dates, the audience flag and the company. Each trimmed text
    is computed once in a first projection and referenced by the second, so
    no text is trimmed twice.
    """
    r = null_missing_values(with_raw_defaults(raw), config)
    trimmed = r.select(
        F.col(row_id).cast("bigint").alias("row_id"),
        "username",
        "email",
        "company_name",
        "course_title",
        "enrollment_status",
        "mobile_access",
        "branch_name",
        "job_title",
        strip(F.col("company_name")).alias("_company"),
        strip(F.col("progress_pct")).alias("_progress"),
        strip(F.col("enrollment_date")).alias("_enrolled"),
        strip(F.col("completion_date")).alias("_completed"),
        strip(F.col("course_last_access")).alias("_course_access"),
        strip(F.col("user_last_access")).alias("_user_access"),
        F.lower(F.split_part(F.col("email"), F.lit("@"), F.lit(2))).alias("_domain"),
        *keep,
    )
    # The typed company, trimmed, keeps its case; otherwise the text between
    # the first "@" of the e-mail and the next one, lower-cased and not
    # trimmed, unless it is a consumer mail domain; otherwise "".
    trimmed = flag_listed_domains(trimmed, "_domain", consumer_domains, "_consumer")
    typed = F.col("_company")
    domain = F.col("_domain")
    company = (
        F.when(typed.isNotNull() & ~typed.isin(list(BLANK_COMPANY_TEXTS)), typed)
        .when(F.col("email").contains("@"), F.when(F.col("_consumer"), F.lit("")).otherwise(domain))
        .otherwise(F.lit(""))
    )
    completion = F.coalesce(parse_trimmed_timestamp(F.col("_completed")), parse_trimmed_timestamp(F.col("_course_access")))
    return trimmed.select(
        "row_id",
        "username",
        "email",
        F.col("company_name").alias("company"),
        F.col("course_title").alias("course"),
        status_expr(F.col("enrollment_status")).alias("status"),
        trimmed_to_number(F.col("_progress")).alias("progress"),
        mobile_expr(F.col("mobile_access")).alias("mobile"),
        branch_expr(F.col("branch_name")).alias("branch"),
        job_title_expr(F.col("job_title")).alias("job_title"),
        parse_trimmed_timestamp(F.col("_enrolled")).alias("enrollment_date"),
        completion.alias("completion_date"),
        parse_trimmed_timestamp(F.col("_user_access")).alias("last_access"),
        internal_expr(F.col("email"), config).alias("is_internal"),
        company.alias("company_enriched"),
        *keep,
    )


def active_users(rows: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Usernames whose latest parsed access is strictly after the cutover."""
    return (
        rows.filter(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.max("last_access").alias("latest_access"))
        .filter(F.col("latest_access") > ts_literal(config.cutover))
        .select("username", F.lit(True).alias("_active"))
    )


def flag_active(rows: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``is_active`` to every row of a learner active after the cutover.

    The active learners are found and stored first (a job runs here).
    """
    flagged = rows.join(stored(active_users(rows, config), "active-learners"), "username", "left")
    return flagged.withColumn("is_active", F.coalesce(F.col("_active"), F.lit(False))).drop("_active")


def clean_enrollments(
    raw: DataFrame,
    consumer_domains: Domains,
    config: ReportConfig = DEFAULT_CONFIG,
    row_id: str = "row_no",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The typed enrollment table every report reads (one row per raw row), with the columns to ``keep``."""
    return flag_active(clean_rows(raw, consumer_domains, config, row_id, keep), config).select(*CLEAN_COLUMNS, *keep)


def _column_view_sql(columns: str, flagged: bool = False) -> str:
    from enrollview.functions.sqltext import CLEANED_ENROLLMENTS_SQL, CLEANED_ROWS_SQL

    source = CLEANED_ENROLLMENTS_SQL if flagged else CLEANED_ROWS_SQL
    return f"SELECT {columns} FROM ({source}) AS c"


PARSE_TIMESTAMPS_SQL = _column_view_sql("row_id AS row_no, enrollment_date, completion_date, last_access")
COERCE_PROGRESS_SQL = _column_view_sql("row_id AS row_no, progress")
CLEAN_STRINGS_SQL = _column_view_sql("row_id AS row_no, status, mobile, branch, job_title")
FLAG_INTERNAL_SQL = _column_view_sql("row_id AS row_no, is_internal")
FLAG_ACTIVE_SQL = _column_view_sql("row_id AS row_no, username, is_active", flagged=True)
ENRICH_COMPANY_SQL = _column_view_sql("row_id AS row_no, company_enriched")
