"""Segments (all / active / legacy) and learner-level facts.

``is_active`` is a property of a learner, so active and legacy split the
learners. Reports therefore aggregate once by ``is_active`` (and their own
keys), which Spark combines map-side, and only then fan the small result out
to the three segments: ``all`` is the union of the other two. Measures that
add up (row counts, distinct learners) are summed; others (distinct
companies, extremes) are re-aggregated after the fan-out.

Reports about learners read :func:`learner_facts`, one grouping of the cleaned
rows by username that finds the activity flag along the way; no row is joined.
Reports about courses, companies and branches read :func:`value_counts`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, SEGMENTS, ReportConfig
from enrollview.functions.dates import MONTH_LABEL, ts_literal
from enrollview.functions.numbers import pct, round_decimal


def segment_of(is_active: Column) -> Column:
    return F.when(is_active, F.lit("active")).otherwise(F.lit("legacy"))


def fan_out(df: DataFrame, flag: str = "is_active") -> DataFrame:
    """Give each row a ``segment``: once as ``all`` and once as its own."""
    return df.withColumn("segment", F.explode(F.array(F.lit("all"), segment_of(F.col(flag))))).drop(flag)


def segment_frame(spark: SparkSession) -> DataFrame:
    """The three segments with their display order (a tiny literal dimension)."""
    return spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(i).alias("segment_order")) for i, s in enumerate(SEGMENTS)]))
    )


def additive_by_segment(df: DataFrame, aggs: Iterable[Column], keys: Iterable[str] = ()) -> DataFrame:
    """Aggregate additive measures by ``is_active`` and keys, then per segment.

    The first aggregation runs over the fact rows with partial aggregation;
    the fan-out and the second one touch only its small result.
    """
    keys = list(keys)
    part = df.groupBy("is_active", *keys).agg(*aggs)
    names = [c for c in part.columns if c not in ("is_active", *keys)]
    return fan_out(part).groupBy("segment", *keys).agg(*[F.sum(n).alias(n) for n in names])


def all_segments(totals: DataFrame, zero_cols: Iterable[str]) -> DataFrame:
    """Left-join totals onto the three segments so an empty one reads as zeros."""
    zero_cols = list(zero_cols)
    seg = segment_frame(totals.sparkSession)
    out = seg.join(totals, "segment", "left")
    if zero_cols:
        out = out.fillna(0, subset=zero_cols)
    return out.orderBy("segment_order").drop("segment_order")


def learner_facts(rows: DataFrame, config: ReportConfig = DEFAULT_CONFIG, measures: Iterable[Column] = ()) -> DataFrame:
    """One row per learner, and one for all rows without a username, with what learner reports add up.

    ``rows`` are all cleaned rows, with or without the activity flag. Rows are
    combined map-side, so a username with very many of them costs one partial
    row per task; measures that a report does not read are never computed.
    ``first_external`` is the external row with the smallest id. Further
    ``measures`` are aggregates over the rows. Rows without a username are
    never active.
    """
    external, done = ~F.col("is_internal"), F.col("status") == "Completed"
    facts = rows.groupBy("username").agg(
        F.max("last_access").alias("latest_access"),
        F.min("enrollment_date").alias("first_enrollment"),
        F.max("enrollment_date").alias("last_enrollment"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(done).alias("completed"),
        F.count_if(external).alias("ext_total"),
        F.count_if(external & done).alias("ext_completed"),
        F.count_if(external & (F.col("mobile") == "YES")).alias("ext_mobile"),
        F.min(F.when(external, F.struct("row_id", "company_enriched", "job_title"))).alias("first_external"),
        *measures,
    )
    active = F.col("username").isNotNull() & (F.col("latest_access") > ts_literal(config.cutover))
    return facts.withColumn("is_active", F.coalesce(active, F.lit(False)))


def value_counts(clean: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows by status for each value of each of the text ``columns``, counted in one pass.

    Columns: is_active, is_internal, dimension (the column's name), value,
    enrollments, completions, in_progress, enrolled_only.
    """
    status = F.col("status")
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in columns]))
    return (
        clean.select("is_active", "is_internal", "status", cells)
        .groupBy("is_active", "is_internal", "dimension", "value")
        .agg(
            F.count(F.lit(1)).alias("enrollments"),
            F.count_if(status == "Completed").alias("completions"),
            F.count_if(status == "In Progress").alias("in_progress"),
            F.count_if(status == "Enrolled").alias("enrolled_only"),
        )
    )


def user_activity_segments(learners: DataFrame) -> DataFrame:
    """One row per learner: latest access, segment, row count, any internal row."""
    return learners.filter(F.col("username").isNotNull()).select(
        "username",
        "latest_access",
        segment_of(F.col("is_active")).alias("segment"),
        F.col("total").alias("rows"),
        (F.col("total") > F.col("ext_total")).alias("is_internal_any"),
    )


def user_segments(learners: DataFrame) -> DataFrame:
    """Active, legacy and total learners and the legacy share, one row."""
    out = learners.filter(F.col("username").isNotNull()).agg(
        F.count_if("is_active").alias("active_users"),
        F.count_if(~F.col("is_active")).alias("legacy_users"),
        F.count(F.lit(1)).alias("total_users"),
    )
    return out.withColumn("legacy_pct", round_decimal(pct(F.col("legacy_users"), F.col("total_users")), 1))


def dataset_summary(learners: DataFrame) -> DataFrame:
    """Rows, distinct learners and the enrollment month span, one row."""
    agg = learners.agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("rows"),
        F.count("username").alias("users"),
        F.min("first_enrollment").alias("first"),
        F.max("last_enrollment").alias("last"),
    )
    span = F.when(
        F.col("first").isNotNull(),
        F.concat(F.date_format("first", MONTH_LABEL), F.lit(" – "), F.date_format("last", MONTH_LABEL)),
    ).otherwise(F.lit(""))
    return agg.select("rows", "users", span.alias("span"))


def latest_enrollment(clean: DataFrame) -> Column:
    """Scalar subquery: latest enrollment instant of the whole table."""
    return clean.select(F.max("enrollment_date")).scalar()


def in_trailing_window(latest: Column, days: int | None) -> Column:
    """Row filter: enrolled within ``days`` of the ``latest`` enrollment of the table.

    Inclusive and exact to the second (``M - days * 24h``). Without any parsed
    enrollment date no row is filtered out.
    """
    if days is None:
        return F.lit(True)
    cutoff = latest - F.make_dt_interval(F.lit(days))
    return latest.isNull() | (F.col("enrollment_date") >= cutoff)


def trailing_window(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows in each trailing look-back window (``last24`` and ``last90``)."""
    latest = F.col("latest")
    tags = [F.when(in_trailing_window(latest, days), F.lit(name)) for name, days in config.windows if days is not None]
    rows = clean.select("row_id", "enrollment_date", latest_enrollment(clean).alias("latest"))
    tagged = rows.select(F.explode(F.array(*tags)).alias("window"), "row_id", "enrollment_date")
    return tagged.filter(F.col("window").isNotNull())


#: Learners that a sample must hold of the smaller group; their number is then within 5% in more than 99 of 100 samples.
ENOUGH_SAMPLED = 4000
#: Usernames fall into so many slots by hash; a sample takes whole slots.
SAMPLE_SLOTS = 1 << 20


def approx_user_segments(rows: DataFrame, config: ReportConfig = DEFAULT_CONFIG, enough: int = ENOUGH_SAMPLED) -> DataFrame:
    """Approximate active, legacy and total learners and the legacy share.

    Learners are sampled by a hash of the username, so all rows of a sampled
    learner are seen and only those are shuffled. The sample grows until both
    groups have ``enough`` learners in it; on a small table it is everyone, and the
    counts are exact. Each sample is a job.
    """
    slot, slots = F.pmod(F.xxhash64("username"), F.lit(SAMPLE_SLOTS)), SAMPLE_SLOTS // 64
    while True:
        sampled = rows.filter(F.col("username").isNotNull() & (slot < slots)).groupBy("username").agg(F.max("last_access").alias("latest"))
        active = F.count_if(F.coalesce(F.col("latest") > ts_literal(config.cutover), F.lit(False)))
        found = sampled.agg(active.alias("active"), F.count("*").alias("total")).first()
        smaller = min(found["active"], found["total"] - found["active"])
        if smaller >= enough or slots == SAMPLE_SLOTS:
            break
        slots = min(SAMPLE_SLOTS, int(slots * max(4, 1.5 * enough / max(smaller, 1))))
    counts = {"active_users": found["active"], "legacy_users": found["total"] - found["active"], "total_users": found["total"]}
    estimates = rows.sparkSession.range(1).select(*[F.lit(n * SAMPLE_SLOTS / slots).alias(name) for name, n in counts.items()])
    return estimates.withColumn("legacy_pct", F.coalesce(pct(F.col("legacy_users"), F.col("total_users")), F.lit(0.0)))


def _segments_sql():
    from enrollview.functions.sqltext import CLEANED_ROWS_SQL, py_round_sql, with_cleaned

    cutover = DEFAULT_CONFIG.cutover.strftime("%Y-%m-%d %H:%M:%S")
    activity = f"""
SELECT username, max(last_access) AS latest_access,
  CASE WHEN max(last_access) > TIMESTAMP '{cutover}' THEN 'active' ELSE 'legacy' END AS segment,
  count(*) AS rows, bool_or(is_internal) AS is_internal_any
FROM ({CLEANED_ROWS_SQL}) AS c WHERE username IS NOT NULL GROUP BY username
"""
    users = with_cleaned(f"""
SELECT a AS active_users, l AS legacy_users, t AS total_users,
  {py_round_sql("CASE WHEN t > 0 THEN CAST(l AS DOUBLE) / t * 100 END", 1)} AS legacy_pct
FROM (SELECT count(DISTINCT username) FILTER (WHERE is_active) AS a,
             count(DISTINCT username) FILTER (WHERE NOT is_active) AS l,
             count(DISTINCT username) AS t FROM cleaned) x
""")
    summary = f"""
SELECT count(*) AS rows, count(DISTINCT username) AS users,
  CASE WHEN min(enrollment_date) IS NULL THEN ''
       ELSE strftime(min(enrollment_date), '%b %Y') || ' – ' || strftime(max(enrollment_date), '%b %Y') END AS span
FROM ({CLEANED_ROWS_SQL}) AS c
"""
    window = f"""
WITH c AS ({CLEANED_ROWS_SQL}), m AS (SELECT max(enrollment_date) AS m FROM c)
SELECT w."window", c.row_id, c.enrollment_date
FROM c, m, (VALUES ('last24', 730), ('last90', 90)) AS w("window", days)
WHERE m.m IS NULL OR c.enrollment_date >= m.m - w.days * INTERVAL 1 DAY
"""
    return activity, users, summary, window


USER_ACTIVITY_SEGMENTS_SQL, USER_SEGMENTS_SQL, DATASET_SUMMARY_SQL, TRAILING_WINDOW_SQL = _segments_sql()
