"""Top-k rankings per segment: courses, companies, branches.

Every ranking reads :func:`~enrollview.operators.segments.value_counts` (one
row per value, audience and activity), so the fact table is read once with
partial aggregation. ``row_number() <= k``
over a per-segment window is planned with a partial ``WindowGroupLimit``
before the shuffle, so each task forwards at most k rows per segment. Ties
are broken by the label, ascending, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions.sqltext import with_cleaned
from enrollview.operators.segments import additive_by_segment
from enrollview.session import stored


def rank_all(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``rank`` (1-based, bigint) to every row, however many share a ``partition``.

    The rows are sorted over all tasks and stored; each task's share of a partition
    is numbered by itself and starts after the rows that the tasks before it hold.
    The columns of ``partition`` are never null.
    """
    spread = df.repartitionByRange(*partition, *order).sortWithinPartitions(*partition, *order)
    pieces = stored(spread.withColumn("_piece", F.spark_partition_id()), "ranked")
    earlier = Window.partitionBy(*partition).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy(*partition, "_piece").agg(F.count("*").alias("_rows"))
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    number = F.row_number().over(Window.partitionBy(*partition, "_piece").orderBy(*order))
    numbered = pieces.withColumn("_number", number).join(offsets, [*partition, "_piece"])
    return numbered.withColumn("rank", F.col("_before") + F.col("_number")).drop("_piece", "_number", "_before")


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int | None) -> DataFrame:
    """Add ``rank`` (1-based, bigint) within ``partition`` and keep ranks ``<= k``.

    With no partition the global top-k goes through ``orderBy().limit()``
    (per-task top-k, then a merge of at most k rows per task). Without ``k``,
    all rows are ranked by :func:`rank_all`.
    """
    if k is None:
        return rank_all(df, partition, order)
    if not partition:
        head = df.orderBy(*order).limit(k)
        return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)


def top_courses(counts: DataFrame, k: int) -> DataFrame:
    """Courses by completed rows, per segment, top ``k``."""
    done = counts.filter((F.col("dimension") == "course") & F.col("value").isNotNull() & (F.col("completions") > 0))
    per = additive_by_segment(done, [F.sum("completions").alias("completions")], keys=["value"]).withColumnRenamed("value", "course")
    ranked = top_k(per, ["segment"], [F.desc("completions"), F.asc("course")], k)
    return ranked.select("segment", "rank", "course", "completions")


def external_top_courses(counts: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return top_courses(counts.filter(~F.col("is_internal")), config.top_courses_ext)


def internal_top_courses(counts: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return top_courses(counts.filter(F.col("is_internal")), config.top_courses_int)


def overall_top_courses(counts: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return top_courses(counts, config.top_courses_all)


def _external_by(counts: DataFrame, dimension: str, name: str) -> DataFrame:
    """External enrollments and completions per segment and value of ``dimension``."""
    ext = counts.filter(~F.col("is_internal") & (F.col("dimension") == dimension))
    sums = [F.sum(c).alias(c) for c in ("enrollments", "completions")]
    return additive_by_segment(ext, sums, keys=["value"]).withColumnRenamed("value", name)


def external_top_companies(counts: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Companies by external enrollments, with completions; ``''`` is a company."""
    per = _external_by(counts, "company_enriched", "company")
    ranked = top_k(per, ["segment"], [F.desc("enrollments"), F.asc("company")], config.top_companies_ext)
    return ranked.select("segment", "rank", "company", "enrollments", "completions")


def branch_distribution(counts: DataFrame) -> DataFrame:
    """External enrollments per branch, every branch, largest first."""
    ranked = top_k(_external_by(counts, "branch", "branch"), ["segment"], [F.desc("enrollments"), F.asc("branch")], None)
    return ranked.select("segment", "rank", "branch", "enrollments")


def _top_courses_sql(where: str, k: int) -> str:
    return with_cleaned(f"""
SELECT segment, CAST(rank AS BIGINT) AS rank, course, completions FROM (
  SELECT segment, course, count(*) AS completions,
         row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, course ASC) AS rank
  FROM seg WHERE status = 'Completed' AND course IS NOT NULL AND {where}
  GROUP BY segment, course) t
WHERE rank <= {k}
""")


EXTERNAL_TOP_COURSES_SQL = _top_courses_sql("NOT is_internal", DEFAULT_CONFIG.top_courses_ext)
INTERNAL_TOP_COURSES_SQL = _top_courses_sql("is_internal", DEFAULT_CONFIG.top_courses_int)
OVERALL_TOP_COURSES_SQL = _top_courses_sql("true", DEFAULT_CONFIG.top_courses_all)

EXTERNAL_TOP_COMPANIES_SQL = with_cleaned(f"""
SELECT segment, CAST(rank AS BIGINT) AS rank, company, enrollments, completions FROM (
  SELECT segment, company_enriched AS company, count(*) AS enrollments,
         count(*) FILTER (WHERE status = 'Completed') AS completions,
         row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, company_enriched ASC) AS rank
  FROM seg WHERE NOT is_internal
  GROUP BY segment, company_enriched) t
WHERE rank <= {DEFAULT_CONFIG.top_companies_ext}
""")

BRANCH_DISTRIBUTION_SQL = with_cleaned("""
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, branch ASC) AS BIGINT) AS rank,
       branch, count(*) AS enrollments
FROM seg WHERE NOT is_internal
GROUP BY segment, branch
""")
