"""Completion cohorts: how many of a month's enrollments get completed, and after how many months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollview.functions.dates import month_start
from enrollview.functions.numbers import pct, round_decimal
from enrollview.functions.sqltext import CLEANED_ROWS_SQL, pct_sql, py_round_sql

COHORT = ("audience", "month")


def _months(c: str) -> Column:
    return F.year(c) * 12 + F.month(c)


def completion_cohorts(rows: DataFrame) -> DataFrame:
    """Completions of each audience and enrollment month by their age in months.

    ``age`` is null for completions without a date or dated before the
    enrollment month; every cohort has a row for age 0. ``rate`` is the share
    of the cohort completed up to that age, in percent.
    """
    age = _months("completion_date") - _months("enrollment_date")
    done = F.col("status") == "Completed"
    counts = (
        rows.filter(F.col("enrollment_date").isNotNull())
        .select(
            F.when(F.col("is_internal"), "internal").otherwise("external").alias("audience"),
            month_start("enrollment_date").alias("month"),
            F.when(~done, 0).when(age >= 0, age).alias("age"),
            done.alias("done"),
        )
        .groupBy(*COHORT, "age")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("done").alias("completed"))
    )
    # The counts are few. Each also adds nothing to age 0, so that every cohort has that age.
    cells = F.array(F.struct("age", "rows", "completed"), F.struct(F.lit(0).alias("age"), F.lit(0).alias("rows"), F.lit(0).alias("completed")))
    ages = counts.select(*COHORT, F.inline(cells)).groupBy(*COHORT, "age").agg(F.sum("rows").alias("rows"), F.sum("completed").alias("completed"))
    cohort = Window.partitionBy(*COHORT)
    so_far = cohort.orderBy(F.col("age").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = ages.select(*COHORT, "age", F.sum("rows").over(cohort).alias("size"), "completed", F.sum("completed").over(so_far).alias("_so_far"))
    rate = F.when(F.col("age").isNotNull(), round_decimal(pct(F.col("_so_far"), F.col("size")), 1))
    return sized.select(*COHORT, "age", "size", "completed", rate.alias("rate"))


_AGE_SQL = "date_diff('month', enrollment_date, completion_date)"

COMPLETION_COHORTS_SQL = f"""
WITH e AS (
  SELECT CASE WHEN is_internal THEN 'internal' ELSE 'external' END AS audience,
    CAST(date_trunc('month', enrollment_date) AS DATE) AS month, status = 'Completed' AS done,
    CASE WHEN {_AGE_SQL} >= 0 THEN {_AGE_SQL} END AS age
  FROM ({CLEANED_ROWS_SQL}) AS c WHERE enrollment_date IS NOT NULL),
sizes AS (SELECT audience, month, count(*) AS size FROM e GROUP BY ALL),
ages AS (SELECT DISTINCT audience, month, age FROM e WHERE done UNION SELECT audience, month, 0 FROM sizes)
SELECT a.audience, a.month, CAST(a.age AS INTEGER) AS age, s.size,
  (SELECT count(*) FROM e WHERE e.done AND e.audience = a.audience AND e.month = a.month AND e.age IS NOT DISTINCT FROM a.age) AS completed,
  CASE WHEN a.age IS NOT NULL THEN {py_round_sql(pct_sql(
      "(SELECT count(*) FROM e WHERE e.done AND e.audience = a.audience AND e.month = a.month AND e.age <= a.age)", "s.size"), 1)} END AS rate
FROM ages a JOIN sizes s ON s.audience = a.audience AND s.month = a.month
"""
