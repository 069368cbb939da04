"""Learners active in each month, as seen in the current export and all archived ones.

An export shows only a learner's latest access, so earlier months are found in
earlier exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions.dates import month_start, parse_trimmed_timestamp
from enrollview.functions.text import null_missing_columns, strip

#: Texts that show a learner at work. Enrollment dates don't: administrators enroll learners in bulk.
ACTIVITY_COLUMNS = ("user_last_access", "completion_date", "course_last_access")


def activity_months(raw: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (username, month) in which a raw row shows activity."""
    known = null_missing_columns(raw.select("username", *ACTIVITY_COLUMNS), ["username", *ACTIVITY_COLUMNS], config.missing_tokens)
    texts = known.filter("username IS NOT NULL").select("username", F.explode(F.array(*ACTIVITY_COLUMNS)).alias("text"))
    trimmed = texts.filter("text IS NOT NULL").select("username", strip("text").alias("text")).distinct()
    months = trimmed.select("username", month_start(parse_trimmed_timestamp(F.col("text"))).alias("month"))
    return months.filter("month IS NOT NULL").distinct()


def active_learners(months: DataFrame) -> DataFrame:
    """Per month: active learners, and of these the new, the kept and the returned ones.

    ``months`` are the distinct months of each learner. A learner is new in the
    first of them, kept if active in the month just before, else returned.
    """
    before = F.lag("month").over(Window.partitionBy("username").orderBy("month"))
    seen = months.select("month", before.alias("before"))
    kept = F.col("before") == F.add_months("month", -1)
    return seen.groupBy("month").agg(
        F.count("*").alias("active"),
        F.count_if(F.col("before").isNull()).alias("new"),
        F.count_if(kept).alias("kept"),
        F.count_if(~kept).alias("returned"),
    )
