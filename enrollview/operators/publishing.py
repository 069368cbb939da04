"""An enrollment table fit for publishing: pseudonyms, and no detail that singles out a few learners."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions.dates import month_start
from enrollview.functions.rules import Rule
from enrollview.operators.cleaning import with_title_group
from enrollview.session import stored

#: Fewest learners who may share the details shown of them.
MIN_LEARNERS = 5
#: Details of a learner. The last one that is still shown is hidden first.
DETAILS = ("company", "role", "branch")


def _hide_rare_details(learners: DataFrame, min_learners: int) -> DataFrame:
    """Null details, from the last to the first, of learners who share them with too few others in the same state."""
    learners = learners.withColumn("shown", F.lit(len(DETAILS)))
    for n in range(len(DETAILS), -1, -1):
        here = F.col("shown") == n
        keys = list(DETAILS[:n])
        sizes = learners.filter(here).groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") < min_learners)
        if keys:
            rare = stored(sizes.select(*keys, F.lit(True).alias("rare")), "rare-details")
            marked = learners.join(rare, keys, "left")
            learners = stored(marked.withColumn("shown", F.when(here & F.col("rare"), n - 1).otherwise(F.col("shown"))).drop("rare"), "shown-details")
        elif not sizes.isEmpty():
            learners = learners.filter(~here)
    return learners.select("username", *[F.when(F.col("shown") > i, F.col(d)).alias(d) for i, d in enumerate(DETAILS)])


def shareable_enrollments(
    clean: DataFrame, title_rules: tuple[Rule, ...], secret: str | None = None, min_learners: int = MIN_LEARNERS, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rows of all learners who can be shown: learner, company, role, branch, course, status, month.

    Company, role and branch are those of a learner's first row. At least
    ``min_learners`` share each combination shown: otherwise the branch is
    hidden, then the role, then the company, and too few learners without any
    detail are left out. Rows without username are left out.

    ``learner`` is a hash of the username and ``secret``. Without that, a fresh one
    is drawn and forgotten, so pseudonyms of two runs can't be matched. A secret
    is part of the query plan: keep event logs of this job private.
    """
    secret = secret or secrets.token_hex(32)
    rows = clean.filter("username IS NOT NULL")
    first = F.min(F.struct("row_id", "company_enriched", "job_title", "branch")).alias("first")
    learners = rows.groupBy("username").agg(first).select("username", F.col("first.company_enriched").alias("company"), "first.job_title", "first.branch")
    learners = stored(with_title_group(learners, "job_title", title_rules, config, "role").drop("job_title"), "learner-details")
    pseudonym = F.sha2(F.concat(F.lit(secret), F.col("username"), F.lit(secret)), 256).alias("learner")
    shown = stored(_hide_rare_details(learners, min_learners).select("username", pseudonym, *DETAILS), "shown-learners")
    rows = rows.select("username", "course", "status", month_start("enrollment_date").alias("month"))
    return rows.join(shown, "username").select("learner", *DETAILS, "course", "status", "month")
