"""How likely an enrollment is to be completed, from what is known when it is made."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollview.functions.dates import month_start
from enrollview.session import stored

#: Texts that describe an enrollment when it is made; each value has its own weight.
KNOWN_AT_ENROLLMENT = ("course", "company", "branch", "title", "audience", "day", "month", "course_year")
#: Weights of the model. Rare values may share one.
N_WEIGHTS = 1 << 14
#: One learner in so many is left out of training.
HELD_OUT_SHARE = 10
#: Keeps probabilities off 0 and 1.
MARGIN = 1e-6


def _described(clean: DataFrame) -> DataFrame:
    """One row per enrollment row number with its texts; copies of a row count once."""
    month = month_start("enrollment_date")
    return clean.dropDuplicates(["row_id"]).select(
        "row_id",
        (F.col("status") == "Completed").alias("completed"),
        (F.col("username").isNotNull() & (F.pmod(F.xxhash64("username"), F.lit(HELD_OUT_SHARE)) == 0)).alias("held_out"),
        F.coalesce("course", F.lit("")).alias("course"),
        F.col("company_enriched").alias("company"),
        "branch",
        F.lower("job_title").alias("title"),
        F.col("is_internal").cast("string").alias("audience"),
        F.coalesce(F.to_date("enrollment_date").cast("string"), F.lit("")).alias("day"),
        F.coalesce(month.cast("string"), F.lit("")).alias("month"),
        F.concat_ws("|", "course", F.year("enrollment_date")).alias("course_year"),
    )


def completion_outlook(clean: DataFrame) -> DataFrame:
    """One row per row number: row_no, completed, probability, held_out.

    A logistic regression over the texts that are known at enrollment: course,
    company, branch, job title, audience and date. Progress, scores, accesses and
    the status itself are not used. It learns from nine in ten learners, picked by
    a hash of the username; ``held_out`` marks the rows of the others. Rows without
    username are never held out. If nothing was completed, or everything, there is
    nothing to tell apart, and the probability is the share.
    """
    hasher = FeatureHasher(inputCols=list(KNOWN_AT_ENROLLMENT), outputCol="features", numFeatures=N_WEIGHTS)
    rows = stored(_described(clean), "described-enrollments")
    hashed = hasher.transform(rows).withColumn("label", F.col("completed").cast("double"))
    learned = hashed.filter("NOT held_out").select("features", "label")
    outcomes = learned.agg(F.avg("label").alias("share")).first()["share"]
    if outcomes in (None, 0.0, 1.0):
        probability = F.lit(0.5 if outcomes is None else outcomes)
    else:
        model = LogisticRegression(maxIter=40, regParam=1e-3, standardization=False).fit(learned)
        hashed, probability = model.transform(hashed), vector_to_array("probability")[1]
    bounded = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), probability))
    return hashed.select(F.col("row_id").alias("row_no"), "completed", bounded.alias("probability"), "held_out")
