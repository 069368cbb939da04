"""Course recommendations: what learners with the same completed courses went on to complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollview.functions.sqltext import with_cleaned
from enrollview.session import stored

MIN_COMPLETERS = 15
MOST_COURSES = 10


def _numbered_courses(rows: DataFrame) -> DataFrame:
    """Every course with a number: course, number. Numbers sort as the courses' texts do."""
    courses = rows.select("course").distinct().orderBy("course")
    return stored(courses.withColumn("number", F.monotonically_increasing_id()), "numbered-courses")


def _companions(learners: DataFrame, min_completers: int) -> DataFrame:
    """For each course, the others that its completers also completed, by falling share: because, others."""
    pairs = learners.select(F.explode("done").alias("because"), "done").select("because", F.explode("done").alias("course"))
    both = stored(pairs.groupBy("because", "course").agg(F.count("*").alias("n")), "course-pairs")
    all_ = both.filter("because = course").select("because", F.col("n").alias("completers")).filter(F.col("completers") >= min_completers)
    shares = both.filter("because != course").join(all_, "because").select("because", (-F.col("n") / F.col("completers")).alias("less"), "course")
    return shares.groupBy("because").agg(F.sort_array(F.collect_list(F.struct("less", "course"))).alias("others"))


def _first_of_each_course(offers: Column, most: int) -> Column:
    """The first ``most`` of sorted offers, of each course only the first."""

    def add(kept: Column, offer: Column) -> Column:
        full_or_known = (F.size(kept) >= most) | F.exists(kept, lambda k: k["course"] == offer["course"])
        return F.when(full_or_known, kept).otherwise(F.array_append(kept, offer))

    return F.aggregate(offers, F.slice(offers, 1, 0), add)


def course_recommendations(clean: DataFrame, min_completers: int = MIN_COMPLETERS, most: int = MOST_COURSES) -> DataFrame:
    """Up to ``most`` courses per learner: username, rank, course, score, because.

    The score of a course that a learner hasn't taken is the greatest share, over
    the courses ``because`` that they completed, of its completers who completed
    both. Courses with fewer than ``min_completers`` don't recommend others.
    Equal scores rank by course; of equally good reasons the first is named.

    Pairs are formed within one learner's completed courses, so their number is
    bounded by the catalogue. Of each completed course, a learner needs only the
    first ``most`` companions that they haven't taken. These are picked where the
    companions are joined, so that no row carries all companions of a course
    through a shuffle; courses go by their numbers until the end.
    """
    rows = clean.filter("username IS NOT NULL AND course IS NOT NULL").select("username", "course", "status")
    courses = _numbered_courses(rows)
    completed = F.when(F.col("status") == "Completed", F.col("number"))
    learners = rows.join(courses, "course").groupBy("username").agg(F.collect_set("number").alias("taken"), F.collect_set(completed).alias("done"))
    learners = stored(learners.filter(F.size("done") > 0), "learner-courses")
    companions = stored(_companions(learners, min_completers), "course-companions")

    reasons = learners.select("username", "taken", F.explode("done").alias("because")).join(companions, "because")
    nearest = F.slice("others", F.lit(1), F.size("taken") + most)
    fresh = F.slice(F.filter(nearest, lambda o: ~F.array_contains("taken", o["course"])), 1, most)
    offers = reasons.select("username", F.transform(fresh, lambda o: F.struct(o["less"], o["course"], "because")).alias("offers"))
    sorted_ = offers.groupBy("username").agg(F.sort_array(F.flatten(F.collect_list("offers"))).alias("offers"))
    ranked = sorted_.select("username", F.posexplode(_first_of_each_course(F.col("offers"), most)).alias("place", "best"))

    course = courses.select(F.col("number").alias("best_course"), "course")
    because = courses.select(F.col("number").alias("best_because"), F.col("course").alias("because"))
    found = ranked.select("username", (F.col("place") + 1).cast("bigint").alias("rank"), (-F.col("best.less")).alias("score"), F.col("best.course").alias("best_course"), F.col("best.because").alias("best_because"))
    return found.join(course, "best_course").join(because, "best_because").select("username", "rank", "course", "score", "because")


COURSE_RECOMMENDATIONS_SQL = with_cleaned(f""",
taken AS (SELECT username, course, bool_or(status = 'Completed') AS done FROM cleaned
          WHERE username IS NOT NULL AND course IS NOT NULL GROUP BY username, course),
done AS (SELECT username, course FROM taken WHERE done),
completers AS (SELECT course AS because, count(*) AS n FROM done GROUP BY course HAVING count(*) >= {MIN_COMPLETERS}),
shares AS (SELECT because, y.course, count(*) / any_value(n) AS share
           FROM completers JOIN done x ON x.course = because JOIN done y ON y.username = x.username AND y.course <> because
           GROUP BY because, y.course),
offers AS (SELECT mine.username, s.course, share AS score, because,
             row_number() OVER (PARTITION BY mine.username, s.course ORDER BY share DESC, because) AS reason
           FROM done mine JOIN shares s ON s.because = mine.course
           WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.username = mine.username AND t.course = s.course)),
ranked AS (SELECT username, row_number() OVER (PARTITION BY username ORDER BY score DESC, course) AS rank, course, score, because
           FROM offers WHERE reason = 1)
SELECT * FROM ranked WHERE rank <= {MOST_COURSES}
""")
