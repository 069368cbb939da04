"""Company leaderboards over look-back windows.

Company rows are external rows with a non-empty company. Windows (``all``,
``last24`` = 730 days, ``last90`` = 90 days) are anchored at the latest
enrollment of the whole table, a scalar subquery evaluated once. Rows are
grouped once by company and learner, with one conditional count per window,
then by company, so no row is copied and a company holding a large share of
learners is spread over many tasks. Every leaderboard, total and insight is
derived from that one per-company aggregate.

Rates and intensities here round half to even after scaling; the window
totals and the concentration share round like decimal formatting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions.dates import DAY_ISO, ts_literal
from enrollview.functions.numbers import pct, ratio, round_decimal, round_half_even
from enrollview.functions.text import strip
from enrollview.operators.ranking import top_k
from enrollview.operators.nesting import one_row_per_key
from enrollview.operators.segments import in_trailing_window, latest_enrollment
from enrollview.session import materialize


def completed() -> Column:
    return F.col("status") == "Completed"


# Theta sketches keep this many (as a power of 2) hashed usernames of each
# company. Counts up to that number are exact; larger ones err by about 1.6%.
SKETCH_LG_K = 12


def company_rows(clean: DataFrame) -> DataFrame:
    return clean.filter(~F.col("is_internal") & (strip(F.col("company_enriched")) != ""))


def window_frame(spark, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The look-back windows with their display order (a literal dimension)."""
    return spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("window"), F.lit(i).alias("window_order")) for i, (n, _) in enumerate(config.windows)]))
    )


def _windowed(clean: DataFrame, config: ReportConfig) -> DataFrame:
    """Company rows with one boolean column ``in0``, ``in1``, ... per look-back window."""
    inside = [in_trailing_window(F.col("latest"), days).alias(f"in{i}") for i, (_, days) in enumerate(config.windows)]
    rows = company_rows(clean).withColumn("latest", latest_enrollment(clean))
    return rows.select(F.col("company_enriched").alias("company"), "username", completed().alias("done"), *inside)


def _window_rows(per_company: DataFrame, measures: list[str], config: ReportConfig) -> DataFrame:
    """One row per company and window it has rows in, from columns ``<measure><window number>``."""
    cells = [
        F.struct(F.lit(name).alias("window"), *[F.col(f"{m}{i}").alias(m) for m in measures])
        for i, (name, _) in enumerate(config.windows)
    ]
    return per_company.select("company", F.inline(F.array(*cells))).filter(F.col("enroll") > 0)


def _rate(complete: Column, enroll: Column) -> Column:
    return round_half_even(pct(complete, F.greatest(enroll, F.lit(1))), 1)


def company_metrics(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per window and company: learners, enrollments, completions, rate, intensity."""
    n = range(len(config.windows))
    per_learner = _windowed(clean, config).groupBy("company", "username").agg(
        *[F.count_if(f"in{i}").alias(f"enroll{i}") for i in n],
        *[F.count_if(F.col(f"in{i}") & F.col("done")).alias(f"complete{i}") for i in n],
    )
    per_company = per_learner.groupBy("company").agg(
        *[F.count_if(F.col("username").isNotNull() & (F.col(f"enroll{i}") > 0)).alias(f"users{i}") for i in n],
        *[F.sum(f"{m}{i}").alias(f"{m}{i}") for m in ("enroll", "complete") for i in n],
    )
    agg = _window_rows(per_company, ["users", "enroll", "complete"], config)
    return agg.select(
        "window",
        "company",
        F.col("users").cast("bigint").alias("users"),
        F.col("enroll").cast("bigint").alias("enroll"),
        F.col("complete").cast("bigint").alias("complete"),
        _rate(F.col("complete"), F.col("enroll")).alias("rate"),
        round_half_even(ratio(F.col("enroll"), F.greatest(F.col("users"), F.lit(1))), 1).alias("intens"),
    )


def company_totals(metrics: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Companies, summed learners, enrollments, completions and rate per window.

    ``total_users`` sums per-company learner counts, so a learner under two
    companies counts twice.
    """
    agg = metrics.groupBy("window").agg(
        F.count(F.lit(1)).alias("n_cos"),
        F.sum("users").alias("total_users"),
        F.sum("enroll").alias("total_enroll"),
        F.sum("complete").alias("total_complete"),
    )
    out = window_frame(metrics.sparkSession, config).join(agg, "window", "left").fillna(
        0, subset=["n_cos", "total_users", "total_enroll", "total_complete"]
    )
    return out.orderBy("window_order").select(
        "window",
        F.col("n_cos").cast("bigint").alias("n_cos"),
        F.col("total_users").cast("bigint").alias("total_users"),
        F.col("total_enroll").cast("bigint").alias("total_enroll"),
        F.col("total_complete").cast("bigint").alias("total_complete"),
        round_decimal(pct(F.col("total_complete"), F.col("total_enroll")), 1).alias("rate"),
    )


def _board(metrics: DataFrame, measure: str, config: ReportConfig, where: Column | None = None) -> DataFrame:
    m = metrics if where is None else metrics.filter(where)
    return top_k(m, ["window"], [F.desc(measure), F.asc("company")], config.leaderboard_size)


def companies_by_users(metrics: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return _board(metrics, "users", config).select("window", "rank", "company", "users", "rate")


def companies_by_volume(metrics: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return _board(metrics, "enroll", config).select("window", "rank", "company", "enroll", "complete", "users")


def companies_by_rate(metrics: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    board = _board(metrics, "rate", config, F.col("enroll") >= config.rate_min_enrollments)
    return board.select("window", "rank", "company", "rate", "enroll")


def companies_by_intensity(metrics: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    board = _board(metrics, "intens", config, F.col("users") >= config.intensity_min_users)
    return board.select("window", "rank", "company", "intens", "users")


def recent_companies(clean: DataFrame, metrics: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top companies by learners over the last 90 days, listed under each window.

    The list ignores the window; it is repeated for every window that has
    company rows at all.
    """
    latest = latest_enrollment(clean)
    cutoff = F.coalesce(latest - F.make_dt_interval(F.lit(config.recent_days)), ts_literal(config.recent_fallback_cutoff))
    recent = company_rows(clean).filter(F.col("enrollment_date") >= cutoff)
    agg = recent.groupBy(F.col("company_enriched").alias("company")).agg(
        F.count_distinct("username").alias("users"),
        F.count(F.lit(1)).alias("enroll"),
        F.count_if(completed()).alias("complete"),
        F.max("enrollment_date").alias("last"),
    )
    board = top_k(agg, [], [F.desc("users"), F.asc("company")], config.leaderboard_size)
    listed = board.select(
        F.explode(F.array(*[F.lit(n) for n, _ in config.windows])).alias("window"),
        "rank",
        "company",
        F.col("users").cast("bigint").alias("users"),
        F.date_format("last", DAY_ISO).alias("last_day"),
        _rate(F.col("complete"), F.col("enroll")).alias("rate"),
    )
    return listed.join(metrics.select("window").distinct(), "window", "left_semi")


def top5_concentration(metrics: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of a window's enrollments held by its largest companies."""
    n = config.concentration_top
    top = top_k(metrics, ["window"], [F.desc("enroll"), F.asc("company")], n).groupBy("window").agg(
        F.sum("enroll").alias("top5_enroll")
    )
    tot = metrics.groupBy("window").agg(F.sum("enroll").alias("total_enroll"), F.count(F.lit(1)).alias("n_cos"))
    out = tot.filter(F.col("n_cos") >= n).join(top, "window")
    return out.select(
        "window",
        F.col("top5_enroll").cast("bigint").alias("top5_enroll"),
        F.col("total_enroll").cast("bigint").alias("total_enroll"),
        round_decimal(pct(F.col("top5_enroll"), F.col("total_enroll")), 1).alias("share"),
    )


def _count_text(c: Column) -> Column:
    return F.format_number(c, 0)


def company_insights(metrics: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Up to four headline facts per window, each with a plain-text sentence."""
    users = _board(metrics, "users", config).filter(F.col("rank") == 1)
    rate = _board(metrics, "rate", config, F.col("enroll") >= config.rate_min_enrollments).filter(F.col("rank") == 1)
    intens = _board(metrics, "intens", config, F.col("users") >= config.intensity_min_users).filter(F.col("rank") == 1)
    share = top5_concentration(metrics, config)
    parts = [
        users.select(
            "window",
            F.lit(1).alias("ord"),
            F.lit("users_leader").alias("kind"),
            F.col("company").alias("subject"),
            F.col("users").cast("double").alias("value"),
            F.col("enroll").cast("double").alias("value2"),
            F.concat(
                F.col("company"), F.lit(" has the most learners: "), _count_text(F.col("users")),
                F.lit(" learners with "), _count_text(F.col("enroll")), F.lit(" enrollments."),
            ).alias("sentence"),
        ),
        rate.select(
            "window",
            F.lit(2).alias("ord"),
            F.lit("rate_leader").alias("kind"),
            F.col("company").alias("subject"),
            F.col("rate").alias("value"),
            F.col("enroll").cast("double").alias("value2"),
            F.concat(
                F.col("company"), F.lit(" has the highest completion rate: "), F.format_string("%.1f", F.col("rate")),
                F.lit("% over "), _count_text(F.col("enroll")), F.lit(" enrollments."),
            ).alias("sentence"),
        ),
        share.select(
            "window",
            F.lit(3).alias("ord"),
            F.lit("top5_share").alias("kind"),
            F.lit(None).cast("string").alias("subject"),
            F.col("share").alias("value"),
            F.lit(None).cast("double").alias("value2"),
            F.concat(
                F.lit(f"The {config.concentration_top} largest companies hold "), F.format_string("%.1f", F.col("share")),
                F.lit("% of company enrollments."),
            ).alias("sentence"),
        ),
        intens.select(
            "window",
            F.lit(4).alias("ord"),
            F.lit("intensity_leader").alias("kind"),
            F.col("company").alias("subject"),
            F.col("intens").alias("value"),
            F.lit(None).cast("double").alias("value2"),
            F.concat(
                F.col("company"), F.lit(" has the most enrollments per learner: "), F.format_string("%.1f", F.col("intens")),
                F.lit("."),
            ).alias("sentence"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ord", F.col("ord").cast("int"))


def company_windows(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole company view, one row per window, rankings as sorted arrays.

    The per-company aggregate feeds a dozen rankings and totals, so it is
    computed once (a job runs here) and stored in the checkpoint folder.
    """
    metrics = materialize(company_metrics(clean, config))
    records = {"totals": company_totals(metrics, config), "top5": top5_concentration(metrics, config).select("window", "share")}
    lists = {
        "by_users": (companies_by_users(metrics, config), ["rank", "company", "users", "rate"]),
        "by_vol": (companies_by_volume(metrics, config), ["rank", "company", "enroll", "complete", "users"]),
        "by_rate": (companies_by_rate(metrics, config), ["rank", "company", "rate", "enroll"]),
        "by_intensity": (companies_by_intensity(metrics, config), ["rank", "company", "intens", "users"]),
        "recent": (recent_companies(clean, metrics, config), ["rank", "company", "users", "last_day", "rate"]),
        "insights": (company_insights(metrics, config), ["ord", "kind", "subject", "value", "value2", "sentence"]),
    }
    totals = [f"totals.{c}" for c in ("n_cos", "total_users", "total_enroll", "total_complete", "rate")]
    return one_row_per_key("window", records, lists).select("window", *totals, F.col("top5.share").alias("top5_share"), *lists)


def approx_company_users(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct learners per window and company, exact up to 4,096 and estimated beyond.

    Learners are counted with mergeable sketches, which combine map-side and
    need no shuffle of usernames.
    """
    n = range(len(config.windows))
    per_company = _windowed(clean, config).groupBy("company").agg(
        *[F.theta_sketch_estimate(F.theta_sketch_agg(F.when(F.col(f"in{i}"), F.col("username")), SKETCH_LG_K)).alias(f"users_est{i}") for i in n],
        *[F.count_if(f"in{i}").alias(f"enroll{i}") for i in n],
    )
    counts = _window_rows(per_company, ["users_est", "enroll"], config)
    return counts.select("window", "company", F.coalesce(F.col("users_est"), F.lit(0)).cast("double").alias("users_est"), F.col("enroll").cast("bigint").alias("enroll"))


_COMPANY_CTES = f""",
co_rows AS (SELECT * FROM cleaned WHERE NOT is_internal AND {{strip_company}} <> ''),
mx AS (SELECT max(enrollment_date) AS m FROM cleaned),
win AS (
  SELECT 'all' AS "window", co_rows.* FROM co_rows
  UNION ALL SELECT 'last24' AS "window", co_rows.* FROM co_rows, mx
    WHERE mx.m IS NULL OR co_rows.enrollment_date >= mx.m - INTERVAL 730 DAY
  UNION ALL SELECT 'last90' AS "window", co_rows.* FROM co_rows, mx
    WHERE mx.m IS NULL OR co_rows.enrollment_date >= mx.m - INTERVAL 90 DAY
),
metrics AS (
  SELECT "window", company, users, enroll, complete,
    {{rate}} AS rate,
    {{intens}} AS intens
  FROM (SELECT "window", company_enriched AS company, count(DISTINCT username) AS users, count(*) AS enroll,
          count(*) FILTER (WHERE status = 'Completed') AS complete
        FROM win GROUP BY "window", company_enriched) g
),
windows("window", window_order) AS (VALUES ('all', 0), ('last24', 1), ('last90', 2))
"""


def _company_sql(body: str) -> str:
    from enrollview.functions.sqltext import even_round_sql, strip_sql, with_cleaned

    ctes = _COMPANY_CTES.format(
        strip_company=strip_sql("company_enriched"),
        rate=even_round_sql("CAST(complete AS DOUBLE) / greatest(enroll, 1) * 100", 1),
        intens=even_round_sql("CAST(enroll AS DOUBLE) / greatest(users, 1)", 1),
    )
    return with_cleaned(ctes + body)


def _board_sql(measure: str, where: str, columns: str) -> str:
    return _company_sql(f"""
SELECT "window", rank, {columns} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY "window" ORDER BY {measure} DESC, company ASC) AS BIGINT) AS rank
  FROM metrics WHERE {where}) t
WHERE rank <= {DEFAULT_CONFIG.leaderboard_size}
""")


COMPANY_METRICS_SQL = _company_sql('SELECT "window", company, users, enroll, complete, rate, intens FROM metrics')

COMPANY_TOTALS_SQL = _company_sql("""
SELECT w."window", coalesce(t.n_cos, 0) AS n_cos, coalesce(t.total_users, 0) AS total_users,
  coalesce(t.total_enroll, 0) AS total_enroll, coalesce(t.total_complete, 0) AS total_complete,
  coalesce(CAST(printf('%.1f', CASE WHEN t.total_enroll > 0 THEN CAST(t.total_complete AS DOUBLE) / t.total_enroll * 100 END) AS DOUBLE), 0.0) AS rate
FROM windows w LEFT JOIN (
  SELECT "window", count(*) AS n_cos, CAST(sum(users) AS BIGINT) AS total_users,
    CAST(sum(enroll) AS BIGINT) AS total_enroll, CAST(sum(complete) AS BIGINT) AS total_complete
  FROM metrics GROUP BY "window") t ON w."window" = t."window"
""")

COMPANIES_BY_USERS_SQL = _board_sql("users", "true", "company, users, rate")
COMPANIES_BY_VOLUME_SQL = _board_sql("enroll", "true", "company, enroll, complete, users")
COMPANIES_BY_RATE_SQL = _board_sql("rate", f"enroll >= {DEFAULT_CONFIG.rate_min_enrollments}", "company, rate, enroll")
COMPANIES_BY_INTENSITY_SQL = _board_sql("intens", f"users >= {DEFAULT_CONFIG.intensity_min_users}", "company, intens, users")

TOP5_CONCENTRATION_SQL = _company_sql(f"""
SELECT "window", CAST(sum(enroll) FILTER (WHERE rn <= {DEFAULT_CONFIG.concentration_top}) AS BIGINT) AS top5_enroll,
  CAST(sum(enroll) AS BIGINT) AS total_enroll,
  coalesce(CAST(printf('%.1f', CAST(sum(enroll) FILTER (WHERE rn <= {DEFAULT_CONFIG.concentration_top}) AS DOUBLE)
    / sum(enroll) * 100) AS DOUBLE), 0.0) AS share
FROM (SELECT *, row_number() OVER (PARTITION BY "window" ORDER BY enroll DESC, company) AS rn FROM metrics) t
GROUP BY "window" HAVING count(*) >= {DEFAULT_CONFIG.concentration_top}
""")

RECENT_COMPANIES_SQL = _company_sql("""
, recent AS (
  SELECT company_enriched AS company, count(DISTINCT username) AS users, count(*) AS enroll,
    count(*) FILTER (WHERE status = 'Completed') AS complete, max(enrollment_date) AS last
  FROM co_rows, mx
  WHERE co_rows.enrollment_date >= coalesce(mx.m - INTERVAL 90 DAY, TIMESTAMP '2000-01-01 00:00:00')
  GROUP BY company_enriched
), board AS (
  SELECT CAST(row_number() OVER (ORDER BY users DESC, company ASC) AS BIGINT) AS rank, company, users,
    strftime(last, '%Y-%m-%d') AS last_day,
    coalesce(round_even(CAST(complete AS DOUBLE) / greatest(enroll, 1) * 100 * 10, 0) / 10, 0.0) AS rate
  FROM recent ORDER BY rank LIMIT 10
)
SELECT w."window", b.rank, b.company, b.users, b.last_day, b.rate
FROM windows w JOIN board b ON true
WHERE w."window" IN (SELECT DISTINCT "window" FROM metrics)
""".replace("SELECT company_enriched", "SELECT company_enriched", 1))
