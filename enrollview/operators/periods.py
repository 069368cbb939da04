"""Current-versus-prior period counts (week, month, year) per segment.

With ``d`` the reporting day and ``m`` the first of its month, the half-open
ranges are::

    wow  current [d-6, d+1)            prior [d-13, d-6)
    mom  current [m, d+1)              prior [m - 1 month, m)
    yoy  current [m - 1 year, d+1)     prior [m - 2 years, m - 1 year)

Ranges follow the reporting day, not the data. The six ranges are literal
bounds, so every count is a conditional count inside the one aggregation of
the rows by learner (no range join); logins read the learners' latest access.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions.dates import DAY_DISPLAY, DAY_SHORT, MONTH_LABEL, MONTH_LONG_LABEL
from enrollview.functions.sqltext import quote, with_cleaned
from enrollview.operators.segments import additive_by_segment, all_segments, fan_out, segment_frame

DASH = " – "
NO_LOGIN = "—"


def _as_of(config: ReportConfig) -> Column:
    return F.lit(config.as_of).cast("date") if config.as_of is not None else F.current_date()


def period_windows(config: ReportConfig = DEFAULT_CONFIG) -> list[tuple[str, str, Column, Column, Column]]:
    """(period, side, start date, end date, label) for the six ranges of the reporting day."""
    return _ranges(_as_of(config))


def period_windows_by_day(days: DataFrame) -> DataFrame:
    """The six ranges of every distinct ``as_of`` day: as_of, period, side, start, end, label. Null days have none."""
    names = ("period", "side", "start", "end", "label")
    ranges = [F.struct(*[(F.lit(x) if isinstance(x, str) else x).alias(n) for n, x in zip(names, r)]) for r in _ranges(F.col("as_of"))]
    days = days.filter("as_of IS NOT NULL").select("as_of").distinct()
    return days.select("as_of", F.inline(F.array(*ranges)))


def _ranges(d: Column) -> list[tuple[str, str, Column, Column, Column]]:
    m = F.trunc(d, "month")
    y1 = F.add_months(m, -12)
    y2 = F.add_months(m, -24)
    p1 = F.add_months(m, -1)

    def span(a: Column, b: Column, fmt: str) -> Column:
        return F.concat(F.date_format(a, fmt), F.lit(DASH), F.date_format(b, fmt))

    return [
        ("wow", "current", F.date_sub(d, 6), F.date_add(d, 1), span(F.date_sub(d, 6), d, DAY_SHORT)),
        ("wow", "prior", F.date_sub(d, 13), F.date_sub(d, 6), span(F.date_sub(d, 13), F.date_sub(d, 7), DAY_SHORT)),
        ("mom", "current", m, F.date_add(d, 1), F.date_format(d, MONTH_LONG_LABEL)),
        ("mom", "prior", p1, m, F.date_format(p1, MONTH_LONG_LABEL)),
        ("yoy", "current", y1, F.date_add(d, 1), span(y1, d, MONTH_LABEL)),
        ("yoy", "prior", y2, y1, span(y2, F.date_sub(y1, 1), MONTH_LABEL)),
    ]


def _within(c: Column, start: Column, end: Column) -> Column:
    return (c >= start.cast("timestamp_ntz")) & (c < end.cast("timestamp_ntz"))


def period_measures(config: ReportConfig = DEFAULT_CONFIG) -> list[Column]:
    """Enrollments (``e0`` to ``e5``) and completions (``c0`` to ``c5``) in the six ranges, as measures of learner facts."""
    out = []
    for i, (_, _, start, end, _) in enumerate(period_windows(config)):
        out.append(F.count_if(_within(F.col("enrollment_date"), start, end)).alias(f"e{i}"))
        out.append(F.count_if((F.col("status") == "Completed") & _within(F.col("completion_date"), start, end)).alias(f"c{i}"))
    return out


def _period_counts(learners: DataFrame, config: ReportConfig) -> DataFrame:
    specs = period_windows(config)
    sums = [F.sum(f"{kind}{i}").alias(f"{kind}{i}") for kind in "ec" for i in range(len(specs))]
    logins = [
        F.count_if(F.col("username").isNotNull() & _within(F.col("latest_access"), start, end)).alias(f"l{i}")
        for i, (_, _, start, end, _) in enumerate(specs)
    ]
    counts = [f"{kind}{i}" for kind in "ecl" for i in range(len(specs))]
    wide = segment_frame(learners.sparkSession).join(additive_by_segment(learners, [*sums, *logins]), "segment", "left").fillna(0, subset=counts)
    cells = [
        F.struct(
            F.lit(p).alias("period"),
            F.lit(s).alias("side"),
            F.lit(i).alias("period_order"),
            label.alias("label"),
            F.col(f"e{i}").cast("bigint").alias("enrollments"),
            F.col(f"c{i}").cast("bigint").alias("completions"),
            F.col(f"l{i}").cast("bigint").alias("logins"),
        )
        for i, (p, s, _, _, label) in enumerate(specs)
    ]
    return wide.select("segment", "segment_order", F.inline(F.array(*cells)))


def last_login(learners: DataFrame) -> DataFrame:
    """Latest access per segment as ``Mon DD, YYYY``; an em dash when none."""
    per = fan_out(learners.groupBy("is_active").agg(F.max("latest_access").alias("latest"))).groupBy("segment").agg(
        F.max("latest").alias("latest")
    )
    out = all_segments(per, ())
    return out.select("segment", F.coalesce(F.date_format("latest", DAY_DISPLAY), F.lit(NO_LOGIN)).alias("last_login"))


def segment_comparison(learners: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Period counts and last login for each segment: 18 rows.

    ``learners`` are learner facts with the :func:`period_measures` of the
    same ``config``.
    """
    counts = _period_counts(learners, config)
    out = counts.join(last_login(learners), "segment", "left").orderBy("segment_order", "period_order")
    return out.select("segment", "period", "side", "label", "enrollments", "completions", "logins", "last_login")


def period_comparison(learners: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Period counts over the whole table (the ``all`` segment); ``learners`` as for :func:`segment_comparison`."""
    counts = _period_counts(learners, config).filter(F.col("segment") == "all").orderBy("period_order")
    return counts.select("period", "side", "label", "enrollments", "completions", "logins")


def _add_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)


def _ranges_values(as_of: dt.date) -> str:
    d = as_of
    m = d.replace(day=1)
    one = dt.timedelta(days=1)
    y1, y2, p1 = _add_months(m, -12), _add_months(m, -24), _add_months(m, -1)

    def short(x: dt.date) -> str:
        return f"{x.strftime('%b')} {x.day}"

    rows = [
        ("wow", "current", 0, d - 6 * one, d + one, f"{short(d - 6 * one)}{DASH}{short(d)}"),
        ("wow", "prior", 1, d - 13 * one, d - 6 * one, f"{short(d - 13 * one)}{DASH}{short(d - 7 * one)}"),
        ("mom", "current", 2, m, d + one, d.strftime("%B %Y")),
        ("mom", "prior", 3, p1, m, p1.strftime("%B %Y")),
        ("yoy", "current", 4, y1, d + one, f"{y1.strftime('%b %Y')}{DASH}{d.strftime('%b %Y')}"),
        ("yoy", "prior", 5, y2, y1, f"{y2.strftime('%b %Y')}{DASH}{(y1 - one).strftime('%b %Y')}"),
    ]
    return ", ".join(
        f"({quote(p)}, {quote(s)}, {o}, TIMESTAMP '{a.isoformat()} 00:00:00', TIMESTAMP '{b.isoformat()} 00:00:00', {quote(lbl)})"
        for p, s, o, a, b, lbl in rows
    )


REPORT_DAY = dt.date(2025, 12, 31)


def _comparison_sql(as_of: dt.date, segmented: bool) -> str:
    body = f""",
ranges(period, side, period_order, s, e, label) AS (VALUES {_ranges_values(as_of)}),
ulast AS (SELECT segment, username, max(last_access) AS l FROM seg
          WHERE username IS NOT NULL AND last_access IS NOT NULL GROUP BY segment, username),
lastlogin AS (SELECT sg.segment, coalesce(strftime(max(x.last_access), '%b %d, %Y'), '{NO_LOGIN}') AS last_login
              FROM segments sg LEFT JOIN seg x ON x.segment = sg.segment GROUP BY sg.segment)
SELECT {"sg.segment, " if segmented else ""}r.period, r.side, r.label,
  (SELECT count(*) FROM seg x WHERE x.segment = sg.segment AND x.enrollment_date >= r.s AND x.enrollment_date < r.e) AS enrollments,
  (SELECT count(*) FROM seg x WHERE x.segment = sg.segment AND x.status = 'Completed'
     AND x.completion_date >= r.s AND x.completion_date < r.e) AS completions,
  (SELECT count(*) FROM ulast u WHERE u.segment = sg.segment AND u.l >= r.s AND u.l < r.e) AS logins
  {", ll.last_login" if segmented else ""}
FROM segments sg CROSS JOIN ranges r JOIN lastlogin ll ON ll.segment = sg.segment
{"" if segmented else "WHERE sg.segment = 'all'"}
"""
    return with_cleaned(body)


PERIOD_COMPARISON_SQL = _comparison_sql(REPORT_DAY, segmented=False)
SEGMENT_COMPARISON_SQL = _comparison_sql(REPORT_DAY, segmented=True)

LAST_LOGIN_SQL = with_cleaned(f"""
SELECT sg.segment, coalesce(strftime(max(x.last_access), '%b %d, %Y'), '{NO_LOGIN}') AS last_login
FROM segments sg LEFT JOIN seg x ON x.segment = sg.segment GROUP BY sg.segment
""")
