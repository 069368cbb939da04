"""The whole dashboard: per-segment sections and the five result documents.

The cleaned table (normally the stored snapshot) is first reduced to a few
aggregates (:func:`shared_aggregates`), each in one pass over it, and stored;
every section then reads those with the report operators. Rankings and series
are small per segment or window (top-k lists, months, departments, branches);
one grouping collapses them all into sorted arrays, over those small aggregates
only, never over rows. A document is serialised with ``to_json`` at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, ReportConfig
from enrollview.functions.rules import Rule
from enrollview.operators import anomalies, companies, kpis, periods, profiles, ranking, segments, timeseries
from enrollview.operators.nesting import one_row_per_key
from enrollview.session import stored

DOCUMENT_NAMES = ("DS", "META", "ZP", "CO", "CMP")


@dataclass(frozen=True)
class Aggregates:
    """Stored aggregates of one cleaned table, read by all sections."""

    learners: DataFrame
    values: DataFrame
    months: DataFrame
    departments: DataFrame


def shared_aggregates(clean: DataFrame, dept_rules: tuple[Rule, ...], config: ReportConfig = DEFAULT_CONFIG) -> Aggregates:
    """Reduce the cleaned table to what the sections read (jobs run here)."""
    return Aggregates(
        learners=stored(segments.learner_facts(clean, config, periods.period_measures(config)), "learners"),
        values=stored(segments.value_counts(clean, ["course", "company_enriched", "branch"]), "value-counts"),
        months=stored(timeseries.month_counts(clean), "month-counts"),
        departments=stored(kpis.department_counts(clean, dept_rules, config), "department-counts"),
    )


def segment_dashboard(facts: Aggregates, title_rules: tuple[Rule, ...], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per segment: month labels and the ext, int, profiles, all sections."""
    prof = stored(profiles.user_profiles(facts.learners, title_rules, config), "profiles")
    by_department = timeseries.department_monthly(facts.departments, facts.learners).groupBy("segment", "dept")
    by_department = by_department.agg(F.sort_array(F.collect_list(F.struct("month", "enrollments"))).alias("series"))
    top_course = ["rank", "course", "completions"]
    records = {
        "frame": segments.segment_frame(prof.sparkSession),
        "ext": kpis.external_kpis(facts.values),
        "int": kpis.internal_kpis(facts.learners),
        "profiles": kpis.profile_kpis(facts.learners),
        "all": kpis.overall_kpis(facts.learners),
    }
    lists = {
        "ext": {
            "monthly": (timeseries.external_monthly(facts.months), ["month", "enrollments", "completions", "in_progress"]),
            "top_courses": (ranking.external_top_courses(facts.values, config), top_course),
            "top_companies": (ranking.external_top_companies(facts.values, config), ["rank", "company", "enrollments", "completions"]),
        },
        "int": {
            "departments": (kpis.department_summary(facts.departments), ["dept", "enrollments", "completions", "rate"]),
            "dept_monthly": (by_department.select("segment", "dept", F.col("series.enrollments").alias("data")), ["dept", "data"]),
            "top_courses": (ranking.internal_top_courses(facts.values, config), top_course),
        },
        "profiles": {
            "histogram": (profiles.completion_histogram(prof), ["bucket_order", "bucket", "users"]),
            "title_groups": (profiles.title_group_summary(prof), ["rank", "title_group", "users", "enrollments", "completions", "rate"]),
            "top_users": (profiles.top_users(prof, config), ["rank", "username", "company", "job_title", "completions", "enrollments"]),
            "branches": (ranking.branch_distribution(facts.values), ["rank", "branch", "enrollments"]),
        },
        "all": {
            "monthly": (timeseries.overall_monthly(facts.months, facts.learners), ["month", "enrollments", "completions", "logins"]),
            "top_courses": (ranking.overall_top_courses(facts.values, config), top_course),
        },
    }
    flat = {f"{section}_{name}": report for section, reports in lists.items() for name, report in reports.items()}
    rows = one_row_per_key("segment", records, flat | {"months": (timeseries.month_spine(facts.learners), ["month", "label"])})
    sections = [F.struct(f"{section}.*", *[F.col(f"{section}_{name}").alias(name) for name in reports]).alias(section) for section, reports in lists.items()]
    return rows.orderBy("frame.segment_order").select("segment", F.col("months.label").alias("months"), *sections)


def _keyed_document(df: DataFrame, key: str, value: Column) -> Column:
    """A JSON object text keyed by ``key`` (a map built from the few rows of ``df``)."""
    return df.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col(key), value)))).alias("json"))


def _merged_object(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """One JSON object text from one-row parts, each holding a ``json`` value.

    Keys are fixed member names chosen here, so they need no escaping.
    """
    rows = None
    for i, (key, frame) in enumerate(parts):
        part = frame.select(F.lit(i).alias("ord"), F.lit(key).alias("key"), "json")
        rows = part if rows is None else rows.unionByName(part)
    members = F.transform(
        F.sort_array(F.collect_list(F.struct("ord", "key", "json"))),
        lambda m: F.concat(F.lit('"'), m["key"], F.lit('":'), m["json"]),
    )
    return rows.agg(F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("json"))


def result_documents(
    clean: DataFrame,
    title_rules: tuple[Rule, ...],
    dept_rules: tuple[Rule, ...],
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The five result documents as rows of (name, compact JSON text).

    DS: per segment, the dashboard sections. META: learner segment counts,
    and the rows, learners and date span of the table.
    ZP: zero-progress anomalies. CO: the company view per window. CMP: period
    comparisons per segment.
    """
    facts = shared_aggregates(clean, dept_rules, config)
    dash = segment_dashboard(facts, title_rules, config)
    ds = _keyed_document(dash, "segment", F.struct("months", "ext", "int", "profiles", "all"))

    meta = _merged_object(
        [
            ("learners", segments.user_segments(facts.learners).select(F.to_json(F.struct("*")).alias("json"))),
            ("dataset", segments.dataset_summary(facts.learners).select(F.to_json(F.struct("*")).alias("json"))),
        ]
    )

    zp = _merged_object(
        [
            ("kpis", anomalies.zero_progress_kpis(clean, config).select(F.to_json(F.struct("*")).alias("json"))),
            (
                "top_courses",
                anomalies.zero_progress_top_courses(clean, config).agg(
                    F.to_json(F.sort_array(F.collect_list(F.struct("rank", "course", "idle_enrollments")))).alias("json")
                ),
            ),
            (
                "top_dates",
                anomalies.zero_progress_top_dates(clean, config).agg(
                    F.to_json(
                        F.sort_array(F.collect_list(F.struct("rank", F.date_format("day", "yyyy-MM-dd").alias("day"), "idle_enrollments")))
                    ).alias("json")
                ),
            ),
        ]
    )

    co_view = companies.company_windows(clean, config)
    co = _keyed_document(co_view, "window", F.struct(*[c for c in co_view.columns if c != "window"]))

    cmp_rows = periods.segment_comparison(facts.learners, config)
    per_segment = cmp_rows.groupBy("segment").agg(
        F.first("last_login").alias("last_login"),
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws("_", "period", "side"), F.struct("label", "enrollments", "completions", "logins")))
        ).alias("periods"),
    )
    cmp = _keyed_document(per_segment, "segment", F.struct("last_login", "periods"))

    docs = [("DS", ds), ("META", meta), ("ZP", zp), ("CO", co), ("CMP", cmp)]
    out = None
    for name, frame in docs:
        part = frame.select(F.lit(name).alias("name"), "json")
        out = part if out is None else out.unionByName(part)
    return out
