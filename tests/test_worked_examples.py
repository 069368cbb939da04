"""Reports and result documents of one small table made up here, with every value worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from enrollview.config import ReportConfig
from enrollview.functions.rules import Rule
from enrollview.operators import companies, kpis, periods, profiles, ranking, timeseries
from enrollview.operators.cleaning import clean_enrollments, clean_rows
from enrollview.operators.segments import dataset_summary, learner_facts, user_activity_segments, value_counts
from enrollview.plans import dashboard
from tests.rows import raw_rows

CONFIG = ReportConfig(as_of=dt.date(2025, 3, 10))
TITLES = (Rule(1, "Engineering", ("engineer",)),)
DEPARTMENTS = (Rule(1, "Support", ("help",)), Rule(2, "Sales", ("deal",)))


def _row(username, email, course, status, enrolled, accessed, **more):
    return dict(username=username, email=email, course_title=course, enrollment_status=status, enrollment_date=enrolled, user_last_access=accessed, **more)


# ann is active, bob is not; hal (support) is active, dee (sales) is not; one row has no username.
ROWS = [
    _row("ann", "ann@acme.example", "Basics", "Completed", "2025-01-10", "2025-03-08", completion_date="2025-02-01", branch_name="North", job_title="Engineer"),
    _row("ann", "ann@acme.example", "Extras", "In Progress", "2025-03-05", "2025-03-08", branch_name="North", job_title="Engineer", mobile_access="Yes"),
    _row("bob", "bob@beta.example", "Basics", "Enrolled", "2024-12-20", "2024-02-01", branch_name="South", progress_pct="0"),
    _row("hal", "help.hal@corp.example", "Basics", "Completed", "2025-03-04", "2025-02-27", completion_date="2025-03-09"),
    _row("dee", "deal.dee@corp.example", "Safety", "Enrolled", "2025-02-10", None, progress_pct="10"),
    _row(None, "x@acme.example", "Extras", "Completed", "2025-01-15", "2025-03-09", completion_date="2025-01-20", branch_name="South"),
]


@pytest.fixture(scope="module")
def clean(spark):
    return clean_enrollments(raw_rows(spark, ROWS), ()).cache()


@pytest.fixture(scope="module")
def learners(clean):
    return learner_facts(clean, CONFIG, periods.period_measures(CONFIG)).cache()


@pytest.fixture(scope="module")
def values(clean):
    return value_counts(clean, ["course", "company_enriched", "branch"]).cache()


@pytest.fixture(scope="module")
def documents(clean):
    return {r["name"]: json.loads(r["json"]) for r in dashboard.result_documents(clean, TITLES, DEPARTMENTS, CONFIG).collect()}


def _rows(df, *columns, **where):
    return sorted(tuple(r[c] for c in columns) for r in df.collect() if all(r[k] == v for k, v in where.items()))


def _months(df, column, **where):
    return {f"{m:%Y-%m}": n for m, n in _rows(df, "month", column, **where) if n}


def test_learners_and_dataset(learners):
    assert _rows(user_activity_segments(learners), "username", "segment", "rows", "is_internal_any") == [
        ("ann", "active", 2, False), ("bob", "legacy", 1, False), ("dee", "legacy", 1, True), ("hal", "active", 1, True),
    ]
    assert tuple(dataset_summary(learners).first()) == (6, 4, "Dec 2024 – Mar 2025")


def test_audience_kpis(learners):
    columns = ("segment", "total", "completed", "completion_rate", "unique_users", "avg_comp")
    assert _rows(kpis.internal_kpis(learners), *columns) == [("active", 1, 1, 100.0, 1, 1.0), ("all", 2, 1, 50.0, 2, 0.5), ("legacy", 1, 0, 0.0, 1, 0.0)]
    columns = ("segment", "total_users", "avg_completions", "mobile_yes", "mobile_pct")
    assert _rows(kpis.profile_kpis(learners), *columns) == [("active", 1, 1.0, 1, 100.0), ("all", 2, 0.5, 1, 50.0), ("legacy", 1, 0.0, 0, 0.0)]
    columns = ("segment", "total", "completed", "unique_users", "ext_total", "int_total")
    assert _rows(kpis.overall_kpis(learners), *columns) == [("active", 3, 2, 2, 2, 1), ("all", 6, 3, 4, 4, 2), ("legacy", 3, 1, 2, 2, 1)]


def test_monthly_series(clean, learners):
    months = timeseries.month_counts(clean)
    assert _months(timeseries.monthly_enrollments(months), "enrollments", segment="all") == {"2024-12": 1, "2025-01": 2, "2025-02": 1, "2025-03": 2}
    assert _months(timeseries.monthly_in_progress(months), "in_progress", segment="all") == {"2025-03": 1}
    assert _months(timeseries.external_monthly(months), "completions", segment="all") == {"2025-01": 1, "2025-02": 1}
    assert _months(timeseries.overall_monthly(months, learners), "completions", segment="active") == {"2025-02": 1, "2025-03": 1}
    # bob's latest access lies before the first enrollment; the row without a username is nobody's login.
    assert _months(timeseries.monthly_logins(learners), "logins", segment="all") == {"2025-02": 1, "2025-03": 1}
    assert len(timeseries.monthly_logins(learners).filter("segment = 'all'").collect()) == 4


def test_departments(clean, learners):
    departments = kpis.department_counts(clean, DEPARTMENTS, CONFIG)
    assert _rows(kpis.department_summary(departments), "dept", "enrollments", "completions", "rate", segment="all") == [("Sales", 1, 0, 0.0), ("Support", 1, 1, 100.0)]
    monthly = timeseries.department_monthly(departments, learners)
    assert _months(monthly, "enrollments", segment="all", dept="Support") == {"2025-03": 1}
    assert len(_rows(monthly, "month", segment="all", dept="Support")) == 4
    assert _rows(monthly, "dept", segment="legacy") == [("Sales",)] * 3


def test_rankings(values):
    assert _rows(ranking.overall_top_courses(values), "rank", "course", "completions", segment="all") == [(1, "Basics", 2), (2, "Extras", 1)]
    assert _rows(ranking.internal_top_courses(values), "rank", "course", "completions", segment="all") == [(1, "Basics", 1)]
    assert _rows(ranking.external_top_companies(values), "rank", "company", "enrollments", "completions", segment="all") == [(1, "acme.example", 3, 2), (2, "beta.example", 1, 0)]
    assert _rows(ranking.branch_distribution(values), "rank", "branch", "enrollments", segment="all") == [(1, "North", 2), (2, "South", 2)]


def test_period_comparison_per_segment(learners):
    compared = periods.segment_comparison(learners, CONFIG)
    columns = ("period", "side", "enrollments", "completions", "logins")
    assert _rows(compared, *columns, segment="all") == [
        ("mom", "current", 2, 1, 1), ("mom", "prior", 1, 1, 1), ("wow", "current", 2, 1, 1), ("wow", "prior", 0, 0, 1),
        ("yoy", "current", 6, 3, 2), ("yoy", "prior", 0, 0, 1),
    ]
    assert set(_rows(compared, "segment", "last_login")) == {("active", "Mar 08, 2025"), ("all", "Mar 09, 2025"), ("legacy", "Mar 09, 2025")}


def test_company_windows(clean):
    metrics = companies.company_metrics(clean)
    columns = ("company", "users", "enroll", "complete", "rate", "intens")
    assert _rows(metrics, *columns, window="last90") == [("acme.example", 1, 3, 2, 66.7, 3.0), ("beta.example", 1, 1, 0, 0.0, 1.0)]
    assert _rows(companies.recent_companies(clean, metrics), "rank", "company", "users", "last_day", window="all") == [
        (1, "acme.example", 1, "2025-03-05"), (2, "beta.example", 1, "2024-12-20"),
    ]


def test_segment_document(documents):
    everyone = documents["DS"]["all"]
    assert everyone["months"] == ["Dec 2024", "Jan 2025", "Feb 2025", "Mar 2025"]
    assert (everyone["ext"]["total"], everyone["ext"]["unique_companies"]) == (4, 2)
    assert [(m["enrollments"], m["completions"], m["in_progress"]) for m in everyone["ext"]["monthly"]] == [(1, 0, 0), (2, 1, 0), (0, 1, 0), (1, 0, 1)]
    assert [(c["course"], c["completions"]) for c in everyone["ext"]["top_courses"]] == [("Basics", 1), ("Extras", 1)]
    assert [(d["dept"], d["data"]) for d in everyone["int"]["dept_monthly"]] == [("Sales", [0, 0, 1, 0]), ("Support", [0, 0, 0, 1])]
    assert [(b["bucket"], b["users"]) for b in everyone["profiles"]["histogram"]][:3] == [("0 courses", 1), ("1 course", 1), ("2–3 courses", 0)]
    assert [(t["title_group"], t["users"]) for t in everyone["profiles"]["title_groups"]] == [("Engineering", 1), ("Not Specified", 1)]
    assert [u["username"] for u in everyone["profiles"]["top_users"]] == ["ann", "bob"]
    assert [m["logins"] for m in everyone["all"]["monthly"]] == [0, 0, 1, 1]
    assert documents["DS"]["legacy"]["ext"]["total"] == 2


def test_other_documents(documents):
    assert set(documents) == {"DS", "META", "ZP", "CO", "CMP"}
    assert documents["META"] == {
        "learners": {"active_users": 2, "legacy_users": 2, "total_users": 4, "legacy_pct": 50.0},
        "dataset": {"rows": 6, "users": 4, "span": "Dec 2024 – Mar 2025"},
    }
    assert documents["ZP"]["kpis"]["total"] == 1 and documents["ZP"]["top_dates"][0]["day"] == "2024-12-20"
    company = documents["CO"]["last90"]
    assert (company["n_cos"], company["total_enroll"], company["total_complete"], company["rate"]) == (2, 4, 2, 50.0)
    assert [c["company"] for c in company["by_vol"]] == ["acme.example", "beta.example"]
    assert documents["CMP"]["active"]["last_login"] == "Mar 08, 2025"
    assert documents["CMP"]["all"]["periods"]["wow_current"]["enrollments"] == 2


def test_learner_reports_shuffle_once_and_join_nothing(spark):
    facts = learner_facts(clean_rows(raw_rows(spark, ROWS), ()))
    plan = profiles.user_profiles(facts, TITLES)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
