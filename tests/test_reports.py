"""Report semantics on small rows built here: ties, thresholds, empty slices."""

from __future__ import annotations

import datetime as dt

import pytest

from enrollview.config import ReportConfig
from enrollview.functions.rules import load_rules
from enrollview.operators import companies, kpis, periods, profiles, ranking, segments, timeseries
from enrollview.operators.cleaning import clean_enrollments
from enrollview.operators.segments import learner_facts, value_counts
from enrollview.sources import tables
from tests.rows import learner, raw_rows

DOMAINS = ("gmail.com",)
ACTIVE = "2025-01-01 00:00:00"
LEGACY = "2023-01-01 00:00:00"


def _clean(spark, rows):
    return clean_enrollments(raw_rows(spark, rows), DOMAINS)


@pytest.fixture(scope="module")
def title_rules(spark, sf001):
    return load_rules(tables.read_table(spark, sf001, tables.TITLE_RULES))


def test_ratio_rounding_modes(spark):
    from pyspark.sql import functions as F

    from enrollview.functions.numbers import pct, round_decimal, round_half_even

    df = spark.createDataFrame([(1, 16), (0, 0), (3, 2000)], "n long, d long")
    got = df.select(round_decimal(pct(F.col("n"), F.col("d")), 1).alias("a"), round_half_even(pct(F.col("n"), F.col("d")), 1).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [(6.2, 6.2), (0.0, 0.0), (0.1, 0.2)]


def test_empty_segment_reads_as_zeros(spark):
    clean = _clean(spark, [dict(username="u", email="u@x.example", user_last_access=LEGACY, enrollment_status="Completed")])
    got = {r["segment"]: r for r in kpis.external_kpis(value_counts(clean, ["company_enriched"])).collect()}
    assert set(got) == {"all", "active", "legacy"}
    assert (got["active"]["total"], got["active"]["completion_rate"], got["active"]["unique_companies"]) == (0, 0.0, 0)
    assert (got["all"]["total"], got["all"]["completed"], got["all"]["completion_rate"]) == (1, 1, 100.0)


def test_status_is_case_sensitive_and_other_statuses_count_only_in_total(spark):
    rows = [
        dict(username="u", email="u@x.example", enrollment_status=s, user_last_access=LEGACY)
        for s in ["Completed", "completed", "In Progress", "Enrolled", "Waiting List"]
    ]
    r = [x for x in kpis.external_kpis(value_counts(_clean(spark, rows), ["company_enriched"])).collect() if x["segment"] == "all"][0]
    assert (r["total"], r["completed"], r["in_progress"], r["enrolled_only"]) == (5, 1, 1, 1)


def test_completed_row_without_course_counts_in_totals_only(spark):
    rows = [
        dict(username="u", email="u@x.example", course_title=None, enrollment_status="Completed", user_last_access=LEGACY),
        dict(username="u", email="u@x.example", course_title="C1", enrollment_status="Completed", user_last_access=LEGACY),
    ]
    clean = _clean(spark, rows)
    courses = [r for r in ranking.external_top_courses(value_counts(clean, ["course"])).collect() if r["segment"] == "all"]
    assert [(r["course"], r["completions"]) for r in courses] == [("C1", 1)]
    assert [r["completed"] for r in kpis.external_kpis(value_counts(clean, ["company_enriched"])).collect() if r["segment"] == "all"] == [2]


def test_mobile_share_divides_rows_by_learners(spark):
    rows = learner("m", 3, email="m@x.example", mobile_access="Yes", user_last_access=LEGACY)
    r = [x for x in kpis.profile_kpis(learner_facts(_clean(spark, rows))).collect() if x["segment"] == "all"][0]
    assert (r["total_users"], r["mobile_yes"], r["mobile_pct"]) == (1, 3, 300.0)


def test_completion_histogram_buckets(spark, title_rules):
    rows = []
    for i, n in enumerate([0, 1, 2, 3, 4, 5, 6, 10, 11]):
        rows += learner(f"u{i}", n, email=f"u{i}@x.example", enrollment_status="Completed", user_last_access=LEGACY)
        rows += learner(f"u{i}", 1, email=f"u{i}@x.example", enrollment_status="Enrolled", user_last_access=LEGACY)
    hist = profiles.completion_histogram(profiles.user_profiles(learner_facts(_clean(spark, rows)), title_rules)).collect()
    assert [r["users"] for r in hist if r["segment"] == "all"] == [1, 1, 2, 2, 2, 1]
    assert [r["users"] for r in hist if r["segment"] == "active"] == [0] * 6
    assert len(hist) == 18


def test_first_row_sets_title_and_company(spark, title_rules):
    rows = [
        dict(row_no=5, username="u", email="u@x.example", job_title=None, company_name="First Co", user_last_access=LEGACY),
        dict(row_no=9, username="u", email="u@x.example", job_title="Engineer", company_name="Later Co", user_last_access=LEGACY),
        dict(row_no=5, username="u", email="u@x.example", job_title=None, company_name="First Co", user_last_access=LEGACY),
    ]
    p = profiles.user_profiles(learner_facts(_clean(spark, rows)), title_rules).first()
    assert (p["first_row_id"], p["company"], p["job_title"], p["title_group"], p["enrollments"]) == (5, "First Co", "", "Not Specified", 3)


def test_top_users_ties_go_to_first_appearance_and_skip_missing_usernames(spark, title_rules):
    rows = [
        dict(row_no=3, username="b", email="b@x.example", enrollment_status="Completed", user_last_access=LEGACY),
        dict(row_no=1, username="a", email="a@x.example", enrollment_status="Completed", user_last_access=LEGACY),
        dict(row_no=2, username=None, email="n@x.example", enrollment_status="Completed", user_last_access=LEGACY),
        dict(row_no=4, username="c", email="c@x.example", company_name="nan", job_title=" None ", user_last_access=LEGACY),
    ]
    top = [r for r in profiles.top_users(profiles.user_profiles(learner_facts(_clean(spark, rows)), title_rules)).collect() if r["segment"] == "all"]
    top.sort(key=lambda r: r["rank"])
    assert [r["username"] for r in top] == ["a", "b", "c"]
    assert (top[2]["completions"], top[2]["job_title"]) == (0, "")


def test_repeated_row_ids_rank_learners_by_name(spark, title_rules):
    # The same row number delivered twice, once per learner, as a repeated export page would.
    rows = [
        dict(row_no=7, username="zed", email="z@x.example", enrollment_status="Completed", user_last_access=LEGACY),
        dict(row_no=7, username="amy", email="a@x.example", enrollment_status="Completed", user_last_access=LEGACY),
        dict(row_no=7, username="amy", email="a@x.example", company_name="Beta", user_last_access=LEGACY),
    ]
    prof = profiles.user_profiles(learner_facts(_clean(spark, rows)), title_rules)
    top = sorted((r for r in profiles.top_users(prof).collect() if r["segment"] == "all"), key=lambda r: r["rank"])
    assert [r["username"] for r in top] == ["amy", "zed"]
    assert top[0]["company"] == "Beta"


def test_trailing_window_bounds_are_exact_to_the_second(spark):
    rows = [
        dict(enrollment_date="2025-04-01 12:00:00"),
        dict(enrollment_date="2025-01-01 12:00:00"),
        dict(enrollment_date="2025-01-01 11:59:59"),
        dict(enrollment_date=None),
    ]
    got = {(r["window"], r["row_id"]) for r in segments.trailing_window(_clean(spark, rows)).collect()}
    assert ("last90", 2) in got and ("last90", 3) not in got and ("last90", 4) not in got
    assert {rid for w, rid in got if w == "last24"} == {1, 2, 3}


def test_trailing_window_without_dates_keeps_every_row(spark):
    got = segments.trailing_window(_clean(spark, [dict(enrollment_date="soon"), dict(enrollment_date=None)])).collect()
    assert len(got) == 4


def test_month_spine_keeps_the_last_month(spark):
    rows = [dict(enrollment_date="2024-01-15 10:00:00"), dict(enrollment_date="2024-03-03 09:00:00")]
    spine = [r for r in timeseries.month_spine(learner_facts(_clean(spark, rows))).collect() if r["segment"] == "all"]
    assert [r["label"] for r in sorted(spine, key=lambda r: r["month"])] == ["Jan 2024", "Feb 2024", "Mar 2024"]


def test_completions_outside_the_spine_are_dropped(spark):
    rows = [dict(enrollment_date="2024-01-15", completion_date="2024-06-01", enrollment_status="Completed")]
    clean = _clean(spark, rows)
    series = [r for r in timeseries.monthly_completions(timeseries.month_counts(clean)).collect() if r["segment"] == "all"]
    assert sum(r["completions"] for r in series) == 0
    assert [r["completed"] for r in kpis.overall_kpis(learner_facts(clean)).collect() if r["segment"] == "all"] == [1]


def test_week_over_week_ranges_are_half_open(spark):
    rows = [
        dict(username="a", enrollment_date="2025-04-01 23:59:59"),
        dict(username="b", enrollment_date="2025-04-02 00:00:00"),
        dict(username="c", enrollment_date="2025-04-09 00:00:00"),
    ]
    config = ReportConfig(as_of=dt.date(2025, 4, 8))
    learners = learner_facts(_clean(spark, rows), config, periods.period_measures(config))
    cmp = periods.period_comparison(learners, config).collect()
    wow = {r["side"]: r for r in cmp if r["period"] == "wow"}
    assert (wow["current"]["enrollments"], wow["prior"]["enrollments"]) == (1, 1)
    assert (wow["current"]["label"], wow["prior"]["label"]) == ("Apr 2 – Apr 8", "Mar 26 – Apr 1")
    labels = {(r["period"], r["side"]): r["label"] for r in cmp}
    assert labels[("mom", "current")] == "April 2025" and labels[("mom", "prior")] == "March 2025"
    assert labels[("yoy", "current")] == "Apr 2024 – Apr 2025" and labels[("yoy", "prior")] == "Apr 2023 – Mar 2024"


def test_last_login_format_and_empty_segment(spark):
    rows = [dict(username="a", user_last_access="2024-04-08 10:00:00")]
    got = {r["segment"]: r["last_login"] for r in periods.last_login(learner_facts(_clean(spark, rows))).collect()}
    assert got == {"all": "Apr 08, 2024", "active": "—", "legacy": "Apr 08, 2024"}


def _company_rows(company, users, per_user, completed=0):
    rows = []
    for u in range(users):
        for k in range(per_user):
            rows.append(
                dict(
                    username=f"{company}-{u}",
                    email=f"{company}-{u}@x.example",
                    company_name=company,
                    enrollment_status="Completed" if k < completed else "Enrolled",
                    enrollment_date="2025-06-01 10:00:00",
                )
            )
    return rows


def test_leaderboard_thresholds(spark):
    rows = _company_rows("A", 1, 14, 14) + _company_rows("B", 1, 15, 3) + _company_rows("C", 4, 2) + _company_rows("D", 5, 1)
    metrics = companies.company_metrics(_clean(spark, rows))
    by_rate = {r["company"] for r in companies.companies_by_rate(metrics).collect() if r["window"] == "all"}
    by_intensity = {r["company"] for r in companies.companies_by_intensity(metrics).collect() if r["window"] == "all"}
    assert by_rate == {"B"} and by_intensity == {"D"}
    assert companies.top5_concentration(metrics).count() == 0


def test_company_totals_count_a_learner_once_per_company(spark):
    rows = [
        dict(username="u", email="u@x.example", company_name="A", enrollment_date="2025-01-01"),
        dict(username="u", email="u@x.example", company_name="B", enrollment_date="2025-01-01"),
    ]
    totals = {r["window"]: r for r in companies.company_totals(companies.company_metrics(_clean(spark, rows))).collect()}
    assert totals["all"]["total_users"] == 2 and totals["all"]["n_cos"] == 2


def test_internal_only_company_view_is_all_zeros(spark):
    clean = _clean(spark, [dict(username="s", email="s@corp.example", company_name="Corp", enrollment_date="2025-01-01")])
    totals = companies.company_totals(companies.company_metrics(clean)).collect()
    assert [(r["window"], r["n_cos"], r["total_enroll"], r["rate"]) for r in totals] == [
        ("all", 0, 0, 0.0),
        ("last24", 0, 0, 0.0),
        ("last90", 0, 0, 0.0),
    ]
    assert companies.recent_companies(clean, companies.company_metrics(clean)).count() == 0


def test_insights_keep_order_and_skip_missing_facts(spark):
    rows = _company_rows("A", 2, 20, 10) + _company_rows("B", 6, 1)
    ins = companies.company_insights(companies.company_metrics(_clean(spark, rows))).collect()
    kinds = sorted((r["ord"], r["kind"]) for r in ins if r["window"] == "all")
    assert kinds == [(1, "users_leader"), (2, "rate_leader"), (4, "intensity_leader")]
    leader = [r for r in ins if r["window"] == "all" and r["ord"] == 1][0]
    assert (leader["subject"], leader["value"], leader["value2"]) == ("B", 6.0, 6.0)
    assert all("<" not in r["sentence"] for r in ins)


def test_repeated_rows_count_copies_and_distinct_contents(spark):
    from enrollview.operators.quality import repeated_rows

    rows = [
        dict(row_no=1, username="a", email="a@x.example"),
        dict(row_no=1, username="a", email="a@x.example"),
        dict(row_no=2, username="b", branch_name="North"),
        dict(row_no=2, username="b", job_title="North"),
        dict(row_no=2, username="b", branch_name="North"),
        dict(row_no=3, username="c"),
    ]
    got = sorted(map(tuple, repeated_rows(raw_rows(spark, rows)).collect()))
    assert got == [(1, 2, 1), (2, 3, 2)]
