"""Cleaning rules on small rows that exercise each odd case."""

from __future__ import annotations

import datetime as dt

import pytest

from enrollview.functions.rules import load_rules
from enrollview.operators.cleaning import clean_enrollments, clean_rows, with_department_label, with_title_group
from enrollview.operators.kpis import with_department
from enrollview.sources import tables
from tests.rows import raw_rows

# Made-up mail domains standing in for free-mail providers.
DOMAINS = ("gmail.com", "freemail.test")


def _one(spark, column, **fields):
    return clean_rows(raw_rows(spark, [fields]), DOMAINS).first()[column]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-05-12 09:00:00", dt.datetime(2024, 5, 12, 9, 0)),
        ("2024-05-12T09:00:00", dt.datetime(2024, 5, 12, 9, 0)),
        ("2024-05-12", dt.datetime(2024, 5, 12)),
        (" 2024-05-12 10:30:00 ", dt.datetime(2024, 5, 12, 10, 30)),
        ("2024-05-12 09:00:00.250", dt.datetime(2024, 5, 12, 9, 0, 0, 250000)),
        ("0000-00-00 00:00:00", None),
        ("soon", None),
        ("31/02/2024", None),
        ("2024-02-31", None),
        ("2024", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_lenient_timestamps(spark, text, expected):
    assert _one(spark, "enrollment_date", enrollment_date=text) == expected


def test_daylight_saving_wall_clock_is_kept(spark):
    # 02:30 on the spring-forward day does not exist in Europe/Berlin, the
    # session zone of the tests; without a zone it must stay as written.
    assert _one(spark, "last_access", user_last_access="2024-03-31 02:30:00") == dt.datetime(2024, 3, 31, 2, 30)


def test_completion_date_falls_back_to_course_access(spark):
    assert _one(spark, "completion_date", completion_date="junk", course_last_access="2024-01-02") == dt.datetime(2024, 1, 2)
    assert _one(spark, "completion_date", completion_date="2023-01-02", course_last_access="2024-01-02") == dt.datetime(2023, 1, 2)


@pytest.mark.parametrize(
    "text, expected",
    [("40", 40.0), ("12.5", 12.5), ("100.0", 100.0), (" 0 ", 0.0), ("50%", 0.0), ("0%", 0.0), ("-", 0.0), (None, 0.0), ("nan", 0.0), ("150", 150.0)],
)
def test_progress(spark, text, expected):
    assert _one(spark, "progress", progress_pct=text) == expected


def test_string_defaults_and_trimming(spark):
    rows = clean_rows(
        raw_rows(
            spark,
            [
                dict(branch_name=None, mobile_access=" yes", enrollment_status=" Enrolled ", job_title="\tDev "),
                dict(branch_name="NA", mobile_access=None, enrollment_status=None, job_title=None),
                dict(branch_name="   ", mobile_access="no", enrollment_status="completed", job_title="None"),
            ],
        ),
        DOMAINS,
    ).orderBy("row_id").collect()
    assert [r["branch"] for r in rows] == ["Unspecified", "Unspecified", ""]
    assert [r["mobile"] for r in rows] == ["YES", "NO", "NO"]
    assert [r["status"] for r in rows] == ["Enrolled", "", "completed"]
    assert [r["job_title"] for r in rows] == ["Dev", "", ""]


@pytest.mark.parametrize(
    "email, expected",
    [(" A@Corp.Example ", True), ("b@corp.example", True), ("a@eu.corp.example", False), (None, False), ("corp.example", False), ("NA", False)],
)
def test_internal_audience(spark, email, expected):
    assert _one(spark, "is_internal", email=email) is expected


@pytest.mark.parametrize(
    "company, email, expected",
    [
        (" Acme ", "x@other.example", "Acme"),
        ("acme", None, "acme"),
        (None, "a@Org.Example", "org.example"),
        ("nan", "a@GMAIL.com", ""),
        (" None ", "a@b@c", "b"),
        ("n/a", "abc", ""),
        (None, None, ""),
        ("", " a@quinviwen.example ", "quinviwen.example "),
    ],
)
def test_company_enrichment(spark, company, email, expected):
    assert _one(spark, "company_enriched", company_name=company, email=email) == expected


def test_activity_is_per_learner_and_strictly_after_cutover(spark):
    raw = raw_rows(
        spark,
        [
            dict(username="edge", user_last_access="2024-05-12 00:00:00"),
            dict(username="late", user_last_access="2024-05-12 00:00:01"),
            dict(username="never", user_last_access=None),
            dict(username="mixed", user_last_access="2023-01-01 00:00:00"),
            dict(username="mixed", user_last_access="2024-06-01 00:00:00"),
            dict(username=None, user_last_access="2025-01-01 00:00:00"),
            dict(username="Mixed", user_last_access="2023-01-01 00:00:00"),
        ],
    )
    got = {(r["row_id"], r["username"]): r["is_active"] for r in clean_enrollments(raw, DOMAINS).collect()}
    assert got == {
        (1, "edge"): False,
        (2, "late"): True,
        (3, "never"): False,
        (4, "mixed"): True,
        (5, "mixed"): True,
        (6, None): False,
        (7, "Mixed"): False,
    }


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return (
        load_rules(tables.read_table(spark, sf001, tables.TITLE_RULES)),
        load_rules(tables.read_table(spark, sf001, tables.DEPT_RULES)),
    )


@pytest.mark.parametrize(
    "title, expected",
    [
        ("Security Engineer", "Developer / Engineer"),
        ("IT Ops", "Platform / Cloud / Ops"),
        ("Contractor", "Executive / C-Suite"),
        ("VP", "Other"),
        ("VP Sales", "Manager / Director"),
        ("none", "Not Specified"),
        ("", "Not Specified"),
        ("  DATA engineer ", "Developer / Engineer"),
        ("Data Steward", "Data / Analytics"),
    ],
)
def test_title_groups(spark, rules, title, expected):
    df = spark.createDataFrame([(title,)], "job_title string")
    assert with_title_group(df, "job_title", rules[0]).first()["title_group"] == expected


@pytest.mark.parametrize(
    "email, expected",
    [("finance@corp.example", "G&A"), ("finance.team@corp.example", "CE Team"), ("olga.k@corp.example", "G&A"), ("staff@corp.example", "Internal")],
)
def test_departments(spark, rules, email, expected):
    df = spark.createDataFrame([(email,)], "email string")
    assert with_department_label(df, "email", rules[1]).first()["dept"] == expected


def test_departments_only_for_internal_rows(spark, rules):
    clean = clean_enrollments(raw_rows(spark, [dict(email="sales.x@corp.example"), dict(email="sales.y@other.example")]), DOMAINS)
    assert [r["dept"] for r in with_department(clean, rules[1]).collect()] == ["Sales"]


def test_missing_optional_columns_get_defaults(spark):
    raw = spark.createDataFrame([(1, "u1", "u1@x.example", "C", "2024-01-01")], "row_no bigint, username string, email string, course_title string, enrollment_date string")
    r = clean_enrollments(raw, DOMAINS).first()
    assert (r["status"], r["mobile"], r["branch"], r["progress"], r["job_title"]) == ("", "NO", "Unspecified", 0.0, "")


def test_rules_sharing_an_order_keep_their_own_labels(spark):
    table = spark.createDataFrame(
        [(1, "Beta", "ops"), (1, "Alpha", "dev"), (1, "Alpha", "dev"), (2, "Gamma", "ops"), (3, "Delta", "qa")],
        "rule_order int, label string, keyword string",
    )
    rules = load_rules(table)
    titles = spark.createDataFrame([("DevOps",), ("ops lead",), ("dev",), ("QA",), ("sales",)], "job_title string")
    got = dict(map(tuple, with_title_group(titles, "job_title", rules).collect()))
    assert got == {"DevOps": "Alpha", "ops lead": "Beta", "dev": "Alpha", "QA": "Delta", "sales": "Other"}
