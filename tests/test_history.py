"""Reports over several exports, saved files, cohorts and companies, worked out by hand from texts made up here."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from enrollview.operators.cleaning import clean_rows
from enrollview.operators.cohorts import completion_cohorts
from enrollview.operators.directory import company_directory
from enrollview.operators.history import EXPORT_ORDER, enrollment_history, refresh_history
from enrollview.plans.jobs import load_report_files
from enrollview.sources.archives import archive_status, rejected_files, report_files, scan_archives, scan_dated_archives
from tests.rows import raw_rows

HEADER = "Username,Email,Course title,Enrollment Date,Course Enrollment Status,Completion Date,User Last Access Date,Course Progress (%)\n"


def _archives(spark, reports):
    """One archive per day from 1 December 2025; a report of None is an archive that cannot be read."""
    rows = []
    for day, (name, lines) in enumerate(reports, start=1):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("report.csv", HEADER + "".join(f"{x}\n" for x in lines or ()))
        content = b"no archive" if lines is None else buf.getvalue()
        rows.append((name, dt.datetime(2025, 12, day, 6), len(content), content))
    return spark.createDataFrame(rows, "archive_name string, exported_at timestamp_ntz, length bigint, content binary")


def _line(user, status, progress="0", completed="", accessed="2025-11-30", enrolled="2025-11-28"):
    return f"{user},{user}@x.example,Basics,{enrolled},{status},{completed},{accessed},{progress}"


def test_history_numbers_unbroken_runs_of_a_status(spark):
    reports = [
        ("a", [_line("ann", "Enrolled"), _line("", "Enrolled"), _line("ann", "In Progress", "10")]),
        ("b", [_line("bob", "Enrolled", enrolled="soon")]),
        ("c", [_line("ann", "In Progress", "40")]),
        ("d", None),
        ("e", [_line("ann", "Completed", "100"), _line("bob", "Enrolled", "5", enrolled="")]),
        ("f", [_line("ann", "In Progress", "60")]),
    ]
    archives = _archives(spark, reports)
    for seen in (archives, archives.unionByName(archives).orderBy("archive_name", ascending=False)):
        rows = clean_rows(scan_dated_archives(seen), (), row_id="line_no", keep=EXPORT_ORDER)
        got = [
            (r.username, r.version, r.status, r.progress, r.archive_name, r.valid_from.day, r.valid_to and r.valid_to.day, r.last_seen.day)
            for r in enrollment_history(rows).orderBy("username", "version").collect()
        ]
        assert got == [
            ("ann", 1, "In Progress", 40.0, "a", 1, 5, 3),
            ("ann", 2, "Completed", 100.0, "e", 5, 6, 5),
            ("ann", 3, "In Progress", 60.0, "f", 6, None, 6),
            ("bob", 1, "Enrolled", 5.0, "b", 2, None, 5),
        ]


def test_refresh_history_falls_back_to_the_last_good_export(spark):
    reports = [
        ("a", None),
        ("b", [_line("ann", "Completed", completed="2025-11-25"), _line("ann", "Enrolled", enrolled="2025-11-26"), _line("", "Enrolled", enrolled="2025-10-01")]),
        ("c", None),
        ("d", []),
    ]
    archives = _archives(spark, reports)
    rows = clean_rows(scan_archives(archives), (), row_id="line_no", keep=("archive_name",))
    got = [tuple(r) for r in refresh_history(archive_status(archives), rows).orderBy("archive_name").collect()]
    day = [dt.date(2025, 12, d) for d in range(1, 5)]
    assert got == [
        ("a", day[0], None, 0, 0, 0, "", 0, 0.0, 0, 0, 0),
        # The week to 2 December holds the enrollments of 26 and 28 November, the week to 3 December only the second.
        ("b", day[1], "b", 3, 1, 1, "Oct 2025 – Nov 2025", 1, 33.3, 2, 0, 1),
        ("c", day[2], "b", 3, 1, 1, "Oct 2025 – Nov 2025", 1, 33.3, 1, 0, 1),
        ("d", day[3], "d", 0, 0, 0, "", 0, 0.0, 0, 0, 0),
    ]


def test_saved_files_of_both_layouts_load_together(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes("﻿Username, Email ,Course title,Enrollment Date,Completion Date\r\nann,a@x.test,Basics,2022-01-01,2022-02-01\r\n".encode())
    (tmp_path / "new.csv").write_text(
        "Email,Username,Enrollment Date,Course Last Access Date,Course title,User Last Access Date\na@x.test,ann,2025-01-01,2025-01-02,Extras,2025-01-03\n"
    )
    (tmp_path / "latin.csv").write_bytes("Username,Email,Course title,Enrollment Date\nann,é,Basics,2022-01-01\n".encode("latin-1"))
    (tmp_path / "short.csv").write_text("Username,Course title\nann,Basics\n")
    files = report_files(spark, str(tmp_path))
    got = [
        (r.file_name, r.line_no, r.username, r.email, r.course, r.completion_date, r.is_active)
        for r in load_report_files(files, ()).orderBy("file_name").collect()
    ]
    assert got == [
        ("new.csv", 1, "ann", "a@x.test", "Extras", dt.datetime(2025, 1, 2), True),
        ("old.csv", 1, "ann", "a@x.test", "Basics", dt.datetime(2022, 2, 1), True),
    ]
    rejected = {r.file_name: (r.status, r.problem) for r in rejected_files(files).collect()}
    assert rejected.keys() == {"latin.csv", "short.csv"} and rejected["latin.csv"][0] == "unreadable"
    assert rejected["short.csv"] == ("missing_headers", "missing headers: Email, Enrollment Date")


def test_cohorts_count_completions_by_age(spark):
    def row(status, completed, enrolled="2024-11-30"):
        return dict(username="ann", enrollment_date=enrolled, enrollment_status=status, completion_date=completed)

    rows = [row("Completed", "2025-01-01"), row("Completed", "2024-10-31"), row("Completed", None), row("Enrolled", "2024-12-01"), row("Completed", "2025-01-01", "soon")]
    got = {tuple(r) for r in completion_cohorts(clean_rows(raw_rows(spark, rows), ())).collect()}
    month = dt.date(2024, 11, 1)
    assert got == {("external", month, 0, 4, 0, 0.0), ("external", month, 2, 4, 1, 25.0), ("external", month, None, 4, 2, None)}


def test_a_domain_belongs_to_the_name_that_most_of_its_learners_write(spark):
    def row(user, company, domain):
        return dict(username=user, company_name=company, email=f"{user}@{domain}")

    rows = [
        row("a", " ACME  Ltd", "acme.test"),
        row("b", "acme ltd", "Acme.test "),
        row("c", "Beta", "acme.test"),
        row("d", None, "acme.test"),
        row("e", "Beta", "split.test"),
        row("f", "Gamma", "split.test"),
        row("g", "Beta", "mail.test"),
        row(None, "None ", "void.test"),
        row("h", "Staff", "corp.example"),
    ]
    got = {tuple(r) for r in company_directory(clean_rows(raw_rows(spark, rows), ("mail.test",)), ("mail.test",)).collect()}
    assert got == {
        ("name", "acme ltd", "acme ltd", 2, 3),
        ("name", "beta", "beta", 3, 3),
        ("name", "gamma", "gamma", 1, 1),
        ("domain", "acme.test", "acme ltd", 4, 3),
        ("domain", "split.test", "split.test", 2, 0),
        ("domain", "void.test", "void.test", 0, 0),
    }
