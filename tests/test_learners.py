"""Accounts, activity, recommendations, outlook, publishing and erasure, against plain Python. All learners are made up."""

from __future__ import annotations

import collections
import io
import math
import random
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from enrollview.functions.rules import Rule
from enrollview.operators.accounts import learner_accounts
from enrollview.operators.activity import active_learners, activity_months
from enrollview.operators.cleaning import clean_enrollments
from enrollview.operators.outlook import completion_outlook
from enrollview.operators.publishing import DETAILS, shareable_enrollments
from enrollview.operators.recommendations import COURSE_RECOMMENDATIONS_SQL, course_recommendations
from enrollview.plans import jobs
from enrollview.sources.erasure import erase_learners, write_archive_files
from tests.rows import raw_rows
from tests.sql_check import assert_same


def test_accounts_with_chains_of_shared_addresses(spark):
    rows = [("b", "x@a.test"), ("c", " X@A.test "), ("c", "y@a.test"), ("a", "y@a.test"), ("d", None), ("e", "@a.test"), ("f", "@a.test"), ("g", "x@")]
    rows += [("h", "x@"), ("B", "z@a.test"), ("i", "u@v@w"), ("j", "u@v@w"), (None, "z@a.test"), ("b", "x@a.test"), ("k", "noat"), ("l", "noat")]
    active = "2024-06-01"
    clean = clean_enrollments(raw_rows(spark, [dict(username=u, email=e, user_last_access=active if u == "a" else None) for u, e in rows]), ())
    found = {r["username"]: (r["person"], r["accounts"], r["is_active"]) for r in learner_accounts(clean).collect()}
    alone = {u: (u, 1, False) for u in "defghBkl"}
    assert found == alone | {u: ("a", 3, True) for u in "abc"} | {u: ("i", 2, False) for u in "ij"}


def test_many_accounts_against_merged_sets(spark):
    rng = random.Random(5)
    rows = [(f"u{rng.randrange(400)}", f"m{rng.randrange(350)}@a.test") for _ in range(450)] + [(f"v{i}", "desk@a.test") for i in range(300)]
    group = {u: {u} for u, _ in rows}
    by_mail = collections.defaultdict(list)
    for u, m in rows:
        by_mail[m].append(u)
    for users in by_mail.values():
        merged = set().union(*(group[u] for u in users))
        for u in merged:
            group[u] = merged
    clean = clean_enrollments(raw_rows(spark, [dict(username=u, email=e) for u, e in rows]), ())
    found = {r["username"]: (r["person"], r["accounts"]) for r in learner_accounts(clean).collect()}
    assert found == {u: (min(g), len(g)) for u, g in group.items()}


def test_active_learners_of_each_month(spark):
    rows = [
        dict(username="a", user_last_access=" 2024-01-05 "),
        dict(username="a", completion_date="2024-02-01", course_last_access="2024-02-29 10:00:00"),
        dict(username="a", user_last_access="2024-04-01", enrollment_date="2024-03-01"),
        dict(username="a", user_last_access="2024-04-01", enrollment_date="2024-03-01"),
        dict(username="b", user_last_access="2024-02-03"),
        dict(username="c", user_last_access="31/02/2024"),
        dict(username="NA", user_last_access="2024-02-03"),
        dict(user_last_access="2024-02-03"),
    ]
    found = {str(r["month"]): tuple(r)[1:] for r in active_learners(activity_months(raw_rows(spark, rows))).collect()}
    assert found == {"2024-01-01": (1, 1, 0, 0), "2024-02-01": (2, 1, 1, 0), "2024-04-01": (1, 0, 0, 1)}


def test_archived_exports_add_months(spark, odd):
    alone = active_learners(activity_months(jobs.raw_export(spark, odd))).agg(F.sum("active"), F.sum("new")).first()
    both = jobs.active_learners(spark, odd)
    assert both.filter("active != new + kept + returned").isEmpty()
    total = both.agg(F.sum("active"), F.sum("new")).first()
    assert total[0] >= alone[0] and total[1] >= alone[1]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_recommendations_match_sql(spark, data_root, size):
    assert_same(jobs.course_recommendations(spark, f"{data_root}/{size}"), f"{data_root}/{size}", COURSE_RECOMMENDATIONS_SQL)


def test_a_recommendation_names_its_reason(spark):
    done = dict(enrollment_status="Completed")
    rows = [dict(username=f"u{i}", course_title="Basics", **done) for i in range(16)]
    rows += [dict(username=f"u{i}", course_title="More", **done) for i in range(8)]
    rows += [dict(username=f"u{i}", course_title="Also", **done) for i in range(8)]
    rows += [dict(username="u15", course_title="Also", enrollment_status="Enrolled"), dict(username="w", course_title="More", **done)]
    found = sorted(map(tuple, course_recommendations(clean_enrollments(raw_rows(spark, rows), ())).collect()))
    both = [(f"u{i}", rank, course, 0.5, "Basics") for i in range(8, 15) for rank, course in ((1, "Also"), (2, "More"))]
    assert found == sorted([*both, ("u15", 1, "More", 0.5, "Basics")])


def test_no_learner_carries_all_companions_of_a_course_through_a_shuffle(spark, capsys):
    rows = [dict(username=f"u{i}", course_title=f"C{i % 3}", enrollment_status="Completed") for i in range(60)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        course_recommendations(clean_enrollments(raw_rows(spark, rows), ())).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(username#", capsys.readouterr().out)
    assert shuffled and not any("others#" in columns for columns in shuffled)


def test_outlook_tells_courses_apart_on_learners_it_has_not_seen(spark):
    rng = random.Random(6)
    rows = []
    for i in range(6000):
        hard = rng.random() < 0.5
        status = "Completed" if rng.random() < (0.1 if hard else 0.8) else "Enrolled"
        rows.append(dict(username=f"u{i // 3}", course_title="Hard" if hard else "Easy", enrollment_status=status, enrollment_date="2024-01-01"))
    clean = clean_enrollments(raw_rows(spark, [*rows, dict(row_no=1, **rows[0]), dict(row_no=9000)]), ())
    found = completion_outlook(clean).collect()
    assert sorted(r["row_no"] for r in found) == [*range(1, 6001), 9000]
    held = [r for r in found if r["held_out"]]
    assert 0.08 < len(held) / len(found) < 0.12 and 9000 not in {r["row_no"] for r in held}
    done = sum(r["completed"] for r in held)
    assert abs(sum(r["probability"] for r in held) / done - 1) < 0.1

    def loss(p):
        return -sum(math.log(p(r) if r["completed"] else 1 - p(r)) for r in held) / len(held)

    assert loss(lambda r: r["probability"]) < 0.8 * loss(lambda r: done / len(held))


def test_outlook_without_any_completion(spark):
    clean = clean_enrollments(raw_rows(spark, [dict(username=f"u{i}") for i in range(5)]), ())
    assert all(0 < r["probability"] < 0.01 for r in completion_outlook(clean).collect())
    assert completion_outlook(clean.limit(0)).collect() == []


def test_published_details_are_shared_by_five_learners(spark):
    rules = (Rule(1, "Engineer", ("engineer",)), Rule(2, "Manager", ("manager",)))
    rng = random.Random(7)
    learners = [(f"u{i}", rng.choice(["Acme", "Acme", "Blue", f"Firm {i}"]), rng.choice(["engineer", "manager", "x"]), rng.choice("NESW")) for i in range(200)]
    rows = [dict(username=u, company_name=c, job_title=t, branch_name=b, course_title="C") for u, c, t, b in learners for _ in range(2)]
    rows += [dict(username="u0", company_name="Later Ltd"), dict(company_name="Nobody")]
    clean = clean_enrollments(raw_rows(spark, rows), ())
    found = shareable_enrollments(clean, rules).collect()
    assert len(found) == 401
    groups = collections.defaultdict(set)
    for r in found:
        groups[tuple(r[d] for d in DETAILS)].add(r["learner"])
    assert min(map(len, groups.values())) >= 5
    # Nothing is hidden of groups that were large enough from the start.
    roles = {"engineer": "Engineer", "manager": "Manager", "x": "Other"}
    sizes = collections.Counter((c, roles[t], b) for _, c, t, b in learners)
    assert {g: n for g, n in sizes.items() if n >= 5} == {g: len(l) for g, l in groups.items() if None not in g}
    assert not {r["learner"] for r in found} & {r["learner"] for r in shareable_enrollments(clean, rules).collect()}
    same = [{r["learner"] for r in shareable_enrollments(clean, rules, "a secret").collect()} for _ in range(2)]
    assert same[0] == same[1] and len(same[0]) == 200


def test_too_few_learners_without_details_are_left_out(spark):
    rows = [dict(username=f"u{i}", company_name="Acme") for i in range(5)] + [dict(username=f"v{i}", company_name=f"Firm {i}") for i in range(4)]
    found = shareable_enrollments(clean_enrollments(raw_rows(spark, rows), ()), ())
    assert [r["company"] for r in found.collect()] == ["Acme"] * 5


def _zip(*members: tuple[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members:
            archive.writestr(name, text.encode())
    return out.getvalue()


def test_erased_archives_keep_all_other_text(spark, tmp_path):
    header = '﻿ Username ,Email,"Course title",Enrollment Date\r\n'
    keep = ['stay,s@x.test,"He said ""hi""\r\nthere",2024\r\n', "\r\n", ",other@x.test,C,\r\n", "Gone,g@x.test,C,2024\n", "last,,C,2024"]
    lose = ['gone,g@x.test,"two\nlines",2024\r\n', "NA, G@X.test ,C,2024\r\n"]
    report = header + keep[0] + lose[0] + keep[1] + keep[2] + lose[1] + keep[3] + keep[4]
    rows = [
        ("a.zip", _zip(("notes.txt", "gone"), ("R.CSV", report), ("summary.csv", "gone,1"))),
        ("b.zip", _zip(("r.csv", header + keep[0]))),
        ("c.zip", _zip(("notes.txt", "gone"))),
        ("d.zip", b"not an archive"),
    ]
    archives = spark.createDataFrame([(n, None, c) for n, c in rows], "archive_name string, exported_at timestamp_ntz, content binary")
    requests = spark.createDataFrame([("gone", "g@x.test"), ("gone", None), ("gone", " "), (None, None)], "username string, email string")
    erased = erase_learners(archives, requests, requests)
    found = {r["archive_name"]: r for r in erased.collect()}
    assert {n: (r["records"], r["removed"]) for n, r in found.items()} == {"a.zip": (6, 2), "b.zip": (1, 0), "c.zip": (None, None), "d.zip": (None, None)}
    assert all(bytes(found[n]["content"]) == c for n, c in rows[1:])
    with zipfile.ZipFile(io.BytesIO(bytes(found["a.zip"]["content"]))) as archive:
        assert archive.namelist() == ["notes.txt", "R.CSV", "summary.csv"]
        assert archive.read("R.CSV").decode() == header + "".join(keep)
        assert archive.read("summary.csv") == b"gone,1"
    again = erase_learners(erased.select("archive_name", F.lit(None).cast("timestamp_ntz").alias("exported_at"), "content"), requests, requests)
    assert {r["archive_name"]: r["removed"] for r in again.collect()} == {"a.zip": 0, "b.zip": 0, "c.zip": None, "d.zip": None}
    assert write_archive_files(erased, f"file://{tmp_path}/out") == 4
    assert (tmp_path / "out" / "d.zip").read_bytes() == b"not an archive"
