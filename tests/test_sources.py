"""Archives, CSV files and the snapshot: exact round trips on built inputs."""

from __future__ import annotations

import datetime as dt
import io
import os
import uuid
import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from enrollview.config import EXPORT_HEADERS, RAW_COLUMNS
from enrollview.plans.refresh import refresh_snapshot
from enrollview.sources.archives import archive_status, scan_archives
from enrollview.sources.commits import read_commits
from enrollview.sources.csv_files import csv_scan
from enrollview.sources.snapshot import SnapshotStore

HEADER = "Username,Email,Course title,Enrollment Date,Course Enrollment Status,job_title,status"


def _zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark, items):
    rows = [(name, dt.datetime(2025, 12, i + 1, 6, 0), len(content), content) for i, (name, content) in enumerate(items)]
    return spark.createDataFrame(rows, "archive_name string, exported_at timestamp_ntz, length bigint, content binary")


# Report texts below are made up for the tests.
PLAIN = (HEADER + "\nu1,u1@x.example,C1,2024-01-01,Completed,Dev,Active\nu2,,C2,2024-01-02,NA,,Inactive\n").encode()
QUIRKY = (
    "﻿  Username , Email ,Course title,Enrollment Date,job_title\r\n"
    'u3,u3@x.example,"Course, with comma",2024-02-01,"Line one\nline two"\r\n'
    'u4, padded@x.example ,"He said ""hi""",2024-02-02,#N/A\r\n'
    "\r\n"
    "u5,u5@x.example,C5,2024-02-03\r\n"
).encode("utf-8")
NO_EMAIL = b"Username,Course title,Enrollment Date\nu6,C6,2024-03-01\n"


def test_archive_variants(spark):
    archives = _archives(
        spark,
        [
            ("plain.zip", _zip([("report.csv", PLAIN)])),
            ("quirky.zip", _zip([("manifest.json", b"{}"), ("Report.CSV", QUIRKY), ("summary.csv", b"metric,value\nrows,3\n")])),
            ("failed.zip", _zip([("README.txt", b"no rows")])),
            ("noemail.zip", _zip([("r.csv", NO_EMAIL)])),
        ],
    )
    rows = {(r["archive_name"], r["line_no"]): r for r in scan_archives(archives).collect()}
    assert sorted(rows) == [("plain.zip", 1), ("plain.zip", 2), ("quirky.zip", 1), ("quirky.zip", 2), ("quirky.zip", 3)]
    assert rows[("plain.zip", 2)]["email"] is None and rows[("plain.zip", 2)]["enrollment_status"] is None
    assert rows[("plain.zip", 1)]["account_status"] == "Active"
    q1, q2, q3 = rows[("quirky.zip", 1)], rows[("quirky.zip", 2)], rows[("quirky.zip", 3)]
    assert q1["username"] == "u3" and q1["course_title"] == "Course, with comma" and q1["job_title"] == "Line one\nline two"
    assert q2["email"] == " padded@x.example " and q2["course_title"] == 'He said "hi"' and q2["job_title"] is None
    assert q3["job_title"] is None and q3["progress_pct"] is None
    status = {r["archive_name"]: (r["status"], r["member"]) for r in archive_status(archives).collect()}
    assert status == {
        "plain.zip": ("ok", "report.csv"),
        "quirky.zip": ("ok", "Report.CSV"),
        "failed.zip": ("no_csv_member", None),
        "noemail.zip": ("missing_headers", "r.csv"),
    }


def test_csv_reader_variants(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_bytes(QUIRKY)
    got = sorted((r["username"], r["email"], r["course_title"], r["job_title"]) for r in csv_scan(spark, str(folder)).collect())
    assert got == [
        ("u3", "u3@x.example", "Course, with comma", "Line one\nline two"),
        ("u4", " padded@x.example ", 'He said "hi"', None),
        ("u5", "u5@x.example", "C5", None),
    ]


def test_csv_round_trip_of_export_rows(spark, tmp_path, odd):
    from enrollview.operators.cleaning import null_missing_values
    from enrollview.sources import tables

    export = tables.read_table(spark, odd, tables.ENROLLMENT_EXPORT)
    path = str(tmp_path / "export")
    (
        export.select("row_no", *[export[c].alias(h) for h, c in EXPORT_HEADERS])
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    back = csv_scan(spark, path)
    expected = null_missing_values(export).select("row_no", *RAW_COLUMNS)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_snapshot_refresh_keeps_previous_and_reruns_identically(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snapshot"))
    assert refresh_snapshot(_archives(spark, [("failed.zip", _zip([("x.txt", b"-")]))]), (), store).count() == 0

    good = _archives(spark, [("old.zip", _zip([("r.csv", PLAIN)])), ("new.zip", _zip([("r.csv", QUIRKY)]))])
    first = sorted(map(tuple, refresh_snapshot(good, (), store).collect()))
    assert [r[1] for r in first] == ["u3", "u4", "u5"]
    assert [r[0] for r in first] == [1, 2, 3]
    again = sorted(map(tuple, refresh_snapshot(good, (), store).collect()))
    assert again == first
    assert read_commits(spark, str(tmp_path / "snapshot" / "commits")).count() == 1

    failed_only = _archives(spark, [("failed.zip", _zip([("x.txt", b"-")]))])
    kept = sorted(map(tuple, refresh_snapshot(failed_only, (), store).collect()))
    assert kept == first
    assert store.current_version().endswith("new.zip")


def test_ingest_stream_appends_each_archive_once(spark, tmp_path):
    from enrollview.streaming.ingest import failed_archives, ingested_rows, start_archive_ingest

    base = tmp_path / f"ingest-{uuid.uuid4().hex[:8]}"
    landing = base / "landing"
    (landing / "one").mkdir(parents=True)
    (landing / "one" / "plain.zip").write_bytes(_zip([("report.csv", PLAIN)]))
    (landing / "one" / "failed.zip").write_bytes(_zip([("README.txt", b"no rows")]))
    args = (str(landing), str(base / "ingested"), str(base / "checkpoint"))
    start_archive_ingest(spark, *args).awaitTermination()

    (landing / "two").mkdir()
    (landing / "two" / "quirky.zip").write_bytes(_zip([("Report.CSV", QUIRKY)]))
    (landing / "two" / "plain.zip").write_bytes(_zip([("report.csv", PLAIN)]))
    start_archive_ingest(spark, *args).awaitTermination()

    got = sorted((r["archive_name"], r["line_no"]) for r in ingested_rows(spark, str(base / "ingested")).collect())
    assert got == [("plain.zip", 1), ("plain.zip", 2), ("quirky.zip", 1), ("quirky.zip", 2), ("quirky.zip", 3)]
    failed = [r["archive_name"] for r in failed_archives(spark, str(base / "ingested")).collect()]
    assert failed == ["failed.zip"]


def test_ingest_batches_are_bounded_by_size(spark, tmp_path):
    from enrollview.sources.commits import read_commits
    from enrollview.streaming.ingest import ingested_rows, start_archive_ingest

    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(5):
        (landing / f"{i}.zip").write_bytes(_zip([("report.csv", PLAIN)]))
    for name, limit, batches in (("small", dict(max_bytes_per_trigger=1), 5), ("usual", {}, 1)):
        output = str(tmp_path / name)
        start_archive_ingest(spark, str(landing), output, str(tmp_path / f"{name}-checkpoint"), **limit).awaitTermination()
        assert read_commits(spark, f"{output}/commits").count() == batches
        assert ingested_rows(spark, output).count() == 10


def test_running_counts_resume_without_double_counting(spark, tmp_path):
    from enrollview.streaming.counts import enrollment_counts, running_counts, start_running_counts
    from tests.rows import RAW_DDL, raw_rows

    rows = [
        dict(email="a@corp.example", enrollment_date="2025-01-05", enrollment_status="Completed"),
        dict(email="b@x.example", enrollment_date="2025-01-06"),
        dict(email="b@x.example", enrollment_date="2025-02-01", enrollment_status="Completed"),
        dict(email="b@x.example", enrollment_date="junk"),
    ]
    late = [dict(email="c@x.example", enrollment_date="2021-03-01"), dict(email="c@x.example", enrollment_date="2025-01-07")]
    base = tmp_path / "counts"
    source = str(base / "rows")
    args = (source, RAW_DDL, (), str(base / "table"), str(base / "checkpoint"))
    raw_rows(spark, rows).write.parquet(source)
    start_running_counts(spark, *args).awaitTermination()
    raw_rows(spark, late).write.mode("append").parquet(source)
    start_running_counts(spark, *args).awaitTermination()
    start_running_counts(spark, *args).awaitTermination()

    got = sorted(map(tuple, running_counts(spark, str(base / "table")).collect()))
    expected = sorted(map(tuple, enrollment_counts(raw_rows(spark, rows + late), ()).collect()))
    assert got == expected
    assert (
        "external",
        dt.date(2025, 1, 1),
        2,
        0,
    ) in got and ("external", dt.date(2021, 3, 1), 1, 0) in got and ("internal", dt.date(2025, 1, 1), 1, 1) in got


def test_executor_functions_run_without_the_package(tmp_path):
    # The unpacking module is shipped by value: a Python process that cannot
    # import the package can still unpickle and run it.
    import subprocess
    import sys

    from pyspark import cloudpickle

    from enrollview.sources import archives

    blob = tmp_path / "fn.pkl"
    blob.write_bytes(cloudpickle.dumps((archives._unpack_batches, _zip([("r.csv", PLAIN)]))))
    code = (
        "import pickle, sys, pandas as pd\n"
        "assert not any('enrollview' in p for p in sys.modules)\n"
        f"fn, content = pickle.load(open({str(blob)!r}, 'rb'))\n"
        "out = list(fn(iter([pd.DataFrame({'archive_name': ['a.zip'], 'source': [content]})])))\n"
        "print(sum(len(x) for x in out))\n"
        "assert 'enrollview' not in ' '.join(sys.modules)\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", code], cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=120)
    assert run.returncode == 0, run.stderr
    assert run.stdout.strip() == "2"


def test_unrecorded_attempts_stay_invisible_and_recorded_batches_are_skipped(spark, tmp_path):
    from enrollview.sources.archives import binary_files_as_archives
    from enrollview.streaming.ingest import ingested_rows, write_batch

    out = str(tmp_path / "ingested")
    # A batch whose attempt was written but never recorded, as after a crash.
    spark.createDataFrame([("ghost.zip", 9)], "archive_name string, line_no bigint").write.parquet(
        f"{out}/rows/batch_id=0/attempt=astale"
    )
    landing = tmp_path / "landing place"
    landing.mkdir()
    (landing / "plain.zip").write_bytes(_zip([("r.csv", PLAIN)]))
    batch = binary_files_as_archives(spark.read.format("binaryFile").load(str(landing)))
    assert "content" not in batch.columns
    write_batch(batch, 0, out)
    write_batch(batch, 0, out)  # the same batch replayed after its record
    got = sorted((r["archive_name"], r["line_no"]) for r in ingested_rows(spark, out).collect())
    assert got == [("plain.zip", 1), ("plain.zip", 2)]
    assert read_commits(spark, f"{out}/commits").count() == 1


def test_documents_switch_as_a_whole(spark, tmp_path):
    from enrollview.plans.refresh import current_documents, write_documents

    root = str(tmp_path / "documents")
    assert current_documents(spark, root) is None
    write_documents(spark.createDataFrame([("a", "{}"), ("b", "[]")], "name string, json string"), root)
    write_documents(spark.createDataFrame([("a", '{"x":1}')], "name string, json string"), root)
    assert sorted(map(tuple, current_documents(spark, root).collect())) == [("a", '{"x":1}')]


def test_damaged_archives_are_reported_and_long_fields_are_read(spark, tmp_path):
    long_title = HEADER + "\nu7,u7@x.example," + "long " * 28_000 + ",2024-01-01,Completed,Dev,Active\n"
    late_byte = PLAIN * 40_000 + b"u8,\xff\xfe,C8,2024-01-01\n"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("report.csv", PLAIN * 5_000)
    damaged = bytearray(packed.getvalue())
    damaged[len(damaged) // 2] ^= 0xFF
    archives = _archives(
        spark, [("long.zip", _zip([("r.csv", long_title.encode())])), ("late.zip", _zip([("r.csv", late_byte)])), ("body.zip", bytes(damaged))]
    )
    rows = scan_archives(archives).collect()
    assert [(r["username"], len(r["course_title"])) for r in rows] == [("u7", 140_000)]
    assert {r["archive_name"]: r["status"] for r in archive_status(archives).collect()} == {"long.zip": "ok", "late.zip": "unreadable", "body.zip": "unreadable"}
    snapshot = refresh_snapshot(archives, (), SnapshotStore(spark, str(tmp_path / "snapshot")))
    assert [r["username"] for r in snapshot.collect()] == ["u7"]


def test_snapshot_follows_domains_and_content(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snapshot"))
    first = _archives(spark, [("a.zip", _zip([("r.csv", PLAIN)]))])
    assert {r["company_enriched"] for r in refresh_snapshot(first, (), store).collect()} == {"x.example", ""}
    assert {r["company_enriched"] for r in refresh_snapshot(first, ("x.example",), store).collect()} == {""}
    changed = _archives(spark, [("a.zip", _zip([("r.csv", PLAIN.replace(b"u1,", b"u9,"))]))])
    assert {r["username"] for r in refresh_snapshot(changed, ("x.example",), store).collect()} == {"u9", "u2"}


def test_csv_files_of_different_layouts(spark, tmp_path):
    (tmp_path / "old.csv").write_text("Username,Email,Course title,Enrollment Date,Completion Date\nu1,u1@x.example,C,2022-01-01,2022-02-01\n")
    (tmp_path / "new.csv").write_text("Email,Course Last Access Date,Username,Enrollment Date,Course title\nu2@x.example,2024-02-01,u2,2024-01-01,C\n")
    rows = {r["username"]: (r["email"], r["completion_date"], r["course_last_access"]) for r in csv_scan(spark, str(tmp_path)).collect()}
    assert rows == {"u1": ("u1@x.example", "2022-02-01", None), "u2": ("u2@x.example", None, "2024-02-01")}
    (tmp_path / "bad.csv").write_text("Username,Email,Course title\nu3,u3@x.example,C\n")
    with pytest.raises(PythonException, match="bad.csv lacks the headers Enrollment Date"):
        csv_scan(spark, str(tmp_path)).collect()


def test_many_csv_files_need_one_job(spark, tmp_path):
    header = ["Username", "Email", "Course title", "Enrollment Date"]
    for i in range(60):
        order = header[i % 4 :] + header[: i % 4]
        values = {"Username": f"u{i}", "Email": "", "Course title": '"two\nlines"', "Enrollment Date": "2024-01-01"}
        (tmp_path / f"{i}.csv").write_text(",".join(order) + "\n" + (",".join(values[c] for c in order) + "\n") * 3)
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header-only.csv").write_text(",".join(header) + "\n")
    spark.sparkContext.setJobGroup("csv", "count the jobs")
    rows = csv_scan(spark, str(tmp_path)).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("csv")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r["username"] for r in rows) == sorted(f"u{i}" for i in range(60) for _ in range(3))
    assert {(r["email"], r["course_title"], r["row_no"]) for r in rows} == {(None, "two\nlines", None)}
    assert len(jobs) <= 2
    wide = header + [f"x{i}" for i in range(70)]
    (tmp_path / "wide.csv").write_text(",".join(wide) + "\n")
    with pytest.raises(PythonException, match="wide.csv has more than 30 columns"):
        csv_scan(spark, str(tmp_path)).collect()
    assert csv_scan(spark, str(tmp_path), max_columns=80).count() == 180


def test_a_refresh_opens_no_archive_older_than_the_one_it_loads(spark, monkeypatch):
    from enrollview.plans import refresh

    opened = []

    def watched(archives):
        opened.extend(r["archive_name"] for r in archives.select("archive_name").collect())
        return archive_status(archives)

    monkeypatch.setattr(refresh, "archive_status", watched)
    good, failed = _zip([("r.csv", PLAIN)]), _zip([("x.txt", b"-")])
    rows = [(f"{i:02}.zip", dt.datetime(2025, 1, 1 + i // 2), good) for i in range(20)] + [("undated.zip", None, good)]
    archives = spark.createDataFrame(rows, "archive_name string, exported_at timestamp_ntz, content binary")
    assert refresh.newest_usable_archive(archives)["archive_name"] == "19.zip"
    assert opened == ["19.zip"]
    opened.clear()
    broken = archives.withColumn("content", F.when(F.col("archive_name") >= "17", F.lit(bytearray(failed))).otherwise(F.col("content")))
    assert refresh.newest_usable_archive(broken.filter("archive_name != 'undated.zip'"))["archive_name"] == "16.zip"
    assert sorted(opened) == ["13.zip", "14.zip", "15.zip", "16.zip", "17.zip", "18.zip", "19.zip"]
    none = spark.createDataFrame([("a.zip", None, failed), ("b.zip", None, failed)], archives.schema)
    assert refresh.newest_usable_archive(none) is None


def test_comparison_ranges_of_each_day(spark):
    from enrollview.operators.periods import period_windows_by_day

    days = spark.createDataFrame([(dt.date(2024, 3, 31),), (dt.date(2024, 3, 31),), (None,)], "as_of date")
    found = {(r["period"], r["side"]): (str(r["start"]), str(r["end"]), r["label"]) for r in period_windows_by_day(days).collect()}
    assert {k: v[:2] for k, v in found.items()} == {
        ("wow", "current"): ("2024-03-25", "2024-04-01"),
        ("wow", "prior"): ("2024-03-18", "2024-03-25"),
        ("mom", "current"): ("2024-03-01", "2024-04-01"),
        ("mom", "prior"): ("2024-02-01", "2024-03-01"),
        ("yoy", "current"): ("2023-03-01", "2024-04-01"),
        ("yoy", "prior"): ("2022-03-01", "2023-03-01"),
    }
    assert found[("mom", "prior")][2] == "February 2024"
