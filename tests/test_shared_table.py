"""The stored cleaned table that reports share, and ranks over all tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from enrollview.operators import cleaning
from enrollview.operators.ranking import rank_all
from enrollview.plans import jobs
from enrollview.sources import tables
from tests.rows import raw_rows


@pytest.fixture
def tables_dir(spark, tmp_path):
    rows = [dict(username=f"u{i}", email=f"u{i}@firm{i % 2}.example", enrollment_date="2024-01-01") for i in range(6)]
    raw_rows(spark, rows).write.parquet(tables.table_path(str(tmp_path), tables.ENROLLMENT_EXPORT))
    spark.createDataFrame([("firm1.example",)], "domain string").write.parquet(tables.table_path(str(tmp_path), tables.CONSUMER_DOMAINS))
    return str(tmp_path)


def test_reports_clean_the_export_once_until_an_input_changes(spark, tables_dir, monkeypatch):
    cleanings = []
    clean = cleaning.clean_enrollments
    monkeypatch.setattr(cleaning, "clean_enrollments", lambda *a, **k: cleanings.append(1) or clean(*a, **k))
    assert jobs.user_segments(spark, tables_dir).first()["total_users"] == 6
    users = jobs.user_activity_segments(spark, tables_dir)
    assert users.count() == 6 and len(cleanings) == 1
    assert not any(tables.ENROLLMENT_EXPORT in f for f in users.inputFiles())

    raw_rows(spark, [dict(username="new", row_no=7)]).write.mode("append").parquet(tables.table_path(tables_dir, tables.ENROLLMENT_EXPORT))
    assert jobs.user_segments(spark, tables_dir).first()["total_users"] == 7
    assert len(cleanings) == 2

    companies = {r["company_enriched"] for r in jobs.enrich_company(spark, tables_dir).collect()}
    assert companies == {"firm0.example", ""} and len(cleanings) == 2
    spark.createDataFrame([("firm0.example",)], "domain string").write.mode("append").parquet(tables.table_path(tables_dir, tables.CONSUMER_DOMAINS))
    assert {r["company_enriched"] for r in jobs.enrich_company(spark, tables_dir).collect()} == {""}
    assert len(cleanings) == 3


def test_a_million_consumer_domains(spark):
    domains = spark.range(1_000_000).select(F.concat(F.lit("mail"), F.col("id"), F.lit(".example")).alias("domain"))
    domains = domains.union(domains.limit(5)).union(spark.createDataFrame([(None,)], "domain string"))
    rows = raw_rows(spark, [dict(email=e) for e in ("a@mail999999.example", "a@MAIL7.example", "a@mail1000000.example", None, "a")])
    found = cleaning.clean_rows(rows, domains).orderBy("row_id").collect()
    assert [r["company_enriched"] for r in found] == ["", "", "mail1000000.example", "", ""]


def test_ranks_run_on_from_task_to_task(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 50 == 0, "b").otherwise("a").alias("segment"), (F.col("id") * 7 % 1000).alias("n"), "id")
    ranked = rank_all(rows, ["segment"], [F.desc("n"), F.asc("id")]).collect()
    for segment in ("a", "b"):
        mine = sorted((-r["n"], r["id"], r["rank"]) for r in ranked if r["segment"] == segment)
        assert [r for _, _, r in mine] == list(range(1, len(mine) + 1))
    assert len(ranked) == 5000
    assert sorted(r["rank"] for r in rank_all(rows.limit(9), [], [F.desc("id")]).collect()) == list(range(1, 10))
    assert rank_all(rows.limit(0), ["segment"], [F.asc("id")]).collect() == []
