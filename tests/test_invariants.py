"""Laws that tie the reports together, checked on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from enrollview.operators import kpis, profiles, segments
from enrollview.plans import jobs


@pytest.fixture(scope="module")
def clean(spark, odd):
    return jobs.cleaned(spark, odd).cache()


def _by_segment(df):
    return {r["segment"]: r for r in df.collect()}


def test_active_plus_legacy_is_all(clean):
    for report, cols in (
        (kpis.overall_kpis(segments.learner_facts(clean)), ["total", "completed", "unique_users", "ext_total", "int_total"]),
        (kpis.external_kpis(segments.value_counts(clean, ["company_enriched"])), ["total", "completed", "in_progress", "enrolled_only"]),
        (kpis.internal_kpis(segments.learner_facts(clean)), ["total", "completed", "unique_users"]),
        (kpis.profile_kpis(segments.learner_facts(clean)), ["total_users", "mobile_yes"]),
    ):
        s = _by_segment(report)
        for c in cols:
            assert s["active"][c] + s["legacy"][c] == s["all"][c], c
    u = segments.user_segments(segments.learner_facts(clean)).first()
    assert u["active_users"] + u["legacy_users"] == u["total_users"]


def test_audiences_add_up(clean):
    for r in kpis.overall_kpis(segments.learner_facts(clean)).collect():
        assert r["ext_total"] + r["int_total"] == r["total"]


def test_histogram_and_roles_sum_to_learners(spark, clean, odd):
    prof = profiles.user_profiles(segments.learner_facts(clean), jobs.title_rules(spark, odd))
    totals = {r["segment"]: r["total_users"] for r in kpis.profile_kpis(segments.learner_facts(clean)).collect()}
    hist, roles = {}, {}
    for r in profiles.completion_histogram(prof).collect():
        hist[r["segment"]] = hist.get(r["segment"], 0) + r["users"]
    for r in profiles.title_group_summary(prof).collect():
        roles[r["segment"]] = roles.get(r["segment"], 0) + r["users"]
    assert hist == totals and roles == totals


def test_repartitioning_changes_nothing(spark, odd, clean):
    shuffled = clean.repartition(13, "course")
    for fn, facts in (
        (kpis.external_kpis, lambda rows: segments.value_counts(rows, ["company_enriched"])),
        (kpis.overall_kpis, segments.learner_facts),
        (segments.dataset_summary, segments.learner_facts),
    ):
        assert sorted(map(tuple, fn(facts(clean)).collect())) == sorted(map(tuple, fn(facts(shuffled)).collect()))


def test_approximate_counts_are_close(spark, odd, clean):
    exact = segments.user_segments(segments.learner_facts(clean)).first()
    approx = segments.approx_user_segments(clean).first()
    for c in ("active_users", "legacy_users", "total_users"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    assert abs(approx["legacy_pct"] - exact["legacy_pct"]) <= 0.05 * exact["legacy_pct"]
    metrics = {(r["window"], r["company"]): r["users"] for r in jobs.company_metrics(spark, odd).collect()}
    for r in jobs.approx_company_users(spark, odd).collect():
        true = metrics[(r["window"], r["company"])]
        if true < 100:
            assert r["users_est"] == true
        else:
            assert abs(r["users_est"] - true) <= 0.05 * true


def test_approximate_segments_of_a_small_legacy_group(spark):
    for salt in range(3):
        rows = spark.range(100_000).select(
            F.concat(F.lit(f"{salt}-"), F.col("id")).alias("username"),
            F.when(F.col("id") % 10 > 0, "2025-01-01").otherwise("2023-01-01").cast("timestamp_ntz").alias("last_access"),
        )
        found = segments.approx_user_segments(rows.union(rows.limit(500))).first()
        assert abs(found["legacy_users"] - 10_000) < 500 and abs(found["active_users"] - 90_000) < 4_500
