"""Physical plans: native expressions only, pruned scans, limited top-k."""

from __future__ import annotations

import pytest

from enrollview.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "clean_enrollments",
    "external_kpis",
    "overall_monthly",
    "user_profiles",
    "top_users",
    "company_metrics",
    "segment_comparison",
    "zero_progress_kpis",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", REPORTS)
def test_scans_read_only_needed_columns(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    # Columns no report uses are never read.
    assert "first_name" not in plan and "final_score" not in plan and "sfdc_user_type" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = jobs.top_users(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_window_over_the_fact_rows_per_learner(spark, sf001):
    plan = _plan(jobs.clean_enrollments(spark, sf001))
    assert "Window" not in plan
