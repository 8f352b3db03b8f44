"""Physical-plan shape of every job: no cartesian products, Python only where trees recurse."""

import importlib

import pytest

JOBS = {
    "testing": ["coverage_snapshot", "suite_catalog", "suite_keys", "automated_plans", "plan_runs",
                "recent_run_counts", "result_durations", "test_executions", "test_health", "status_history_arrival",
                "latest_plan_results", "milestones_report", "plans_in_window", "plan_outcomes", "weekly_activity",
                "health_leaderboards", "newly_failing", "result_rate_trend", "result_rate_kpi", "coverage_trend",
                "releases_tested", "automation_share"],
    "bugs": ["normalize_bugs", "tracked_bugs_sync", "overall_qa_bugs", "bugs_by_keyword", "valid_bugs", "verify_queue",
             "verify_queue_count", "meta_bug_children", "bug_changes", "release_flags", "first_fixed_at",
             "release_flag_fixes", "refresh_bugs", "defects_by_release", "fixed_by_release_date", "regression_outcomes",
             "time_to_fix", "bug_work_by_cycle", "bug_status_breakdown", "recently_changed_bugs",
             "bugs_since_high_water", "incident_counts", "open_bug_age"],
    "builds": ["finished_builds", "build_count", "build_runtime_kpi", "build_success_rate"],
    "repos": ["normalize_repo_issues", "repo_issue_sync", "community_issues", "issue_digest", "labelled_issues",
              "merged_pulls"],
    "releases": ["ranked_releases", "eligible_releases", "adoption_rates", "crash_free_rates", "release_rates",
                 "crash_alerts", "crash_issue_stats", "review_issues", "live_releases", "new_issue_candidates",
                 "top_new_issues", "top_new_issues_by_volume", "issue_display", "release_health_trend",
                 "approx_adoption_rates", "approx_issue_users", "strip_four_byte"],
    "work_items": ["qa_requests", "qa_workload", "desktop_requests", "qa_team_issues", "other_team_issues",
                   "upsert_work_items", "merge_audit", "qa_needed_counts", "label_flags", "timeline_text",
                   "comment_text", "worklog_ledger", "time_spent", "features_supported", "missed_milestones",
                   "deferred_features", "tested_through_beta", "request_volume", "workload_vs_capacity",
                   "latest_work_items"],
}
# Jobs that render rich text; time_spent reads the ledger but not its comments, so the renderer is pruned.
RICH_TEXT = {"desktop_requests", "timeline_text", "comment_text", "worklog_ledger", "deferred_features"}
RANGE_JOIN_OVER_FIXED_TABLES = {"release_health_trend"}


@pytest.mark.parametrize("module,job", [(m, j) for m, jobs in JOBS.items() for j in jobs])
def test_plan_shape(spark, data_dir, module, job):
    df = getattr(importlib.import_module(f"qalens.plans.{module}"), job)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    assert ("ArrowEvalPython" in plan) == (job in RICH_TEXT)
    if "BroadcastNestedLoopJoin" in plan:
        assert job in RANGE_JOIN_OVER_FIXED_TABLES


def test_keep_last_limits_before_the_shuffle(spark, data_dir):
    from qalens.plans.bugs import normalize_bugs

    plan = normalize_bugs(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "Final" in plan
    # The partial limit sits below (after, in the printed tree) the exchange that feeds the final one.
    lines = [line for line in plan.splitlines() if "WindowGroupLimit" in line or "Exchange" in line]
    kinds = ["final" if "Final" in line else "partial" if "Partial" in line else "exchange" for line in lines]
    assert kinds.index("final") < kinds.index("exchange") < kinds.index("partial")


@pytest.mark.parametrize("job", ["release_rates", "release_health_trend"])
def test_release_reports_read_sessions_three_times(spark, data_dir, job):
    from qalens.plans import releases

    df = getattr(releases, job)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("sessions.parquet") <= 3


def test_results_stay_where_they_are_to_meet_the_runs_of_two_plans(spark, data_dir):
    from qalens.plans.testing import latest_plan_results

    plan = latest_plan_results(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
