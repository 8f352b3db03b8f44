"""Report runs store what they compute: reruns, guards, merges and exports."""

import os

import pytest
from pyspark.sql import functions as F

from qalens.operators.store import EmptyBatchError
from qalens.plans import releases, reports, repos


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_coverage_rerun_replaces_the_date(spark, small, scratch):
    reports.coverage(spark, small, scratch, as_of="2026-01-01")
    first = spark.read.parquet(f"{scratch}/snapshots/coverage").count()
    reports.coverage(spark, small, scratch, as_of="2026-01-01")
    reports.coverage(spark, small, scratch, as_of="2026-01-02")
    snap = spark.read.parquet(f"{scratch}/snapshots/coverage")
    assert snap.filter(F.col("snapshot_date") == "2026-01-01").count() == first
    assert snap.count() == 2 * first
    wh = reports.Warehouse(spark, scratch)
    assert wh.table("suites").current_version() == 2
    assert wh.table("suites").read().count() == wh.table("suites").read().select("project_id", "suite_id").distinct().count()


def test_guarded_replace_keeps_table(spark, small, scratch):
    reports.qa_requests(spark, small, scratch)
    wh = reports.Warehouse(spark, scratch)
    before = wh.table("qa_requests").read().count()
    with pytest.raises(EmptyBatchError):
        reports.desktop_requests(spark, small, scratch, projects=["NO-SUCH-PROJECT"])
    assert wh.table("desktop_requests").read() is None
    with pytest.raises(EmptyBatchError):
        reports.worklogs(spark, small, scratch, board=["NO-SUCH-BOARD"])
    assert wh.table("qa_requests").read().count() == before


def test_team_issue_merge_is_idempotent(spark, small, scratch):
    first = reports.team_issues(spark, small, scratch)
    wh = reports.Warehouse(spark, scratch)
    stored = sorted(tuple(r) for r in wh.table("qa_team_issues").read().collect())
    again = reports.team_issues(spark, small, scratch)
    assert first["inserted"] > 0 and again["inserted"] == 0 and again["updated"] == 0
    assert sorted(tuple(r) for r in wh.table("qa_team_issues").read().collect()) == stored


def test_syncs_never_duplicate(spark, small, scratch):
    reports.tracked_bugs(spark, small, scratch)
    reports.ci_builds(spark, small, scratch)
    wh = reports.Warehouse(spark, scratch)
    bugs1, builds1 = wh.table("tracked_bugs").read().count(), wh.table("builds").read().count()
    reports.tracked_bugs(spark, small, scratch)
    reports.ci_builds(spark, small, scratch)
    assert wh.table("tracked_bugs").read().count() == bugs1
    builds_now = wh.table("builds").read()
    assert builds_now.count() == builds1 == builds_now.select("app", "build_number").distinct().count()


def test_rate_exports(spark, small, scratch):
    out = reports.release_rates(spark, small, scratch, run="r1")
    assert out["alerts"].count() == 2
    folders = os.listdir(f"{scratch}/exports/release_rates/r1")
    assert any(f.startswith("project=") for f in folders) or any(f.endswith(".csv") for f in folders)
    reports.release_rates(spark, small, scratch, run="r2")
    snap = spark.read.parquet(f"{scratch}/snapshots/release_rates")
    assert snap.count() == snap.select("snapshot_date", "project", "raw").distinct().count()


@pytest.mark.parametrize("run,stored,keys", [
    (reports.release_rates, "snapshots/release_rates", ["snapshot_date", "project", "raw"]),
    (reports.review_issues, "snapshots/review_issues", ["snapshot_date", "project", "release", "issue_id"]),
    (reports.new_crash_issues, None, None),
    (reports.repo_issues, None, None),
])
def test_a_daily_run_repeats_with_its_defaults(spark, small, scratch, run, stored, keys):
    first, again = run(spark, small, scratch), run(spark, small, scratch)
    assert first["export"] != again["export"]
    texts = [spark.read.option("header", True).csv(out["export"]) for out in (first, again)]
    assert texts[0].columns == texts[1].columns and texts[0].exceptAll(texts[1]).isEmpty()
    if stored:
        before = spark.read.parquet(f"{scratch}/{stored}").count()
        run(spark, small, scratch, as_of="2025-12-31T00:00Z")
        rows = spark.read.parquet(f"{scratch}/{stored}")
        assert rows.count() == rows.select(*keys).distinct().count() > before > 0
    elif run is reports.repo_issues:
        table = reports.Warehouse(spark, scratch).table("repo_issues")
        assert table.current_version() == 1 and table.read().count() == table.read().select(*repos.KEYS).distinct().count()


def test_one_platform_of_plans_and_runs(spark, small, scratch):
    reports.plans_and_runs(spark, small, scratch, platform="android")
    wh = reports.Warehouse(spark, scratch)
    projects = {r[0] for r in spark.read.parquet(f"{small}/test_cases.parquet").where("platform = 'android'").select("project_id").distinct().collect()}
    assert {r[0] for r in wh.table("plans").read().select("project_id").distinct().collect()} == projects
    assert wh.table("runs").read().join(wh.table("plans").read(), "plan_id", "left_anti").isEmpty()


def test_an_issue_without_a_link_still_has_a_line(spark, small, scratch):
    # Made-up issue for the test.
    issue = spark.read.parquet(f"{small}/repo_issues.parquet").where("pull_request is null").limit(1)
    issue.select(*[c for c in issue.columns if c not in ("project", "html_url", "title", "state", "assignee", "created_at", "author_association")],
                 F.lit("lumen-ios").alias("project"), F.lit(None).cast("string").alias("html_url"), F.lit("Crash").alias("title"),
                 F.lit("open").alias("state"), F.lit(None).cast("struct<login:string>").alias("assignee"),
                 F.lit("2025-12-31T00:00:00Z").alias("created_at"), F.lit("NONE").alias("author_association")
                 ).write.parquet(f"{scratch}/repo_issues.parquet")
    row = repos.issue_digest(spark, scratch, repos=["lumen-ios"]).first()
    assert row.issues == 1 and row.digest.startswith("• <|Crash> (")


def test_other_runs(spark, small, scratch):
    assert "plans_version" in reports.plans_and_runs(spark, small, scratch)
    reports.milestones(spark, small, scratch)
    reports.test_results(spark, small, scratch)
    reports.test_health(spark, small, scratch)
    reports.qa_needed(spark, small, scratch)
    reports.bug_reports(spark, small, scratch)
    reports.review_issues(spark, small, scratch, run="r1")
    reports.new_crash_issues(spark, small, scratch, run="r1")
    out = reports.repo_issues(spark, small, scratch, run="r1")
    assert out["digest"].count() == 3
    wh = reports.Warehouse(spark, scratch)
    for name in ("plans", "runs", "milestones", "test_results", "test_health", "verify_queue", "repo_issues"):
        assert wh.table(name).read() is not None, name


def test_user_roster_run(spark, scratch):
    # Made-up user export for the test.
    users = spark.createDataFrame(
        [(1, "Ann", "ann@example.test", True, "tester", 1), (2, "Ann", "ann@example.test", False, "lead", 2),
         (2, "Bo", "bo@example.test", True, "tester", 3)],
        "project_id long, name string, email string, is_active boolean, role string, seq long")
    users.write.parquet(f"{scratch}/export/users.parquet")
    out = reports.users(spark, f"{scratch}/export", scratch, as_of="2026-01-01")
    reports.users(spark, f"{scratch}/export", scratch, as_of="2026-01-01")
    snap = spark.read.parquet(f"{scratch}/snapshots/users")
    assert snap.count() == 2
    assert {r.email: r.status for r in snap.collect()} == {"ann@example.test": "inactive", "bo@example.test": "active"}
    assert out["per_project"].filter("all_projects = 1").first().users == 2


def test_labelled_issues_and_crash_texts_are_stored(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    reports.labelled_issues(spark, tables, scratch)
    stored = reports.Warehouse(spark, scratch).table("labelled_issues").read()
    assert stored.exceptAll(repos.labelled_issues(spark, tables)).isEmpty()
    url, driver = "jdbc:derby:memory:crash_texts;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    reports.crash_issue_texts(spark, tables, url, "ISSUES", driver)
    want = releases.strip_four_byte(spark, tables)
    back = spark.read.jdbc(url, "ISSUES", properties=driver)
    assert back.count() == want.count() > 0
    assert back.select(*want.columns).exceptAll(want).isEmpty()


def test_one_suite_id_in_two_projects(spark):
    from qalens.plans.testing import executions_from
    from qalens.sources.tables import DDL

    run = {"id": 5, "suite_id": 9}
    plan = (1, 1, "Automated", 701, 0, None, 0, 0, 0, 0, 0, [{"suite_id": 9, "runs": [run]}], 1)
    names = [c.split()[0] for c in ("id x,project_id x,name x,created_by x,created_on x,completed_on x,passed_count x,"
                                    "failed_count x,blocked_count x,retest_count x,untested_count x,entries x,seq x").split(",")]
    plans = spark.createDataFrame([dict(zip(names, plan, strict=True))], DDL["test_plans"])
    results = spark.createDataFrame([{"id": 1, "run_id": 5, "case_id": 3, "elapsed": "5s", "created_on": 1, "seq": 1}],
                                    DDL["test_results"])
    cases = spark.createDataFrame([{"id": p, "project_id": p, "suite_id": 9, "suite_name": f"of {p}", "seq": p}
                                   for p in (1, 2)], DDL["test_cases"])
    assert [r.suite_name for r in executions_from(plans, results, cases).collect()] == ["of 1"]
