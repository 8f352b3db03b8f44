"""The daily run stores every report, survives failures and can be repeated."""

import shutil

from qalens.plans import daily, releases, work_items
from qalens.plans.reports import Warehouse

STORED = ["builds", "tracked_bugs", "synced_repo_issues", "community_issues", "qa_team_issues", "test_health", "plans", "runs", "milestones"]


def tables(spark, root):
    warehouse = Warehouse(spark, root)
    out = {name: sorted(map(str, warehouse.table(name).read().collect())) for name in STORED}
    for name in ("coverage", "release_rates", "users"):
        out[name] = sorted(map(str, spark.read.parquet(warehouse.snapshot(name)).collect()))
    return out


def test_a_repeated_day_changes_nothing_and_a_later_one_goes_on(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    first = daily.refresh(spark, source, scratch)
    assert [r[0] for r in first] == list(daily.REPORTS) and {r[1] for r in first} == {"stored"}
    counts = {r[0]: r[2] for r in first}
    assert counts["qa_requests"] == work_items.qa_requests(spark, source).count() > 0
    before = tables(spark, scratch)
    assert daily.refresh(spark, source, scratch) == first
    assert tables(spark, scratch) == before
    daily.refresh(spark, source, scratch, as_of="2026-01-02T00:00Z")
    after = tables(spark, scratch)
    assert after["builds"] == before["builds"] and len(after["coverage"]) == 2 * len(before["coverage"])


def test_reports_of_crash_issues_share_one_count_of_the_events(spark, data_dir, scratch, monkeypatch):
    source, names = f"{data_dir}/sf0.001", ["review_issues", "new_issue_candidates"]
    alone = {name: sorted(map(str, getattr(releases, name)(spark, source).collect())) for name in names}
    counted, count = [], releases.issue_stats_from
    monkeypatch.setattr(releases, "issue_stats_from", lambda *given: counted.append(given) or count(*given))
    monkeypatch.setattr(daily, "REPORTS", {name: daily.REPORTS[name] for name in names})
    assert daily.refresh(spark, source, scratch) == [(name, "stored", len(alone[name])) for name in names]
    assert len(counted) == 1
    stored = Warehouse(spark, scratch).table("new_issue_candidates").read()
    assert sorted(map(str, stored.collect())) == alone["new_issue_candidates"]
