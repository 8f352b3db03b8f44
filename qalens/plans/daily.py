"""The daily run: every stored report brought up to date, with an account of each.

Reports are independent of one another: each has tables of its own, and one
that fails leaves its table as it was and stops no other. Running a day again
changes nothing; a later day continues from what is stored.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qalens.operators import merge, store
from qalens.operators.dedup import keep_last
from qalens.plans import bugs, builds, releases, repos, testing, work_items
from qalens.plans.common import Tables
from qalens.plans.reports import Warehouse
from qalens.session import prepare, work_dir

log = logging.getLogger(__name__)


# ---------------------------------------------------------------------------
# Reports that start from what is stored


def synced_builds(spark: SparkSession, tables_dir: str, warehouse: Warehouse) -> DataFrame:
    stored = warehouse.table("builds").read_or_empty(StructType.fromDDL(builds.BUILD_COLUMNS))
    return builds.sync_builds(stored, Tables(spark, tables_dir).builds)


def synced_bugs(spark: SparkSession, tables_dir: str, warehouse: Warehouse, as_of: str) -> DataFrame:
    stored = warehouse.table("tracked_bugs").read_or_empty(StructType.fromDDL(bugs.BUG_COLUMNS))
    return bugs.sync_tracked_bugs(stored, Tables(spark, tables_dir).bugs, as_of)


# ---------------------------------------------------------------------------
# Ways to store a report: (warehouse, rows, tables_dir, as_of) -> None


def replaced(table: str, require_rows: bool = False) -> Callable:
    """The rows take the place of the stored ones."""
    def keep(warehouse, rows, tables_dir, as_of):
        warehouse.table(table).write(rows, require_rows=require_rows)
    return keep


def dated(name: str, export_by: str | None = None) -> Callable:
    """The rows become the snapshot of their day, and on request a CSV export."""
    def keep(warehouse, rows, tables_dir, as_of):
        day = F.to_date(F.lit(as_of[:10]))
        store.append_snapshot(rows.withColumn("snapshot_date", day), warehouse.snapshot(name), as_of[:10])
        if export_by:
            store.export_csv(rows.drop("snapshot_date"), warehouse.export(name), by=[export_by])
    return keep


def merged(table: str, rule: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable:
    """The rows are merged into the stored ones by ``rule(stored, rows)``."""
    def keep(warehouse, rows, tables_dir, as_of):
        warehouse.table(table).write(rule(warehouse.stored(table, rows), rows))
    return keep


def newer_issues(stored: DataFrame, rows: DataFrame) -> DataFrame:
    return merge.upsert_if_newer(stored, rows.withColumn("seq", F.lit(0)), "key", "updated_at")


def new_issues(stored: DataFrame, rows: DataFrame) -> DataFrame:
    return merge.insert_if_absent(stored, rows, repos.KEYS, [F.col("created_at").asc()])


def runs_of_refreshed_plans(warehouse: Warehouse, rows: DataFrame, tables_dir: str, as_of: str) -> None:
    """A refreshed plan loses its stored runs, also if it has none now."""
    plans = testing.automated_plans(warehouse.spark, tables_dir).select("plan_id")
    warehouse.table("runs").write(merge.replace_by_key(warehouse.stored("runs", rows), rows, "plan_id", plans))


def changed_repo_issues(warehouse: Warehouse, rows: DataFrame, tables_dir: str, as_of: str) -> None:
    """The first run stores the rows; later ones update stored issues and insert none."""
    table = warehouse.table("synced_repo_issues")
    stored = table.read()
    if stored is not None:
        current = repos.issue_rows(keep_last(Tables(warehouse.spark, tables_dir).repo_issues, repos.KEYS))
        rows = merge.update_if_changed(stored, current, repos.KEYS, "updated_at")
    table.write(rows)


# Each report with its job and the way its rows are stored.
REPORTS: dict[str, tuple[Callable[..., DataFrame], Callable]] = {
    "finished_builds": (synced_builds, replaced("builds")),
    "tracked_bugs_sync": (synced_bugs, replaced("tracked_bugs")),
    "overall_qa_bugs": (bugs.overall_qa_bugs, replaced("overall_qa_bugs")),
    "release_flag_fixes": (bugs.release_flag_fixes, replaced("release_flag_fixes")),
    "meta_bug_children": (bugs.meta_bug_children, replaced("meta_bug_children")),
    "verify_queue": (bugs.verify_queue, replaced("verify_queue")),
    "verify_queue_count": (bugs.verify_queue_count, dated("verify_queue_count")),
    "bugs_by_keyword": (bugs.bugs_by_keyword, replaced("keyword_bugs")),
    "repo_issue_sync": (repos.repo_issue_sync, changed_repo_issues),
    "community_issues": (repos.community_issues, merged("community_issues", new_issues)),
    "qa_team_issues": (work_items.qa_team_issues, merged("qa_team_issues", newer_issues)),
    "other_team_issues": (work_items.other_team_issues, merged("other_team_issues", newer_issues)),
    "qa_needed_counts": (work_items.qa_needed_counts, dated("qa_needed")),
    "qa_requests": (work_items.qa_requests, replaced("qa_requests", require_rows=True)),
    "qa_workload": (work_items.qa_workload, replaced("qa_workload", require_rows=True)),
    "desktop_requests": (work_items.desktop_requests, replaced("desktop_requests", require_rows=True)),
    "worklog_ledger": (work_items.worklog_ledger, replaced("worklog_ledger", require_rows=True)),
    "review_issues": (releases.review_issues, dated("review_issues", export_by="release")),
    "release_rates": (releases.release_rates, dated("release_rates", export_by="project")),
    "new_issue_candidates": (releases.new_issue_candidates, replaced("new_issue_candidates")),
    "milestones_report": (testing.milestones_report, merged(
        "milestones", lambda stored, rows: merge.replace_by_key(stored, rows, "project_id"))),
    "user_roster": (testing.user_roster, dated("users")),
    "test_health": (testing.test_health, merged(
        "test_health", lambda stored, rows: merge.upsert_always(stored, rows, "case_id"))),
    "suite_catalog": (testing.suite_catalog, merged(
        "suites", lambda stored, rows: merge.replace_by_key(stored, rows, "project_id"))),
    "coverage_snapshot": (testing.coverage_snapshot, dated("coverage")),
    "automated_plans": (testing.automated_plans, merged(
        "plans", lambda stored, rows: merge.replace_by_key(stored, rows, "plan_id"))),
    "plan_runs": (testing.plan_runs, runs_of_refreshed_plans),
    "latest_plan_results": (testing.latest_plan_results, replaced("test_results")),
}


def refresh(spark: SparkSession, tables_dir: str, root: str, as_of: str = "2026-01-01T00:00Z",
            at_once: int = 4) -> list[tuple[str, str, int | None]]:
    """Run and store all reports, ``at_once`` of them side by side; ``(report, state, rows)`` for each.

    ``state`` is 'stored' or 'failed'; the log tells why a report failed.
    """
    warehouse = Warehouse(prepare(spark), root)
    work_dir(spark)

    def crash_issues() -> DataFrame:
        return store.materialize(releases.issue_stats_from(Tables(spark, tables_dir).crash_events, as_of))

    def run(name: str) -> tuple[str, str, int | None]:
        job, keep = REPORTS[name]
        try:
            # Merges read their rows twice, and counting them reads them once more.
            rows = store.materialize(job(spark, tables_dir, **{k: v() for k, v in given.items() if k in signature(job).parameters}))
            keep(warehouse, rows, tables_dir, as_of)
            return name, "stored", rows.count()
        except Exception:
            log.exception("report %s failed; its stored table is as before", name)
            return name, "failed", None

    with ThreadPoolExecutor(at_once) as pool:
        # Reports of crash issues share one count of all events; if it fails, only they fail.
        issue_stats = pool.submit(inheritable_thread_target(spark)(crash_issues))
        given = {"as_of": lambda: as_of, "warehouse": lambda: warehouse, "issue_stats": issue_stats.result}
        return list(pool.map(inheritable_thread_target(spark)(run), REPORTS))


def daily_refresh(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z", root: str | None = None) -> DataFrame:
    """The account of one daily run into the warehouse folder ``root``; without one, into a new folder."""
    root = root or f"{work_dir(spark)}/daily-{uuid.uuid4().hex}"
    return spark.createDataFrame(refresh(spark, tables_dir, root, as_of), "report string, state string, rows long")
