"""Report runs: each computes its tables from the exports and stores them.

A run reads the export tables under ``tables_dir`` and writes under a
warehouse folder: replaced tables as committed versions (guarded where an
empty result must not replace data), dated snapshots by dynamic partition
overwrite (rerunning a date replaces it), merged tables through the merge
operators (never deleting), and CSV exports in a new folder for each run, so
that a job can run again at any time. Exports come last: what a run stores
does not depend on them.
Each run returns a small dict describing what it wrote.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qalens.operators import merge, store
from qalens.operators.dedup import keep_last
from qalens.plans import bugs, builds, item_history, releases, repos, testing, work_items
from qalens.plans.common import DEFAULT_AS_OF, Tables
from qalens.sources import pages


class Warehouse:
    """Named tables, snapshots and exports under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> store.VersionedTable:
        return store.VersionedTable(self.spark, f"{self.root}/tables/{name}")

    def snapshot(self, name: str) -> str:
        return f"{self.root}/snapshots/{name}"

    def export(self, name: str, run: str | None = None) -> str:
        """The folder of one run's export; without a name for the run, a new one in order of time."""
        return f"{self.root}/exports/{name}/{run or f'{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}'}"

    def stored(self, name: str, like: DataFrame) -> DataFrame:
        """The current version of a table, or an empty one shaped like ``like``."""
        current = self.table(name).read()
        return current if current is not None else self.spark.createDataFrame([], like.schema)


def coverage(spark: SparkSession, tables_dir: str, root: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Suite dimension (replaced per project in the batch) and a dated coverage snapshot."""
    wh, cases = Warehouse(spark, root), Tables(spark, tables_dir).test_cases
    suites = testing.suite_dimension(cases)
    version = wh.table("suites").write(merge.replace_by_key(wh.stored("suites", suites), suites, "project_id"))
    store.append_snapshot(testing.coverage_counts(cases, as_of), wh.snapshot("coverage"), as_of[:10])
    return {"suites_version": version, "snapshot_date": as_of[:10]}


def milestones(spark: SparkSession, tables_dir: str, root: str) -> dict:
    """Milestones replaced for the projects present in the export only."""
    wh = Warehouse(spark, root)
    batch = testing.milestones_report(spark, tables_dir)
    return {"version": wh.table("milestones").write(
        merge.replace_by_key(wh.stored("milestones", batch), batch, "project_id"))}


def plans_and_runs(spark: SparkSession, tables_dir: str, root: str, platform: str | None = None) -> dict:
    """Automated plans and their runs, of one platform's projects on request; every refreshed plan loses all its old runs first."""
    wh = Warehouse(spark, root)
    plans = testing.automated_plans(spark, tables_dir)
    runs = testing.plan_runs(spark, tables_dir)
    if platform is not None:
        projects = testing.project_dimension(Tables(spark, tables_dir).test_cases)
        plans = testing.scope_projects(plans, projects, platform=platform).select(*plans.columns)
        runs = runs.join(plans.select("plan_id"), "plan_id", "left_semi").select(*runs.columns)
    refreshed = plans.select("plan_id")
    v1 = wh.table("plans").write(merge.replace_by_key(wh.stored("plans", plans), plans, "plan_id"))
    v2 = wh.table("runs").write(merge.replace_by_key(wh.stored("runs", runs), runs, "plan_id", refreshed))
    return {"plans_version": v1, "runs_version": v2}


def test_results(spark: SparkSession, tables_dir: str, root: str) -> dict:
    """Results of the newest beta and localization plans, replacing the table as a whole."""
    wh = Warehouse(spark, root)
    return {"version": wh.table("test_results").write(testing.latest_plan_results(spark, tables_dir))}


def test_health(spark: SparkSession, tables_dir: str, root: str, as_of: str = "2026-01-01T00:00Z",
                num_days: int | None = None) -> dict:
    """Health rows upserted into the stored table; the incoming row always wins."""
    wh = Warehouse(spark, root)
    batch = testing.test_health(spark, tables_dir, as_of, num_days)
    return {"version": wh.table("test_health").write(merge.upsert_always(wh.stored("test_health", batch), batch, "case_id"))}


def users(spark: SparkSession, tables_dir: str, root: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """A dated roster snapshot from the test tool's user export, and the per-project counts."""
    wh = Warehouse(spark, root)
    store.append_snapshot(testing.user_roster(spark, tables_dir, as_of), wh.snapshot("users"), as_of[:10])
    return {"per_project": testing.users_per_project(spark, tables_dir)}


def qa_requests(spark: SparkSession, tables_dir: str, root: str) -> dict:
    """QA requests and workload tables; an empty result raises and keeps the stored table."""
    wh = Warehouse(spark, root)
    v1 = wh.table("qa_requests").write(work_items.qa_requests(spark, tables_dir), require_rows=True)
    v2 = wh.table("qa_workload").write(work_items.qa_workload(spark, tables_dir), require_rows=True)
    return {"requests_version": v1, "workload_version": v2}


def desktop_requests(spark: SparkSession, tables_dir: str, root: str, projects: list[str] | None = None) -> dict:
    wh = Warehouse(spark, root)
    df = work_items.desktop_requests(spark, tables_dir, projects)
    return {"version": wh.table("desktop_requests").write(df, require_rows=True)}


def qa_needed(spark: SparkSession, tables_dir: str, root: str, as_of: str = DEFAULT_AS_OF) -> dict:
    store.append_snapshot(work_items.qa_needed_counts(spark, tables_dir, as_of), Warehouse(spark, root).snapshot("qa_needed"), as_of[:10])
    return {"snapshot_date": as_of[:10]}


def team_issues(spark: SparkSession, tables_dir: str, root: str, roster: list[str] | None = None) -> dict:
    """QA-team issues merged by the newer-cursor rule, with the merge counts; other-team issues likewise."""
    wh = Warehouse(spark, root)
    items = Tables(spark, tables_dir).work_items
    batch = work_items.roster_snapshots(items, roster)
    target = wh.stored("qa_team_issues", batch.drop("seq"))
    audit = merge.merge_audit(target, batch, "key", "updated_at").first().asDict()
    wh.table("qa_team_issues").write(merge.upsert_if_newer(target, batch, "key", "updated_at"))
    others = work_items.other_team_issues(spark, tables_dir, roster).withColumn("seq", F.lit(0).cast("long"))
    other_target = wh.stored("other_team_issues", others.drop("seq"))
    wh.table("other_team_issues").write(merge.upsert_if_newer(other_target, others, "key", "updated_at"))
    return audit


def issue_history(spark: SparkSession, tables_dir: str, root: str) -> dict:
    """The stored status and assignee history, amended by the issue snapshots of this export.

    States are stored before the periods of their issues are worked out again, so
    a run that failed in between is made good by running it again.
    """
    wh = Warehouse(spark, root)
    batch = item_history.item_states(Tables(spark, tables_dir).work_items)
    states = wh.table("issue_states")
    states.write(keep_last(wh.stored("issue_states", batch).unionByName(batch), ["key", "at"]))
    issues = batch.select("key").distinct()
    fresh = item_history.periods(states.read().join(issues, "key", "left_semi"))
    nxt = merge.replace_by_key(wh.stored("issue_history", fresh), fresh, "key", issues)
    return {"version": wh.table("issue_history").write(nxt)}


def worklogs(spark: SparkSession, tables_dir: str, root: str, board: list[str] | None = None) -> dict:
    """The worklog ledger, replacing the stored one; no board issue or no log fails and keeps it."""
    wh = Warehouse(spark, root)
    t = Tables(spark, tables_dir)
    board_issues = work_items.latest_items(t.work_items).filter(work_items.in_projects(board or ["QA"]))
    if board_issues.isEmpty():
        raise store.EmptyBatchError("no board issue; stored ledger kept")
    ledger = work_items.ledger_rows(t.work_items, t.worklogs, board)
    return {"version": wh.table("worklog_ledger").write(ledger, require_rows=True)}


def tracked_bugs(spark: SparkSession, tables_dir: str, root: str, as_of: str = "2026-01-01T00:00Z") -> dict:
    """One run of the tracked-bug sync against the stored table."""
    wh = Warehouse(spark, root)
    target = wh.table("tracked_bugs").read_or_empty(StructType.fromDDL(bugs.BUG_COLUMNS))
    nxt = bugs.sync_tracked_bugs(target, Tables(spark, tables_dir).bugs, as_of)
    return {"version": wh.table("tracked_bugs").write(nxt)}


def bug_reports(spark: SparkSession, tables_dir: str, root: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Replaced bug tables (overall QA bugs, keyword bugs, meta-bug children, verify queue,
    release flags) and the dated verify-queue count."""
    wh = Warehouse(spark, root)
    out = {}
    for name, job in (("overall_qa_bugs", bugs.overall_qa_bugs), ("keyword_bugs", bugs.bugs_by_keyword),
                      ("meta_bug_children", bugs.meta_bug_children), ("verify_queue", bugs.verify_queue),
                      ("release_flag_fixes", bugs.release_flag_fixes)):
        out[name] = wh.table(name).write(job(spark, tables_dir))
    store.append_snapshot(bugs.verify_queue_count(spark, tables_dir, as_of), wh.snapshot("verify_queue_count"), as_of[:10])
    return out


def release_rates(spark: SparkSession, tables_dir: str, root: str, as_of: str = "2026-01-01T00:00Z",
                  run: str | None = None) -> dict:
    """Release rates exported per project as CSV and appended as a dated snapshot, plus the alert state."""
    wh = Warehouse(spark, root)
    rates = releases.release_rates(spark, tables_dir, as_of)
    store.append_snapshot(rates, wh.snapshot("release_rates"), as_of[:10])
    export = wh.export("release_rates", run)
    store.export_csv(rates.drop("snapshot_date"), export, by=["project"])
    return {"alerts": releases.crash_alerts(spark, tables_dir, as_of), "export": export}


def review_issues(spark: SparkSession, tables_dir: str, root: str, as_of: str = "2026-01-01T00:00Z",
                  run: str | None = None) -> dict:
    """Crash issues marked for review, appended as a dated snapshot and exported per release."""
    wh = Warehouse(spark, root)
    rows = releases.review_issues(spark, tables_dir, as_of)
    store.append_snapshot(rows.withColumn("snapshot_date", F.to_date(F.lit(as_of[:10]))), wh.snapshot("review_issues"), as_of[:10])
    export = wh.export("review_issues", run)
    store.export_csv(rows, export, by=["release"])
    return {"export": export}


def new_crash_issues(spark: SparkSession, tables_dir: str, root: str, as_of: str = "2026-01-01T00:00Z",
                     run: str | None = None, by_volume: bool = False) -> dict:
    wh = Warehouse(spark, root)
    job = releases.top_new_issues_by_volume if by_volume else releases.top_new_issues
    export = wh.export("new_crash_issues", run)
    store.export_csv(job(spark, tables_dir, as_of), export, by=["project"])
    return {"display": releases.issue_display(spark, tables_dir, as_of), "export": export}


def repo_issues(spark: SparkSession, tables_dir: str, root: str, as_of: str = "2026-01-01T00:00Z",
                run: str | None = None) -> dict:
    """Stored issues updated where their update time changed; new community issues exported per
    repository and inserted once; the digest returned."""
    wh = Warehouse(spark, root)
    items = Tables(spark, tables_dir).repo_issues
    current = repos.issue_rows(keep_last(items, repos.KEYS))
    stored = wh.stored("repo_issues", current)
    updated = merge.update_if_changed(stored, current, repos.KEYS, "updated_at")
    fresh = repos.community_rows(items, as_of)
    nxt = merge.insert_if_absent(updated, fresh.withColumn("_o", F.col("created_at")), repos.KEYS, [F.col("_o").asc()])
    version, export = wh.table("repo_issues").write(nxt), wh.export("community_issues", run)
    store.export_csv(fresh, export, by=["project"])
    return {"version": version, "digest": repos.issue_digest(spark, tables_dir, as_of), "export": export}


def ci_builds(spark: SparkSession, tables_dir: str, root: str, lookback_days: int = 4) -> dict:
    """Finished builds inserted once since the stored high-water mark minus a look-back."""
    wh = Warehouse(spark, root)
    target = wh.table("builds").read_or_empty(StructType.fromDDL(builds.BUILD_COLUMNS))
    nxt = builds.sync_builds(target, Tables(spark, tables_dir).builds, lookback_days)
    return {"version": wh.table("builds").write(nxt)}


def labelled_issues(spark: SparkSession, tables_dir: str, root: str) -> dict:
    """Issues that carry the matching labels, replacing the stored ones."""
    rows = repos.labelled_issues(spark, tables_dir)
    return {"version": Warehouse(spark, root).table("labelled_issues").write(rows)}


def case_export(spark: SparkSession, tables_dir: str, root: str) -> dict:
    """The test-case export from landed pages, and what it left out.

    Without a complete fetch this fails and the stored export stays; complete
    fetches that hold no cases replace it by an empty one.
    """
    wh, landed = Warehouse(spark, root), Tables(spark, tables_dir).api_pages
    left_out = wh.table("case_export_quarantine").write(pages.quarantined(landed))
    if pages.complete_fetches(landed.where("items_key = 'cases'")).isEmpty():
        raise store.EmptyBatchError("no complete fetch of cases; stored export kept")
    return {"quarantine": left_out, "version": wh.table("case_export").write(pages.cases_from(landed))}


def crash_issue_texts(spark: SparkSession, tables_dir: str, url: str, table: str, properties: dict | None = None) -> None:
    """Crash issues with texts that a three-byte store can hold, replacing a table of a SQL database."""
    store.publish_jdbc(releases.strip_four_byte(spark, tables_dir), url, table, properties, mode="overwrite")
