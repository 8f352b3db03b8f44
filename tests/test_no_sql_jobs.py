"""Jobs without reference SQL, checked against exact or brute-force computations on the real tables."""

import re

from pyspark.sql import functions as F
from qalens.plans import releases, testing, work_items
from qalens.plans.releases import adoption_by
from qalens.sources.tables import read_table


def test_approx_adoption_within_tolerance(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    approx = {(r.project, r.release): r for r in releases.approx_adoption_rates(spark, path).collect()}
    rows = read_table(spark, path, "sessions").filter(releases._window(releases.AS_OF_TS, 24 * 30))
    exact = {(r.project, r.release): r for r in adoption_by(rows, ["project"]).collect()}
    assert set(approx) == set(exact)
    for key, e in exact.items():
        a = approx[key]
        assert abs(a.release_users - e.release_users) <= max(1, 0.05 * e.release_users)
        assert abs(a.total_users - e.total_users) <= max(1, 0.05 * e.total_users)


def test_approx_issue_users_within_tolerance(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    approx = {(r.project, r.issue_id, r.release): r for r in releases.approx_issue_users(spark, path).collect()}
    ev = releases.distinct_events(read_table(spark, path, "crash_events"))
    exact = ev.groupBy("project", "issue_id", "release").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    for r in exact.collect():
        a = approx[(r.project, r.issue_id, r.release)]
        assert a.events == r.events
        assert abs(a.users - r.users) <= max(0, 0.05 * r.users) or (r.users < 20 and abs(a.users - r.users) <= 1)
    assert len(approx) == exact.count()


def test_few_issue_users_are_counted_exactly(spark, scratch):
    """Sketches of issues with few users hold just these users, which keeps them small and exact."""
    issue = F.col("id") % 200
    spark.range(200 * 100).select(
        F.col("id").alias("event_id"), F.lit("app").alias("project"), F.concat(F.lit("I-"), issue).alias("issue_id"),
        F.lit("app@1.0").alias("release"), F.when(issue > 0, F.floor(F.col("id") / 200) % issue * 1000 + issue).alias("user_id"),
        F.lit("2025-06-01").cast("timestamp").alias("ts"),
    ).write.parquet(f"{scratch}/crash_events.parquet")
    got = {r.issue_id: (r.events, r.users) for r in releases.approx_issue_users(spark, scratch).collect()}
    assert got == {f"I-{i}": (100, min(i, 100)) for i in range(200)}


def _sequential(events):
    holder, pushes = None, []
    for seq, ts, status in sorted(events):
        if holder is None:
            holder = (ts, seq, status)
        elif ts > holder[0]:
            pushes.append(holder[2])
            holder = (ts, seq, status)
        else:
            pushes.append(status)
    hist = list(reversed(pushes))[:4]
    return holder[2], hist + [None] * (4 - len(hist))


def test_arrival_history_on_real_results(spark, data_dir):
    path = f"{data_dir}/odd"
    t = [read_table(spark, path, n) for n in ("test_plans", "test_results", "test_cases")]
    ex = testing.executions_from(*t).select("case_id", "seq", "executed_at", "status_id").collect()
    by_case = {}
    for r in ex:
        by_case.setdefault(r.case_id, []).append((r.seq, r.executed_at, r.status_id))
    want = {c: _sequential(v) for c, v in by_case.items()}
    got = {r.case_id: (r.latest_status, [r.history_1, r.history_2, r.history_3, r.history_4])
           for r in testing.status_history_arrival(spark, path).collect()}
    assert got == want


def test_desktop_requests_shape(spark, data_dir):
    path = f"{data_dir}/odd"
    df = work_items.desktop_requests(spark, path)
    rows = df.collect()
    assert len(rows) == len({r.key for r in rows})
    assert all(r.subtask_keys is None or "" not in r.subtask_keys.split(",") for r in rows)
    assert all(r.assignee is not None for r in rows)


def test_windowed_executions_match_sql(spark, data_dir):
    from tests.compare import diff, duck

    path = f"{data_dir}/sf0.01"
    plain = "FROM p WHERE created_by = project_id + 700)"
    assert plain in testing.TEST_EXECUTIONS_SQL
    windowed = testing.TEST_EXECUTIONS_SQL.replace(
        plain, "FROM p WHERE created_by = project_id + 700 AND created_on >= epoch(TIMESTAMP '2026-01-01') - 60 * 86400"
               " AND created_on < epoch(TIMESTAMP '2026-01-01'))")
    problem = diff(testing.test_executions(spark, path, num_days=60), duck(path), windowed)
    assert problem is None, problem


def test_beta_channel_matches_sql(spark, data_dir):
    from tests.compare import diff, duck

    path = f"{data_dir}/sf0.01"
    sql = f"WITH {releases._BETA_CTE} SELECT project, raw, version, major, CAST(rank AS INTEGER) AS rank FROM beta"
    got = releases.eligible_releases(spark, path, channel="beta").select("project", "raw", "version", "major", "rank")
    problem = diff(got, duck(path), sql)
    assert problem is None, problem


def test_finished_only_other_team_issues_match_sql(spark, data_dir):
    from tests.compare import diff, duck

    path = f"{data_dir}/odd"
    sql = work_items.OTHER_TEAM_ISSUES_SQL.rstrip() + "\n  AND status IN ('Done', 'Closed', 'Resolved')\n"
    problem = diff(work_items.other_team_issues(spark, path, finished_only=True), duck(path), sql)
    assert problem is None, problem
