"""Which issues a release review lists, on rows with gaps and repeats."""

from datetime import datetime, timedelta

from qalens.plans import releases
from qalens.sources.tables import DDL

NOON = datetime(2025, 12, 31, 12)


def event(number, issue, version="140.0", days=0, review=True, received=0, project="lumen-ios", user=1):
    ts = NOON - timedelta(days=days)
    return (number, project, "production", version and f"com.lumen.ios@{version}", issue, f"S-{issue}", f"Crash {issue}", "main",
            "unresolved", review, user, ts, ts + timedelta(minutes=received))


def store(spark, folder):
    events = [
        event(1, "A"), event(1, "A"), event(2, "A", "140.1", user=2), event(3, "A", "140.1", days=9, user=None),  # two versions, one copy
        event(4, "B", days=2),  # not seen in the last day
        event(5, "C", received=1), event(5, "C", days=3, received=0),  # the copy that came first is older
        event(6, "D", review=False), event(7, "E", "90.0"), event(8, "F", None),
        event(9, None), event(10, "G", project=None), event(11, "H", user=None),
    ]
    sessions = [{"session_id": i, "project": "lumen-ios", "environment": "production", "release": f"com.lumen.ios@{version}"}
                for i, version in enumerate(["140.0", "140.1", "139.0"])]
    trains = [{"calendar": "shipped", "version": "140.0", "major": 140, "release_date": NOON.date()}]
    for name, rows in (("crash_events", events), ("sessions", sessions), ("trains", trains)):
        spark.createDataFrame(rows, DDL[name]).write.parquet(f"{folder}/{name}.parquet")


def test_review_lists_each_version_of_the_last_day(spark, scratch):
    store(spark, scratch)
    found = releases.review_issues(spark, scratch)
    assert sorted((r.release, r.issue_id, r.events, r.users) for r in found.collect()) == [
        ("140.0", "A", 3, 2), ("140.0", "H", 1, 0), ("140.1", "A", 3, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [event_id" in line for line in plan.splitlines()) == 1  # the events are read once
