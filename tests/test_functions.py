"""Column helpers on small hand-made rows, including odd ones."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from qalens.functions.text import strip_four_byte, suite_key
from qalens.functions.times import workdays_between
from qalens.plans.releases import compact_count
from qalens.plans.testing import milestone_rows


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_suite_key(spark):
    names = ["Bookmarks and History TestSuite", "Accessibility test-suite", "Sanity tests",
             "Search & Tabs (iOS) Test Suites", "Smoke Test Suite ", "Test Suite"]
    got = one_col(spark, names, "n string", suite_key("n"))
    assert got == ["bookmarks_and_history", "accessibility_test-suite", "sanity_tests", "search_and_tabs_ios",
                   "smoke", "test_suite"]


def test_milestone_parsing(spark):
    # Made-up milestones for the test.
    rows = [
        (1, 1, "Build Validation sign-off - App 141.0b3", "x\nTESTING_STATUS: [ green ]\nQA_RECOMMENDATION: [ Ship it ]",
         1735689600, None, False, "u"),
        (2, 1, "Build Validation sign-off - Lumen 141.0.2", "TESTING_STATUS: [RED!]\nQA_RECOMMENDATION: []",
         -1, 1735689600, True, "u"),
        (3, 1, "Sprint 9", None, None, None, False, "u"),
    ]
    df = spark.createDataFrame(rows, "id long, project_id long, name string, description string, started_on long, "
                                     "completed_on long, is_completed boolean, url string")
    got = {r["milestone_id"]: r for r in milestone_rows(df).collect()}
    assert got[1]["testing_status"] == "GREEN"
    assert got[1]["testing_recommendation"] == " Ship it "
    assert (got[1]["build_name"], got[1]["build_version"]) == ("App 141.0b3", "141.0b3")
    assert got[2]["testing_status"] is None and got[2]["testing_recommendation"] is None
    assert got[2]["build_version"] == "141.0" and got[2]["started_at"] is None
    assert got[3]["build_name"] is None and got[3]["testing_status"] is None


def test_compact_count(spark):
    got = one_col(spark, [5343, 600, 1500, 2500, 999, 1000, None], "c long", compact_count(F.col("c")))
    assert got == ["5k", "600", "2k", "2k", "999", "1k", None]


def test_workdays_match_numpy(spark):
    rng = random.Random(3)
    base = dt.date(2024, 1, 1)
    pairs = []
    for _ in range(300):
        a = base + dt.timedelta(days=rng.randint(0, 800))
        b = a + dt.timedelta(days=rng.randint(0, 60))
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(workdays_between("a", "b")).collect()]
    assert got == [int(np.busday_count(a, b)) for a, b in pairs]


def test_strip_four_byte(spark):
    values = ["crash 💥 in 𝔸pp", "naïve – ok 中文", None, "\U0001F600\U0001F600"]
    once = one_col(spark, values, "t string", strip_four_byte("t"))
    assert once == ["crash  in pp", "naïve – ok 中文", None, ""]
    twice = one_col(spark, once, "t string", strip_four_byte("t"))
    assert twice == once


@pytest.mark.parametrize("text", ["2025-03-01T23:30:00.000-0800"])
def test_offset_and_wall_clock(spark, text):
    from qalens.functions.times import offset_utc, wall_clock

    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(F.to_date(offset_utc("t")).alias("d"), wall_clock("t").alias("w")).first()
    assert row["d"] == dt.date(2025, 3, 2)
    assert row["w"] == dt.datetime(2025, 3, 1, 23, 30)


def test_window_precedence_and_time_conforming(spark):
    from qalens.functions.times import in_date_window, normalize_times

    days = [dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 12, 31), dt.datetime(2026, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp")

    def kept(as_of="2026-01-01", **kw):
        return sorted(r[0] for r in in_date_window(df, "t", as_of=as_of, **kw).collect())

    assert kept(start="2025-06-01") == days[1:3]
    assert kept(start="2025-01-01", end="2025-06-01") == days[:1]
    assert kept(end="2025-06-01", num_days=1) == days[2:3]
    # Year to date: an as_of on 1 January gives an empty window.
    assert kept(num_days=None) == []
    assert kept(as_of="2025-12-31", num_days=None) == days[:2]
    raw = spark.createDataFrame([("2025-08-21T22:09:15Z", "2025-03-01T23:30:00.000-0800", 0, "2025-01-02")],
                                "a string, b string, c long, d string")
    row = normalize_times(raw, {"a": "iso", "b": "offset", "c": "epoch", "d": "date_epoch"}).first()
    assert row["a"] == dt.datetime(2025, 8, 21, 22, 9, 15) and row["b"] == dt.datetime(2025, 3, 2, 7, 30)
    assert row["c"] == dt.datetime(1970, 1, 1) and row["d"] == 1735776000


def test_story_points(spark):
    from qalens.plans.work_items import points

    got = one_col(spark, [2.7, -1.5, None, float("nan"), float("inf"), 13.0], "p double", points(F.col("p")))
    assert got == [2, -1, 0, 0, None, 13]
