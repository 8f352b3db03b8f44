"""Streams equal their batch twins over several micro-batches, with a restart."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from qalens.plans import bugs, builds, work_items
from qalens.plans.releases import crash_free_by
from qalens.plans.rolling import PANE_COLUMNS, panes_of, rolling_rates
from qalens.plans.testing import executions_from
from qalens.sources.tables import DDL
from tests.compare import rows_of_spark


def land(df, order_col, path, files):
    """Write ``df`` as ``files`` consecutive arrival chunks, one write each."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if not isinstance(lo, int):
        lo, hi = int(lo.timestamp() * 1e6), int(hi.timestamp() * 1e6)
        key = F.unix_micros(order_col)
    else:
        key = F.col(order_col)
    width = (hi - lo) // files + 1
    for i in range(files):
        chunk = df.filter((key >= lo + i * width) & (key < lo + (i + 1) * width))
        chunk.coalesce(1).write.parquet(f"{path}/chunk-{i:04d}")


def stream_of(spark, name, path):
    return spark.readStream.schema(DDL[name]).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(path)


def drain(q):
    for one in q if isinstance(q, list) else [q]:
        one.awaitTermination()
        assert one.exception() is None


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def sliding(sessions, window, slide, upto):
    """The same rates by copying every report into all windows that cover it."""
    copied = sessions.withColumn("w", F.window("ts", f"{window} seconds", f"{slide} seconds")).filter(F.unix_timestamp("w.end") <= upto)
    return crash_free_by(copied.select("*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")),
                         ["window_start", "window_end", "project", "release"])


def test_rolling_rates_equal_copied_reports(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 3, 1)
    # Made-up reports: repeated sessions, crashes reported by another user or later, one busy user, sparse hours.
    rows = [(rng.randrange(60), "p", rng.choice("ab"), rng.choice([None, "u1", "u1", "u2", f"u{rng.randrange(20)}"]),
             start + dt.timedelta(minutes=rng.choice([rng.randrange(600), rng.randrange(6000)])), rng.choice([None, False, False, True]))
            for _ in range(400)]
    sessions = spark.createDataFrame(rows, "session_id long, project string, release string, user_id string, ts timestamp, crashed boolean")
    last = int(start.replace(tzinfo=dt.UTC).timestamp()) + 5000 * 60
    for window, slide in ((7200, 900), (900, 900), (86400, 3600)):
        upto = last // slide * slide
        want = rows_of_spark(sliding(sessions, window, slide, upto))
        panes = panes_of(sessions, slide)
        assert rows_of_spark(rolling_rates(panes, window, slide, None, upto)) == want
        middle = upto - 40 * slide
        halves = [rolling_rates(panes, window, slide, *ends) for ends in ((None, middle), (middle, upto))]
        assert rows_of_spark(halves[0].unionByName(halves[1])) == want


def test_rolling_rates_read_only_panes_of_their_windows(spark, scratch):
    # Made-up panes, some without ids; the crash of session 1 is in another pane and under another user.
    rows = [(0, "p", "a", 1, "u1", False), (10, "p", "a", 1, "u1", False), (20, "p", "a", 1, "u2", True), (20, "p", "a", 1, "u2", True),
            (10, "p", "a", None, "u3", True), (10, None, "a", 2, "u4", True), (20, "p", "a", 3, None, True), (90, "p", "a", 4, "u5", True)]
    spark.createDataFrame(rows, PANE_COLUMNS).write.parquet(f"{scratch}/panes")
    rates = rolling_rates(spark.read.parquet(f"{scratch}/panes"), 20, 10, 20, 40)
    got = sorted((r.window_end.second, r.project or "", r.sessions, r.crashed_sessions, r.users, r.crashed_users) for r in rates.collect())
    assert got == [(30, "", 1, 1, 1, 0), (30, "p", 3, 3, 3, 2), (40, "p", 2, 2, 1, 1)]
    scans = [line for line in rates._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("GreaterThan(pane,0)" in line for line in scans)
