"""Crash-free rates over long windows that are renewed often.

With a 24-hour window every 15 minutes, each session counts in 96 windows.
Instead of copying it into all of them, sessions are reduced to panes of one
slide, and each session and user to the stretches of time in which windows
see it. A stretch adds one where it begins and takes one away behind its end;
running sums over time then give all windows at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.plans.releases import with_crash_free

PANE_COLUMNS = "pane long, project string, release string, session_id long, user_id string, crashed boolean"
WINDOW_COLUMNS = (
    "window_start timestamp, window_end timestamp, project string, release string, sessions long, crashed_sessions long, "
    "users long, crashed_users long, crash_free_sessions double, crash_free_users double"
)
MEASURES = ["sessions", "crashed_sessions", "users", "crashed_users"]
GROUP = ["project", "release"]


def panes_of(sessions: DataFrame, slide: int) -> DataFrame:
    """Session reports reduced to one row per session, user and pane of ``slide`` seconds; ``pane`` is its first second."""
    start = (F.floor(F.unix_micros("ts") / (slide * 1_000_000)) * slide).cast("long")
    return sessions.groupBy(start.alias("pane"), *GROUP, "session_id", F.col("user_id").cast("string").alias("user_id")).agg(
        F.bool_or(F.coalesce("crashed", F.lit(False))).alias("crashed"))


def _stretches(panes: DataFrame, window: int, slide: int) -> DataFrame:
    """``(measure, project, release, who, start, end)``: the first and last window end that sees somebody for a reason."""
    pane = F.col("pane")

    def seen(rows: DataFrame, measure: str, who: str, first: Column = pane, last: Column = pane) -> DataFrame:
        """Windows that hold the panes from ``first`` to ``last``."""
        return rows.select(F.lit(measure).alias("measure"), *GROUP, F.col(who).cast("string").alias("who"),
                           (last + slide).alias("start"), (first + window).alias("end"))

    # A user has crashed where a window holds one of their sessions and a crash of it, in whichever row that was reported.
    crashes = panes.where("crashed").groupBy(*GROUP, "session_id").agg(F.collect_set("pane").alias("crashes"))
    users = panes.where("user_id is not null")
    of_crashed = users.join(crashes, [*GROUP, "session_id"]).select("*", F.explode(F.array(
        F.array_max(F.filter("crashes", lambda c: c <= pane)), F.array_min(F.filter("crashes", lambda c: c >= pane)))).alias("crash"))
    parts = [
        seen(panes, "sessions", "session_id"), seen(panes.where("crashed"), "crashed_sessions", "session_id"),
        seen(users, "users", "user_id"),
        seen(of_crashed.where("crash is not null"), "crashed_users", "user_id", F.least(pane, "crash"), F.greatest(pane, "crash")),
    ]
    return reduce(DataFrame.unionByName, parts).where("start <= end").distinct()


def rolling_rates(panes: DataFrame, window: int, slide: int, after: int | None, upto: int) -> DataFrame:
    """Rates of every window that ends later than ``after`` and no later than ``upto`` (epoch seconds).

    One row per window, project and release with a session in it. A session
    or user counts once in each window.
    """
    relevant = panes.where(F.col("pane") < upto)
    if after is not None:  # the bare column is compared, so that stored panes of older windows are not read
        relevant = relevant.where(F.col("pane") > after - window)
    own = Window.partitionBy("measure", *GROUP, "who").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    added = _stretches(relevant, window, slide).withColumn("start", F.greatest("start", F.max("end").over(own) + slide))
    if after is not None:
        added = added.withColumn("start", F.greatest("start", F.lit(after // slide * slide + slide)))
    added = added.withColumn("end", F.least("end", F.lit(upto // slide * slide))).where("start <= end")
    changes = added.select("measure", *GROUP, F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct((F.col("end") + slide).alias("at"), F.lit(-1).alias("n")))))
    moments = changes.groupBy(*GROUP, "at").agg(*[F.sum(F.when(F.col("measure") == m, F.col("n")).otherwise(0)).alias(m) for m in MEASURES])
    in_time = Window.partitionBy(*GROUP).orderBy("at")
    counts = moments.select(*GROUP, "at", F.lead("at").over(in_time).alias("next"), *[F.sum(m).over(in_time).alias(m) for m in MEASURES])
    ends = F.explode(F.sequence("at", F.col("next") - slide, F.lit(slide).cast("long"))).alias("ended")
    each = counts.where("sessions > 0").select(*GROUP, *MEASURES, ends)
    return with_crash_free(each.select(
        F.timestamp_seconds(F.col("ended") - window).alias("window_start"), F.timestamp_seconds("ended").alias("window_end"),
        *GROUP, *[F.col(m).cast("long").alias(m) for m in MEASURES]))
