"""Since when and until when each issue had which status and assignee.

Every export row is a snapshot of an issue at the time of its last update.
The stored history keeps these states, reduced to what counts, so a snapshot
that arrives late can split, extend or join the periods around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.times import offset_utc
from qalens.operators.dedup import keep_last
from qalens.plans.common import Tables
from qalens.plans.work_items import NOT_ASSIGNED, _ts, assignee, f


def item_states(items: DataFrame) -> DataFrame:
    """``(key, at, status, assignee, seq)``: an issue's state at each of its update times, from the last arrival for it."""
    states = items.select("key", offset_utc(f("updated")).alias("at"), f("status.name").alias("status"),
                          assignee(f("assignee.emailAddress")).alias("assignee"), "seq")
    return keep_last(states.where("at is not null"), ["key", "at"])


def periods(states: DataFrame) -> DataFrame:
    """One row per period in which an issue kept its status and assignee.

    States are compared within each month first; then a month only needs to
    know how the one before it ended. No task sorts all states of an issue.
    """
    within = Window.partitionBy("key", "month").orderBy("at")
    months_of = Window.partitionBy("key").orderBy("month")
    state = F.struct("status", "assignee")
    rows = states.withColumn("month", F.date_trunc("month", "at")).select(
        "key", "month", "at", "status", "assignee", F.lead("at").over(within).alias("next_at"),
        (~state.eqNullSafe(F.lag(state).over(within))).cast("long").alias("starts"))
    months = rows.groupBy("key", "month").agg(
        F.sum("starts").alias("started"), F.min("at").alias("first_at"),
        F.min_by(state, "at").alias("first"), F.max_by(state, "at").alias("last"),
    ).withColumn("continues", F.col("first").eqNullSafe(F.lag("last").over(months_of)).cast("long")).select(
        "key", "month", F.lead("first_at").over(months_of).alias("next_month_at"),
        (F.sum(F.col("started") - F.col("continues")).over(months_of) - F.col("started")).alias("before"))
    numbered = rows.withColumn("place", F.sum("starts").over(within)).join(months, ["key", "month"])
    return numbered.groupBy("key", "status", "assignee", (F.col("before") + F.col("place")).alias("period")).agg(
        F.min("at").alias("valid_from"),
        F.max_by(F.coalesce("next_at", "next_month_at"), "at").alias("valid_to"),
        F.count("*").alias("snapshots"),
    ).drop("period")


def work_item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods of every issue; ``reports.issue_history`` keeps them as a stored table."""
    return periods(item_states(Tables(spark, tables_dir).work_items))


WORK_ITEM_HISTORY_SQL = f"""
WITH s AS (
  SELECT key, {_ts('fields.updated')} AS taken, fields.status.name AS status,
         coalesce(fields.assignee.emailAddress, '{NOT_ASSIGNED}') AS assignee, seq
  FROM work_items WHERE {_ts('fields.updated')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, taken ORDER BY seq DESC) = 1
),
c AS (
  SELECT *, CAST(row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
                 OR assignee IS DISTINCT FROM lag(assignee) OVER w AS INTEGER) AS starts
  FROM s WINDOW w AS (PARTITION BY key ORDER BY taken)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY taken) AS period FROM c),
p AS (SELECT key, status, assignee, min(taken) AS valid_from, count(*) AS snapshots FROM n GROUP BY key, period, status, assignee)
SELECT key, status, assignee, valid_from, lead(valid_from) OVER (PARTITION BY key ORDER BY valid_from) AS valid_to, snapshots
FROM p
"""
