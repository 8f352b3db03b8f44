"""Incremental test health: fold batches of executions into stored state.

State per case is a count of scored results, sums of their seconds and
scores, and the newest five results; means are derived, never stored. Result
ids are stored too, so that a repeated result counts once whatever its
content. Folding any split of the results in arrival order yields exactly the
batch health.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.operators.batches import read_batches, write_batch
from qalens.operators.dedup import top_n
from qalens.plans.common import typed

NEWEST = 5
STATE_COLUMNS = (
    "case_id long, executions long, n_seconds long, sum_seconds double, sum_score double, "
    "newest array<struct<executed_at:timestamp,result_id:long,status_id:long,seconds:double,title:string>>"
)
HEALTH_COLUMNS = (
    "case_id long, title string, executions long, mean_seconds double, pass_rate double, "
    "last_status long, last_run_at timestamp, last_seconds double, status_history_1 long, "
    "status_history_2 long, status_history_3 long, status_history_4 long"
)


def _newest(arr):
    """Newest first by (executed_at, result_id), at most five."""
    ordered = F.array_sort(
        arr,
        lambda a, b: F.when(a["executed_at"] > b["executed_at"], -1)
        .when(a["executed_at"] < b["executed_at"], 1)
        .when(a["result_id"] > b["result_id"], -1)
        .when(a["result_id"] < b["result_id"], 1)
        .otherwise(0),
    )
    return F.slice(ordered, 1, NEWEST)


def partial_state(executions: DataFrame) -> DataFrame:
    """State rows for a batch of executions (one row per result id)."""
    score = F.when(F.col("status_id") == 1, 1.0).when(F.col("status_id").isin(4, 5), 0.0)
    scored_seconds = F.when(score.isNotNull(), F.col("seconds"))
    item = F.struct("executed_at", "result_id", "status_id", "seconds", "title")
    ranked = executions.withColumn("_score", score).withColumn("_sec", scored_seconds)
    sums = ranked.groupBy("case_id").agg(
        F.count("_score").alias("executions"), F.count("_sec").alias("n_seconds"),
        F.coalesce(F.sum("_sec"), F.lit(0.0)).alias("sum_seconds"),
        F.coalesce(F.sum("_score"), F.lit(0.0)).alias("sum_score"),
    )
    newest = top_n(executions, "case_id", [F.col("executed_at").desc(), F.col("result_id").desc()], NEWEST, "_rn") \
        .groupBy("case_id").agg(_newest(F.collect_list(item)).alias("newest"))
    return typed(sums.join(newest, "case_id"), STATE_COLUMNS)


def merge_states(states: DataFrame) -> DataFrame:
    """One state per case: counts and sums added, the newest five of all kept."""
    merged = states.groupBy("case_id").agg(
        F.sum("executions").alias("executions"), F.sum("n_seconds").alias("n_seconds"),
        F.sum("sum_seconds").alias("sum_seconds"), F.sum("sum_score").alias("sum_score"),
        _newest(F.flatten(F.collect_list("newest"))).alias("newest"),
    )
    return typed(merged, STATE_COLUMNS)


def health_from_state(state: DataFrame) -> DataFrame:
    """The health table: means and rates derived from counts and sums."""
    n, last = F.col("executions"), F.get(F.col("newest"), 0)
    return typed(state.select(
        "case_id", last["title"].alias("title"), "executions",
        F.when(F.col("n_seconds") > 0, F.col("sum_seconds") / F.col("n_seconds")).alias("mean_seconds"),
        F.when(n > 0, F.col("sum_score") / n).alias("pass_rate"),
        last["status_id"].alias("last_status"), last["executed_at"].alias("last_run_at"),
        last["seconds"].alias("last_seconds"),
        *[F.get(F.col("newest"), i)["status_id"].alias(f"status_history_{i}") for i in range(1, 5)],
    ), HEALTH_COLUMNS)


class HealthStore:
    """Running test health: each batch leaves the states of its cases, and the result ids it counted.

    Folding a batch reads only stored ids between its own smallest and largest
    one, which grow with time, and writes only what it adds. A batch may be
    folded again under its number, and may hold results that are stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def fold(self, results: DataFrame, plans: DataFrame, cases: DataFrame, batch: int) -> None:
        """Add a batch of raw results that arrived after those of lower-numbered batches.

        Each result id counts once, by its first-arrived copy; ids are also
        kept of results that are no executions (without an elapsed time, or
        outside automation plans).
        """
        from qalens.plans.testing import distinct_results, executions_from

        lo, hi = results.agg(F.min("id"), F.max("id")).first()
        seen = read_batches(self.spark, f"{self.path}/seen", "result_id long", before=batch)
        stored = seen.filter(F.col("result_id").between(lo, hi)).select(F.col("result_id").alias("id"))
        fresh = distinct_results(results).join(stored, "id", "left_anti")
        write_batch(fresh.select(F.col("id").alias("result_id")).sort("result_id"), f"{self.path}/seen", batch)
        write_batch(partial_state(executions_from(plans, fresh, cases)), f"{self.path}/states", batch)

    def read_health(self) -> DataFrame:
        """Health of every case over all batches; the same as if they had come as one."""
        return health_from_state(merge_states(read_batches(self.spark, f"{self.path}/states", STATE_COLUMNS)))
