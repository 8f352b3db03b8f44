"""CI builds: finished-build sync, build counts and runtime KPIs.

Builds report once while running and once finished, sometimes repeatedly
and late. A build is stored once, from its first finished report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.times import iso_utc, week_start
from qalens.operators.dedup import first_by, keep_last
from qalens.operators.merge import insert_if_absent
from qalens.plans.common import Tables

IN_PROGRESS = "in-progress"
KEYS = ["app", "build_number"]
BUILD_COLUMNS = (
    "app string, build_number long, branch string, status long, status_text string, triggered_workflow string, "
    "triggered_by string, triggered_at timestamp, finished_at timestamp"
)
# Report arrival order: received time, then the report's own fields so ties resolve the same way each run.


def arrival_order() -> list:
    return [F.col("received_at").asc(), F.col("status").asc_nulls_last(), F.col("finished_at").asc_nulls_last()]


def finished_reports(reports: DataFrame) -> DataFrame:
    """Reports of builds that are no longer running (a NULL status text is kept)."""
    return reports.filter(~F.col("status_text").eqNullSafe(F.lit(IN_PROGRESS)))


def build_rows(reports: DataFrame) -> DataFrame:
    return reports.select(
        "app", "build_number", "branch", "status", "status_text", "triggered_workflow", "triggered_by",
        iso_utc("triggered_at").alias("triggered_at"), iso_utc("finished_at").alias("finished_at"), "received_at",
    )


def first_finished(reports: DataFrame) -> DataFrame:
    """The first-arrived finished report per build. Running reports are dropped before
    deduplication, so a running report never hides the finished one."""
    return first_by(build_rows(finished_reports(reports)), KEYS, arrival_order()).drop("received_at")


def finished_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each finished build once, from its first finished report."""
    return first_finished(Tables(spark, tables_dir).builds)


FINISHED_BUILDS_SQL = """
SELECT app, build_number, branch, status, status_text, triggered_workflow, triggered_by,
       try_strptime(triggered_at, '%Y-%m-%dT%H:%M:%SZ') AS triggered_at,
       try_strptime(finished_at, '%Y-%m-%dT%H:%M:%SZ') AS finished_at
FROM builds WHERE status_text IS DISTINCT FROM 'in-progress'
QUALIFY row_number() OVER (PARTITION BY app, build_number
                           ORDER BY received_at, status NULLS LAST, try_strptime(finished_at, '%Y-%m-%dT%H:%M:%SZ') NULLS LAST) = 1
"""


def sync_builds(target: DataFrame, reports: DataFrame, lookback_days: int = 4) -> DataFrame:
    """One incremental run: reports triggered from the stored maximum minus a look-back
    (so builds still running last time are not passed), new builds inserted once."""
    rows = build_rows(finished_reports(reports))
    mark = target.select(F.max("triggered_at")).scalar()
    since = rows.filter(mark.isNull() | (F.col("triggered_at") >= mark - F.expr(f"INTERVAL {int(lookback_days)} DAYS")))
    return insert_if_absent(target, since, KEYS, arrival_order())


def build_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct builds per app, running or finished."""
    return Tables(spark, tables_dir).builds.groupBy("app").agg(F.count_distinct("build_number").alias("builds"))


BUILD_COUNT_SQL = "SELECT app, count(DISTINCT build_number) AS builds FROM builds GROUP BY app"


def build_runtime_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean CI runtime per workflow, change from the previous week, and trailing 90-day mean.

    Windows run over per-day aggregates (bounded by the calendar), never over builds.
    """
    builds = first_finished(Tables(spark, tables_dir).builds).filter(F.col("finished_at").isNotNull())
    timed = builds.select(
        F.col("triggered_workflow").alias("workflow"), F.to_date("triggered_at").alias("day"),
        (F.unix_micros("finished_at") - F.unix_micros("triggered_at")).alias("_us"),
    ).withColumn("seconds", F.col("_us") / 1e6)
    daily = timed.groupBy("workflow", "day").agg(F.sum("seconds").alias("s"), F.count(F.lit(1)).alias("n"))
    weekly = daily.groupBy("workflow", week_start("day").alias("week")).agg(
        F.sum("n").alias("builds"), (F.sum("s") / F.sum("n")).alias("mean_seconds"))
    day_no = F.datediff("day", F.lit("1970-01-05").cast("date"))
    # A week's 90-day window is [week + 7 - 90, week + 7) in days; anchor rows sit on the week's Monday.
    anchors = weekly.select("workflow", F.col("week").alias("day"), F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("n"),
                            F.lit(True).alias("_anchor"))
    stacked = daily.withColumn("_anchor", F.lit(False)).unionByName(anchors).withColumn("_d", day_no)
    trailing = Window.partitionBy("workflow").orderBy("_d").rangeBetween(7 - 90, 6)
    with_90 = stacked.select("workflow", "day", "_anchor", (F.sum("s").over(trailing) / F.sum("n").over(trailing))
                             .alias("mean_90d")).filter("_anchor").withColumnRenamed("day", "week")
    week_no = F.datediff("week", F.lit("1970-01-05").cast("date")) / 7
    prev = Window.partitionBy("workflow").orderBy(week_no).rangeBetween(-1, -1)
    out = weekly.withColumn("prev_week_change", F.col("mean_seconds") - F.max("mean_seconds").over(prev))
    return out.join(with_90, ["workflow", "week"]).select(
        "workflow", "week", F.col("builds").cast("long"), "mean_seconds", "prev_week_change", "mean_90d")


BUILD_RUNTIME_KPI_SQL = f"""
WITH fb AS ({FINISHED_BUILDS_SQL}),
t AS (SELECT triggered_workflow AS workflow, triggered_at, CAST(triggered_at AS DATE) AS day,
             epoch(finished_at) - epoch(triggered_at) AS seconds FROM fb WHERE finished_at IS NOT NULL),
w AS (SELECT workflow, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS builds, avg(seconds) AS mean_seconds
      FROM t GROUP BY ALL)
SELECT w.workflow, w.week, CAST(w.builds AS BIGINT) AS builds, w.mean_seconds,
       w.mean_seconds - p.mean_seconds AS prev_week_change,
       (SELECT avg(seconds) FROM t WHERE t.workflow = w.workflow AND t.day >= w.week + 7 - 90 AND t.day < w.week + 7) AS mean_90d
FROM w LEFT JOIN w p ON p.workflow = w.workflow AND p.week = w.week - 7
"""


def build_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workflow and week (Monday of the trigger time): finished builds, successes and success rate.

    Builds come from :func:`finished_builds`; status 1 is success, and a
    build with a NULL status counts as finished but not successful.
    """
    builds = first_finished(Tables(spark, tables_dir).builds).filter(F.col("triggered_at").isNotNull())
    weekly = builds.groupBy(F.col("triggered_workflow").alias("workflow"), week_start("triggered_at").alias("week")).agg(
        F.count(F.lit(1)).alias("builds"), F.count_if(F.col("status") == 1).alias("succeeded"))
    return weekly.withColumn("success_rate", F.col("succeeded") / F.col("builds"))


BUILD_SUCCESS_RATE_SQL = f"""
WITH fb AS ({FINISHED_BUILDS_SQL})
SELECT triggered_workflow AS workflow, CAST(date_trunc('week', triggered_at) AS DATE) AS week,
       CAST(count(*) AS BIGINT) AS builds, CAST(count(*) FILTER (WHERE status = 1) AS BIGINT) AS succeeded,
       count(*) FILTER (WHERE status = 1) / count(*) AS success_rate
FROM fb WHERE triggered_at IS NOT NULL GROUP BY ALL
"""


def ui_test_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UI-test volume, failure and flaky rates per product, device and day, with 30-day rates and their change.

    Device 'all' covers every task of a product, also those without a
    device. Rates are ratios of sums; the change compares the 30 calendar
    days up to a day with the 30 before them.
    """
    tasks = keep_last(Tables(spark, tables_dir).ci_tasks, "id").filter(
        (F.col("kind") == "ui-test") & F.col("tests").isNotNull() & F.col("failed").isNotNull() & F.col("flaky").isNotNull())
    devices = F.array_compact(F.array(F.when(F.col("device") != "all", F.col("device")), F.lit("all")))
    sums = [F.sum(c).alias(c) for c in ("tests", "failed", "flaky")]
    days = tasks.select("product", F.explode(devices).alias("device"), F.to_date("ts").alias("day"), "tests", "failed", "flaky") \
        .groupBy("product", "device", "day").agg(*sums)
    by_day = Window.partitionBy("product", "device").orderBy(F.unix_date("day"))

    def rate(count: str, first: int, last: int) -> Column:
        span = by_day.rangeBetween(first, last)
        tests = F.sum("tests").over(span)
        return F.when(tests > 0, F.sum(count).over(span) / tests)

    return days.select(
        "product", "device", "day", "tests", "failed", "flaky",
        *[rate(c, 0, 0).alias(f"{name}_rate") for c, name in (("failed", "failure"), ("flaky", "flaky"))],
        *[rate(c, -29, 0).alias(f"{name}_rate_30d") for c, name in (("failed", "failure"), ("flaky", "flaky"))],
        *[(rate(c, -29, 0) - rate(c, -59, -30)).alias(f"{name}_change") for c, name in (("failed", "failure"), ("flaky", "flaky"))],
    )


UI_TEST_RATES_SQL = """
WITH t AS (SELECT * FROM ci_tasks QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
u AS (SELECT product, device, CAST(ts AS DATE) AS day, tests, failed, flaky FROM t
      WHERE kind = 'ui-test' AND tests IS NOT NULL AND failed IS NOT NULL AND flaky IS NOT NULL),
d AS (SELECT product, device, day, sum(tests) AS tests, sum(failed) AS failed, sum(flaky) AS flaky
      FROM (SELECT * FROM u WHERE device IS NOT NULL UNION ALL SELECT product, 'all', day, tests, failed, flaky FROM u)
      GROUP BY ALL),
s AS (SELECT a.product, a.device, a.day, a.tests, a.failed, a.flaky,
             sum(b.tests) FILTER (WHERE b.day > a.day - 30) AS t1, sum(b.failed) FILTER (WHERE b.day > a.day - 30) AS f1,
             sum(b.flaky) FILTER (WHERE b.day > a.day - 30) AS k1, sum(b.tests) FILTER (WHERE b.day <= a.day - 30) AS t0,
             sum(b.failed) FILTER (WHERE b.day <= a.day - 30) AS f0, sum(b.flaky) FILTER (WHERE b.day <= a.day - 30) AS k0
      FROM d a JOIN d b ON a.product = b.product AND a.device = b.device AND b.day BETWEEN a.day - 59 AND a.day
      GROUP BY ALL)
SELECT product, device, day, CAST(tests AS BIGINT) AS tests, CAST(failed AS BIGINT) AS failed, CAST(flaky AS BIGINT) AS flaky,
       failed / nullif(tests, 0) AS failure_rate, flaky / nullif(tests, 0) AS flaky_rate,
       f1 / nullif(t1, 0) AS failure_rate_30d, k1 / nullif(t1, 0) AS flaky_rate_30d,
       f1 / nullif(t1, 0) - f0 / nullif(t0, 0) AS failure_change, k1 / nullif(t1, 0) - k0 / nullif(t0, 0) AS flaky_change
FROM s
"""
