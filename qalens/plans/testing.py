"""Test management: coverage, suites, plans and runs, results and test health.

Inputs are the case, plan, result and milestone exports. Plans carry their
runs nested as ``entries[].runs[]``; they are exploded once and joined to
results by run id. Every job keeps the last-arrived copy of a re-fetched
record (highest ``seq``) unless its definition says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.durations import elapsed_seconds
from qalens.functions.labels import has_tae
from qalens.functions.text import extract, suite_key, trim_ws
from qalens.functions.times import (
    date_lit,
    epoch_date,
    epoch_lit,
    epoch_ts,
    in_date_window,
    month_start,
    week_start,
)
from qalens.operators.dedup import first_by, keep_first, keep_last, top_n
from qalens.operators.store import materialize
from qalens.plans.common import DEFAULT_AS_OF, Tables, typed

# The automation account of a project is user 700 + project id.
AUTOMATION_ACCOUNT_BASE = 700
SCORE_PASS = [1]
SCORE_FAIL = [4, 5]


# ---------------------------------------------------------------------------
# Coverage and suites


def coverage_counts(cases: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Case counts per project, suite, sub-suite, automation status, coverage and TAE flag.

    A case counts once per listed sub-suite (an absent list means [7], an
    empty one gives no row); groups with a NULL key are dropped. The
    explode and partial count run before the only shuffle.
    """
    latest = keep_last(cases, "id")
    exploded = latest.select(
        "project_id",
        "suite_id",
        F.explode(F.coalesce("custom_sub_test_suites", F.array(F.lit(7).cast("long")))).alias("sub_suite"),
        F.col("custom_automation_status").alias("automation_status"),
        F.col("custom_automation_coverage").alias("automation_coverage"),
        has_tae("labels").alias("tae"),
    ).dropna(subset=["project_id", "suite_id", "sub_suite", "automation_status", "automation_coverage"])
    counts = exploded.groupBy(
        "project_id", "suite_id", "sub_suite", "automation_status", "automation_coverage", "tae"
    ).agg(F.count(F.lit(1)).alias("n_cases"))
    return typed(
        counts.withColumn("snapshot_date", date_lit(as_of)),
        "snapshot_date date, project_id long, suite_id long, sub_suite long, automation_status long, "
        "automation_coverage long, tae int, n_cases long",
    )


def coverage_snapshot(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dated coverage counts; persist with ``store.append_snapshot`` (rerun replaces the date)."""
    return coverage_counts(Tables(spark, tables_dir).test_cases, as_of)


COVERAGE_SNAPSHOT_SQL = """
WITH latest AS (
  SELECT * FROM test_cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), labelled AS (
  SELECT l.*, coalesce((
      SELECT bool_or(lower(trim(CASE WHEN ltrim(x) LIKE '{%' AND json_valid(x)
                                     THEN coalesce(json_extract_string(x, '$.title'), json_extract_string(x, '$.name'))
                                     ELSE x END, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'tae')
      FROM unnest(l.labels) AS u(x)), false) AS tae_flag
  FROM latest l
), exploded AS (
  SELECT project_id, suite_id, unnest(coalesce(custom_sub_test_suites, [7::BIGINT])) AS sub_suite,
         custom_automation_status AS automation_status, custom_automation_coverage AS automation_coverage,
         CAST(tae_flag AS INTEGER) AS tae
  FROM labelled
)
SELECT DATE '2026-01-01' AS snapshot_date, project_id, suite_id, sub_suite, automation_status,
       automation_coverage, tae, CAST(count(*) AS BIGINT) AS n_cases
FROM exploded
WHERE project_id IS NOT NULL AND suite_id IS NOT NULL AND sub_suite IS NOT NULL
  AND automation_status IS NOT NULL AND automation_coverage IS NOT NULL
GROUP BY ALL
"""


def suite_dimension(cases: DataFrame) -> DataFrame:
    """One row per (project, suite) with names from the suite's last-arrived case row."""
    latest = first_by(cases, ["project_id", "suite_id"], [F.col("seq").desc()])
    return typed(
        latest,
        "project_id long, project_name string, platform string, suite_id long, suite_name string",
    )


def project_dimension(cases: DataFrame) -> DataFrame:
    """One row per project with its name and platform (from its last-arrived case row)."""
    return first_by(cases, "project_id", [F.col("seq").desc()]).select("project_id", "project_name", "platform")


def scope_projects(facts: DataFrame, projects: DataFrame, names: list[str] | None = None,
                   platform: str | None = None) -> DataFrame:
    """Restrict facts (with ``project_id``) to named projects, or to all projects of a platform,
    attaching the project's name and platform."""
    scope = projects
    if names is not None:
        scope = scope.filter(F.col("project_name").isin(names))
    elif platform is not None:
        scope = scope.filter(F.col("platform") == platform)
    return facts.join(scope, "project_id")


def suite_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suite dimension; store it with ``merge.replace_by_key(target, batch, 'project_id')``."""
    return suite_dimension(Tables(spark, tables_dir).test_cases)


SUITE_CATALOG_SQL = """
SELECT project_id, project_name, platform, suite_id, suite_name FROM test_cases
QUALIFY row_number() OVER (PARTITION BY project_id, suite_id ORDER BY seq DESC) = 1
"""


def suite_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short lower-case key for every (suite id, suite name)."""
    suites = Tables(spark, tables_dir).test_cases.select("suite_id", "suite_name").distinct()
    return suites.select("suite_id", "suite_name", suite_key("suite_name").alias("suite_key"))


SUITE_KEYS_SQL = """
WITH s AS (SELECT DISTINCT suite_id, suite_name FROM test_cases),
k AS (
  SELECT suite_id, suite_name,
         lower(regexp_replace(trim(regexp_replace(regexp_replace(suite_name, '&', ' and ', 'g'), '[()]', ' ', 'g'),
                                   ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                              '\\s+', '_', 'g')) AS k0
  FROM s
)
SELECT suite_id, suite_name, regexp_replace(k0, '_tests?_?suites?.*$', '') AS suite_key FROM k
"""


# ---------------------------------------------------------------------------
# Plans and runs


def latest_plans(plans: DataFrame) -> DataFrame:
    """The last-arrived copy of each plan."""
    return keep_last(plans, "id")


def plan_run_rows(plans: DataFrame) -> DataFrame:
    """One row per run of the given plans, with the plan's id, project, author and creation
    time (``plan_created_on``) and the entry's suite."""
    entries = plans.select(
        F.col("id").alias("plan_id"), "project_id", "created_by", F.col("created_on").alias("plan_created_on"),
        F.explode("entries").alias("e"),
    )
    return entries.select(
        "plan_id", "project_id", "created_by", "plan_created_on", F.col("e.suite_id").alias("entry_suite_id"),
        F.explode("e.runs").alias("r"),
    ).select("plan_id", "project_id", "created_by", "plan_created_on", "entry_suite_id", "r.*")


def automated_plan_rows(plans: DataFrame) -> DataFrame:
    kept = keep_last(plans.filter(F.col("name").contains("Automated testing")), ["project_id", "name"])
    total = sum(
        (F.coalesce(F.col(c), F.lit(0)) for c in
         ["passed_count", "failed_count", "blocked_count", "retest_count", "untested_count"]),
        F.lit(0),
    )
    return kept.select(
        F.col("id").alias("plan_id"), "project_id", "name",
        epoch_date("created_on").alias("created_date"),
        epoch_date("completed_on").alias("completed_date"),
        "passed_count", "failed_count", "blocked_count", "retest_count", "untested_count",
        total.cast("long").alias("total_count"),
        "entries",
    )


def automated_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automated plans (name contains 'Automated testing'), last copy per project and name.

    Persist with ``merge.replace_by_key(stored, batch, 'plan_id')``.
    """
    return automated_plan_rows(Tables(spark, tables_dir).test_plans).drop("entries")


AUTOMATED_PLANS_SQL = """
SELECT id AS plan_id, project_id, name,
       CAST(make_timestamp(created_on * 1000000) AS DATE) AS created_date,
       CAST(make_timestamp(completed_on * 1000000) AS DATE) AS completed_date,
       passed_count, failed_count, blocked_count, retest_count, untested_count,
       coalesce(passed_count,0)+coalesce(failed_count,0)+coalesce(blocked_count,0)
         +coalesce(retest_count,0)+coalesce(untested_count,0) AS total_count
FROM test_plans WHERE name LIKE '%Automated testing%'
QUALIFY row_number() OVER (PARTITION BY project_id, name ORDER BY seq DESC) = 1
"""


def plan_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of the kept automated plans with suite, category and total.

    Persist with ``merge.replace_by_key(stored_runs, runs, 'plan_id',
    refreshed=plans)`` so a plan that lost all its runs loses the old ones.
    """
    kept = automated_plan_rows(Tables(spark, tables_dir).test_plans).select(
        F.col("plan_id").alias("id"), "project_id", F.lit(None).cast("long").alias("created_by"),
        F.lit(None).cast("long").alias("created_on"), "entries"
    )
    runs = plan_run_rows(kept)
    upper = F.upper(F.col("name"))
    category = (
        F.when(upper.contains("SMOKE"), "Smoke").when(upper.contains("L10N"), "L10n").otherwise("Functional")
    )
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in
                 ["passed_count", "failed_count", "blocked_count", "retest_count"]), F.lit(0))
    return runs.select(
        F.col("id").alias("run_id"), "plan_id", F.col("entry_suite_id").alias("suite_id"), "name",
        F.coalesce("config", F.lit("")).alias("config"), category.alias("category"),
        "passed_count", "failed_count", "blocked_count", "retest_count",
        total.cast("long").alias("total_count"),
        epoch_ts("created_on").alias("created_at"), epoch_ts("completed_on").alias("completed_at"),
    )


PLAN_RUNS_SQL = """
WITH kept AS (
  SELECT * FROM test_plans WHERE name LIKE '%Automated testing%'
  QUALIFY row_number() OVER (PARTITION BY project_id, name ORDER BY seq DESC) = 1
), e AS (SELECT id AS plan_id, unnest(entries) AS e FROM kept),
r AS (SELECT plan_id, e.suite_id AS suite_id, unnest(e.runs) AS r FROM e)
SELECT r.id AS run_id, plan_id, suite_id, r.name AS name, coalesce(r.config, '') AS config,
       CASE WHEN upper(r.name) LIKE '%SMOKE%' THEN 'Smoke' WHEN upper(r.name) LIKE '%L10N%' THEN 'L10n'
            ELSE 'Functional' END AS category,
       r.passed_count, r.failed_count, r.blocked_count, r.retest_count,
       coalesce(r.passed_count,0)+coalesce(r.failed_count,0)+coalesce(r.blocked_count,0)+coalesce(r.retest_count,0) AS total_count,
       CASE WHEN r.created_on >= 0 THEN make_timestamp(r.created_on * 1000000) END AS created_at,
       CASE WHEN r.completed_on >= 0 THEN make_timestamp(r.completed_on * 1000000) END AS completed_at
FROM r
"""


def recent_run_counts(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z",
                      num_days: int = 14) -> DataFrame:
    """Outcome counts of runs created in ``[as_of - num_days, as_of)``."""
    runs = plan_run_rows(latest_plans(Tables(spark, tables_dir).test_plans))
    hi = epoch_lit(as_of)
    recent = runs.filter((F.col("created_on") >= hi - num_days * 86400) & (F.col("created_on") < hi))
    return recent.select(
        F.col("id").alias("run_id"), "project_id",
        epoch_ts("created_on").alias("created_at"), epoch_ts("completed_on").alias("completed_at"),
        "passed_count", "failed_count", "blocked_count", "retest_count",
    )


RECENT_RUN_COUNTS_SQL = """
WITH p AS (SELECT * FROM test_plans QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
e AS (SELECT project_id, unnest(entries) AS e FROM p),
r AS (SELECT project_id, unnest(e.runs) AS r FROM e)
SELECT r.id AS run_id, project_id,
       CASE WHEN r.created_on >= 0 THEN make_timestamp(r.created_on * 1000000) END AS created_at,
       CASE WHEN r.completed_on >= 0 THEN make_timestamp(r.completed_on * 1000000) END AS completed_at,
       r.passed_count, r.failed_count, r.blocked_count, r.retest_count
FROM r
WHERE r.created_on >= epoch(TIMESTAMP '2026-01-01 00:00:00') - 14 * 86400
  AND r.created_on < epoch(TIMESTAMP '2026-01-01 00:00:00')
"""


def plans_in_window(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
                    num_days: int | None = 90, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Plans created in ``[lo, hi)``: explicit start, else the last N days, else year to date.

    An end without a start is ignored; bounds are UTC midnights.
    """
    plans = latest_plans(Tables(spark, tables_dir).test_plans).withColumn(
        "created_at", F.timestamp_seconds("created_on"))
    kept = in_date_window(plans, "created_at", start, end, num_days, as_of)
    return kept.select(F.col("id").alias("plan_id"), "project_id", "name", "created_at")


PLANS_IN_WINDOW_SQL = """
SELECT id AS plan_id, project_id, name, make_timestamp(created_on * 1000000) AS created_at
FROM test_plans
WHERE make_timestamp(created_on * 1000000) >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY
  AND make_timestamp(created_on * 1000000) < TIMESTAMP '2026-01-01'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""


def plan_outcomes(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z") -> DataFrame:
    """Per plan of the last 30 days: outcome counts and shares; untested is the remainder."""
    plans = latest_plans(Tables(spark, tables_dir).test_plans)
    hi = epoch_lit(as_of)
    recent = plans.filter((F.col("created_on") >= hi - 30 * 86400) & (F.col("created_on") < hi))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    total = z("passed_count") + z("blocked_count") + z("failed_count") + z("retest_count") + z("untested_count")
    base = recent.select(
        F.col("id").alias("plan_id"), "project_id", "name", total.cast("long").alias("total"),
        F.col("passed_count").alias("passed"), F.col("blocked_count").alias("blocked"),
        F.col("failed_count").alias("failed"), F.col("retest_count").alias("retest"),
    ).withColumn("untested", F.col("total") - F.col("passed") - F.col("blocked") - F.col("failed") - F.col("retest"))
    def share(c):
        return F.when(F.col("total") != 0, F.col(c) / F.col("total")).alias(f"{c}_share")

    return base.select("*", *[share(c) for c in ["passed", "blocked", "failed", "retest", "untested"]])


PLAN_OUTCOMES_SQL = """
WITH p AS (SELECT * FROM test_plans QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
b AS (
  SELECT id AS plan_id, project_id, name,
         coalesce(passed_count,0)+coalesce(blocked_count,0)+coalesce(failed_count,0)+coalesce(retest_count,0)+coalesce(untested_count,0) AS total,
         passed_count AS passed, blocked_count AS blocked, failed_count AS failed, retest_count AS retest
  FROM p
  WHERE created_on >= epoch(TIMESTAMP '2026-01-01') - 30*86400 AND created_on < epoch(TIMESTAMP '2026-01-01')
), c AS (SELECT *, total - passed - blocked - failed - retest AS untested FROM b)
SELECT *, CASE WHEN total <> 0 THEN passed / total END AS passed_share,
       CASE WHEN total <> 0 THEN blocked / total END AS blocked_share,
       CASE WHEN total <> 0 THEN failed / total END AS failed_share,
       CASE WHEN total <> 0 THEN retest / total END AS retest_share,
       CASE WHEN total <> 0 THEN untested / total END AS untested_share
FROM c
"""


def weekly_activity(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z") -> DataFrame:
    """Plans created and runs started per week (Monday, UTC) over the last 30 days."""
    plans = latest_plans(Tables(spark, tables_dir).test_plans)
    hi = epoch_lit(as_of)

    def in_range(c):
        return (F.col(c) >= hi - 30 * 86400) & (F.col(c) < hi)

    created = plans.filter(in_range("created_on")).groupBy(
        week_start(F.timestamp_seconds("created_on")).alias("week_start")
    ).agg(F.count_distinct("id").alias("plans_created"))
    runs = plan_run_rows(plans).filter(in_range("created_on")).groupBy(
        week_start(F.timestamp_seconds("created_on")).alias("week_start")
    ).agg(F.count_distinct("id").alias("runs_executed"))
    joined = created.join(runs, "week_start", "full_outer")
    return joined.select(
        "week_start",
        F.coalesce("plans_created", F.lit(0)).cast("long").alias("plans_created"),
        F.coalesce("runs_executed", F.lit(0)).cast("long").alias("runs_executed"),
    )


WEEKLY_ACTIVITY_SQL = """
WITH p AS (SELECT * FROM test_plans QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
lo AS (SELECT epoch(TIMESTAMP '2026-01-01') - 30*86400 AS lo, epoch(TIMESTAMP '2026-01-01') AS hi),
pc AS (
  SELECT CAST(date_trunc('week', make_timestamp(created_on * 1000000)) AS DATE) AS week_start,
         count(DISTINCT id) AS plans_created
  FROM p, lo WHERE created_on >= lo AND created_on < hi GROUP BY 1
), e AS (SELECT unnest(entries) AS e FROM p),
r AS (SELECT unnest(e.runs) AS r FROM e),
rc AS (
  SELECT CAST(date_trunc('week', make_timestamp(r.created_on * 1000000)) AS DATE) AS week_start,
         count(DISTINCT r.id) AS runs_executed
  FROM r, lo WHERE r.created_on >= lo AND r.created_on < hi GROUP BY 1
)
SELECT coalesce(pc.week_start, rc.week_start) AS week_start,
       CAST(coalesce(plans_created, 0) AS BIGINT) AS plans_created,
       CAST(coalesce(runs_executed, 0) AS BIGINT) AS runs_executed
FROM pc FULL OUTER JOIN rc ON pc.week_start = rc.week_start
"""


# ---------------------------------------------------------------------------
# Results, executions and health


def distinct_results(results: DataFrame) -> DataFrame:
    """One row per result id: its first-arrived copy (lowest ``seq``).

    The map-side group limit forwards at most one copy per id from each
    task, so re-deliveries cost little in the shuffle.
    """
    return keep_first(results, "id")


def result_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed text of each result converted to seconds."""
    results = distinct_results(Tables(spark, tables_dir).test_results.select("id", "elapsed", "seq"))
    return results.select(F.col("id").alias("result_id"), "elapsed", elapsed_seconds("elapsed").alias("seconds"))


_ELAPSED_SQL = r"""
CASE WHEN elapsed IS NULL OR trim(elapsed, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN NULL ELSE
  coalesce(TRY_CAST(nullif(regexp_extract(elapsed, '^(?:\s*(\d+(?:\.\d+)?)\s*d\D*)?(?:\s*(\d+(?:\.\d+)?)\s*h\D*)?(?:\s*(\d+(?:\.\d+)?)\s*m\D*)?(?:\s*(\d+(?:\.\d+)?)\s*s)?', 1), '') AS DOUBLE), 0) * 86400
+ coalesce(TRY_CAST(nullif(regexp_extract(elapsed, '^(?:\s*(\d+(?:\.\d+)?)\s*d\D*)?(?:\s*(\d+(?:\.\d+)?)\s*h\D*)?(?:\s*(\d+(?:\.\d+)?)\s*m\D*)?(?:\s*(\d+(?:\.\d+)?)\s*s)?', 2), '') AS DOUBLE), 0) * 3600
+ coalesce(TRY_CAST(nullif(regexp_extract(elapsed, '^(?:\s*(\d+(?:\.\d+)?)\s*d\D*)?(?:\s*(\d+(?:\.\d+)?)\s*h\D*)?(?:\s*(\d+(?:\.\d+)?)\s*m\D*)?(?:\s*(\d+(?:\.\d+)?)\s*s)?', 3), '') AS DOUBLE), 0) * 60
+ coalesce(TRY_CAST(nullif(regexp_extract(elapsed, '^(?:\s*(\d+(?:\.\d+)?)\s*d\D*)?(?:\s*(\d+(?:\.\d+)?)\s*h\D*)?(?:\s*(\d+(?:\.\d+)?)\s*m\D*)?(?:\s*(\d+(?:\.\d+)?)\s*s)?', 4), '') AS DOUBLE), 0)
END
"""

RESULT_DURATIONS_SQL = f"""
SELECT id AS result_id, elapsed, {_ELAPSED_SQL} AS seconds FROM test_results
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
"""


def executions_from(plans: DataFrame, results: DataFrame, cases: DataFrame,
                    as_of: str = "2026-01-01T00:00Z", num_days: int | None = None) -> DataFrame:
    """Timed results of automation plans, with suite and seconds; keeps the first-arrival seq."""
    runs = plan_run_rows(latest_plans(plans)).filter(
        F.col("created_by") == F.col("project_id") + AUTOMATION_ACCOUNT_BASE
    )
    if num_days is not None:
        hi = epoch_lit(as_of)
        runs = runs.filter((F.col("plan_created_on") >= hi - num_days * 86400) & (F.col("plan_created_on") < hi))
    runs = runs.select(F.col("id").alias("run_id"), "project_id", F.col("entry_suite_id").alias("suite_id"))
    timed = distinct_results(results).filter(trim_ws(F.coalesce("elapsed", F.lit(""))) != "")
    suites = suite_dimension(cases).select("project_id", "suite_id", "suite_name")
    joined = timed.join(runs, "run_id").join(suites, ["project_id", "suite_id"], "left")
    return joined.select(
        F.col("id").alias("result_id"), "case_id", "title", "suite_id", "suite_name", "status_id",
        elapsed_seconds("elapsed").alias("seconds"),
        F.timestamp_seconds("created_on").alias("executed_at"),
        "seq",
    )


def test_executions(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z",
                    num_days: int | None = None) -> DataFrame:
    """Timed results of each project's automation plans, feeding test health."""
    t = Tables(spark, tables_dir)
    return executions_from(t.test_plans, t.test_results, t.test_cases, as_of, num_days).drop("seq")


_EXECUTIONS_CTE = f"""
p AS (SELECT * FROM test_plans QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
e AS (SELECT id AS plan_id, project_id, created_by, unnest(entries) AS e FROM p WHERE created_by = project_id + 700),
runs AS (SELECT project_id, e.suite_id AS suite_id, unnest(e.runs).id AS run_id FROM e),
res AS (SELECT * FROM test_results QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
suites AS (SELECT project_id, suite_id, suite_name FROM test_cases
           QUALIFY row_number() OVER (PARTITION BY project_id, suite_id ORDER BY seq DESC) = 1),
ex AS (
  SELECT res.id AS result_id, case_id, title, runs.suite_id, suites.suite_name, status_id,
         {_ELAPSED_SQL.replace('elapsed', 'res.elapsed')} AS seconds,
         make_timestamp(created_on * 1000000) AS executed_at, res.seq AS seq
  FROM res JOIN runs ON res.run_id = runs.run_id LEFT JOIN suites ON (runs.project_id, runs.suite_id) = (suites.project_id, suites.suite_id)
  WHERE trim(coalesce(res.elapsed, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> ''
)"""

TEST_EXECUTIONS_SQL = f"""
WITH {_EXECUTIONS_CTE}
SELECT result_id, case_id, title, suite_id, suite_name, status_id, seconds, executed_at FROM ex
"""


def _score(status: Column) -> Column:
    return F.when(status.isin(SCORE_PASS), 1.0).when(status.isin(SCORE_FAIL), 0.0)


def health_from_executions(ex: DataFrame) -> DataFrame:
    """Per case: scored executions, mean runtime, pass rate, latest result and four prior statuses.

    Sums come from a partial aggregation; the latest five rows per case come
    from a map-side top-5, so a case with millions of results never lands
    whole in one task.
    """
    scored = ex.withColumn("_score", _score(F.col("status_id")))
    stats = scored.groupBy("case_id").agg(
        F.count("_score").alias("executions"),
        F.avg(F.when(F.col("_score").isNotNull(), F.col("seconds"))).alias("mean_seconds"),
        F.avg("_score").alias("pass_rate"),
    )
    newest = top_n(ex, "case_id", [F.col("executed_at").desc(), F.col("result_id").desc()], 5, "_rn")

    def pick(c, i):
        return F.max(F.when(F.col("_rn") == i, F.col(c)))

    tail = newest.groupBy("case_id").agg(
        pick("title", 1).alias("title"),
        pick("status_id", 1).alias("last_status"),
        pick("executed_at", 1).alias("last_run_at"),
        pick("seconds", 1).alias("last_seconds"),
        *[pick("status_id", i + 1).alias(f"status_history_{i}") for i in range(1, 5)],
    )
    return typed(
        stats.join(tail, "case_id"),
        "case_id long, title string, executions long, mean_seconds double, pass_rate double, "
        "last_status long, last_run_at timestamp, last_seconds double, status_history_1 long, "
        "status_history_2 long, status_history_3 long, status_history_4 long",
    )


def test_health(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z",
                num_days: int | None = None) -> DataFrame:
    """Health per case; upsert into the stored table with ``merge.upsert_always(.., 'case_id')``."""
    t = Tables(spark, tables_dir)
    return health_from_executions(executions_from(t.test_plans, t.test_results, t.test_cases, as_of, num_days))


TEST_HEALTH_SQL = f"""
WITH {_EXECUTIONS_CTE},
s AS (SELECT *, CASE WHEN status_id = 1 THEN 1.0 WHEN status_id IN (4, 5) THEN 0.0 END AS score FROM ex),
agg AS (SELECT case_id, count(score) AS executions,
               avg(CASE WHEN score IS NOT NULL THEN seconds END) AS mean_seconds, avg(score) AS pass_rate
        FROM s GROUP BY case_id),
o AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY executed_at DESC, result_id DESC) AS rn FROM ex),
t AS (SELECT case_id,
             max(CASE WHEN rn = 1 THEN title END) AS title,
             max(CASE WHEN rn = 1 THEN status_id END) AS last_status,
             max(CASE WHEN rn = 1 THEN executed_at END) AS last_run_at,
             max(CASE WHEN rn = 1 THEN seconds END) AS last_seconds,
             max(CASE WHEN rn = 2 THEN status_id END) AS status_history_1,
             max(CASE WHEN rn = 3 THEN status_id END) AS status_history_2,
             max(CASE WHEN rn = 4 THEN status_id END) AS status_history_3,
             max(CASE WHEN rn = 5 THEN status_id END) AS status_history_4
      FROM o GROUP BY case_id)
SELECT agg.case_id, title, CAST(executions AS BIGINT) AS executions, mean_seconds, pass_rate, last_status, last_run_at,
       last_seconds, status_history_1, status_history_2, status_history_3, status_history_4
FROM agg JOIN t ON agg.case_id = t.case_id
"""


def arrival_history(ex: DataFrame) -> DataFrame:
    """Latest status and four-deep history under the arrival-order update rule.

    Rows arrive in ``seq`` order. The holder is the row with the greatest
    ``executed_at`` so far (earlier arrival on ties). A later row that is
    strictly newer pushes the holder's status and becomes holder; otherwise
    it pushes its own status. Only the last four pushes matter, and they
    depend on the last four arrivals plus the holder before them, which is
    the greatest row outside those four, found among the top five by time.
    Both sets are bounded per case, so no case is processed whole.
    """
    row = F.struct(
        F.col("executed_at").alias("ts"), (-F.col("seq")).alias("neg_seq"),
        F.col("status_id").alias("status"), F.col("seq").alias("seq"),
    )
    base = ex.select("case_id", "executed_at", "seq", "status_id")
    tail = top_n(base, "case_id", [F.col("seq").desc()], 4, "_rn").groupBy("case_id").agg(
        F.collect_list(row).alias("tail")
    )
    top = top_n(base, "case_id", [F.col("executed_at").desc(), F.col("seq").asc()], 5, "_rn").groupBy(
        "case_id"
    ).agg(F.collect_list(row).alias("top"))
    both = tail.join(top, "case_id")
    folded = both.select(
        "case_id",
        F.expr(
            """
            aggregate(
              array_sort(tail, (a, b) -> CASE WHEN a.seq < b.seq THEN -1 WHEN a.seq > b.seq THEN 1 ELSE 0 END),
              named_struct(
                'holder', array_max(filter(top, x -> NOT exists(tail, t -> t.seq = x.seq))),
                'pushes', CAST(array() AS array<bigint>)),
              (acc, r) -> CASE
                WHEN acc.holder IS NULL THEN named_struct('holder', r, 'pushes', acc.pushes)
                WHEN r.ts > acc.holder.ts THEN named_struct('holder', r, 'pushes', concat(acc.pushes, array(acc.holder.status)))
                ELSE named_struct('holder', acc.holder, 'pushes', concat(acc.pushes, array(r.status)))
              END)
            """
        ).alias("f"),
    )
    pushes = F.reverse(F.col("f.pushes"))
    return folded.select(
        "case_id",
        F.col("f.holder.status").alias("latest_status"),
        F.col("f.holder.ts").alias("latest_run_at"),
        *[F.get(pushes, i).alias(f"history_{i + 1}") for i in range(4)],
    )


def status_history_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest status and history per case under the exact arrival-order rule."""
    t = Tables(spark, tables_dir)
    return arrival_history(executions_from(t.test_plans, t.test_results, t.test_cases))


def newest_beta_plans(plans: DataFrame) -> DataFrame:
    """Among plans named with 'Beta' (any project), the highest plan id with 'L10N' in its name
    (type 'l10n') and the highest without (type 'beta'); case-sensitive."""
    beta = latest_plans(plans).filter(F.col("name").contains("Beta"))
    kind = F.when(F.col("name").contains("L10N"), "l10n").otherwise("beta")
    return beta.groupBy(kind.alias("test_type")).agg(F.max("id").alias("plan_id"))


def latest_plan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automation results of the newest beta plan and newest beta L10N plan (all projects).

    Replace the stored results table as a whole with ``store.replace_table``.
    """
    t = Tables(spark, tables_dir)
    chosen = newest_beta_plans(t.test_plans)
    runs = plan_run_rows(latest_plans(t.test_plans)).join(chosen, "plan_id").select(
        "plan_id", "project_id", "test_type", F.col("id").alias("run_id")
    )
    # The runs of two plans stand in two rows of the export, however many results there are.
    res = distinct_results(t.test_results).join(F.broadcast(runs), "run_id").filter(
        F.col("created_by") == F.col("project_id") + AUTOMATION_ACCOUNT_BASE
    )
    return res.select(
        F.col("id").alias("result_id"), "plan_id", "run_id", "case_id", "test_type", "status_id",
        elapsed_seconds("elapsed").alias("seconds"), F.timestamp_seconds("created_on").alias("created_at"),
    )


LATEST_PLAN_RESULTS_SQL = f"""
WITH p AS (SELECT * FROM test_plans QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
chosen AS (SELECT CASE WHEN name LIKE '%L10N%' THEN 'l10n' ELSE 'beta' END AS test_type, max(id) AS plan_id
           FROM p WHERE name LIKE '%Beta%' GROUP BY 1),
e AS (SELECT p.id AS plan_id, p.project_id, chosen.test_type, unnest(p.entries) AS e FROM p JOIN chosen ON p.id = chosen.plan_id),
runs AS (SELECT plan_id, project_id, test_type, unnest(e.runs).id AS run_id FROM e),
res AS (SELECT * FROM test_results QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT res.id AS result_id, plan_id, res.run_id, case_id, test_type, status_id,
       {_ELAPSED_SQL} AS seconds, make_timestamp(created_on * 1000000) AS created_at
FROM res JOIN runs ON res.run_id = runs.run_id
WHERE res.created_by = runs.project_id + 700
"""


def health_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten lowest pass rates, ten longest mean runtimes, five longest tests per suite."""
    t = Tables(spark, tables_dir)
    ex = executions_from(t.test_plans, t.test_results, t.test_cases)
    health = health_from_executions(ex)
    last_suite = first_by(ex, "case_id", [F.col("executed_at").desc(), F.col("result_id").desc()]).select(
        "case_id", "suite_id"
    )
    # One row per case, reused by three boards: computed once.
    rated = materialize(health.join(last_suite, "case_id"))

    def board(name, value, order, keys, n):
        ranked = top_n(rated.filter(F.col(value).isNotNull()), keys, [order, F.col("case_id").asc()], n, "rank")
        return ranked.select(
            F.lit(name).alias("board"),
            (F.col("suite_id") if keys else F.lit(None).cast("long")).alias("suite_id"),
            F.col("rank").cast("int"), "case_id", F.col(value).alias("value"),
        )

    return (
        board("lowest_pass_rate", "pass_rate", F.col("pass_rate").asc(), [], 10)
        .unionByName(board("longest_mean_runtime", "mean_seconds", F.col("mean_seconds").desc(), [], 10))
        .unionByName(board("longest_in_suite", "mean_seconds", F.col("mean_seconds").desc(), ["suite_id"], 5))
    )


def newly_failing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases whose latest execution failed (5) right after a pass (1)."""
    health = test_health(spark, tables_dir)
    return health.filter((F.col("last_status") == 5) & (F.col("status_history_1") == 1)).select(
        "case_id", "title", "last_run_at"
    )


NEWLY_FAILING_SQL = f"""
WITH h AS ({TEST_HEALTH_SQL})
SELECT case_id, title, last_run_at FROM h WHERE last_status = 5 AND status_history_1 = 1
"""


def _results_with_project(t: Tables) -> DataFrame:
    runs = plan_run_rows(latest_plans(t.test_plans)).select(F.col("id").alias("run_id"), "project_id")
    return distinct_results(t.test_results).join(runs, "run_id")


def result_rate_trend(spark: SparkSession, tables_dir: str, grain: str = "day") -> DataFrame:
    """Test volume and failure rate per day (or month) and project."""
    res = _results_with_project(Tables(spark, tables_dir))
    day = F.to_date(F.timestamp_seconds("created_on"))
    period = day if grain == "day" else F.trunc(day, "month")
    agg = res.groupBy(period.alias("period"), "project_id").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(F.col("status_id") == 1).alias("passed"),
        F.count_if(F.col("status_id") == 5).alias("failed"),
    )
    return agg.select(
        "period", "project_id", "tests", "passed", "failed",
        F.when(F.col("passed") + F.col("failed") > 0,
               F.col("failed") / (F.col("passed") + F.col("failed"))).alias("failure_rate"),
    )


_RESULTS_WITH_PROJECT_CTE = """
p AS (SELECT * FROM test_plans QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
e AS (SELECT project_id, unnest(entries) AS e FROM p),
runs AS (SELECT project_id, unnest(e.runs).id AS run_id FROM e),
r1 AS (SELECT * FROM test_results QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
res AS (SELECT r1.id, r1.status_id, r1.created_on, runs.project_id FROM r1 JOIN runs ON r1.run_id = runs.run_id)"""

RESULT_RATE_TREND_SQL = f"""
WITH {_RESULTS_WITH_PROJECT_CTE}
SELECT CAST(make_timestamp(created_on * 1000000) AS DATE) AS period, project_id,
       CAST(count(*) AS BIGINT) AS tests, CAST(count(*) FILTER (WHERE status_id = 1) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE status_id = 5) AS BIGINT) AS failed,
       CASE WHEN count(*) FILTER (WHERE status_id = 1) + count(*) FILTER (WHERE status_id = 5) > 0
            THEN count(*) FILTER (WHERE status_id = 5) / (count(*) FILTER (WHERE status_id = 1) + count(*) FILTER (WHERE status_id = 5)) END AS failure_rate
FROM res GROUP BY 1, 2
"""


def result_rate_kpi(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z") -> DataFrame:
    """Failure rate per project, last 30 days against the 30 before, in one pass."""
    res = _results_with_project(Tables(spark, tables_dir))
    hi = epoch_lit(as_of)
    cur = (F.col("created_on") >= hi - 30 * 86400) & (F.col("created_on") < hi)
    prev = (F.col("created_on") >= hi - 60 * 86400) & (F.col("created_on") < hi - 30 * 86400)
    s = F.col("status_id")
    agg = res.filter(cur | prev).groupBy("project_id").agg(
        F.count_if(cur & (s == 1)).alias("cp"), F.count_if(cur & (s == 5)).alias("cf"),
        F.count_if(prev & (s == 1)).alias("pp"), F.count_if(prev & (s == 5)).alias("pf"),
    )

    def rate(f, p):
        return F.when(F.col(f) + F.col(p) > 0, F.col(f) / (F.col(f) + F.col(p)))

    out = agg.select("project_id", rate("cf", "cp").alias("current_rate"), rate("pf", "pp").alias("previous_rate"))
    return out.withColumn("change", F.col("current_rate") - F.col("previous_rate"))


RESULT_RATE_KPI_SQL = f"""
WITH {_RESULTS_WITH_PROJECT_CTE},
w AS (SELECT *, created_on >= epoch(TIMESTAMP '2026-01-01') - 30*86400 AND created_on < epoch(TIMESTAMP '2026-01-01') AS cur,
             created_on >= epoch(TIMESTAMP '2026-01-01') - 60*86400 AND created_on < epoch(TIMESTAMP '2026-01-01') - 30*86400 AS prev
      FROM res),
a AS (SELECT project_id, count(*) FILTER (WHERE cur AND status_id = 1) AS cp, count(*) FILTER (WHERE cur AND status_id = 5) AS cf,
             count(*) FILTER (WHERE prev AND status_id = 1) AS pp, count(*) FILTER (WHERE prev AND status_id = 5) AS pf
      FROM w WHERE cur OR prev GROUP BY project_id)
SELECT project_id, CASE WHEN cf + cp > 0 THEN cf / (cf + cp) END AS current_rate,
       CASE WHEN pf + pp > 0 THEN pf / (pf + pp) END AS previous_rate,
       (CASE WHEN cf + cp > 0 THEN cf / (cf + cp) END) - (CASE WHEN pf + pp > 0 THEN pf / (pf + pp) END) AS change
FROM a
"""


# ---------------------------------------------------------------------------
# Milestones


def milestone_rows(milestones: DataFrame) -> DataFrame:
    desc, name = F.col("description"), F.col("name")
    build_name = extract(name, r"Build Validation sign-off - (.*)")
    return milestones.select(
        F.col("id").alias("milestone_id"), "project_id", "name",
        epoch_ts("started_on").alias("started_at"), epoch_ts("completed_on").alias("completed_at"),
        "is_completed", "url",
        F.upper(extract(desc, r"TESTING_STATUS:\s*\[\s*([A-Za-z]+)\s*\]")).alias("testing_status"),
        extract(desc, r"QA_RECOMMENDATION:\s*\[([^\]]+)\]").alias("testing_recommendation"),
        build_name.alias("build_name"),
        extract(build_name, r"(\d+\.\d+\w*)").alias("build_version"),
    )


def milestones_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestones with dates and the sign-off fields parsed from their text.

    Persist per project with ``merge.replace_by_key(stored, batch, 'project_id')``.
    """
    return milestone_rows(Tables(spark, tables_dir).milestones)


MILESTONES_REPORT_SQL = r"""
SELECT id AS milestone_id, project_id, name,
       CASE WHEN started_on >= 0 THEN make_timestamp(started_on * 1000000) END AS started_at,
       CASE WHEN completed_on >= 0 THEN make_timestamp(completed_on * 1000000) END AS completed_at,
       is_completed, url,
       upper(nullif(regexp_extract(description, 'TESTING_STATUS:\s*\[\s*([A-Za-z]+)\s*\]', 1), '')) AS testing_status,
       nullif(regexp_extract(description, 'QA_RECOMMENDATION:\s*\[([^\]]+)\]', 1), '') AS testing_recommendation,
       nullif(regexp_extract(name, 'Build Validation sign-off - ([^\n]*)', 1), '') AS build_name,
       nullif(regexp_extract(nullif(regexp_extract(name, 'Build Validation sign-off - ([^\n]*)', 1), ''),
                             '(\d+\.\d+[0-9A-Za-z_]*)', 1), '') AS build_version
FROM milestones
"""


def releases_tested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct signed-off builds per project, month and testing status."""
    rows = milestone_rows(Tables(spark, tables_dir).milestones).filter(F.col("build_name").isNotNull())
    month = month_start(F.coalesce("completed_at", "started_at"))
    return rows.filter(month.isNotNull()).groupBy("project_id", month.alias("month"), "testing_status").agg(
        F.count_distinct("build_name").alias("builds")
    )


RELEASES_TESTED_SQL = f"""
WITH m AS ({MILESTONES_REPORT_SQL})
SELECT project_id, CAST(date_trunc('month', coalesce(completed_at, started_at)) AS DATE) AS month,
       testing_status, count(DISTINCT build_name) AS builds
FROM m WHERE build_name IS NOT NULL AND coalesce(completed_at, started_at) IS NOT NULL
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Coverage trend


def coverage_trend(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Smoke and functional case counts and shares by automation status, four months back.

    A case's state at a month's end is its last-arrived row updated before
    the next month starts. Each row is exploded into the (at most four)
    months it can describe, then reduced per (month, case).
    """
    cases = Tables(spark, tables_dir).test_cases
    first_month = F.add_months(F.trunc(date_lit(as_of), "month"), -4)
    months = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.add_months(first_month, i))
    updated = F.timestamp_seconds("updated_on")
    eligible = F.filter(months, lambda m: updated < F.add_months(m, 1).cast("timestamp"))
    rows = cases.select("id", "seq", "suite_name", "custom_automation_status", F.explode(eligible).alias("month"))
    state = keep_last(rows, ["month", "id"])
    name = F.lower("suite_name")
    kind = F.when(name.contains("smoke"), "smoke").when(name.contains("functional"), "functional")
    counted = state.select("month", kind.alias("kind"), F.col("custom_automation_status").alias("automation_status")) \
        .filter(F.col("kind").isNotNull() & F.col("automation_status").isNotNull()) \
        .groupBy("month", "kind", "automation_status").agg(F.count(F.lit(1)).alias("cases"))
    total = F.sum("cases").over(Window.partitionBy("month", "kind"))
    return counted.select("month", "kind", "automation_status", "cases", (F.col("cases") / total).alias("share"))


COVERAGE_TREND_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-09-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
state AS (
  SELECT months.month, c.* FROM test_cases c JOIN months
    ON make_timestamp(c.updated_on * 1000000) < CAST(months.month + INTERVAL 1 MONTH AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY months.month, c.id ORDER BY c.seq DESC) = 1
), k AS (
  SELECT month, CASE WHEN lower(suite_name) LIKE '%smoke%' THEN 'smoke'
                     WHEN lower(suite_name) LIKE '%functional%' THEN 'functional' END AS kind,
         custom_automation_status AS automation_status
  FROM state
), c AS (
  SELECT month, kind, automation_status, count(*) AS cases FROM k
  WHERE kind IS NOT NULL AND automation_status IS NOT NULL GROUP BY ALL
)
SELECT month, kind, automation_status, CAST(cases AS BIGINT) AS cases,
       cases / sum(cases) OVER (PARTITION BY month, kind) AS share
FROM c
"""


# ---------------------------------------------------------------------------
# Users


def users_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of each project, and of all, from the test tool's user export."""
    return count_users(Tables(spark, tables_dir).users)


def user_roster(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The dated roster of the test tool's users."""
    return roster_of(Tables(spark, tables_dir).users, as_of)


def count_users(users: DataFrame) -> DataFrame:
    """Distinct non-empty emails per project, plus an all-projects row (project_id NULL)."""
    nonempty = users.filter(F.trim(F.coalesce("email", F.lit(""))) != "")
    return nonempty.rollup("project_id").agg(
        F.count_distinct("email").alias("users"), F.grouping("project_id").cast("int").alias("all_projects")
    )


def roster_of(users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One dated row per non-empty email (case-sensitive): the last seen name, role and status."""
    nonempty = users.filter(F.trim(F.coalesce("email", F.lit(""))) != "")
    latest = keep_last(nonempty, "email")
    return latest.select(
        date_lit(as_of).alias("snapshot_date"), "email", "name", "role",
        F.when(F.col("is_active"), "active").otherwise("inactive").alias("status"),
    )


# ---------------------------------------------------------------------------
# Incremental health


def merge_test_health(spark: SparkSession, tables_dir: str, batches: int = 4, store_dir: str | None = None) -> DataFrame:
    """Fold results arriving in ``batches`` equal seq ranges into stored health state.

    Each batch may repeat stored results; the state after the last batch
    equals :func:`test_health` over everything. State lives under
    ``store_dir`` (default: a new folder under the session's checkpoint dir).
    """
    import uuid

    from qalens.plans.health_state import HealthStore
    from qalens.session import work_dir

    t = Tables(spark, tables_dir)
    path = store_dir or f"{work_dir(spark)}/merge_test_health/{uuid.uuid4().hex}"
    store = HealthStore(t.spark, path)
    bounds = t.test_results.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if bounds["lo"] is None:
        return store.read_health()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) // batches + 1
    plans, cases = t.test_plans, t.test_cases
    for i in range(batches):
        part = t.test_results.filter((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width))
        store.fold(part, plans, cases, i)
    return store.read_health()


HEALTH_LEADERBOARDS_SQL = f"""
WITH {_EXECUTIONS_CTE},
s AS (SELECT *, CASE WHEN status_id = 1 THEN 1.0 WHEN status_id IN (4, 5) THEN 0.0 END AS score FROM ex),
agg AS (SELECT case_id, avg(CASE WHEN score IS NOT NULL THEN seconds END) AS mean_seconds, avg(score) AS pass_rate
        FROM s GROUP BY case_id),
last_suite AS (SELECT case_id, suite_id FROM ex
               QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY executed_at DESC, result_id DESC) = 1),
h AS (SELECT agg.*, last_suite.suite_id FROM agg JOIN last_suite USING (case_id))
SELECT 'lowest_pass_rate' AS board, NULL::BIGINT AS suite_id,
       CAST(row_number() OVER (ORDER BY pass_rate, case_id) AS INTEGER) AS rank, case_id, pass_rate AS value
FROM h WHERE pass_rate IS NOT NULL QUALIFY rank <= 10
UNION ALL
SELECT 'longest_mean_runtime', NULL::BIGINT, CAST(row_number() OVER (ORDER BY mean_seconds DESC, case_id) AS INTEGER),
       case_id, mean_seconds
FROM h WHERE mean_seconds IS NOT NULL QUALIFY row_number() OVER (ORDER BY mean_seconds DESC, case_id) <= 10
UNION ALL
SELECT 'longest_in_suite', suite_id,
       CAST(row_number() OVER (PARTITION BY suite_id ORDER BY mean_seconds DESC, case_id) AS INTEGER), case_id, mean_seconds
FROM h WHERE mean_seconds IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY suite_id ORDER BY mean_seconds DESC, case_id) <= 5
"""

# Folding every batch must give exactly the health over all results.
MERGE_TEST_HEALTH_SQL = TEST_HEALTH_SQL


# ---------------------------------------------------------------------------
# Current automation share


def automation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and automation status: current cases and their share of the project's cases.

    The current state of a case is its last-arrived row; each case counts
    once; cases without a status form their own group (status NULL).
    """
    cases = keep_last(Tables(spark, tables_dir).test_cases, "id")
    counts = cases.groupBy("project_id", "platform", F.col("custom_automation_status").alias("automation_status")) \
        .agg(F.count(F.lit(1)).alias("cases"))
    total = F.sum("cases").over(Window.partitionBy("project_id"))
    return counts.select("project_id", "platform", "automation_status", "cases", (F.col("cases") / total).alias("share"))


AUTOMATION_SHARE_SQL = """
WITH l AS (SELECT * FROM test_cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
c AS (SELECT project_id, platform, custom_automation_status AS automation_status, count(*) AS cases FROM l GROUP BY ALL)
SELECT project_id, platform, automation_status, CAST(cases AS BIGINT) AS cases,
       cases / sum(cases) OVER (PARTITION BY project_id) AS share
FROM c
"""


# ---------------------------------------------------------------------------
# Unstable cases


def flips_of(executions: DataFrame) -> DataFrame:
    """Per case: scored executions, and how often the outcome differs from the one before it.

    A case's results are first reduced day by day to their number, flips, and
    first and last outcome; the days are then put together in order. So no
    task needs all results of a case, however many it has.
    """
    order = F.struct("executed_at", "result_id")
    scored = executions.withColumn("passed", _score(F.col("status_id")) == 1).filter("passed is not null").withColumn(
        "day", F.to_date("executed_at"))
    in_day = Window.partitionBy("case_id", "day").orderBy("executed_at", "result_id")
    flipped = F.col("passed") != F.lag("passed").over(in_day)
    days = scored.withColumn("flipped", flipped).groupBy("case_id", "day").agg(
        F.count(F.lit(1)).alias("executions"), F.count_if("flipped").alias("flips"),
        F.max(F.when(F.col("flipped"), F.col("executed_at"))).alias("last_flip_at"), F.min("executed_at").alias("first_at"),
        F.min_by("passed", order).alias("first"), F.max_by("passed", order).alias("last"), F.max_by("title", order).alias("title"))
    turned = F.coalesce(F.col("first") != F.lag("last").over(Window.partitionBy("case_id").orderBy("day")), F.lit(False))
    cases = days.withColumn("turned", turned).groupBy("case_id").agg(
        F.max_by("title", "day").alias("title"), F.sum("executions").alias("executions"),
        F.sum(F.col("flips") + F.col("turned").cast("int")).alias("flips"),
        F.max(F.greatest("last_flip_at", F.when(F.col("turned"), F.col("first_at")))).alias("last_flip_at"))
    return cases.filter("executions > 1").select(
        "case_id", "title", "executions", "flips", (F.col("flips") / (F.col("executions") - 1)).alias("flip_rate"), "last_flip_at")


def flaky_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each automated case's outcome flips between consecutive scored executions."""
    return flips_of(test_executions(spark, tables_dir))


FLAKY_CASES_SQL = f"""
WITH {_EXECUTIONS_CTE},
s AS (SELECT *, status_id = 1 AS passed FROM ex WHERE status_id IN (1, 4, 5)),
f AS (SELECT *, passed <> lag(passed) OVER (PARTITION BY case_id ORDER BY executed_at, result_id) AS flipped FROM s)
SELECT case_id, arg_max(coalesce(title, ''), (executed_at, result_id)) AS title, count(*) AS executions,
       count(*) FILTER (WHERE flipped) AS flips, count(*) FILTER (WHERE flipped) / (count(*) - 1) AS flip_rate,
       max(CASE WHEN flipped THEN executed_at END) AS last_flip_at
FROM f GROUP BY case_id HAVING count(*) > 1
"""
