"""Sheets for release meetings, put together from the reports on tests, bugs and crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.text import extract, trim_ws
from qalens.functions.times import date_lit, ts_lit
from qalens.functions.versions import major, raw_version, short_version
from qalens.plans import bugs, testing
from qalens.plans.common import DEFAULT_AS_OF, Tables
from qalens.plans.releases import session_user_counts

OUTCOMES = ["passed", "failed", "blocked", "retest", "untested"]
APPS = {"lumen-android": "android_crash_free", "lumen-ios": "ios_crash_free"}


def validation_sheet(milestones: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per validated build: its sign-off, and outcomes and devices of the test plans that name its version."""
    configs = F.flatten(F.transform("entries", lambda e: F.coalesce(e["runs"]["config"], F.array().cast("array<string>"))))
    tested = testing.latest_plans(plans).select(
        F.col("project_id").alias("of_project"), extract("name", r"(\d+\.\d+\w*)").alias("version"),
        F.filter(configs, lambda c: trim_ws(F.coalesce(c, F.lit(""))) != "").alias("configs"),
        *[F.coalesce(f"{o}_count", F.lit(0)).alias(o) for o in OUTCOMES])
    devices = F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("configs")))), "; ")
    by_version = tested.filter("version is not null").groupBy("of_project", "version").agg(
        F.count(F.lit(1)).alias("plans"), *[F.sum(o).alias(o) for o in OUTCOMES], devices.alias("devices"))
    builds = testing.milestone_rows(milestones).filter("build_name is not null")
    joined = builds.join(by_version, (F.col("project_id") == F.col("of_project")) & (F.col("build_version") == F.col("version")), "left")
    total = sum((F.col(o) for o in OUTCOMES), F.lit(0))
    return joined.select(
        "milestone_id", "project_id", "build_name", "build_version", F.to_date("completed_at").alias("signoff_date"),
        "testing_status", "testing_recommendation",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("plans", *OUTCOMES)],
        F.when(total > 0, F.col("passed") / total).alias("pass_rate"), F.coalesce("devices", F.lit("")).alias("devices"))


def build_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The build-validation sign-off sheet."""
    t = Tables(spark, tables_dir)
    return validation_sheet(t.milestones, t.test_plans)


BUILD_VALIDATION_REPORT_SQL = rf"""
WITH m AS ({testing.MILESTONES_REPORT_SQL}),
p AS (SELECT *, nullif(regexp_extract(name, '(\d+\.\d+[0-9A-Za-z_]*)', 1), '') AS version FROM test_plans
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
v AS (SELECT project_id, version, count(*) AS plans, sum(coalesce(passed_count, 0)) AS passed, sum(coalesce(failed_count, 0)) AS failed,
             sum(coalesce(blocked_count, 0)) AS blocked, sum(coalesce(retest_count, 0)) AS retest,
             sum(coalesce(untested_count, 0)) AS untested FROM p GROUP BY ALL),
e AS (SELECT project_id, version, unnest(entries) AS e FROM p),
r AS (SELECT project_id, version, unnest(e.runs).config AS config FROM e),
d AS (SELECT project_id, version, string_agg(config, '; ' ORDER BY config) AS devices
      FROM (SELECT DISTINCT * FROM r WHERE trim(config, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> '') GROUP BY ALL)
SELECT milestone_id, m.project_id, build_name, build_version, CAST(completed_at AS DATE) AS signoff_date, testing_status,
       testing_recommendation, coalesce(plans, 0) AS plans, CAST(coalesce(passed, 0) AS BIGINT) AS passed,
       CAST(coalesce(failed, 0) AS BIGINT) AS failed, CAST(coalesce(blocked, 0) AS BIGINT) AS blocked,
       CAST(coalesce(retest, 0) AS BIGINT) AS retest, CAST(coalesce(untested, 0) AS BIGINT) AS untested,
       CASE WHEN passed + failed + blocked + retest + untested > 0
            THEN passed / (passed + failed + blocked + retest + untested) END AS pass_rate, coalesce(devices, '') AS devices
FROM m LEFT JOIN v ON v.project_id = m.project_id AND v.version = m.build_version
       LEFT JOIN d ON d.project_id = m.project_id AND d.version = m.build_version
WHERE build_name IS NOT NULL
"""


def release_scorecard(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One line per shipped release: defects found, fixed and deferred, validated builds, and crash-free sessions per app."""
    t = Tables(spark, tables_dir)
    shipped = t.trains.filter((F.col("calendar") == "shipped") & (F.col("release_date") <= date_lit(as_of))).groupBy(
        F.col("major").alias("release")).agg(F.min("release_date").alias("release_date"))
    found = bugs.defects_by_release(spark, tables_dir).filter("channel = 'all'").select("release", F.col("bugs").alias("defects"), "severe")
    fixed = bugs.fixed_by_release_date(spark, tables_dir).select("release", "fixed_by_release")
    deferred = bugs.regression_outcomes(spark, tables_dir).select("release", F.col("deferred").alias("deferred_regressions"))
    validated = testing.milestone_rows(t.milestones).filter("build_name is not null").groupBy(
        major("build_version").alias("release")).agg(F.count_distinct("project_id", "build_name").alias("validated_builds"))
    sessions = t.sessions.filter((F.col("environment") == "production") & (F.col("ts") < ts_lit(as_of)) & F.col("project").isin(*APPS))
    counts = session_user_counts(sessions.withColumn("release", major(short_version(raw_version("release")))), ["project", "release"])
    crash_free = counts.groupBy("release").agg(*[
        F.max(F.when(F.col("project") == app, 1 - F.col("crashed_sessions") / F.col("sessions"))).alias(name) for app, name in APPS.items()])
    joined = shipped
    for part in (found, fixed, deferred, validated, crash_free):
        joined = joined.join(part, "release", "left")
    counted = ["defects", "severe", "fixed_by_release", "deferred_regressions", "validated_builds"]
    return joined.select("release", "release_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted], *APPS.values())


RELEASE_SCORECARD_SQL = rf"""
WITH t AS (SELECT major AS release, min(release_date) AS release_date FROM trains
           WHERE calendar = 'shipped' AND release_date <= DATE '2026-01-01' GROUP BY 1),
d AS (SELECT * FROM ({bugs.DEFECTS_BY_RELEASE_SQL}) WHERE channel = 'all'),
v AS (SELECT TRY_CAST(regexp_extract(build_version, '^(\d+)', 1) AS BIGINT) AS release, count(DISTINCT (project_id, build_name)) AS n
      FROM ({testing.MILESTONES_REPORT_SQL}) WHERE build_name IS NOT NULL GROUP BY 1),
s AS (SELECT project, TRY_CAST(regexp_extract(release, '@(\d+)', 1) AS BIGINT) AS release, session_id,
             bool_or(coalesce(crashed, false)) AS crashed
      FROM sessions WHERE environment = 'production' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY ALL),
c AS (SELECT release, 1 - count(*) FILTER (WHERE crashed AND project = 'lumen-android')
                          / nullif(count(*) FILTER (WHERE project = 'lumen-android'), 0) AS android,
             1 - count(*) FILTER (WHERE crashed AND project = 'lumen-ios') / nullif(count(*) FILTER (WHERE project = 'lumen-ios'), 0) AS ios
      FROM s GROUP BY 1)
SELECT t.release, t.release_date, coalesce(d.bugs, 0) AS defects, coalesce(d.severe, 0) AS severe,
       coalesce(f.fixed_by_release, 0) AS fixed_by_release, coalesce(r.deferred, 0) AS deferred_regressions,
       coalesce(v.n, 0) AS validated_builds, android AS android_crash_free, ios AS ios_crash_free
FROM t LEFT JOIN d USING (release) LEFT JOIN ({bugs.FIXED_BY_RELEASE_DATE_SQL}) f USING (release)
       LEFT JOIN ({bugs.REGRESSION_OUTCOMES_SQL}) r USING (release) LEFT JOIN v USING (release) LEFT JOIN c USING (release)
"""
