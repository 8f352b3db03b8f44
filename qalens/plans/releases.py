"""Release health: release ranking and eligibility, crash-free and adoption
rates, alerts, crash-issue statistics and the new-issue reports.

Sessions and crash events are the largest inputs. Rates aggregate per
session and per user first, so a release or a monitoring user holding a
large share of rows is reduced map-side before any shuffle; the release
calendar (``trains``) is a fixed-size table and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.text import cut, strip_four_byte as strip4
from qalens.functions.times import date_lit, ts_lit
from qalens.functions.versions import build_number, major, raw_version, short_version, version_key
from qalens.operators.dedup import first_by, top_n
from qalens.operators.store import materialize
from qalens.plans.common import DEFAULT_AS_OF, Tables

# The production package of each app project, used for adoption and links.
DEFAULT_PACKAGES = {"lumen-android": "com.lumen.android", "lumen-ios": "com.lumen.ios"}
ISSUE_LINK = "https://crash.example.test/issues/"
SEARCH_LINK = "https://crash.example.test/issues/?query=is%3Aunresolved%20firstRelease%3A"
UNKNOWN_RATE = -1.0
ALERT_THRESHOLD = 99.5
MIN_ADOPTION = 1.0
TITLE_MAX = 250
AS_OF_TS = "2026-01-01T00:00Z"


def _package_of(project: Column, packages: dict[str, str]) -> Column:
    pairs = []
    for name, pkg in packages.items():
        pairs += [F.lit(name), F.lit(pkg)]
    return F.try_element_at(F.create_map(*pairs), project)


def _window(as_of: str, hours: int) -> Column:
    hi = ts_lit(as_of)
    return (F.col("ts") >= hi - F.expr(f"INTERVAL {int(hours)} HOURS")) & (F.col("ts") < hi)


# ---------------------------------------------------------------------------
# Release ranking and eligibility


def release_versions(releases: DataFrame) -> DataFrame:
    """Split (project, release) rows into raw version, version, build and major."""
    raw = raw_version("release")
    return releases.select(
        "project", raw.alias("raw"), short_version(raw).alias("version"), build_number(raw).alias("build"),
    ).withColumn("major", major("version"))


def rank_versions(versions: DataFrame, keys=("project",)) -> DataFrame:
    """Keep the highest build of each version, then number versions newest first per key.

    Works on distinct releases, which grow with the release calendar rather
    than with session volume.
    """
    keys = list(keys)
    best = first_by(versions, keys + ["version"], [F.col("build").desc_nulls_last(), F.col("raw").desc()])
    key = version_key("version", "build")
    w = Window.partitionBy(*keys).orderBy(key.desc(), F.col("version").desc())
    return best.withColumn("rank", F.row_number().over(w))


def ranked_from(sessions: DataFrame) -> DataFrame:
    distinct = sessions.select("project", "release").distinct()
    return rank_versions(release_versions(distinct))


def ranked_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's versions, newest first by version number, highest build only."""
    ranked = ranked_from(Tables(spark, tables_dir).sessions)
    return ranked.select("project", "raw", "version", "build", F.col("rank").cast("int"))


_VERSION_COLS_SQL = """
  regexp_extract(release, '@(.*)$', 1) AS raw,
  split_part(regexp_extract(release, '@(.*)$', 1), '+', 1) AS version,
  TRY_CAST(nullif(regexp_extract(regexp_extract(release, '@(.*)$', 1), '\\+(\\d+)', 1), '') AS BIGINT) AS build"""
_VERSION_KEY_SQL = """
  [TRY_CAST(x AS BIGINT) for x in string_split(regexp_replace(regexp_extract(version, '^(\\d+(?:\\.\\d+)*)', 1), '(\\.0+)+$', ''), '.')] DESC,
  CASE regexp_extract(version, '^\\d+(?:\\.\\d+)*(a|b|rc)(\\d+)', 1) WHEN 'a' THEN 0 WHEN 'b' THEN 1 WHEN 'rc' THEN 2 ELSE 3 END DESC,
  coalesce(TRY_CAST(nullif(regexp_extract(version, '^\\d+(?:\\.\\d+)*(?:a|b|rc)(\\d+)', 1), '') AS BIGINT), 0) DESC,
  coalesce(build, -1) DESC, version DESC"""

RANKED_RELEASES_SQL = f"""
WITH r AS (SELECT DISTINCT project, release FROM sessions),
v AS (SELECT project, {_VERSION_COLS_SQL} FROM r),
b AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY project, version ORDER BY build DESC NULLS LAST, raw DESC) = 1)
SELECT project, raw, version, build,
       CAST(row_number() OVER (PARTITION BY project ORDER BY {_VERSION_KEY_SQL}) AS INTEGER) AS rank
FROM b
"""


def _odd_build() -> Column:
    return F.coalesce(F.col("build") % 2 == 1, F.lit(False))


def _release_channel_rule() -> Column:
    """Release-channel builds: iOS releases carry no build code, Android ones an odd one."""
    ios = (F.col("project") == "lumen-ios") & F.col("build").isNull()
    android = (F.col("project") == "lumen-android") & _odd_build()
    return ios | android


def eligible_from(sessions: DataFrame, trains: DataFrame, as_of: str = DEFAULT_AS_OF,
                  channel: str = "release") -> DataFrame:
    env = "production" if channel == "release" else "beta"
    distinct = sessions.filter(F.col("environment") == env).select("project", "release").distinct()
    versions = release_versions(distinct)
    if channel == "release":
        latest = trains.filter(
            (F.col("calendar") == "shipped") & (F.col("release_date") <= date_lit(as_of))
        ).select(F.max("major")).scalar()
        in_range = (F.col("major") > latest - 2) & (F.col("major") <= latest)
        kept = versions.filter(in_range & _release_channel_rule())
    else:
        first_future = trains.filter(F.col("calendar") == "future").select(F.min("major")).scalar()
        kept = versions.filter((F.col("major") >= first_future) & _odd_build())
    ranked = rank_versions(kept)
    return ranked.select(
        "project", F.lit(channel).alias("channel"), "raw", "version", "major", "build", F.col("rank").cast("int")
    )


def eligible_releases(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      channel: str = "release") -> DataFrame:
    """Releases the health reports cover: the last three majors up to the latest shipped train
    (release channel), or the upcoming trains (beta channel), with per-platform build rules."""
    t = Tables(spark, tables_dir)
    return eligible_from(t.sessions, t.trains, as_of, channel)


_ELIGIBLE_CTE = f"""
er AS (SELECT DISTINCT project, release FROM sessions WHERE environment = 'production'),
ev AS (SELECT project, {_VERSION_COLS_SQL} FROM er),
ev2 AS (SELECT *, CAST(regexp_extract(version, '^(\\d+)', 1) AS BIGINT) AS major FROM ev),
lat AS (SELECT max(major) AS l FROM trains WHERE calendar = 'shipped' AND release_date <= DATE '2026-01-01'),
ek AS (SELECT ev2.* FROM ev2, lat WHERE major > l - 2 AND major <= l
        AND ((project = 'lumen-ios' AND build IS NULL) OR (project = 'lumen-android' AND coalesce(build % 2 = 1, false)))),
eb AS (SELECT * FROM ek QUALIFY row_number() OVER (PARTITION BY project, version ORDER BY build DESC NULLS LAST, raw DESC) = 1),
eligible AS (
  SELECT project, 'release' AS channel, raw, version, major, build,
         CAST(row_number() OVER (PARTITION BY project ORDER BY {_VERSION_KEY_SQL}) AS INTEGER) AS rank
  FROM eb)"""

ELIGIBLE_RELEASES_SQL = f"WITH {_ELIGIBLE_CTE} SELECT * FROM eligible"


# ---------------------------------------------------------------------------
# Rates


def session_user_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sessions, crashed sessions, users and crashed users per ``keys``.

    The reports of a session meet first: it crashed if any of them says so,
    and one of them, the lead, stands for it in the counts of sessions, however
    many users it has. Reports then reduce to users (a user crashed if any of
    their sessions did), and users to ``keys``. Both are partial aggregations,
    so a hot release or a monitoring user is reduced before it is shuffled.
    """
    reports = rows.withColumn("crashed", F.coalesce("crashed", F.lit(False)))
    # The session comes first, as it tells most rows apart when they are sorted.
    session = Window.partitionBy("session_id", *keys).orderBy(F.desc("crashed"))
    marked = reports.select(*keys, "user_id", F.first("crashed").over(session).alias("crashed"),
                            (F.row_number().over(session) == 1).alias("lead"))
    users = marked.groupBy(*keys, "user_id").agg(
        F.bool_or("crashed").alias("user_crashed"),
        F.count_if("lead").alias("s"),
        F.count_if(F.col("lead") & F.col("crashed")).alias("cs"),
    )
    return users.groupBy(*keys).agg(
        F.sum("s").cast("long").alias("sessions"),
        F.sum("cs").cast("long").alias("crashed_sessions"),
        F.count("user_id").alias("users"),
        F.count_if(F.col("user_id").isNotNull() & F.col("user_crashed")).alias("crashed_users"),
    )


def with_crash_free(counts: DataFrame) -> DataFrame:
    return counts.withColumn("crash_free_sessions", 1 - F.col("crashed_sessions") / F.col("sessions")) \
        .withColumn("crash_free_users", F.when(F.col("users") > 0, 1 - F.col("crashed_users") / F.col("users")))


def crash_free_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Crash-free session and user rates per ``keys`` (which include project and release)."""
    counts = session_user_counts(rows, keys)
    return with_crash_free(counts.select(
        *keys, "sessions", "crashed_sessions", F.col("users").cast("long"), F.col("crashed_users").cast("long")))


def crash_free_rates(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS) -> DataFrame:
    """Per project and release over the last 24 hours: crash-free session and user rates."""
    rows = Tables(spark, tables_dir).sessions.filter(_window(as_of, 24))
    return crash_free_by(rows, ["project", "release"])


_CRASH_FREE_SQL = """
w AS (SELECT * FROM sessions WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR
                               AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
s AS (SELECT project, release, session_id, bool_or(coalesce(crashed, false)) AS crashed FROM w GROUP BY ALL),
u AS (SELECT DISTINCT w.project, w.release, w.session_id, w.user_id FROM w WHERE user_id IS NOT NULL),
uc AS (SELECT u.project, u.release, u.user_id, bool_or(s.crashed) AS crashed FROM u JOIN s USING (project, release, session_id)
       GROUP BY ALL),
ss AS (SELECT project, release, count(*) AS sessions, count(*) FILTER (WHERE crashed) AS crashed_sessions FROM s GROUP BY ALL),
us AS (SELECT project, release, count(*) AS users, count(*) FILTER (WHERE crashed) AS crashed_users FROM uc GROUP BY ALL),
cf AS (
  SELECT ss.project, ss.release, CAST(sessions AS BIGINT) AS sessions, CAST(crashed_sessions AS BIGINT) AS crashed_sessions,
         CAST(coalesce(users, 0) AS BIGINT) AS users, CAST(coalesce(crashed_users, 0) AS BIGINT) AS crashed_users,
         1 - crashed_sessions / sessions AS crash_free_sessions,
         CASE WHEN coalesce(users, 0) > 0 THEN 1 - crashed_users / users END AS crash_free_users
  FROM ss LEFT JOIN us USING (project, release))"""

CRASH_FREE_RATES_SQL = f"WITH {_CRASH_FREE_SQL} SELECT * FROM cf"


def adoption_by(rows: DataFrame, keys: list[str], packages: dict[str, str] | None = None,
                environment: str = "production", approx_rsd: float | None = None) -> DataFrame:
    """Per ``keys`` + release: distinct users over distinct users of the project (same extra keys).

    ``keys`` excludes ``release``. With ``approx_rsd`` the distinct counts are
    HyperLogLog++ sketches merged map-side instead of exact distinct sets.
    """
    packages = DEFAULT_PACKAGES if packages is None else packages
    picked = rows.filter(
        (F.col("package") == _package_of(F.col("project"), packages))
        & (F.col("environment") == environment)
        & F.col("user_id").isNotNull()
    )
    if approx_rsd is None:
        # One row per user and release, and one with a null release that stands for the user in the total.
        users = picked.select(*keys, "user_id", F.explode(F.array("release", F.lit(None).cast("string"))).alias("release")).distinct()
        counts = users.groupBy(*keys, "release").agg(F.count(F.lit(1)).alias("release_users"))
        total = F.max(F.when(F.col("release").isNull(), F.col("release_users"))).over(Window.partitionBy(*keys))
        joined = counts.withColumn("total_users", total).where(F.col("release").isNotNull())
    else:
        per_release = picked.groupBy(*keys, "release").agg(
            F.approx_count_distinct("user_id", approx_rsd).alias("release_users"))
        total = picked.groupBy(*keys).agg(F.approx_count_distinct("user_id", approx_rsd).alias("total_users"))
        joined = per_release.join(total, keys)
    return joined.select(
        *keys, "release", F.col("release_users").cast("long"), F.col("total_users").cast("long"),
        (F.lit(100.0) * F.col("release_users") / F.col("total_users")).alias("adoption"),
    )


def adoption_rates(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS,
                   packages: dict[str, str] | None = None, environment: str = "production") -> DataFrame:
    """Per release: its share of the app's distinct users over the last 24 hours."""
    rows = Tables(spark, tables_dir).sessions.filter(_window(as_of, 24))
    return adoption_by(rows, ["project"], packages, environment)


_ADOPTION_SQL = """
aw AS (SELECT DISTINCT project, release, user_id FROM sessions
       WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
         AND environment = 'production' AND user_id IS NOT NULL
         AND ((project = 'lumen-android' AND package = 'com.lumen.android') OR (project = 'lumen-ios' AND package = 'com.lumen.ios'))),
ar AS (SELECT project, release, count(*) AS release_users FROM aw GROUP BY ALL),
atot AS (SELECT project, count(DISTINCT user_id) AS total_users FROM aw GROUP BY ALL),
ad AS (SELECT ar.project, ar.release, CAST(release_users AS BIGINT) AS release_users,
              CAST(total_users AS BIGINT) AS total_users, 100.0 * release_users / total_users AS adoption
       FROM ar JOIN atot USING (project))"""

ADOPTION_RATES_SQL = f"WITH {_ADOPTION_SQL} SELECT * FROM ad"


def approx_adoption_rates(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS, days: int = 30,
                          packages: dict[str, str] | None = None, environment: str = "production") -> DataFrame:
    """Adoption over ``days`` from HyperLogLog++ distinct-user sketches (2% relative standard error)."""
    rows = Tables(spark, tables_dir).sessions.filter(_window(as_of, 24 * days))
    return adoption_by(rows, ["project"], packages, environment, approx_rsd=0.02)


def rates_report(eligible: DataFrame, crash_free: DataFrame, adoption: DataFrame, keys: list[str],
                 packages: dict[str, str]) -> DataFrame:
    """Join eligible releases to their rates as percentages, -1 for unknown.

    ``keys`` are the extra grouping keys shared by the three inputs (e.g. a day).
    """
    release = F.concat(_package_of(F.col("project"), packages), F.lit("@"), F.col("raw"))
    base = eligible.select(*keys, "project", "raw", "rank", release.alias("release"))
    cf = crash_free.select(*keys, "project", "release", "crash_free_sessions", "crash_free_users")
    adopted = adoption.groupBy(*keys, "project").agg(
        F.map_from_entries(F.collect_list(F.struct("release", "adoption"))).alias("_adopted"))
    joined = base.join(cf, keys + ["project", "release"], "left").join(adopted, keys + ["project"], "left")

    def pct(c):
        return F.coalesce(F.lit(100.0) * F.col(c), F.lit(UNKNOWN_RATE))

    adoption_pct = F.when(F.col("_adopted").isNull(), F.lit(UNKNOWN_RATE)).otherwise(
        F.coalesce(F.try_element_at("_adopted", F.col("release")), F.lit(0.0)))
    return joined.select(
        *keys, "project", "raw", "rank", pct("crash_free_sessions").alias("crash_free_session_pct"),
        pct("crash_free_users").alias("crash_free_user_pct"), adoption_pct.alias("adoption_pct"),
    )


def release_rates_from(sessions: DataFrame, trains: DataFrame, as_of: str = AS_OF_TS,
                       packages: dict[str, str] | None = None, eligible: DataFrame | None = None) -> DataFrame:
    packages = DEFAULT_PACKAGES if packages is None else packages
    eligible = eligible if eligible is not None else eligible_from(sessions, trains, as_of, "release")
    window = sessions.filter(_window(as_of, 24))
    report = rates_report(eligible, crash_free_by(window, ["project", "release"]),
                          adoption_by(window, ["project"], packages), [], packages)
    return report.select(date_lit(as_of).alias("snapshot_date"), "*")


def release_rates(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS) -> DataFrame:
    """Crash-free session, crash-free user and adoption percentages per eligible release.

    Export with ``store.export_csv(df, path, by=['project'])`` and keep history
    with ``store.append_snapshot`` (rerunning a date replaces it).
    """
    t = Tables(spark, tables_dir)
    return release_rates_from(t.sessions, t.trains, as_of).drop("rank")


_RATES_CTE = f"""{_ELIGIBLE_CTE}, {_CRASH_FREE_SQL}, {_ADOPTION_SQL},
rr AS (
  SELECT DATE '2026-01-01' AS snapshot_date, e.project, e.raw, e.rank,
         coalesce(100.0 * cf.crash_free_sessions, -1.0) AS crash_free_session_pct,
         coalesce(100.0 * cf.crash_free_users, -1.0) AS crash_free_user_pct,
         CASE WHEN NOT EXISTS (SELECT 1 FROM ad a2 WHERE a2.project = e.project) THEN -1.0
              ELSE coalesce(ad.adoption, 0.0) END AS adoption_pct
  FROM eligible e
  LEFT JOIN cf ON cf.project = e.project
       AND cf.release = (CASE e.project WHEN 'lumen-android' THEN 'com.lumen.android' ELSE 'com.lumen.ios' END) || '@' || e.raw
  LEFT JOIN ad ON ad.project = e.project
       AND ad.release = (CASE e.project WHEN 'lumen-android' THEN 'com.lumen.android' ELSE 'com.lumen.ios' END) || '@' || e.raw)"""

RELEASE_RATES_SQL = f"""
WITH {_RATES_CTE}
SELECT snapshot_date, project, raw, crash_free_session_pct, crash_free_user_pct, adoption_pct FROM rr
"""


def crash_alerts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS,
                 threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Per project: does any adopted release's crash-free rate (4 places, half-even) fall below threshold?"""
    t = Tables(spark, tables_dir)
    rates = release_rates_from(t.sessions, t.trains, as_of)
    beta_majors = t.trains.filter(F.col("calendar") == "alert_future").select(
        F.col("major").alias("_major"), F.lit(True).alias("_beta")).distinct()
    rates = rates.withColumn("_major", major(short_version("raw"))).join(F.broadcast(beta_majors), "_major", "left")
    label = F.when(F.col("_beta"), F.concat("raw", F.lit(" (Beta)"))).otherwise(F.col("raw"))

    def low(c):
        return (F.col(c) != UNKNOWN_RATE) & (F.bround(F.col(c), 4) < threshold)

    kept = F.col("adoption_pct") > MIN_ADOPTION
    per_project = rates.groupBy("project").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(kept).alias("_kept"),
        F.bool_or(kept & (low("crash_free_session_pct") | low("crash_free_user_pct"))).alias("_alert"),
        F.array_sort(F.collect_list(F.when(kept, F.struct(F.col("rank").alias("r"), label.alias("l"))))).alias("_labels"),
    )
    projects = t.sessions.select("project").distinct()
    joined = projects.join(per_project, "project", "left")
    alert = F.coalesce(F.col("_alert"), F.lit(False))
    state = F.when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, "no_data").when(F.col("_kept") == 0, "low_adoption") \
        .when(alert, "alert").otherwise("ok")
    releases = F.array_join(F.transform(F.coalesce("_labels", F.array()), lambda x: x["l"]), ",")
    return joined.select("project", alert.alias("alert"), state.alias("state"), releases.alias("releases"))


CRASH_ALERTS_SQL = f"""
WITH {_RATES_CTE},
b AS (SELECT DISTINCT major FROM trains WHERE calendar = 'alert_future'),
k AS (SELECT rr.*, CASE WHEN b.major IS NOT NULL THEN raw || ' (Beta)' ELSE raw END AS label,
             adoption_pct > 1 AS kept,
             (crash_free_session_pct <> -1 AND round_even(crash_free_session_pct, 4) < 99.5)
          OR (crash_free_user_pct <> -1 AND round_even(crash_free_user_pct, 4) < 99.5) AS low
      FROM rr LEFT JOIN b ON b.major = CAST(regexp_extract(raw, '^(\\d+)', 1) AS BIGINT)),
p AS (SELECT project, count(*) AS n, count(*) FILTER (WHERE kept) AS nk, bool_or(kept AND low) AS al,
             coalesce(string_agg(CASE WHEN kept THEN label END, ',' ORDER BY rank), '') AS releases
      FROM k GROUP BY project),
pr AS (SELECT DISTINCT project FROM sessions)
SELECT pr.project, coalesce(p.al, false) AS alert,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 'no_data' WHEN p.nk = 0 THEN 'low_adoption'
            WHEN p.al THEN 'alert' ELSE 'ok' END AS state,
       coalesce(p.releases, '') AS releases
FROM pr LEFT JOIN p USING (project)
"""


def release_health_trend(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Thirty days of daily release rates per eligible release; unknown rates are NULL.

    Day D's report is the release rates with ``as_of = D + 1 day``; its 24-hour
    window is exactly the UTC day D, so each session row feeds one day and the
    whole month is one grouped pass with ``day`` as an extra key. Eligibility
    per day depends only on the latest shipped train, joined by equality.
    """
    t = Tables(spark, tables_dir)
    packages = DEFAULT_PACKAGES
    end = date_lit(as_of)
    days = t.sessions.sparkSession.range(30).select(F.date_sub(end, (F.col("id") + 1).cast("int")).alias("day"))
    shipped = t.trains.filter(F.col("calendar") == "shipped").select("major", "release_date")
    # Thirty days against the fixed-size release calendar: a tiny range join.
    latest = days.join(F.broadcast(shipped), F.col("release_date") <= F.date_add("day", 1), "left") \
        .groupBy("day").agg(F.max("major").alias("latest"))
    candidates = release_versions(
        t.sessions.filter(F.col("environment") == "production").select("project", "release").distinct()
    )
    # L - 2 < M <= L holds exactly when L is M or M + 1, so each release joins those two values of L.
    spans = candidates.filter(_release_channel_rule()).select("*", F.explode(F.sequence(F.col("major"), F.col("major") + 1)).alias("latest"))
    eligible = rank_versions(spans.join(latest, "latest"), keys=["day", "project"])
    window = t.sessions.filter((F.col("ts") >= F.date_sub(end, 30).cast("timestamp")) & (F.col("ts") < end.cast("timestamp"))) \
        .withColumn("day", F.to_date("ts"))
    report = rates_report(eligible, crash_free_by(window, ["day", "project", "release"]),
                          adoption_by(window, ["day", "project"], packages), ["day"], packages)

    def known(c):
        return F.when(F.col(c) != UNKNOWN_RATE, F.col(c)).alias(c)

    return report.select("day", "project", "raw", known("crash_free_session_pct"), known("crash_free_user_pct"),
                         known("adoption_pct"))


# ---------------------------------------------------------------------------
# Crash issues


def distinct_events(events: DataFrame, as_of: str = AS_OF_TS) -> DataFrame:
    """One row per event id (first-arrived copy), events at or after ``as_of`` ignored."""
    # Arrival order, then the event's own fields, so equal arrival times resolve the same way every run.
    order = [F.col("received_at").asc(), F.col("ts").asc(), F.col("issue_id").asc(), F.col("release").asc(),
             F.col("user_id").asc_nulls_last(), F.col("title").asc()]
    first = first_by(events, "event_id", order)
    return first.filter(F.col("ts") < ts_lit(as_of))


def issue_stats_from(events: DataFrame, as_of: str = AS_OF_TS) -> DataFrame:
    """Statistics per crash issue; ``versions_1d`` lists the app versions it was seen in over the last day."""
    ev = distinct_events(events, as_of)
    order = F.struct("ts", "event_id")
    latest = F.max_by(F.struct("title", "culprit", "short_id", "issue_status", "for_review"), order)
    return ev.groupBy("project", "issue_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min_by("release", order).alias("first_release"),
        F.count_if(_window(as_of, 24)).alias("events_1d"),
        F.count_if(_window(as_of, 24 * 7)).alias("events_7d"),
        F.collect_set(F.when(_window(as_of, 24), short_version(raw_version("release")))).alias("versions_1d"),
        latest.alias("_l"),
    ).select(
        "project", "issue_id", "_l.short_id", "_l.title", "_l.culprit", "_l.issue_status", "_l.for_review",
        "events", "users", "first_release", "events_1d", "events_7d", "versions_1d",
    )


def crash_issue_stats(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS) -> DataFrame:
    """Per crash issue: lifetime events and users, first release, and last-day and last-week counts."""
    return issue_stats_from(Tables(spark, tables_dir).crash_events, as_of).drop("versions_1d")


_STATS_CTE = """
cev AS (SELECT * FROM crash_events QUALIFY row_number() OVER (
          PARTITION BY event_id ORDER BY received_at, ts, issue_id, release, user_id NULLS LAST, title) = 1),
evw AS (SELECT * FROM cev WHERE ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
st AS (
  SELECT project, issue_id,
         arg_max(short_id, (ts, event_id)) AS short_id, arg_max(title, (ts, event_id)) AS title,
         arg_max(culprit, (ts, event_id)) AS culprit, arg_max(issue_status, (ts, event_id)) AS issue_status,
         arg_max(for_review, (ts, event_id)) AS for_review,
         CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
         arg_min(release, (ts, event_id)) AS first_release,
         CAST(count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 1 DAY) AS BIGINT) AS events_1d,
         CAST(count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY) AS BIGINT) AS events_7d
  FROM evw GROUP BY project, issue_id)"""

CRASH_ISSUE_STATS_SQL = f"WITH {_STATS_CTE} SELECT * FROM st"


def strip_four_byte(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS) -> DataFrame:
    """Crash issue text without code points above U+FFFF; publish with ``store.publish_jdbc``."""
    stats = crash_issue_stats(spark, tables_dir, as_of)
    return stats.select("project", "issue_id", strip4("short_id").alias("short_id"),
                        strip4("title").alias("title"), strip4("culprit").alias("culprit"))


STRIP_FOUR_BYTE_SQL = f"""
WITH {_STATS_CTE}
SELECT project, issue_id, regexp_replace(short_id, '[\\x{{10000}}-\\x{{10FFFF}}]', '', 'g') AS short_id,
       regexp_replace(title, '[\\x{{10000}}-\\x{{10FFFF}}]', '', 'g') AS title,
       regexp_replace(culprit, '[\\x{{10000}}-\\x{{10FFFF}}]', '', 'g') AS culprit
FROM st
"""


def approx_issue_users(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS) -> DataFrame:
    """Exact events and approximate distinct users per issue and release (HyperLogLog sketches, 2% error).

    Most issues have few users in a release. Their sketches hold only these
    users, where ``approx_count_distinct`` takes 3 KB for every row it returns.
    """
    ev = distinct_events(Tables(spark, tables_dir).crash_events, as_of)
    return ev.groupBy("project", "issue_id", "release").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 12)).cast("long").alias("users"),
    )


def review_issues(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS,
                  issue_stats: DataFrame | None = None) -> DataFrame:
    """Issues marked for review seen in each eligible version's last day, in any package and build of it.

    ``issue_stats`` are the rows of :func:`issue_stats_from`, where a caller has them already.
    Export one CSV per release with ``store.export_csv(df, path, by=['release'])``
    and append the rows as a dated snapshot.
    """
    t = Tables(spark, tables_dir)
    eligible = eligible_from(t.sessions, t.trains, as_of, "release")
    releases = eligible.select("project", F.col("version").alias("release"))
    stats = issue_stats_from(t.crash_events, as_of) if issue_stats is None else issue_stats
    seen = stats.filter(F.col("for_review") & F.col("issue_id").isNotNull()).withColumn("release", F.explode("versions_1d"))
    rows = seen.join(releases, ["project", "release"], "left_semi")
    return rows.select(
        "project", "release", "issue_id", "culprit", cut("title", TITLE_MAX).alias("title"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.concat(F.lit(ISSUE_LINK), F.col("issue_id")).alias("link"),
    )


REVIEW_ISSUES_SQL = f"""
WITH {_ELIGIBLE_CTE}, {_STATS_CTE},
rel AS (SELECT project, version AS release FROM eligible),
seen AS (SELECT DISTINCT project, split_part(regexp_extract(release, '@(.*)$', 1), '+', 1) AS release, issue_id FROM evw WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 1 DAY)
SELECT seen.project, seen.release, seen.issue_id, st.culprit, substr(st.title, 1, 250) AS title,
       coalesce(st.events, 0) AS events, coalesce(st.users, 0) AS users,
       'https://crash.example.test/issues/' || seen.issue_id AS link
FROM seen JOIN rel ON seen.project = rel.project AND seen.release = rel.release
JOIN st ON st.project = seen.project AND st.issue_id = seen.issue_id
WHERE st.for_review
"""


def live_from(sessions: DataFrame, trains: DataFrame, as_of: str = AS_OF_TS, n: int = 2) -> DataFrame:
    """Live versions per project (small); computed once and checkpointed, as later reports reuse it."""
    eligible_all = materialize(eligible_from(sessions, trains, as_of, "release"))
    release_rows = release_rates_from(sessions, trains, as_of, eligible=eligible_all)
    eligible = eligible_all.select("project", "raw", "version", "rank")
    adopted = eligible.join(release_rows.select("project", "raw", "adoption_pct"), ["project", "raw"], "left")
    live = top_n(adopted.filter(F.col("adoption_pct") > MIN_ADOPTION), "project", [F.col("rank").asc()], n, "_n")
    release_channel = live.select("project", F.lit("release").alias("channel"), "version", F.col("_n").cast("int").alias("rank"))
    upcoming = trains.filter(F.col("calendar") == "future").agg(F.min(F.struct("major", "version")).alias("t"))
    beta_channel = upcoming.filter(F.col("t").isNotNull()).select(
        F.lit("lumen-android").alias("project"), F.lit("beta").alias("channel"), "t.version", F.lit(1).alias("rank"))
    return materialize(release_channel.unionByName(beta_channel))


def live_releases(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS, n: int = 2) -> DataFrame:
    """The newest ``n`` versions per project with adoption above one percent, and the beta train."""
    t = Tables(spark, tables_dir)
    return live_from(t.sessions, t.trains, as_of, n)


def candidates_from(t: Tables, as_of: str = AS_OF_TS, exclusions: list[str] | None = None,
                    limit: int = 3, issue_stats: DataFrame | None = None) -> DataFrame:
    exclusions = ["OutOfMemoryError"] if exclusions is None else exclusions
    live = live_from(t.sessions, t.trains, as_of).filter(F.col("channel") == "release").select("project", "version")
    stats = issue_stats_from(t.crash_events, as_of) if issue_stats is None else issue_stats
    stats = stats.filter(F.col("issue_status") == "unresolved").withColumn("version", short_version(raw_version("first_release")))
    fetched = top_n(stats.join(live, ["project", "version"]), ["project", "version"],
                    [F.col("events_7d").desc(), F.col("issue_id").asc()], limit + len(exclusions) + 5, "rank")
    excluded = F.lit(False)
    for word in exclusions:
        excluded = excluded | F.coalesce(F.lower("title").contains(word.lower()), F.lit(False))
    return materialize(fetched.filter(~excluded).select(
        "project", "version", "issue_id", cut("title", TITLE_MAX).alias("title"), "events", "users", "events_7d",
        F.col("rank").cast("int"),
    ))


def new_issue_candidates(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS,
                         exclusions: list[str] | None = None, limit: int = 3,
                         issue_stats: DataFrame | None = None) -> DataFrame:
    """Unresolved issues first seen in a live release, most frequent over the week, exclusions dropped.

    ``issue_stats`` are the rows of :func:`issue_stats_from`, where a caller has them already.
    """
    return candidates_from(Tables(spark, tables_dir), as_of, exclusions, limit, issue_stats)


def _top_issues(t: Tables, as_of: str, threshold: int, k: int, by_volume: bool) -> DataFrame:
    cands = candidates_from(t, as_of)
    ranked = ranked_from(t.sessions).select("project", "version", F.col("rank").alias("_vrank"))
    versions = top_n(cands.select("project", "version").distinct().join(ranked, ["project", "version"], "left"),
                     "project", [F.col("_vrank").asc(), F.col("version").desc()], 2, "_v")
    chosen = cands.join(versions.select("project", "version"), ["project", "version"])
    significant = chosen.filter((F.col("users") > threshold) | (F.col("events") > threshold))
    order = [F.col("events").desc(), F.col("users").desc(), F.col("rank").asc()] if by_volume else [F.col("rank").asc()]
    top = top_n(significant, ["project", "version"], order, k, "position")
    return top.select("project", "version", F.col("position").cast("int"), "issue_id", "title", "events", "users")


def top_new_issues(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS, threshold: int = 500,
                   k: int = 3) -> DataFrame:
    """For the two newest live versions with candidates, the first k significant issues by frequency."""
    return _top_issues(Tables(spark, tables_dir), as_of, threshold, k, by_volume=False)


def top_new_issues_by_volume(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS, threshold: int = 500,
                             k: int = 3) -> DataFrame:
    """As :func:`top_new_issues`, ordered by lifetime events then users."""
    return _top_issues(Tables(spark, tables_dir), as_of, threshold, k, by_volume=True)


def compact_count(c: Column) -> Column:
    """Below 1000 the number; from 1000 up thousands rounded half to even plus 'k' (5343 -> 5k)."""
    return F.when(c < 1000, c.cast("string")).otherwise(
        F.concat(F.bround(c / F.lit(1000.0), 0).cast("long").cast("string"), F.lit("k")))


def issue_display(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TS) -> DataFrame:
    """Message-ready columns for the top new issues: short titles, compact counts, search links."""
    top = top_new_issues(spark, tables_dir, as_of)
    short = F.when(F.length("title") <= 50, F.col("title")).otherwise(F.concat(F.substring("title", 1, 50), F.lit("…")))
    link = F.concat(F.lit(SEARCH_LINK), _package_of(F.col("project"), DEFAULT_PACKAGES), F.lit("%40"), F.col("version"),
                    F.lit("&environment=production&sort=freq&statsPeriod=7d"))
    return top.select("project", "version", "position", short.alias("short_title"),
                      compact_count(F.col("events")).alias("events_text"),
                      compact_count(F.col("users")).alias("users_text"), link.alias("link"))


# ---------------------------------------------------------------------------
# Reference SQL for live releases, new-issue reports and the daily trend

# Eligible releases of the beta channel.
_BETA_CTE = f"""
br AS (SELECT DISTINCT project, release FROM sessions WHERE environment = 'beta'),
bv AS (SELECT project, {_VERSION_COLS_SQL} FROM br),
bv2 AS (SELECT *, CAST(regexp_extract(version, '^(\\d+)', 1) AS BIGINT) AS major FROM bv),
fut AS (SELECT min(major) AS f FROM trains WHERE calendar = 'future'),
bk AS (SELECT bv2.* FROM bv2, fut WHERE major >= f AND coalesce(build % 2 = 1, false)),
bb AS (SELECT * FROM bk QUALIFY row_number() OVER (PARTITION BY project, version ORDER BY build DESC NULLS LAST, raw DESC) = 1),
beta AS (SELECT project, raw, version, major, row_number() OVER (PARTITION BY project ORDER BY {_VERSION_KEY_SQL}) AS rank
         FROM bb)"""

_LIVE_CTE = f"""{_RATES_CTE},
live_rel AS (SELECT e.project, 'release' AS channel, e.version,
                    CAST(row_number() OVER (PARTITION BY e.project ORDER BY e.rank) AS INTEGER) AS rank
             FROM eligible e JOIN rr ON rr.project = e.project AND rr.raw = e.raw
             WHERE rr.adoption_pct > 1
             QUALIFY row_number() OVER (PARTITION BY e.project ORDER BY e.rank) <= 2),
live_beta AS (SELECT 'lumen-android' AS project, 'beta' AS channel, version, 1 AS rank FROM trains
              WHERE calendar = 'future' ORDER BY major, version LIMIT 1),
live AS (SELECT * FROM live_rel UNION ALL SELECT * FROM live_beta)"""

LIVE_RELEASES_SQL = f"WITH {_LIVE_CTE} SELECT project, channel, version, rank FROM live"

_CANDIDATES_CTE = f"""{_LIVE_CTE}, {_STATS_CTE},
fetched AS (
  SELECT st.*, split_part(regexp_extract(first_release, '@(.*)$', 1), '+', 1) AS version,
         CAST(row_number() OVER (PARTITION BY st.project, split_part(regexp_extract(first_release, '@(.*)$', 1), '+', 1)
                                 ORDER BY events_7d DESC, issue_id) AS INTEGER) AS rank
  FROM st JOIN live ON live.project = st.project AND live.channel = 'release'
       AND live.version = split_part(regexp_extract(first_release, '@(.*)$', 1), '+', 1)
  WHERE issue_status = 'unresolved'),
cand AS (SELECT project, version, issue_id, substr(title, 1, 250) AS title, events, users, events_7d, rank
         FROM fetched WHERE rank <= 9 AND NOT coalesce(contains(lower(title), 'outofmemoryerror'), false))"""

NEW_ISSUE_CANDIDATES_SQL = f"WITH {_CANDIDATES_CTE} SELECT * FROM cand"

_TOP_CTE = f"""{_CANDIDATES_CTE},
rk AS ({RANKED_RELEASES_SQL}),
vers AS (SELECT DISTINCT c.project, c.version, rk.rank AS vrank FROM cand c LEFT JOIN rk
         ON rk.project = c.project AND rk.version = c.version),
chosen AS (SELECT project, version FROM vers
           QUALIFY row_number() OVER (PARTITION BY project ORDER BY vrank, version DESC) <= 2),
sig AS (SELECT c.* FROM cand c JOIN chosen USING (project, version) WHERE users > 500 OR events > 500)"""

TOP_NEW_ISSUES_SQL = f"""
WITH {_TOP_CTE}
SELECT project, version, CAST(position AS INTEGER) AS position, issue_id, title, events, users FROM (
  SELECT *, row_number() OVER (PARTITION BY project, version ORDER BY rank) AS position FROM sig)
WHERE position <= 3
"""

TOP_NEW_ISSUES_BY_VOLUME_SQL = f"""
WITH {_TOP_CTE}
SELECT project, version, CAST(position AS INTEGER) AS position, issue_id, title, events, users FROM (
  SELECT *, row_number() OVER (PARTITION BY project, version ORDER BY events DESC, users DESC, rank) AS position FROM sig)
WHERE position <= 3
"""

ISSUE_DISPLAY_SQL = f"""
WITH t AS ({TOP_NEW_ISSUES_SQL})
SELECT project, version, position,
       CASE WHEN length(title) <= 50 THEN title ELSE substr(title, 1, 50) || '…' END AS short_title,
       CASE WHEN events < 1000 THEN events::VARCHAR ELSE CAST(round_even(events / 1000.0, 0) AS BIGINT)::VARCHAR || 'k' END AS events_text,
       CASE WHEN users < 1000 THEN users::VARCHAR ELSE CAST(round_even(users / 1000.0, 0) AS BIGINT)::VARCHAR || 'k' END AS users_text,
       'https://crash.example.test/issues/?query=is%3Aunresolved%20firstRelease%3A'
         || (CASE project WHEN 'lumen-android' THEN 'com.lumen.android' ELSE 'com.lumen.ios' END) || '%40' || version
         || '&environment=production&sort=freq&statsPeriod=7d' AS link
FROM t
"""

RELEASE_HEALTH_TREND_SQL = f"""
WITH days AS (SELECT CAST(DATE '2026-01-01' - INTERVAL (i + 1) DAY AS DATE) AS day FROM range(30) t(i)),
lat AS (SELECT d.day, max(t.major) AS l FROM days d LEFT JOIN trains t
        ON t.calendar = 'shipped' AND t.release_date <= d.day + 1 GROUP BY d.day),
er AS (SELECT DISTINCT project, release FROM sessions WHERE environment = 'production'),
ev AS (SELECT project, {_VERSION_COLS_SQL} FROM er),
ev2 AS (SELECT *, CAST(regexp_extract(version, '^(\\d+)', 1) AS BIGINT) AS major FROM ev
        WHERE (project = 'lumen-ios' AND build IS NULL) OR (project = 'lumen-android' AND coalesce(build % 2 = 1, false))),
ek AS (SELECT lat.day, ev2.* FROM ev2 JOIN lat ON ev2.major > lat.l - 2 AND ev2.major <= lat.l),
eligible AS (SELECT * FROM ek
             QUALIFY row_number() OVER (PARTITION BY day, project, version ORDER BY build DESC NULLS LAST, raw DESC) = 1),
w AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM sessions
      WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
s AS (SELECT day, project, release, session_id, bool_or(coalesce(crashed, false)) AS crashed FROM w GROUP BY ALL),
u AS (SELECT DISTINCT day, project, release, session_id, user_id FROM w WHERE user_id IS NOT NULL),
uc AS (SELECT u.day, u.project, u.release, u.user_id, bool_or(s.crashed) AS crashed
       FROM u JOIN s USING (day, project, release, session_id) GROUP BY ALL),
ss AS (SELECT day, project, release, count(*) AS sessions, count(*) FILTER (WHERE crashed) AS cs FROM s GROUP BY ALL),
us AS (SELECT day, project, release, count(*) AS users, count(*) FILTER (WHERE crashed) AS cu FROM uc GROUP BY ALL),
cf AS (SELECT ss.day, ss.project, ss.release, 1 - cs / sessions AS cfs,
              CASE WHEN coalesce(users, 0) > 0 THEN 1 - cu / users END AS cfu
       FROM ss LEFT JOIN us USING (day, project, release)),
aw AS (SELECT DISTINCT day, project, release, user_id FROM w
       WHERE environment = 'production' AND user_id IS NOT NULL
         AND ((project = 'lumen-android' AND package = 'com.lumen.android') OR (project = 'lumen-ios' AND package = 'com.lumen.ios'))),
ar AS (SELECT day, project, release, count(*) AS ru FROM aw GROUP BY ALL),
atot AS (SELECT day, project, count(DISTINCT user_id) AS tu FROM aw GROUP BY ALL),
ad AS (SELECT ar.day, ar.project, ar.release, 100.0 * ru / tu AS adoption FROM ar JOIN atot USING (day, project))
SELECT e.day, e.project, e.raw,
       100.0 * cf.cfs AS crash_free_session_pct, 100.0 * cf.cfu AS crash_free_user_pct,
       CASE WHEN NOT EXISTS (SELECT 1 FROM atot a2 WHERE a2.day = e.day AND a2.project = e.project) THEN NULL
            ELSE coalesce(ad.adoption, 0.0) END AS adoption_pct
FROM eligible e
LEFT JOIN cf ON cf.day = e.day AND cf.project = e.project
     AND cf.release = (CASE e.project WHEN 'lumen-android' THEN 'com.lumen.android' ELSE 'com.lumen.ios' END) || '@' || e.raw
LEFT JOIN ad ON ad.day = e.day AND ad.project = e.project
     AND ad.release = (CASE e.project WHEN 'lumen-android' THEN 'com.lumen.android' ELSE 'com.lumen.ios' END) || '@' || e.raw
"""


# ---------------------------------------------------------------------------
# Crash issues that got worse


def regressions_from(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per version and crash issue: the share of users it hits, and its change from the version before.

    All builds of a version count together. Only users per version and counts
    per version and issue are joined.
    """
    keys = ["project", "package", "version"]

    def versioned(rows: DataFrame) -> DataFrame:
        parts = r"^([^@]+)@([^@+]+)(?:\+.*)?$"
        return rows.withColumn("package", F.regexp_extract("release", parts, 1)).withColumn(
            "version", F.regexp_extract("release", parts, 2)).filter("version != ''")

    users = versioned(sessions.select("project", "release", "user_id")).filter("user_id is not null").select(
        *keys, "user_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("users"))
    in_order = Window.partitionBy("project", "package").orderBy(version_key("version"), "version")
    users = materialize(users.withColumn("previous_version", F.lag("version").over(in_order)))
    once = first_by(events.select("event_id", "project", "release", "issue_id", "user_id", "received_at"), "event_id",
                    [F.col("received_at").asc()])
    hit = (versioned(once).groupBy(*keys, "issue_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
           .groupBy(*keys, "issue_id").agg(F.sum("n").alias("events"), F.count("user_id").alias("affected_users")))
    rates = materialize(hit.join(users, keys).withColumn("affected_pct", F.lit(100.0) * F.col("affected_users") / F.col("users")))
    before = rates.select("project", "package", F.col("version").alias("previous_version"), "issue_id",
                          F.col("affected_pct").alias("before"))
    compared = rates.join(before, ["project", "package", "previous_version", "issue_id"], "left").withColumn(
        "previous_pct", F.when(F.col("previous_version").isNotNull(), F.coalesce("before", F.lit(0.0))))
    return compared.select(*keys, "issue_id", "events", "affected_users", "users", "affected_pct", "previous_version",
                           "previous_pct", (F.col("affected_pct") - F.col("previous_pct")).alias("change"))


def crash_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crash issues hit a larger share of users in a release than in the one before it."""
    t = Tables(spark, tables_dir)
    return regressions_from(t.crash_events, t.sessions)



CRASH_REGRESSIONS_SQL = r"""
WITH s AS (SELECT project, regexp_extract(release, '^([^@]+)@([^@+]+)(\+.*)?$', 1) AS package,
                  regexp_extract(release, '^([^@]+)@([^@+]+)(\+.*)?$', 2) AS version, user_id FROM sessions),
u0 AS (SELECT project, package, version, count(DISTINCT user_id) AS users FROM s WHERE version <> '' GROUP BY ALL
       HAVING count(DISTINCT user_id) > 0),
u AS (SELECT *, lag(version) OVER (
        PARTITION BY project, package
        ORDER BY [TRY_CAST(x AS BIGINT) FOR x IN string_split(regexp_replace(regexp_extract(version, '^(\d+(\.\d+)*)', 1), '(\.0+)+$', ''), '.')],
                 CASE regexp_extract(version, '^[\d.]+(a|b|rc)\d+', 1) WHEN 'a' THEN 0 WHEN 'b' THEN 1 WHEN 'rc' THEN 2 ELSE 3 END,
                 coalesce(TRY_CAST(nullif(regexp_extract(version, '^[\d.]+(a|b|rc)(\d+)', 2), '') AS BIGINT), 0), version) AS previous_version
      FROM u0),
e AS (SELECT *, regexp_extract(release, '^([^@]+)@([^@+]+)(\+.*)?$', 1) AS package,
             regexp_extract(release, '^([^@]+)@([^@+]+)(\+.*)?$', 2) AS version
      FROM (SELECT * FROM crash_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)),
h AS (SELECT project, package, version, issue_id, count(*) AS events, count(DISTINCT user_id) AS affected_users FROM e GROUP BY ALL),
r AS (SELECT h.*, users, previous_version, 100.0 * affected_users / users AS affected_pct FROM h JOIN u USING (project, package, version))
SELECT r.project, r.package, r.version, r.issue_id, r.events, r.affected_users, r.users, r.affected_pct, r.previous_version,
       CASE WHEN r.previous_version IS NOT NULL THEN coalesce(b.affected_pct, 0) END AS previous_pct,
       r.affected_pct - CASE WHEN r.previous_version IS NOT NULL THEN coalesce(b.affected_pct, 0) END AS change
FROM r LEFT JOIN r b ON (b.project, b.package, b.version, b.issue_id) = (r.project, r.package, r.previous_version, r.issue_id)
"""
