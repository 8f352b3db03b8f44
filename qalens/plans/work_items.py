"""Work items and worklogs: QA request reports, team issue tables, label flags,
worklog ledgers and feature-work metrics.

The issue export lands one nested row per fetched snapshot (``key``,
``fields``, ``seq``); the current state of an issue is its last-arrived
snapshot. Times are text with a numeric offset and are conformed to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.labels import flag_columns
from qalens.functions.richtext import comment_text_udf, timeline_text_udf
from qalens.functions.text import join_nonblank, norm, trim_ws
from qalens.functions.times import date_lit, offset_utc, wall_clock
from qalens.operators.dedup import keep_last, newest_cursor
from qalens.operators.merge import merge_audit as audit_merge
from qalens.plans.common import DEFAULT_AS_OF, Tables, seq_cut

# The QA roster: reporters whose issues the QA-team table tracks.
DEFAULT_ROSTER = [f"person{i:03d}@example.test" for i in range(20)]
OTHER_TEAM_TYPES = ["Bug", "Task", "Enhancement"]
FINISHED_STATUSES = ["Done", "Closed", "Resolved"]
HIGH_PRIORITIES = ["High", "Highest", "P1", "P2"]
NOT_ASSIGNED = "Not Assigned"
# Team capacity in story points per cycle, with its tolerance.
TEAM_CAPACITY = 22
CAPACITY_MARGIN = 5

TEAM_ISSUE_COLUMNS = (
    "key string, project_key string, reporter_email string, status string, priority string, "
    "issue_type string, linked_keys string, created_at timestamp, updated_at timestamp, "
    "status_changed_at timestamp, verified int, wontfix int, duplicate int, invalid int, not_actionable int"
)


def f(name: str) -> Column:
    return F.col(f"fields.{name}")


def latest_items(items: DataFrame) -> DataFrame:
    return keep_last(items, "key")


def labels_text(labels: Column) -> Column:
    return F.coalesce(F.array_join(labels, ","), F.lit(""))


def points(sp: Column) -> Column:
    """Story points: NULL (or NaN) becomes 0, fractions truncate toward zero; an
    out-of-range value gives NULL instead of failing the job."""
    return F.coalesce(F.nanvl(sp, F.lit(None).cast("double")), F.lit(0.0)).try_cast("long")


def assignee(c: Column) -> Column:
    return F.coalesce(c, F.lit(NOT_ASSIGNED))


def in_projects(projects: list[str]) -> Column:
    return f("project.key").isin(projects)


def _has_path(schema, path: str) -> bool:
    from pyspark.sql.types import StructType

    node = schema
    for part in path.split("."):
        if not isinstance(node, StructType) or part not in node.fieldNames():
            return False
        node = node[part].dataType
    return True


def flatten_issues(items: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select nested issue fields by dotted path under new names; an absent path gives NULL.

    The usual conforming applies by output name: ``assignee`` defaults to
    'Not Assigned', ``labels`` joins with ',', ``story_points`` defaults to 0
    and truncates, and ``*_at`` columns are read as offset text in UTC.
    """
    out = []
    for name, path in mapping.items():
        c = F.col(path) if _has_path(items.schema, path) else F.lit(None)
        if name == "assignee":
            c = assignee(c.cast("string"))
        elif name == "labels":
            c = labels_text(c)
        elif name == "story_points":
            c = points(c.cast("double"))
        elif name.endswith("_at"):
            c = offset_utc(c.cast("string"))
        out.append(c.alias(name))
    return items.select(*out)


# ---------------------------------------------------------------------------
# Report tables

LATEST_MAPPING = {
    "key": "key", "project_key": "fields.project.key", "summary": "fields.summary", "status": "fields.status.name",
    "issue_type": "fields.issuetype.name", "parent_key": "fields.parent.key",
    "assignee": "fields.assignee.emailAddress", "labels": "fields.labels", "story_points": "fields.story_points",
    "created_at": "fields.created", "updated_at": "fields.updated", "seq": "seq",
}


def latest_work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-arrived snapshot of every issue, flattened, times in UTC."""
    return flatten_issues(latest_items(Tables(spark, tables_dir).work_items), LATEST_MAPPING)


_TS = "try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMPTZ AT TIME ZONE 'UTC'"


def _ts(c: str) -> str:
    return _TS.format(c=c)


LATEST_WORK_ITEMS_SQL = f"""
SELECT key, fields.project.key AS project_key, fields.summary AS summary, fields.status.name AS status,
       fields.issuetype.name AS issue_type, fields.parent.key AS parent_key,
       coalesce(fields.assignee.emailAddress, 'Not Assigned') AS assignee,
       coalesce(array_to_string(fields.labels, ','), '') AS labels,
       CAST(trunc(coalesce(fields.story_points, 0)) AS BIGINT) AS story_points,
       {_ts('fields.created')} AS created_at, {_ts('fields.updated')} AS updated_at, seq
FROM work_items QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
"""


def qa_requests(spark: SparkSession, tables_dir: str, projects: list[str] | None = None) -> DataFrame:
    """QA request report. Replace the stored table with ``store.replace_table(.., require_rows=True)``."""
    projects = ["QA"] if projects is None else projects
    items = latest_items(Tables(spark, tables_dir).work_items).filter(in_projects(projects))
    return items.select(
        "key", f("summary").alias("summary"), F.to_date(offset_utc(f("created"))).alias("created_date"),
        f("release_train.value").alias("release_train"), f("eng_team.value").alias("eng_team"),
        points(f("story_points")).alias("story_points"), f("status.name").alias("status"),
        assignee(f("assignee.emailAddress")).alias("assignee"), labels_text(f("labels")).alias("labels"),
    )


QA_REQUESTS_SQL = f"""
SELECT key, fields.summary AS summary, CAST({_ts('fields.created')} AS DATE) AS created_date,
       fields.release_train.value AS release_train, fields.eng_team.value AS eng_team,
       CAST(trunc(coalesce(fields.story_points, 0)) AS BIGINT) AS story_points, fields.status.name AS status,
       coalesce(fields.assignee.emailAddress, 'Not Assigned') AS assignee,
       coalesce(array_to_string(fields.labels, ','), '') AS labels
FROM (SELECT * FROM work_items QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
WHERE fields.project.key IN ('QA')
"""


def workload_rows(items: DataFrame, projects: list[str] | None = None) -> DataFrame:
    projects = ["DTQA", "MBQA"] if projects is None else projects
    latest = latest_items(items).filter(in_projects(projects))
    return latest.select(
        "key", f("summary").alias("summary"), F.to_date(offset_utc(f("created"))).alias("created_date"),
        f("tested_trains").alias("tested_trains"), f("issuetype.name").alias("issue_type"),
        f("parent.key").alias("parent_key"), points(f("story_points")).alias("story_points"),
        f("status.name").alias("status"), assignee(f("assignee.emailAddress")).alias("assignee"),
        labels_text(f("labels")).alias("labels"),
        f("labels").alias("_labels"), f("release_train.value").alias("_train"),
    )


def qa_workload(spark: SparkSession, tables_dir: str, projects: list[str] | None = None) -> DataFrame:
    """QA workload report (tested trains, issue type and parent instead of train and team)."""
    return workload_rows(Tables(spark, tables_dir).work_items, projects).drop("_labels", "_train")


QA_WORKLOAD_SQL = f"""
SELECT key, fields.summary AS summary, CAST({_ts('fields.created')} AS DATE) AS created_date,
       fields.tested_trains AS tested_trains, fields.issuetype.name AS issue_type, fields.parent.key AS parent_key,
       CAST(trunc(coalesce(fields.story_points, 0)) AS BIGINT) AS story_points, fields.status.name AS status,
       coalesce(fields.assignee.emailAddress, 'Not Assigned') AS assignee,
       coalesce(array_to_string(fields.labels, ','), '') AS labels
FROM (SELECT * FROM work_items QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
WHERE fields.project.key IN ('DTQA', 'MBQA')
"""


def desktop_requests(spark: SparkSession, tables_dir: str, projects: list[str] | None = None) -> DataFrame:
    """Desktop QA requests with full timestamps, reporter, subtasks, first product and timeline text."""
    projects = ["DTQA"] if projects is None else projects
    items = latest_items(Tables(spark, tables_dir).work_items).filter(in_projects(projects))
    return items.select(
        "key", f("summary").alias("summary"), f("status.name").alias("status"),
        f("priority.name").alias("priority"), f("issuetype.name").alias("issue_type"),
        f("reporter.displayName").alias("reporter_name"), f("reporter.emailAddress").alias("reporter_email"),
        assignee(f("assignee.emailAddress")).alias("assignee"),
        offset_utc(f("created")).alias("created_at"), offset_utc(f("updated")).alias("updated_at"),
        offset_utc(f("statuscategorychangedate")).alias("status_changed_at"),
        labels_text(f("labels")).alias("labels"), f("story_points").alias("story_points"),
        f("release_train.value").alias("release_train"),
        join_nonblank(F.transform(f("subtasks"), lambda s: s["key"]), ",").alias("subtask_keys"),
        F.get(f("product"), 0)["value"].alias("product"),
        timeline_text_udf(f("timeline")).alias("timeline"),
    )


def team_issue_rows(items: DataFrame) -> DataFrame:
    """QA-team issue columns for every snapshot given, keeping ``seq``."""
    links = F.flatten(
        F.transform(f("issuelinks"), lambda l: F.array(l["outwardIssue"]["key"], l["inwardIssue"]["key"]))
    )
    return items.select(
        "key", f("project.key").alias("project_key"), f("reporter.emailAddress").alias("reporter_email"),
        f("status.name").alias("status"), f("priority.name").alias("priority"),
        f("issuetype.name").alias("issue_type"), join_nonblank(links, ",").alias("linked_keys"),
        offset_utc(f("created")).alias("created_at"), offset_utc(f("updated")).alias("updated_at"),
        offset_utc(f("statuscategorychangedate")).alias("status_changed_at"),
        *flag_columns(f("labels")), "seq",
    )


def roster_snapshots(items: DataFrame, roster: list[str] | None = None) -> DataFrame:
    roster = DEFAULT_ROSTER if roster is None else roster
    return team_issue_rows(items.filter(f("reporter.emailAddress").isin(roster)))


def qa_team_issues(spark: SparkSession, tables_dir: str, roster: list[str] | None = None) -> DataFrame:
    """Issues the QA roster filed (current snapshot). Merge into the stored table with
    ``merge.upsert_if_newer(stored, batch, 'key', 'updated_at')`` and count with :func:`merge_audit`."""
    roster = DEFAULT_ROSTER if roster is None else roster
    latest = latest_items(Tables(spark, tables_dir).work_items)
    return team_issue_rows(latest.filter(f("reporter.emailAddress").isin(roster))).drop("seq")


def other_team_issues(spark: SparkSession, tables_dir: str, roster: list[str] | None = None,
                      projects: list[str] | None = None, finished_only: bool = False) -> DataFrame:
    """Bugs, tasks and enhancements filed outside the QA roster in the listed projects."""
    roster = DEFAULT_ROSTER if roster is None else roster
    projects = ["ENG", "PLAT"] if projects is None else projects
    latest = latest_items(Tables(spark, tables_dir).work_items)
    reporter = f("reporter.emailAddress")
    keep = in_projects(projects) & f("issuetype.name").isin(OTHER_TEAM_TYPES) & (
        reporter.isNull() | ~reporter.isin(roster)
    )
    if finished_only:
        keep = keep & f("status.name").isin(FINISHED_STATUSES)
    return team_issue_rows(latest.filter(keep)).drop("seq", "linked_keys")


def upsert_work_items(spark: SparkSession, tables_dir: str, roster: list[str] | None = None) -> DataFrame:
    """The QA-team table after applying every roster snapshot under the newer-cursor rule."""
    rows = roster_snapshots(Tables(spark, tables_dir).work_items, roster)
    return newest_cursor(rows, "key", "updated_at").drop("seq")


def merge_audit(spark: SparkSession, tables_dir: str, roster: list[str] | None = None) -> DataFrame:
    """Inserted, updated and skipped keys, and in-batch duplicates, when the second half of the
    roster snapshots is merged into the table built from the first half."""
    items = Tables(spark, tables_dir).work_items
    rows = roster_snapshots(items, roster)
    cut = seq_cut(rows)
    target = newest_cursor(rows.filter(F.col("seq") < cut), "key", "updated_at")
    return audit_merge(target, rows.filter(F.col("seq") >= cut), "key", "updated_at")


def qa_needed_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Issues labelled qa-needed: total, verified (joined labels contain 'verified') and not."""
    items = latest_items(Tables(spark, tables_dir).work_items)
    needed = items.filter(F.exists(F.coalesce(f("labels"), F.array().cast("array<string>")),
                                   lambda l: norm(l) == "qa-needed"))
    verified = F.lower(labels_text(f("labels"))).contains("verified")
    counts = needed.agg(F.count(F.lit(1)).alias("total"), F.count_if(verified).alias("verified"))
    return counts.select(
        date_lit(as_of).alias("snapshot_date"), F.col("total").cast("long"), F.col("verified").cast("long"),
        (F.col("total") - F.col("verified")).cast("long").alias("not_verified"),
    )


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
QA_NEEDED_COUNTS_SQL = f"""
WITH l AS (SELECT * FROM work_items QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
n AS (SELECT * FROM l WHERE coalesce(list_bool_or([lower(trim(x, {_WS})) = 'qa-needed' for x in fields.labels]), false))
SELECT DATE '2026-01-01' AS snapshot_date, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE lower(coalesce(array_to_string(fields.labels, ','), '')) LIKE '%verified%') AS BIGINT) AS verified,
       CAST(count(*) - count(*) FILTER (WHERE lower(coalesce(array_to_string(fields.labels, ','), '')) LIKE '%verified%') AS BIGINT) AS not_verified
FROM n
"""


def label_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five 0/1 outcome flags per issue from its labels."""
    items = latest_items(Tables(spark, tables_dir).work_items)
    return items.select("key", *flag_columns(f("labels")))


LABEL_FLAGS_SQL = f"""
WITH l AS (SELECT * FROM work_items QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
p AS (SELECT key, flatten([string_split(x, ',') for x in coalesce(fields.labels, [])]) AS raw FROM l),
q AS (SELECT key, [y for y in [lower(trim(x, {_WS})) for x in raw] if y <> ''] AS parts FROM p)
SELECT key,
  CAST(len(list_intersect(parts, ['verified', 'qa-verified', 'qa:verified', 'moved'])) > 0 AS INTEGER) AS verified,
  CAST(len(list_intersect(parts, ['wontfix', 'qa-not-reproducible', 'cannot-reproduce'])) > 0 AS INTEGER) AS wontfix,
  CAST(list_contains(parts, 'duplicate') AS INTEGER) AS duplicate,
  CAST(list_contains(parts, 'invalid') AS INTEGER) AS invalid,
  CAST(coalesce(list_bool_or([starts_with(x, 'qa-') AND NOT list_contains(
      ['verified', 'qa-verified', 'qa:verified', 'moved', 'wontfix', 'qa-not-reproducible', 'cannot-reproduce'], x)
      for x in parts]), false) AS INTEGER) AS not_actionable
FROM q
"""


def timeline_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each issue's rich-text timeline as one line of text."""
    items = latest_items(Tables(spark, tables_dir).work_items).filter(f("timeline").isNotNull())
    return items.select("key", timeline_text_udf(f("timeline")).alias("timeline"))


def distinct_worklogs(worklogs: DataFrame) -> DataFrame:
    """One row per worklog id; repeated deliveries are identical copies."""
    return worklogs.dropDuplicates(["id"])


def comment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each worklog's rich-text comment as plain text."""
    logs = distinct_worklogs(Tables(spark, tables_dir).worklogs)
    return logs.select(F.col("id").alias("worklog_id"), comment_text_udf("comment").alias("comment_text"))


# ---------------------------------------------------------------------------
# Worklog ledger


def ledger_rows(items: DataFrame, worklogs: DataFrame, board: list[str] | None = None) -> DataFrame:
    board = ["QA"] if board is None else board
    latest = latest_items(items)
    board_issues = latest.filter(in_projects(board)).select(
        F.coalesce(f("parent.key"), F.col("key")).alias("root_key"), f("summary").alias("summary"), "seq"
    )
    roots = keep_last(board_issues.withColumn("_neg", -F.col("seq")), "root_key", seq="_neg").select(
        "root_key", F.col("summary").alias("root_name")
    )
    children = latest.filter(f("parent.key").isNotNull() & (F.col("key") != "")).select(
        f("parent.key").alias("root_key"), F.col("key").alias("child_key")
    ).join(roots.select("root_key"), "root_key", "left_semi")
    owners = roots.select("root_key", F.col("root_key").alias("issue_key"), F.lit(None).cast("string").alias("child_key")) \
        .unionByName(children.select("root_key", F.col("child_key").alias("issue_key"), "child_key"))
    logs = distinct_worklogs(worklogs)
    joined = owners.join(logs, "issue_key").join(roots, "root_key")
    text = trim_ws(comment_text_udf("comment"))
    return joined.select(
        "root_key", "root_name", "child_key", F.col("id").alias("worklog_id"),
        F.col("author.displayName").alias("author"), F.col("timeSpent").alias("time_spent"),
        F.col("timeSpentSeconds").alias("time_spent_seconds"), wall_clock("started").alias("started"),
        F.when(F.coalesce(text, F.lit("")) == "", F.lit("No Comment")).otherwise(text).alias("comment"),
    )


def worklog_ledger(spark: SparkSession, tables_dir: str, board: list[str] | None = None) -> DataFrame:
    """Time logged under each board issue's root: the root's own logs and its children's.

    Replace the stored ledger with ``store.replace_table(.., require_rows=True)`` so an
    empty board or an empty worklog export fails without touching it.
    """
    t = Tables(spark, tables_dir)
    return ledger_rows(t.work_items, t.worklogs, board)


def time_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged seconds and log counts per ticket, author, parent and day, in one grouping-sets pass."""
    t = Tables(spark, tables_dir)
    ledger = ledger_rows(t.work_items, t.worklogs).select(
        F.coalesce("child_key", "root_key").alias("ticket"), "author", F.col("root_key").alias("parent"),
        F.date_format("started", "yyyy-MM-dd").alias("date"), "time_spent_seconds",
    )
    sets = ledger.groupingSets([["ticket"], ["author"], ["parent"], ["date"]], "ticket", "author", "parent", "date") \
        .agg(F.coalesce(F.sum("time_spent_seconds"), F.lit(0)).cast("long").alias("seconds"),
             F.count(F.lit(1)).alias("logs"), F.grouping_id().alias("_gid"))
    # grouping_id bits: ticket 8, author 4, parent 2, date 1; the grouped column's bit is 0.
    names = {7: "ticket", 11: "author", 13: "parent", 14: "date"}
    dimension = None
    value = None
    for gid, name in names.items():
        dimension = F.when(F.col("_gid") == gid, F.lit(name)) if dimension is None else dimension.when(
            F.col("_gid") == gid, F.lit(name))
        value = F.when(F.col("_gid") == gid, F.col(name)) if value is None else value.when(
            F.col("_gid") == gid, F.col(name))
    return sets.select(dimension.alias("dimension"), value.alias("value"), "seconds", "logs")


# ---------------------------------------------------------------------------
# Feature-work metrics


def train_tokens(text: Column) -> Column:
    """Tokens c<N>, b<N>, r<N> with an optional '(docs)' in lower-cased text, as structs."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([cbr]\d+(?:\(docs\))?)"), 1)
    return F.transform(found, lambda t: F.struct(
        F.substring(t, 1, 1).alias("channel"),
        F.regexp_extract(t, r"^[cbr](\d+)", 1).cast("long").alias("release"),
        t.endswith("(docs)").alias("docs"),
    ))


def target_release(train: Column) -> Column:
    return F.nullif(F.regexp_extract(F.coalesce(train, F.lit("")), r"(\d+)", 1), F.lit("")).cast("long")


def features_supported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release: features tested in a train, tested by documentation only, and high priority."""
    items = latest_items(Tables(spark, tables_dir).work_items).filter(in_projects(["QA"]))
    tokens = items.select("key", f("priority.name").alias("priority"),
                          F.explode(train_tokens(f("tested_trains"))).alias("t"))
    per_key = tokens.groupBy(F.col("t.release").alias("release"), "key", "priority").agg(
        F.bool_or(~F.col("t.docs")).alias("tested"),
        F.bool_or(F.col("t.docs") & (F.col("t.channel") == "c")).alias("c_docs"),
        F.bool_or(~(F.col("t.docs") & (F.col("t.channel") == "c"))).alias("other"),
    )
    return per_key.groupBy("release").agg(
        F.count_if("tested").alias("features_tested"),
        F.count_if(F.col("c_docs") & ~F.col("other")).alias("docs_only"),
        F.count_if(F.col("tested") & F.col("priority").isin(HIGH_PRIORITIES)).alias("high_priority"),
    )


_LATEST_WI = "(SELECT * FROM work_items QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)"
FEATURES_SUPPORTED_SQL = f"""
WITH l AS (SELECT * FROM {_LATEST_WI} WHERE fields.project.key = 'QA'),
t AS (SELECT key, fields.priority.name AS priority,
             unnest(regexp_extract_all(lower(coalesce(fields.tested_trains, '')), '([cbr]\\d+(?:\\(docs\\))?)', 1)) AS tok FROM l),
k AS (SELECT CAST(regexp_extract(tok, '^[cbr](\\d+)', 1) AS BIGINT) AS release, key, priority,
             bool_or(NOT ends_with(tok, '(docs)')) AS tested,
             bool_or(ends_with(tok, '(docs)') AND starts_with(tok, 'c')) AS c_docs,
             bool_or(NOT (ends_with(tok, '(docs)') AND starts_with(tok, 'c'))) AS other
      FROM t GROUP BY ALL)
SELECT release, CAST(count(*) FILTER (WHERE tested) AS BIGINT) AS features_tested,
       CAST(count(*) FILTER (WHERE c_docs AND NOT other) AS BIGINT) AS docs_only,
       CAST(count(*) FILTER (WHERE tested AND priority IN ('High', 'Highest', 'P1', 'P2')) AS BIGINT) AS high_priority
FROM k GROUP BY release
"""


def missed_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release, features labelled late for the request, documentation or readiness milestone."""
    items = latest_items(Tables(spark, tables_dir).work_items)
    labels = items.select("key", F.explode(f("labels")).alias("label")).select("key", norm("label").alias("label"))

    def mark(pattern):
        return F.nullif(F.regexp_extract("label", pattern, 1), F.lit("")).cast("long")

    kinds = labels.select(
        "key",
        F.coalesce(mark(r"^late-[cb](\d+)$"), mark(r"^late-doc(\d+)$"), mark(r"^late-rdns(\d+)$")).alias("release"),
        F.when(F.col("label").rlike(r"^late-[cb]\d+$"), "request")
        .when(F.col("label").rlike(r"^late-doc\d+$"), "documentation")
        .when(F.col("label").rlike(r"^late-rdns\d+$"), "readiness").alias("kind"),
    ).filter(F.col("kind").isNotNull())

    def count(kind):
        return F.count_distinct(F.when(F.col("kind") == kind, F.col("key")))

    return kinds.groupBy("release").agg(
        count("request").alias("late_request"), count("documentation").alias("late_documentation"),
        count("readiness").alias("late_readiness"),
    )


MISSED_MILESTONES_SQL = f"""
WITH l AS {_LATEST_WI},
lab AS (SELECT key, lower(trim(unnest(fields.labels), {_WS})) AS label FROM l),
k AS (SELECT key,
             CASE WHEN regexp_full_match(label, 'late-[cb]\\d+') THEN 'request'
                  WHEN regexp_full_match(label, 'late-doc\\d+') THEN 'documentation'
                  WHEN regexp_full_match(label, 'late-rdns\\d+') THEN 'readiness' END AS kind,
             CAST(regexp_extract(label, '(\\d+)$', 1) AS BIGINT) AS release
      FROM lab WHERE regexp_full_match(label, 'late-([cb]|doc|rdns)\\d+'))
SELECT release, count(DISTINCT CASE WHEN kind = 'request' THEN key END) AS late_request,
       count(DISTINCT CASE WHEN kind = 'documentation' THEN key END) AS late_documentation,
       count(DISTINCT CASE WHEN kind = 'readiness' THEN key END) AS late_readiness
FROM k GROUP BY release
"""


def deferred_features(spark: SparkSession, tables_dir: str, marker: str = "prev. Lx") -> DataFrame:
    """Per target release, features whose timeline says they were planned for an earlier release."""
    import re

    items = latest_items(Tables(spark, tables_dir).work_items)
    rows = items.select("key", target_release(f("release_train.value")).alias("release"),
                        timeline_text_udf(f("timeline")).alias("timeline")).filter(F.col("release").isNotNull())
    deferred = rows.filter(F.col("timeline").rlike(re.escape(marker) + r"\d"))
    return deferred.groupBy("release").agg(F.count_distinct("key").alias("deferred"))


def tested_through_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target release, features tested in Nightly and also in Beta or Release."""
    items = latest_items(Tables(spark, tables_dir).work_items)
    rows = items.select("key", target_release(f("release_train.value")).alias("release"),
                        train_tokens(f("tested_trains")).alias("tokens")).filter(F.col("release").isNotNull())

    def has(channels):
        return F.exists("tokens", lambda t: ~t["docs"] & t["channel"].isin(channels) & (t["release"] == F.col("release")))

    flagged = rows.select("key", "release", has(["c"]).alias("nightly"), has(["b", "r"]).alias("later"))
    return flagged.groupBy("release").agg(
        F.count_distinct("key").alias("features"),
        F.count_distinct(F.when(F.col("nightly"), F.col("key"))).alias("nightly"),
        F.count_distinct(F.when(F.col("nightly") & F.col("later"), F.col("key"))).alias("through_beta"),
    )


TESTED_THROUGH_BETA_SQL = f"""
WITH l AS {_LATEST_WI},
r AS (SELECT key, CAST(nullif(regexp_extract(coalesce(fields.release_train.value, ''), '(\\d+)', 1), '') AS BIGINT) AS release,
             regexp_extract_all(lower(coalesce(fields.tested_trains, '')), '([cbr]\\d+(?:\\(docs\\))?)', 1) AS toks FROM l),
f AS (SELECT key, release,
             coalesce(list_bool_or([tok = 'c' || release::VARCHAR for tok in toks]), false) AS nightly,
             coalesce(list_bool_or([tok = 'b' || release::VARCHAR OR tok = 'r' || release::VARCHAR for tok in toks]), false) AS later
      FROM r WHERE release IS NOT NULL)
SELECT release, count(DISTINCT key) AS features, count(DISTINCT CASE WHEN nightly THEN key END) AS nightly,
       count(DISTINCT CASE WHEN nightly AND later THEN key END) AS through_beta
FROM f GROUP BY release
"""


def request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """QA requests per mobile platform by year, half-year and train, with year-over-year change."""
    items = latest_items(Tables(spark, tables_dir).work_items).filter(in_projects(["QA"]))
    labels = F.transform(F.coalesce(f("labels"), F.array().cast("array<string>")), lambda l: norm(l))
    platforms = F.filter(
        F.array(
            F.when(F.array_contains(labels, "android-qa"), F.lit("Android")),
            F.when(F.array_contains(labels, "ios-qa"), F.lit("iOS")),
        ),
        lambda p: p.isNotNull(),
    )
    day = F.to_date(offset_utc(f("created")))
    year = F.year(day)
    half = F.when(F.month(day) <= 6, 1).otherwise(2)
    periods = F.array(
        F.struct(F.lit("year").alias("grain"), year.cast("string").alias("period"),
                 year.alias("y"), F.lit(0).alias("h")),
        F.struct(F.lit("half").alias("grain"), F.concat(year.cast("string"), F.lit("-H"), half.cast("string")).alias("period"),
                 year.alias("y"), half.alias("h")),
        F.struct(F.lit("train").alias("grain"), f("release_train.value").alias("period"),
                 F.lit(None).cast("int").alias("y"), F.lit(0).alias("h")),
    )
    rows = items.select("key", F.explode(platforms).alias("platform"), F.explode(periods).alias("p")) \
        .filter(F.col("p.period").isNotNull())
    counts = rows.groupBy("platform", F.col("p.grain").alias("grain"), F.col("p.period").alias("period"),
                          F.col("p.y").alias("y"), F.col("p.h").alias("h")).agg(
        F.count_distinct("key").alias("requests"))
    prev = counts.filter(F.col("grain") != "train").select(
        "platform", "grain", (F.col("y") + 1).alias("y"), "h", F.col("requests").alias("prev"))
    joined = counts.join(prev, ["platform", "grain", "y", "h"], "left")
    yoy = F.when((F.col("grain") != "train") & (F.col("prev") > 0),
                 (F.col("requests") - F.col("prev")) / F.col("prev"))
    return joined.select("platform", "grain", "period", "requests", yoy.alias("yoy_change"))


def workload_vs_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Story points of QA child tasks per platform and cycle (team) and per person, against capacity."""
    tasks = workload_rows(Tables(spark, tables_dir).work_items).filter(F.col("parent_key").isNotNull())
    labels = F.transform(F.coalesce("_labels", F.array().cast("array<string>")), lambda l: norm(l))
    platform = F.when(F.array_contains(labels, "android-qa"), "Android") \
        .when(F.array_contains(labels, "ios-qa"), "iOS").otherwise("Other")
    rows = tasks.select(platform.alias("platform"), F.col("_train").alias("cycle"), "assignee", "story_points")
    sets = rows.groupingSets([["platform", "cycle"], ["platform", "cycle", "assignee"]],
                             "platform", "cycle", "assignee").agg(
        F.sum("story_points").cast("long").alias("points"), F.count(F.lit(1)).alias("tasks"),
        F.grouping("assignee").alias("_team"))
    lo, hi = TEAM_CAPACITY - CAPACITY_MARGIN, TEAM_CAPACITY + CAPACITY_MARGIN
    status = F.when(F.col("_team") == 1, F.when(F.col("points") < lo, "under").when(F.col("points") > hi, "over")
                    .otherwise("at"))
    return sets.select("platform", "cycle", F.when(F.col("_team") == 0, F.col("assignee")).alias("assignee"),
                       "points", "tasks", status.alias("capacity_status"))


WORKLOAD_VS_CAPACITY_SQL = f"""
WITH l AS (SELECT * FROM {_LATEST_WI} WHERE fields.project.key IN ('DTQA', 'MBQA') AND fields.parent.key IS NOT NULL),
r AS (SELECT CASE WHEN list_contains([lower(trim(x, {_WS})) for x in coalesce(fields.labels, [])], 'android-qa') THEN 'Android'
                  WHEN list_contains([lower(trim(x, {_WS})) for x in coalesce(fields.labels, [])], 'ios-qa') THEN 'iOS'
                  ELSE 'Other' END AS platform,
             fields.release_train.value AS cycle,
             coalesce(fields.assignee.emailAddress, 'Not Assigned') AS assignee,
             CAST(trunc(coalesce(fields.story_points, 0)) AS BIGINT) AS sp
      FROM l),
team AS (SELECT platform, cycle, NULL::VARCHAR AS assignee, CAST(sum(sp) AS BIGINT) AS points, count(*) AS tasks,
                CASE WHEN sum(sp) < 17 THEN 'under' WHEN sum(sp) > 27 THEN 'over' ELSE 'at' END AS capacity_status
         FROM r GROUP BY platform, cycle),
person AS (SELECT platform, cycle, assignee, CAST(sum(sp) AS BIGINT) AS points, count(*) AS tasks,
                  NULL::VARCHAR AS capacity_status FROM r GROUP BY platform, cycle, assignee)
SELECT * FROM team UNION ALL SELECT * FROM person
"""


# ---------------------------------------------------------------------------
# Reference SQL for the team-issue tables, ledger metrics and request volume

_ROSTER_SQL = ", ".join(f"'{r}'" for r in DEFAULT_ROSTER)
_FLAGS_SQL = f"""
  CAST(len(list_intersect(parts, ['verified', 'qa-verified', 'qa:verified', 'moved'])) > 0 AS INTEGER) AS verified,
  CAST(len(list_intersect(parts, ['wontfix', 'qa-not-reproducible', 'cannot-reproduce'])) > 0 AS INTEGER) AS wontfix,
  CAST(list_contains(parts, 'duplicate') AS INTEGER) AS duplicate,
  CAST(list_contains(parts, 'invalid') AS INTEGER) AS invalid,
  CAST(coalesce(list_bool_or([starts_with(x, 'qa-') AND NOT list_contains(
      ['verified', 'qa-verified', 'qa:verified', 'moved', 'wontfix', 'qa-not-reproducible', 'cannot-reproduce'], x)
      for x in parts]), false) AS INTEGER) AS not_actionable"""
_TEAM_ROWS_SQL = f"""
SELECT key, fields.project.key AS project_key, fields.reporter.emailAddress AS reporter_email,
       fields.status.name AS status, fields.priority.name AS priority, fields.issuetype.name AS issue_type,
       nullif(array_to_string([x for x in flatten([[li.outwardIssue.key, li.inwardIssue.key]
                                                   for li in coalesce(fields.issuelinks, [])])
                               if x IS NOT NULL AND x <> ''], ','), '') AS linked_keys,
       {_ts('fields.created')} AS created_at, {_ts('fields.updated')} AS updated_at,
       {_ts('fields.statuscategorychangedate')} AS status_changed_at,
       [y for y in [lower(trim(x, {_WS})) for x in flatten([string_split(l, ',') for l in coalesce(fields.labels, [])])]
        if y <> ''] AS parts,
       seq
FROM __SOURCE__"""
_TEAM_COLS = ("key, project_key, reporter_email, status, priority, issue_type, linked_keys, created_at, updated_at, "
              "status_changed_at")

QA_TEAM_ISSUES_SQL = f"""
WITH r AS ({_TEAM_ROWS_SQL.replace('__SOURCE__', _LATEST_WI)})
SELECT {_TEAM_COLS}, {_FLAGS_SQL} FROM r WHERE reporter_email IN ({_ROSTER_SQL})
"""

OTHER_TEAM_ISSUES_SQL = f"""
WITH r AS ({_TEAM_ROWS_SQL.replace('__SOURCE__', _LATEST_WI)})
SELECT {_TEAM_COLS.replace('linked_keys, ', '')}, {_FLAGS_SQL} FROM r
WHERE project_key IN ('ENG', 'PLAT') AND issue_type IN ('Bug', 'Task', 'Enhancement')
  AND (reporter_email IS NULL OR reporter_email NOT IN ({_ROSTER_SQL}))
"""

_ROSTER_ROWS_SQL = f"""
SELECT * FROM ({_TEAM_ROWS_SQL.replace('__SOURCE__', 'work_items')}) WHERE reporter_email IN ({_ROSTER_SQL})"""

UPSERT_WORK_ITEMS_SQL = f"""
WITH r AS ({_ROSTER_ROWS_SQL})
SELECT {_TEAM_COLS}, {_FLAGS_SQL} FROM r
QUALIFY row_number() OVER (PARTITION BY key ORDER BY updated_at IS NULL, updated_at DESC, seq) = 1
"""

MERGE_AUDIT_SQL = f"""
WITH r AS ({_ROSTER_ROWS_SQL}),
cut AS (SELECT floor((min(seq) + max(seq)) / 2) AS c FROM r),
target AS (SELECT key, updated_at AS st FROM r WHERE seq < (SELECT c FROM cut)
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY updated_at IS NULL, updated_at DESC, seq) = 1),
per_key AS (SELECT key, count(*) AS n, arg_max(updated_at, seq) AS inc FROM r WHERE seq >= (SELECT c FROM cut) GROUP BY key)
SELECT CAST(count(*) FILTER (WHERE t.key IS NULL) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE t.key IS NOT NULL AND inc IS NOT NULL AND (st IS NULL OR st < inc)) AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE t.key IS NOT NULL AND NOT (inc IS NOT NULL AND (st IS NULL OR st < inc))) AS BIGINT) AS skipped,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates_dropped
FROM per_key p LEFT JOIN target t USING (key)
"""

REQUEST_VOLUME_SQL = f"""
WITH l AS (SELECT * FROM {_LATEST_WI} WHERE fields.project.key = 'QA'),
p AS (SELECT key, CAST({_ts('fields.created')} AS DATE) AS d, fields.release_train.value AS train,
             unnest(list_distinct([CASE WHEN x = 'android-qa' THEN 'Android' WHEN x = 'ios-qa' THEN 'iOS' END
                    for x in [lower(trim(y, {_WS})) for y in coalesce(fields.labels, [])]
                    if x IN ('android-qa', 'ios-qa')])) AS platform
      FROM l),
g AS (SELECT platform, 'year' AS grain, CAST(year(d) AS VARCHAR) AS period, year(d) AS y, 0 AS h, key FROM p WHERE d IS NOT NULL
      UNION ALL SELECT platform, 'half', year(d)::VARCHAR || '-H' || (CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END)::VARCHAR,
                       year(d), CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END, key FROM p WHERE d IS NOT NULL
      UNION ALL SELECT platform, 'train', train, NULL, 0, key FROM p WHERE train IS NOT NULL),
c AS (SELECT platform, grain, period, y, h, count(DISTINCT key) AS requests FROM g GROUP BY ALL)
SELECT c.platform, c.grain, c.period, c.requests,
       CASE WHEN c.grain <> 'train' AND prev.requests > 0 THEN (c.requests - prev.requests) / prev.requests END AS yoy_change
FROM c LEFT JOIN c prev ON prev.platform = c.platform AND prev.grain = c.grain AND prev.grain <> 'train'
     AND prev.y = c.y - 1 AND prev.h = c.h
"""

_LEDGER_SQL = f"""
WITH l AS {_LATEST_WI},
board AS (SELECT coalesce(fields.parent.key, key) AS root_key, fields.summary AS summary, seq FROM l
          WHERE fields.project.key IN ('QA')),
roots AS (SELECT root_key, arg_min(summary, seq) AS root_name FROM board GROUP BY root_key),
children AS (SELECT fields.parent.key AS root_key, key AS child_key FROM l
             WHERE fields.parent.key IS NOT NULL AND key <> '' AND fields.parent.key IN (SELECT root_key FROM roots)),
owners AS (SELECT root_key, root_key AS issue_key, NULL::VARCHAR AS child_key FROM roots
           UNION ALL SELECT root_key, child_key, child_key FROM children),
logs AS (SELECT * FROM worklogs QUALIFY row_number() OVER (PARTITION BY id) = 1),
ledger AS (
  SELECT o.root_key, r.root_name, o.child_key, logs.id AS worklog_id, logs.author.displayName AS author,
         logs.timeSpent AS time_spent, logs.timeSpentSeconds AS time_spent_seconds,
         try_strptime(substr(logs.started, 1, 19), '%Y-%m-%dT%H:%M:%S') AS started
  FROM owners o JOIN logs ON logs.issue_key = o.issue_key JOIN roots r ON r.root_key = o.root_key)"""

TIME_SPENT_SQL = f"""
{_LEDGER_SQL},
t AS (SELECT coalesce(child_key, root_key) AS ticket, author, root_key AS parent, strftime(started, '%Y-%m-%d') AS date,
             time_spent_seconds FROM ledger)
SELECT 'ticket' AS dimension, ticket AS value, CAST(coalesce(sum(time_spent_seconds), 0) AS BIGINT) AS seconds,
       count(*) AS logs FROM t GROUP BY ticket
UNION ALL SELECT 'author', author, CAST(coalesce(sum(time_spent_seconds), 0) AS BIGINT), count(*) FROM t GROUP BY author
UNION ALL SELECT 'parent', parent, CAST(coalesce(sum(time_spent_seconds), 0) AS BIGINT), count(*) FROM t GROUP BY parent
UNION ALL SELECT 'date', date, CAST(coalesce(sum(time_spent_seconds), 0) AS BIGINT), count(*) FROM t GROUP BY date
"""
