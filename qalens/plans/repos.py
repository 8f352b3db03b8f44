"""Repository issues and pull requests: normalized rows, syncs, community
issue digests, labelled-issue queries and merged pull requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.times import iso_utc, ts_lit
from qalens.operators.dedup import keep_first, keep_last
from qalens.operators.merge import update_if_changed
from qalens.operators.ranking import number_rows
from qalens.plans.common import Tables, seq_cut

DEFAULT_BOT = "sync-bot[bot]"
# Author associations of people inside the project; their issues are not community issues.
INSIDER_ASSOCIATIONS = ["OWNER", "MEMBER", "COLLABORATOR"]
DEFAULT_REPOS = ["lumen-android", "lumen-ios", "orbit-mail"]
DEFAULT_EXCLUDED_AUTHORS = ["sync-bot[bot]", "deps-helper[bot]"]
NO_ISSUES = "No new issues"
KEYS = ["project", "number"]


def issue_rows(items: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Flat issue columns: default title, UTC times, author login and association."""
    return items.select(
        "project", "number", F.coalesce("title", F.lit("(No title)")).alias("title"), "state", "html_url",
        iso_utc("created_at").alias("created_at"), iso_utc("updated_at").alias("updated_at"),
        iso_utc("closed_at").alias("closed_at"), F.col("user.login").alias("author"),
        F.col("author_association").alias("association"), *(["seq"] if keep_seq else []),
    )


def normalize_repo_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-arrived row of each issue or pull request, flattened."""
    return issue_rows(keep_last(Tables(spark, tables_dir).repo_issues, KEYS))


_ISSUE_COLS_SQL = """project, number, coalesce(title, '(No title)') AS title, state, html_url,
       try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') AS updated_at,
       try_strptime(closed_at, '%Y-%m-%dT%H:%M:%SZ') AS closed_at,
       "user".login AS author, author_association AS association"""

NORMALIZE_REPO_ISSUES_SQL = f"""
SELECT {_ISSUE_COLS_SQL} FROM repo_issues
QUALIFY row_number() OVER (PARTITION BY project, number ORDER BY seq DESC) = 1
"""


def repo_issue_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored issues (first half of arrivals) updated from the second half where update times differ.

    Keys only in the batch are not inserted; stored keys missing from it stay.
    """
    items = Tables(spark, tables_dir).repo_issues
    cut = seq_cut(items)
    target = issue_rows(keep_last(items.filter(F.col("seq") < cut), KEYS))
    batch = issue_rows(keep_last(items.filter(F.col("seq") >= cut), KEYS))
    return update_if_changed(target, batch, KEYS, "updated_at")


REPO_ISSUE_SYNC_SQL = f"""
WITH cut AS (SELECT floor((min(seq) + max(seq)) / 2) AS c FROM repo_issues),
t AS (SELECT {_ISSUE_COLS_SQL} FROM repo_issues WHERE seq < (SELECT c FROM cut)
      QUALIFY row_number() OVER (PARTITION BY project, number ORDER BY seq DESC) = 1),
b AS (SELECT {_ISSUE_COLS_SQL} FROM repo_issues WHERE seq >= (SELECT c FROM cut)
      QUALIFY row_number() OVER (PARTITION BY project, number ORDER BY seq DESC) = 1)
SELECT t.project, t.number,
       CASE WHEN b.number IS NOT NULL AND t.updated_at IS DISTINCT FROM b.updated_at THEN b.title ELSE t.title END AS title,
       CASE WHEN b.number IS NOT NULL AND t.updated_at IS DISTINCT FROM b.updated_at THEN b.state ELSE t.state END AS state,
       CASE WHEN b.number IS NOT NULL AND t.updated_at IS DISTINCT FROM b.updated_at THEN b.html_url ELSE t.html_url END AS html_url,
       CASE WHEN b.number IS NOT NULL AND t.updated_at IS DISTINCT FROM b.updated_at THEN b.created_at ELSE t.created_at END AS created_at,
       CASE WHEN b.number IS NOT NULL AND t.updated_at IS DISTINCT FROM b.updated_at THEN b.updated_at ELSE t.updated_at END AS updated_at,
       CASE WHEN b.number IS NOT NULL AND t.updated_at IS DISTINCT FROM b.updated_at THEN b.closed_at ELSE t.closed_at END AS closed_at,
       CASE WHEN b.number IS NOT NULL AND t.updated_at IS DISTINCT FROM b.updated_at THEN b.author ELSE t.author END AS author,
       CASE WHEN b.number IS NOT NULL AND t.updated_at IS DISTINCT FROM b.updated_at THEN b.association ELSE t.association END AS association
FROM t LEFT JOIN b ON t.project = b.project AND t.number = b.number
"""


def community_rows(items: DataFrame, as_of: str = "2026-01-01T00:00Z", num_days: int = 7,
                   bot: str = DEFAULT_BOT) -> DataFrame:
    since = ts_lit(as_of) - F.expr(f"INTERVAL {int(num_days)} DAYS")
    association = F.col("author_association")
    candidates = items.filter(
        F.col("pull_request").isNull()
        & (F.col("state") == "open")
        & F.col("assignee").isNull()
        & (iso_utc("created_at") >= since)
        & ~F.col("user.login").eqNullSafe(F.lit(bot))
        & ~F.coalesce(association.isin(INSIDER_ASSOCIATIONS), F.lit(False))
    )
    return issue_rows(keep_first(candidates, KEYS))


def community_issues(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z", num_days: int = 7,
                     bot: str = DEFAULT_BOT) -> DataFrame:
    """New open unassigned community issues of the recent days (first arrival of each).

    Export per repository with ``store.export_csv(df, path, by=['project'])`` and
    store with ``merge.insert_if_absent(stored, df, ['project', 'number'], ...)``.
    """
    return community_rows(Tables(spark, tables_dir).repo_issues, as_of, num_days, bot)


COMMUNITY_ISSUES_SQL = f"""
SELECT {_ISSUE_COLS_SQL} FROM repo_issues
WHERE pull_request IS NULL AND state = 'open' AND assignee IS NULL
  AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') >= TIMESTAMP '2026-01-01' - INTERVAL 7 DAY
  AND "user".login IS DISTINCT FROM 'sync-bot[bot]'
  AND NOT coalesce(author_association IN ('OWNER', 'MEMBER', 'COLLABORATOR'), false)
QUALIFY row_number() OVER (PARTITION BY project, number ORDER BY seq) = 1
"""


def issue_digest(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z", num_days: int = 7,
                 bot: str = DEFAULT_BOT, repos: list[str] | None = None) -> DataFrame:
    """Per listed repository, all new community issues as ordered bullet lines with chat links, or a marker."""
    repos = DEFAULT_REPOS if repos is None else repos
    spark = Tables(spark, tables_dir).spark
    issues = community_rows(Tables(spark, tables_dir).repo_issues, as_of, num_days, bot)
    line = F.concat(F.lit("• <"), F.coalesce("html_url", F.lit("")), F.lit("|"), F.coalesce("title", F.lit("")), F.lit("> ("),
                    F.coalesce("author", F.lit("")), F.lit(")"))
    lines = issues.groupBy("project").agg(
        F.count(F.lit(1)).alias("issues"),
        F.array_sort(F.collect_list(F.struct("created_at", "number", line.alias("line")))).alias("_lines"))
    joined = spark.createDataFrame([(r,) for r in repos], "project string").join(lines, "project", "left")
    digest = F.when(F.col("_lines").isNull(), F.lit(NO_ISSUES)).otherwise(
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n"))
    return joined.select("project", F.coalesce("issues", F.lit(0)).cast("long").alias("issues"), digest.alias("digest"))


ISSUE_DIGEST_SQL = f"""
WITH c AS ({COMMUNITY_ISSUES_SQL}),
agg AS (SELECT project, count(*) AS issues,
               string_agg('• <' || coalesce(html_url, '') || '|' || coalesce(title, '') || '> (' || coalesce(author, '') || ')',
                          chr(10) ORDER BY created_at, number) AS digest
        FROM c GROUP BY project),
r AS (SELECT unnest(['lumen-android', 'lumen-ios', 'orbit-mail']) AS project)
SELECT r.project, CAST(coalesce(agg.issues, 0) AS BIGINT) AS issues, coalesce(agg.digest, 'No new issues') AS digest
FROM r LEFT JOIN agg USING (project)
"""


def labelled_issues(spark: SparkSession, tables_dir: str, matcher: str = "regression", date_col: str = "created_at",
                    lo: str = "2025-01-01", hi: str = "2026-01-01") -> DataFrame:
    """Issues carrying every catalogue label that contains ``matcher``, dated in ``[lo, hi)``.

    The catalogue is the distinct label names of a project: bounded by the
    label vocabulary, not by issue volume.
    """
    if date_col not in ("created_at", "updated_at", "closed_at"):
        raise ValueError(f"date_col must be created_at, updated_at or closed_at, not {date_col}")
    items = Tables(spark, tables_dir).repo_issues
    names = items.select("project", F.explode("labels.name").alias("name")).distinct()
    wanted = names.filter(F.lower("name").contains(matcher.lower())).groupBy("project").agg(
        F.collect_set("name").alias("_wanted"))
    latest = keep_last(items, KEYS).join(wanted, "project")
    when = iso_utc(date_col)
    kept = latest.filter(
        (F.size("_wanted") > 0)
        & (F.size(F.array_except("_wanted", F.coalesce(F.col("labels.name"), F.array().cast("array<string>")))) == 0)
        & (when >= ts_lit(lo)) & (when < ts_lit(hi))
    )
    return kept.select("project", "number", "title", "state", F.array_join("labels.name", ",").alias("labels"))


LABELLED_ISSUES_SQL = """
WITH names AS (SELECT DISTINCT project, unnest(labels).name AS name FROM repo_issues),
wanted AS (SELECT project, list(name) AS w FROM names WHERE contains(lower(name), 'regression') GROUP BY project),
l AS (SELECT * FROM repo_issues QUALIFY row_number() OVER (PARTITION BY project, number ORDER BY seq DESC) = 1)
SELECT l.project, l.number, l.title, l.state, array_to_string([x.name for x in l.labels], ',') AS labels
FROM l JOIN wanted USING (project)
WHERE len(w) > 0 AND list_has_all([x.name for x in l.labels], w)
  AND try_strptime(l.created_at, '%Y-%m-%dT%H:%M:%SZ') >= TIMESTAMP '2025-01-01'
  AND try_strptime(l.created_at, '%Y-%m-%dT%H:%M:%SZ') < TIMESTAMP '2026-01-01'
"""


def merged_pulls(spark: SparkSession, tables_dir: str, excluded: list[str] | None = None) -> DataFrame:
    """Merged pull requests not authored by listed bots, numbered per repository in feed order
    (newest merge first)."""
    excluded = DEFAULT_EXCLUDED_AUTHORS if excluded is None else excluded
    latest = keep_last(Tables(spark, tables_dir).repo_issues, KEYS)
    merged_at = iso_utc("pull_request.merged_at")
    pulls = latest.filter(
        F.col("pull_request").isNotNull() & F.col("pull_request.merged_at").isNotNull()
        & ~F.coalesce(F.col("user.login").isin(excluded), F.lit(False))
    ).select("project", "number", "title", F.col("user.login").alias("author"), merged_at.alias("merged_at"))
    days_back = -F.unix_date(F.to_date("merged_at"))
    numbered = number_rows(pulls, "project", days_back, [F.col("merged_at").desc(), F.col("number").desc()])
    return numbered.select("project", "position", "number", "title", "author", "merged_at")


MERGED_PULLS_SQL = """
WITH l AS (SELECT * FROM repo_issues QUALIFY row_number() OVER (PARTITION BY project, number ORDER BY seq DESC) = 1),
p AS (SELECT project, number, title, "user".login AS author,
             try_strptime(pull_request.merged_at, '%Y-%m-%dT%H:%M:%SZ') AS merged_at
      FROM l WHERE pull_request IS NOT NULL AND pull_request.merged_at IS NOT NULL
        AND NOT coalesce("user".login IN ('sync-bot[bot]', 'deps-helper[bot]'), false))
SELECT project, CAST(row_number() OVER (PARTITION BY project ORDER BY merged_at DESC, number DESC) AS INTEGER) AS position,
       number, title, author, merged_at
FROM p
"""
