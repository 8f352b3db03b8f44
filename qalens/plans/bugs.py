"""Bugs: snapshots, QA-found tracking, release flags, fix times and defect metrics.

The bug export lands one row per fetched snapshot; the current state of a
bug is its last-arrived snapshot. Release status fields arrive as a map
``cf_status_<product><N> -> status`` and are unpivoted to (bug, version).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.text import norm, trim_ws
from qalens.functions.times import date_lit, flag_time, iso_utc, ts_lit, workdays_between
from qalens.operators.dedup import keep_last
from qalens.operators.graph import reachable
from qalens.operators.merge import upsert_if_newer
from qalens.plans.common import DEFAULT_AS_OF, Tables, seq_cut

# Resolutions that make a bug invalid as a defect.
INVALID_RESOLUTIONS = ["WONTFIX", "INVALID", "WORKSFORME", "DUPLICATE", "MOVED"]
# QA whiteboard markers: found by QA, and touched (investigated, verified, triaged) by QA.
QA_FOUND_TAG = "qa-found-in-"
QA_TOUCHED_TAGS = ["qa-investig", "qa-ver", "qa-triage"]
FIXED_STATUSES = ["fixed", "verified"]
DEFAULT_PRODUCTS = ["Lumen", "Lumen for Android", "Lumen for iOS"]
STATUS_PREFIX = "cf_status_lumen"
STATUS_FLOOR = 140

BUG_COLUMNS = (
    "bug_id long, type string, summary string, product string, severity string, priority string, "
    "status string, resolution string, qa_whiteboard string, keywords string, assigned_to string, "
    "created_at timestamp, last_change_at timestamp, resolved_at timestamp"
)


def latest_bugs(bugs: DataFrame) -> DataFrame:
    return keep_last(bugs, "id")


def bug_rows(bugs: DataFrame, empty_keywords: str | None = "", keep_seq: bool = False) -> DataFrame:
    """The flat 14-column bug row; keywords join with ', ' (none gives ``empty_keywords``)."""
    joined = F.array_join(F.col("keywords"), ", ")
    none = F.col("keywords").isNull() | (F.size("keywords") == 0)
    keywords = F.when(none, F.lit(empty_keywords).cast("string")).otherwise(joined)
    out = bugs.select(
        F.col("id").alias("bug_id"), "type", "summary", "product", "severity", "priority", "status",
        "resolution", F.col("cf_qa_whiteboard").alias("qa_whiteboard"), keywords.alias("keywords"),
        "assigned_to", iso_utc("creation_time").alias("created_at"),
        iso_utc("last_change_time").alias("last_change_at"), iso_utc("cf_last_resolved").alias("resolved_at"),
        *(["seq"] if keep_seq else []),
    )
    return out


def is_qa_found(wb: Column | str = "cf_qa_whiteboard") -> Column:
    wb = F.col(wb) if isinstance(wb, str) else wb
    return F.coalesce(F.lower(wb).contains(QA_FOUND_TAG), F.lit(False))


def is_valid(resolution: Column | str = "resolution") -> Column:
    r = F.col(resolution) if isinstance(resolution, str) else resolution
    return r.isNull() | (trim_ws(r) == "") | ~F.upper(trim_ws(r)).isin(INVALID_RESOLUTIONS)


def has_regression(keywords: Column | str = "keywords") -> Column:
    k = F.col(keywords) if isinstance(keywords, str) else keywords
    return F.coalesce(F.exists(k, lambda x: F.lower(x) == "regression"), F.lit(False))


def normalize_bugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-arrived snapshot of each bug as a flat row."""
    return bug_rows(latest_bugs(Tables(spark, tables_dir).bugs))


_NORMALIZED_SQL = """
SELECT id AS bug_id, type, summary, product, severity, priority, status, resolution,
       cf_qa_whiteboard AS qa_whiteboard, coalesce(array_to_string(keywords, ', '), '') AS keywords, assigned_to,
       try_strptime(creation_time, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       try_strptime(last_change_time, '%Y-%m-%dT%H:%M:%SZ') AS last_change_at,
       try_strptime(cf_last_resolved, '%Y-%m-%dT%H:%M:%SZ') AS resolved_at
FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

NORMALIZE_BUGS_SQL = _NORMALIZED_SQL


def overall_qa_bugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bugs QA investigated, verified or triaged; replace the stored table with ``store.replace_table``."""
    rows = normalize_bugs(spark, tables_dir)
    wb = F.lower("qa_whiteboard")
    touched = F.lit(False)
    for tag in QA_TOUCHED_TAGS:
        touched = touched | F.coalesce(wb.contains(tag), F.lit(False))
    return rows.filter(touched)


OVERALL_QA_BUGS_SQL = f"""
WITH n AS ({_NORMALIZED_SQL})
SELECT * FROM n WHERE lower(qa_whiteboard) LIKE '%qa-investig%' OR lower(qa_whiteboard) LIKE '%qa-ver%'
   OR lower(qa_whiteboard) LIKE '%qa-triage%'
"""


def bugs_by_keyword(spark: SparkSession, tables_dir: str, words: list[str] | None = None) -> DataFrame:
    """Bugs whose last snapshot carries every given keyword (exact match)."""
    words = ["regression"] if words is None else words
    latest = latest_bugs(Tables(spark, tables_dir).bugs)
    wanted = F.array(*[F.lit(w) for w in words]).cast("array<string>")
    have = F.coalesce(F.col("keywords"), F.array().cast("array<string>"))
    return bug_rows(latest.filter(F.size(F.array_except(wanted, have)) == 0))


BUGS_BY_KEYWORD_SQL = f"""
WITH n AS ({_NORMALIZED_SQL}),
l AS (SELECT id, keywords FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT n.* FROM n JOIN l ON n.bug_id = l.id WHERE list_contains(coalesce(l.keywords, []), 'regression')
"""


def valid_bugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open bugs, and bugs resolved other than as won't fix, invalid, works for me, duplicate or moved."""
    latest = latest_bugs(Tables(spark, tables_dir).bugs)
    return latest.filter(is_valid()).select(F.col("id").alias("bug_id"), "status", "resolution")


_VALID_SQL = """
SELECT id AS bug_id, status, resolution FROM bugs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""
VALID_BUGS_SQL = f"""
SELECT * FROM ({_VALID_SQL}) WHERE resolution IS NULL
   OR trim(resolution, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = ''
   OR upper(trim(resolution, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))
      NOT IN ('WONTFIX', 'INVALID', 'WORKSFORME', 'DUPLICATE', 'MOVED')
"""


def verify_rows(bugs: DataFrame, products: list[str] | None = None) -> DataFrame:
    products = DEFAULT_PRODUCTS if products is None else products
    latest = latest_bugs(bugs).filter(F.col("product").isin(products))
    flags = F.filter("flags", lambda f: (f["name"] == "qe-verify") & (f["status"] == "+"))
    exploded = latest.select(
        F.col("id").alias("bug_id"), "product", "summary", "status", "resolution", F.explode(flags).alias("f")
    )
    return exploded.select(
        "bug_id", F.col("f.id").alias("flag_id"), "product", "summary", "status", "resolution",
        F.col("f.setter").alias("setter"), flag_time("f.creation_date").alias("flag_created_at"),
        flag_time("f.modification_date").alias("flag_modified_at"),
    )


def verify_queue(spark: SparkSession, tables_dir: str, products: list[str] | None = None) -> DataFrame:
    """One row per qe-verify '+' flag on bugs of the listed products, with the flag's setter and dates."""
    return verify_rows(Tables(spark, tables_dir).bugs, products)


VERIFY_QUEUE_SQL = """
WITH l AS (SELECT * FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
flagged AS (SELECT id, product, summary, status, resolution, unnest(flags) AS fl FROM l
            WHERE product IN ('Lumen', 'Lumen for Android', 'Lumen for iOS'))
SELECT id AS bug_id, fl.id AS flag_id, product, summary, status, resolution, fl.setter AS setter,
       try_strptime(fl.creation_date, '%Y%m%dT%H:%M:%S') AS flag_created_at,
       try_strptime(fl.modification_date, '%Y%m%dT%H:%M:%S') AS flag_modified_at
FROM flagged WHERE fl.name = 'qe-verify' AND fl.status = '+'
"""


def verify_queue_count(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The queue size (flags, not bugs) as one dated row; 0 when empty."""
    queue = verify_rows(Tables(spark, tables_dir).bugs)
    return queue.agg(F.count(F.lit(1)).alias("flags")).select(
        date_lit(as_of).alias("snapshot_date"), F.col("flags").cast("long")
    )


VERIFY_QUEUE_COUNT_SQL = f"""
SELECT DATE '2026-01-01' AS snapshot_date, CAST(count(*) AS BIGINT) AS flags FROM ({VERIFY_QUEUE_SQL})
"""


def meta_children(bugs: DataFrame, parents: list[int] | None = None) -> DataFrame:
    latest = latest_bugs(bugs)
    if parents is None:
        parent_rows = latest.filter(F.array_contains("keywords", "meta"))
    else:
        parent_rows = latest.filter(F.col("id").isin(parents))
    edges = parent_rows.select(
        F.col("id").alias("parent_id"), F.explode(F.array_distinct("depends_on")).alias("bug_id")
    )
    children = latest.select(
        F.col("id").alias("bug_id"), "summary", "status", "resolution", "assigned_to", "product"
    )
    return edges.join(children, "bug_id").select(
        "parent_id", "bug_id", "summary", "status", "resolution", "assigned_to", "product"
    )


def meta_bug_children(spark: SparkSession, tables_dir: str, parents: list[int] | None = None) -> DataFrame:
    """Direct dependencies (one hop) of tracking bugs, with the child's current fields."""
    return meta_children(Tables(spark, tables_dir).bugs, parents)


META_BUG_CHILDREN_SQL = """
WITH l AS (SELECT * FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
e AS (SELECT DISTINCT id AS parent_id, unnest(depends_on) AS bug_id FROM l WHERE list_contains(keywords, 'meta'))
SELECT e.parent_id, e.bug_id, l.summary, l.status, l.resolution, l.assigned_to, l.product
FROM e JOIN l ON e.bug_id = l.id
"""


def bug_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct child bugs per tracking bug and status."""
    children = meta_children(Tables(spark, tables_dir).bugs)
    return children.groupBy("parent_id", "status").agg(F.count_distinct("bug_id").alias("bugs"))


BUG_STATUS_BREAKDOWN_SQL = f"""
SELECT parent_id, status, count(DISTINCT bug_id) AS bugs FROM ({META_BUG_CHILDREN_SQL}) GROUP BY ALL
"""


def change_rows(bugs: DataFrame) -> DataFrame:
    latest = latest_bugs(bugs)
    entries = latest.select(F.col("id").alias("bug_id"), F.explode("history").alias("h"))
    changes = entries.select(
        "bug_id", F.col("h.when").alias("when"), F.col("h.who").alias("who"), F.explode("h.changes").alias("c")
    )
    return changes.select(
        "bug_id", iso_utc("when").alias("changed_at"), "who", F.col("c.field_name").alias("field_name"),
        norm(F.coalesce("c.added", F.lit(""))).alias("added"),
        norm(F.coalesce("c.removed", F.lit(""))).alias("removed"),
    )


def bug_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field change in each bug's history, added/removed trimmed and lower-cased."""
    return change_rows(Tables(spark, tables_dir).bugs)


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
BUG_CHANGES_SQL = f"""
WITH l AS (SELECT * FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
h AS (SELECT id, unnest(history) AS h FROM l),
c AS (SELECT id, h.when AS w, h.who AS who, unnest(h.changes) AS c FROM h)
SELECT id AS bug_id, try_strptime(w, '%Y-%m-%dT%H:%M:%SZ') AS changed_at, who, c.field_name AS field_name,
       lower(trim(coalesce(c.added, ''), {_WS})) AS added, lower(trim(coalesce(c.removed, ''), {_WS})) AS removed
FROM c
"""


def flag_rows(bugs: DataFrame, prefix: str = STATUS_PREFIX, floor: int = STATUS_FLOOR) -> DataFrame:
    """Every current bug paired with every release status version >= floor.

    The version list is a distinct set of release numbers taken from every
    snapshot's map keys; it grows with the release calendar, not with data,
    and is attached as a scalar array before the per-bug explode.
    """
    pattern = rf"^{prefix}(\d+)$"
    versions = (
        bugs.select(F.explode(F.map_keys("release_status")).alias("k"))
        .select(F.regexp_extract("k", pattern, 1).alias("v"))
        .filter(F.col("v") != "")
        .select(F.col("v").cast("long").alias("v"))
        .filter(F.col("v") >= floor)
        .agg(F.array_sort(F.collect_set("v")).alias("versions"))
    )
    latest = latest_bugs(bugs)
    pairs = latest.select("*", F.explode(versions.scalar()).alias("version"))
    value = F.try_element_at("release_status", F.concat(F.lit(prefix), F.col("version").cast("string")))
    status = F.coalesce(F.nullif(norm(value), F.lit("")), F.lit("---"))
    return pairs.withColumn("status", status)


def release_flags(spark: SparkSession, tables_dir: str, prefix: str = STATUS_PREFIX,
                  floor: int = STATUS_FLOOR) -> DataFrame:
    """Every bug with every release status version at or above the floor, status normalized."""
    return flag_rows(Tables(spark, tables_dir).bugs, prefix, floor).select(
        F.col("id").alias("bug_id"), "version", "status"
    )


_VERSIONS_SQL = """
SELECT DISTINCT CAST(regexp_extract(k, '^cf_status_lumen(\\d+)$', 1) AS BIGINT) AS version
FROM (SELECT unnest(map_keys(release_status)) AS k FROM bugs)
WHERE regexp_extract(k, '^cf_status_lumen(\\d+)$', 1) <> ''
  AND CAST(regexp_extract(k, '^cf_status_lumen(\\d+)$', 1) AS BIGINT) >= 140
"""
RELEASE_FLAGS_SQL = f"""
WITH l AS (SELECT * FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
v AS ({_VERSIONS_SQL})
SELECT l.id AS bug_id, v.version,
       coalesce(nullif(lower(trim(l.release_status['cf_status_lumen' || v.version::VARCHAR], {_WS})), ''), '---') AS status
FROM l, v
"""


def fix_times(changes: DataFrame, prefix: str = STATUS_PREFIX) -> DataFrame:
    """Earliest time each (bug, version) status became fixed or verified; reopening keeps it."""
    version = F.regexp_extract("field_name", rf"^{prefix}(\d+)$", 1)
    hits = changes.filter((version != "") & F.col("added").isin(FIXED_STATUSES))
    return hits.groupBy("bug_id", version.cast("long").alias("version")).agg(F.min("changed_at").alias("fixed_at"))


def first_fixed_at(spark: SparkSession, tables_dir: str, prefix: str = STATUS_PREFIX) -> DataFrame:
    """Per bug and release, the first time its status field became fixed or verified."""
    return fix_times(change_rows(Tables(spark, tables_dir).bugs), prefix)


FIRST_FIXED_AT_SQL = f"""
SELECT bug_id, CAST(regexp_extract(field_name, '^cf_status_lumen(\\d+)$', 1) AS BIGINT) AS version,
       min(changed_at) AS fixed_at
FROM ({BUG_CHANGES_SQL})
WHERE regexp_extract(field_name, '^cf_status_lumen(\\d+)$', 1) <> '' AND added IN ('fixed', 'verified')
GROUP BY ALL
"""


def flag_fix_rows(bugs: DataFrame, prefix: str = STATUS_PREFIX, floor: int = STATUS_FLOOR) -> DataFrame:
    pairs = flag_rows(bugs, prefix, floor).filter(is_valid() & is_qa_found())
    fixes = fix_times(change_rows(bugs), prefix)
    joined = pairs.join(fixes, (pairs["id"] == fixes["bug_id"]) & (pairs["version"] == fixes["version"]), "left")
    keywords = F.when(F.size(F.coalesce("keywords", F.array())) > 0, F.array_join("keywords", ", "))
    return joined.select(
        pairs["id"].alias("bug_id"), pairs["version"], "status", "type", keywords.alias("keywords"), "severity",
        F.col("cf_qa_whiteboard").alias("qa_whiteboard"), "resolution",
        F.when(F.col("status").isin(FIXED_STATUSES), F.col("fixed_at")).alias("fixed_at"),
    )


def release_flag_fixes(spark: SparkSession, tables_dir: str, prefix: str = STATUS_PREFIX,
                       floor: int = STATUS_FLOOR) -> DataFrame:
    """Per valid QA-found bug and release: status, bug details and first fix time while fixed."""
    return flag_fix_rows(Tables(spark, tables_dir).bugs, prefix, floor)


_FLAG_FIXES_SQL = f"""
WITH l AS (SELECT * FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
v AS ({_VERSIONS_SQL}),
b AS (SELECT * FROM l WHERE coalesce(lower(cf_qa_whiteboard) LIKE '%qa-found-in-%', false)
        AND (resolution IS NULL OR trim(resolution, {_WS}) = ''
             OR upper(trim(resolution, {_WS})) NOT IN ('WONTFIX', 'INVALID', 'WORKSFORME', 'DUPLICATE', 'MOVED'))),
fx AS ({FIRST_FIXED_AT_SQL}),
p AS (
  SELECT b.*, v.version,
         coalesce(nullif(lower(trim(b.release_status['cf_status_lumen' || v.version::VARCHAR], {_WS})), ''), '---') AS st
  FROM b, v
)
SELECT p.id AS bug_id, p.version, p.st AS status, p.type,
       CASE WHEN len(coalesce(p.keywords, [])) > 0 THEN array_to_string(p.keywords, ', ') END AS keywords,
       p.severity, p.cf_qa_whiteboard AS qa_whiteboard, p.resolution,
       CASE WHEN p.st IN ('fixed', 'verified') THEN fx.fixed_at END AS fixed_at
FROM p LEFT JOIN fx ON p.id = fx.bug_id AND p.version = fx.version
"""
RELEASE_FLAG_FIXES_SQL = _FLAG_FIXES_SQL


# ---------------------------------------------------------------------------
# Tracking QA-found bugs


def tracked_rows(bugs: DataFrame) -> DataFrame:
    """QA-found snapshots shaped as tracked-bug rows, keeping ``seq``."""
    return bug_rows(bugs.filter(is_qa_found()), empty_keywords=None, keep_seq=True)


def empty_tracked(spark: SparkSession) -> DataFrame:
    from pyspark.sql.types import StructType

    return spark.createDataFrame([], StructType.fromDDL(BUG_COLUMNS))


def sync_tracked_bugs(target: DataFrame, bugs: DataFrame, as_of: str = "2026-01-01T00:00Z",
                      lookback_hours: int = 48) -> DataFrame:
    """One run of the tracked-bug sync, returning the next target.

    The batch is the QA-found bugs created after the stored maximum creation
    time plus one second (all of them for an empty target) together with
    those changed within the lookback; it is merged by bug id under the
    newer-cursor rule and nothing is deleted.
    """
    rows = tracked_rows(bugs)
    mark = target.select(F.max("created_at")).scalar()
    fresh = mark.isNull() | (F.col("created_at") >= mark + F.expr("INTERVAL 1 SECOND"))
    hi = ts_lit(as_of)
    changed = F.col("last_change_at").between(hi - F.expr(f"INTERVAL {int(lookback_hours)} HOURS"), hi)
    return upsert_if_newer(target, rows.filter(fresh | changed), "bug_id", "last_change_at")


def tracked_bugs_sync(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z") -> DataFrame:
    """The tracked-bug table after syncing the whole export into an empty table."""
    return sync_tracked_bugs(empty_tracked(spark), Tables(spark, tables_dir).bugs, as_of)


_TRACKED_ROWS_SQL = """
SELECT id AS bug_id, type, summary, product, severity, priority, status, resolution,
       cf_qa_whiteboard AS qa_whiteboard, nullif(coalesce(array_to_string(keywords, ', '), ''), '') AS keywords,
       assigned_to, try_strptime(creation_time, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       try_strptime(last_change_time, '%Y-%m-%dT%H:%M:%SZ') AS last_change_at,
       try_strptime(cf_last_resolved, '%Y-%m-%dT%H:%M:%SZ') AS resolved_at, seq
FROM bugs WHERE coalesce(lower(cf_qa_whiteboard) LIKE '%qa-found-in-%', false)
"""
_BUG_OUT = ("bug_id, type, summary, product, severity, priority, status, resolution, qa_whiteboard, keywords, "
            "assigned_to, created_at, last_change_at, resolved_at")
TRACKED_BUGS_SYNC_SQL = f"""
SELECT {_BUG_OUT} FROM ({_TRACKED_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY last_change_at IS NULL, last_change_at DESC, seq) = 1
"""


def refresh_bugs(spark: SparkSession, tables_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Merge the newest snapshot of listed bugs into the tracked table built from the first half."""
    bugs = Tables(spark, tables_dir).bugs
    cut = seq_cut(bugs)
    target = sync_tracked_bugs(empty_tracked(spark), bugs.filter(F.col("seq") < cut))
    latest = latest_bugs(bugs)
    if ids is None:
        wanted = latest.join(target.select(F.col("bug_id").alias("id")), "id", "left_semi")
    else:
        wanted = latest.filter(F.col("id").isin(ids))
    batch = bug_rows(wanted, empty_keywords=None, keep_seq=True)
    return upsert_if_newer(target, batch, "bug_id", "last_change_at")


REFRESH_BUGS_SQL = f"""
WITH cut AS (SELECT floor((min(seq) + max(seq)) / 2) AS cut FROM bugs),
rows AS (SELECT * FROM ({_TRACKED_ROWS_SQL}) WHERE seq < (SELECT cut FROM cut)),
target AS (
  SELECT *, 0 AS src FROM rows
  QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY last_change_at IS NULL, last_change_at DESC, seq) = 1
),
batch AS (
  SELECT id AS bug_id, type, summary, product, severity, priority, status, resolution,
         cf_qa_whiteboard AS qa_whiteboard, nullif(coalesce(array_to_string(keywords, ', '), ''), '') AS keywords,
         assigned_to, try_strptime(creation_time, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
         try_strptime(last_change_time, '%Y-%m-%dT%H:%M:%SZ') AS last_change_at,
         try_strptime(cf_last_resolved, '%Y-%m-%dT%H:%M:%SZ') AS resolved_at, seq, 1 AS src
  FROM bugs WHERE id IN (SELECT bug_id FROM target)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT {_BUG_OUT} FROM (SELECT * FROM target UNION ALL SELECT * FROM batch)
QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY last_change_at IS NULL, last_change_at DESC, src, seq) = 1
"""


def recently_changed_bugs(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01T00:00Z",
                          hours: int = 48) -> DataFrame:
    """Current QA-found bugs whose last change lies in ``[as_of - hours, as_of]``."""
    latest = latest_bugs(Tables(spark, tables_dir).bugs).filter(is_qa_found())
    hi = ts_lit(as_of)
    changed = iso_utc("last_change_time")
    return latest.filter((changed >= hi - F.expr(f"INTERVAL {int(hours)} HOURS")) & (changed <= hi)).select(
        F.col("id").alias("bug_id"), "status", changed.alias("last_change_at")
    )


RECENTLY_CHANGED_BUGS_SQL = """
WITH l AS (SELECT * FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT id AS bug_id, status, try_strptime(last_change_time, '%Y-%m-%dT%H:%M:%SZ') AS last_change_at
FROM l WHERE coalesce(lower(cf_qa_whiteboard) LIKE '%qa-found-in-%', false)
  AND try_strptime(last_change_time, '%Y-%m-%dT%H:%M:%SZ') BETWEEN TIMESTAMP '2026-01-01' - INTERVAL 48 HOUR
      AND TIMESTAMP '2026-01-01'
"""


def since_high_water(source: DataFrame, stored: DataFrame, col: str, gap_seconds: int = 0) -> DataFrame:
    """Source rows at or after the stored maximum of ``col`` plus a gap; everything when nothing is stored."""
    mark = stored.select(F.max(col)).scalar()
    bound = mark + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    return source.filter(mark.isNull() | (F.col(col) >= bound))


def bugs_since_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """QA-found bugs of the second half created after the first half's newest bug plus one second."""
    bugs = Tables(spark, tables_dir).bugs
    rows = tracked_rows(bugs)
    cut = seq_cut(bugs)
    stored = rows.filter(F.col("seq") < cut)
    fresh = since_high_water(rows.filter(F.col("seq") >= cut), stored, "created_at", gap_seconds=1)
    return keep_last(fresh, "bug_id").select("bug_id", "created_at")


BUGS_SINCE_HIGH_WATER_SQL = f"""
WITH cut AS (SELECT floor((min(seq) + max(seq)) / 2) AS cut FROM bugs),
r AS ({_TRACKED_ROWS_SQL}),
mark AS (SELECT max(created_at) AS m FROM r WHERE seq < (SELECT cut FROM cut))
SELECT bug_id, created_at FROM r
WHERE seq >= (SELECT cut FROM cut)
  AND ((SELECT m FROM mark) IS NULL OR created_at >= (SELECT m FROM mark) + INTERVAL 1 SECOND)
QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY seq DESC) = 1
"""


# ---------------------------------------------------------------------------
# Defect metrics


def found_marks(bugs: DataFrame) -> DataFrame:
    """Valid defects with one row per (bug, release, channel) they were found in, plus channel 'all'."""
    latest = latest_bugs(bugs).filter(is_valid() & (F.col("type") == "defect"))
    tags = F.regexp_extract_all(F.lower(F.coalesce("cf_qa_whiteboard", F.lit(""))), F.lit(r"qa-found-in-([cb]\d+)"), 1)
    marks = F.transform(
        tags,
        lambda t: F.struct(
            F.substring(t, 2, 20).cast("long").alias("release"),
            F.when(F.substring(t, 1, 1) == "c", "nightly").otherwise("beta").alias("channel"),
        ),
    )
    with_all = F.array_distinct(
        F.concat(marks, F.transform(marks, lambda m: F.struct(m["release"].alias("release"), F.lit("all").alias("channel"))))
    )
    return latest.select(
        F.col("id").alias("bug_id"), "severity", "keywords", "creation_time", "cf_last_resolved",
        F.explode(with_all).alias("m"),
    ).select("*", "m.release", "m.channel").drop("m")


def defects_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid defects per release and channel (nightly, beta, all), with severe and regression counts."""
    marks = found_marks(Tables(spark, tables_dir).bugs)
    return marks.groupBy("release", "channel").agg(
        F.count(F.lit(1)).alias("bugs"),
        F.count_if(F.col("severity").isin("S1", "S2")).alias("severe"),
        F.count_if(has_regression()).alias("regressions"),
    )


_MARKS_SQL = f"""
l AS (SELECT * FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
d AS (SELECT * FROM l WHERE type = 'defect' AND (resolution IS NULL OR trim(resolution, {_WS}) = ''
      OR upper(trim(resolution, {_WS})) NOT IN ('WONTFIX', 'INVALID', 'WORKSFORME', 'DUPLICATE', 'MOVED'))),
t AS (SELECT id, severity, keywords, creation_time, cf_last_resolved,
             unnest(regexp_extract_all(lower(coalesce(cf_qa_whiteboard, '')), 'qa-found-in-([cb]\\d+)', 1)) AS tag FROM d),
m0 AS (SELECT DISTINCT id, severity, keywords, creation_time, cf_last_resolved, CAST(substr(tag, 2) AS BIGINT) AS release,
              CASE WHEN substr(tag, 1, 1) = 'c' THEN 'nightly' ELSE 'beta' END AS channel FROM t),
marks AS (SELECT * FROM m0 UNION SELECT id, severity, keywords, creation_time, cf_last_resolved, release, 'all' FROM m0)"""

DEFECTS_BY_RELEASE_SQL = f"""
WITH {_MARKS_SQL}
SELECT release, channel, CAST(count(*) AS BIGINT) AS bugs,
       CAST(count(*) FILTER (WHERE severity IN ('S1', 'S2')) AS BIGINT) AS severe,
       CAST(count(*) FILTER (WHERE coalesce(list_bool_or([lower(k) = 'regression' for k in keywords]), false)) AS BIGINT) AS regressions
FROM marks GROUP BY ALL
"""


def _fix_outcomes(bugs: DataFrame, trains: DataFrame, regressions_only: bool) -> DataFrame:
    found = found_marks(bugs).filter(F.col("channel") == "all")
    if regressions_only:
        found = found.filter(has_regression())
    shipped = trains.filter((F.col("calendar") == "shipped") & F.col("release_date").isNotNull()).groupBy(
        F.col("major").alias("release")
    ).agg(F.min("release_date").alias("release_date"))
    fixes = flag_fix_rows(bugs).filter(F.col("status").isin(FIXED_STATUSES)).select(
        "bug_id", F.col("version").alias("release"), "fixed_at"
    )
    joined = (
        found.select("bug_id", "release")
        .join(F.broadcast(shipped), "release")
        .join(fixes, ["bug_id", "release"], "left")
    )
    fixed = F.col("fixed_at").isNotNull() & (F.to_date("fixed_at") <= F.col("release_date"))
    return joined.groupBy("release", "release_date").agg(
        F.count_distinct("bug_id").alias("found"),
        F.count_distinct(F.when(fixed, F.col("bug_id"))).alias("fixed_by_release"),
    )


def fixed_by_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bugs found in each release fixed by its release day, and those still open."""
    t = Tables(spark, tables_dir)
    out = _fix_outcomes(t.bugs, t.trains, regressions_only=False)
    return out.select("release", "release_date", "found", "fixed_by_release",
                      (F.col("found") - F.col("fixed_by_release")).alias("open"))


_FIX_OUTCOMES_SQL = f"""
WITH {_MARKS_SQL},
shipped AS (SELECT major AS release, min(release_date) AS release_date FROM trains
            WHERE calendar = 'shipped' AND release_date IS NOT NULL GROUP BY 1),
fx AS (SELECT bug_id, version AS release, fixed_at FROM ({_FLAG_FIXES_SQL}) WHERE status IN ('fixed', 'verified')),
j AS (SELECT marks.id, marks.keywords, marks.release, shipped.release_date, fx.fixed_at
      FROM marks JOIN shipped ON marks.release = shipped.release
      LEFT JOIN fx ON fx.bug_id = marks.id AND fx.release = marks.release
      WHERE marks.channel = 'all' __FILTER__)
SELECT release, release_date, count(DISTINCT id) AS found,
       count(DISTINCT CASE WHEN fixed_at IS NOT NULL AND CAST(fixed_at AS DATE) <= release_date THEN id END) AS fixed_by_release
FROM j GROUP BY ALL
"""

FIXED_BY_RELEASE_DATE_SQL = f"""
SELECT release, release_date, found, fixed_by_release, found - fixed_by_release AS open
FROM ({_FIX_OUTCOMES_SQL.replace('__FILTER__', '')})
"""


def regression_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release, regressions fixed by the release day against those deferred."""
    t = Tables(spark, tables_dir)
    out = _fix_outcomes(t.bugs, t.trains, regressions_only=True)
    return out.select("release", "found", "fixed_by_release",
                      (F.col("found") - F.col("fixed_by_release")).alias("deferred"))


REGRESSION_OUTCOMES_SQL = f"""
SELECT release, found, fixed_by_release, found - fixed_by_release AS deferred
FROM ({_FIX_OUTCOMES_SQL.replace('__FILTER__', "AND coalesce(list_bool_or([lower(k) = 'regression' for k in marks.keywords]), false)")})
"""


def time_to_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean workdays (Mon-Fri, no holidays) from report to resolution per release."""
    marks = found_marks(Tables(spark, tables_dir).bugs).filter(F.col("channel") == "all")
    created = F.to_date(iso_utc("creation_time"))
    resolved = F.to_date(iso_utc("cf_last_resolved"))
    timed = marks.filter(created.isNotNull() & resolved.isNotNull() & (resolved >= created)).withColumn(
        "workdays", workdays_between(created, resolved)
    )
    return timed.groupBy("release").agg(
        F.count(F.lit(1)).alias("bugs"),
        F.avg("workdays").alias("mean_workdays"),
        F.avg(F.when(has_regression(), F.col("workdays"))).alias("mean_workdays_regressions"),
    )


TIME_TO_FIX_SQL = f"""
WITH {_MARKS_SQL},
dated AS (SELECT *, CAST(try_strptime(creation_time, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS c,
             CAST(try_strptime(cf_last_resolved, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS r
      FROM marks WHERE channel = 'all'),
w AS (SELECT *, (5 * floor((r - DATE '1900-01-01') / 7) + least((r - DATE '1900-01-01') % 7, 5))
               - (5 * floor((c - DATE '1900-01-01') / 7) + least((c - DATE '1900-01-01') % 7, 5)) AS workdays
      FROM dated WHERE c IS NOT NULL AND r IS NOT NULL AND r >= c)
SELECT release, CAST(count(*) AS BIGINT) AS bugs, avg(workdays) AS mean_workdays,
       avg(CASE WHEN coalesce(list_bool_or([lower(k) = 'regression' for k in keywords]), false) THEN workdays END)
         AS mean_workdays_regressions
FROM w GROUP BY release
"""


def bug_work_by_cycle(spark: SparkSession, tables_dir: str, uplift: str = "qa-uplift-") -> DataFrame:
    """Distinct bugs verified, investigated, triaged and uplifted per cycle, from whiteboard tags."""
    latest = latest_bugs(Tables(spark, tables_dir).bugs)
    tags = F.regexp_extract_all(F.lower(F.coalesce("cf_qa_whiteboard", F.lit(""))), F.lit(r"\[([^\]]*)\]"), 1)
    rows = latest.select(F.col("id").alias("bug_id"), F.explode(tags).alias("tag")).withColumn(
        "cycle", F.nullif(F.regexp_extract("tag", r"(\d+)$", 1), F.lit("")).cast("long")
    ).filter(F.col("cycle").isNotNull())
    kinds = {"verified": "qa-verified", "investigated": "qa-investig", "triaged": "qa-triage", "uplifted": uplift}
    return rows.groupBy("cycle").agg(
        *[F.count_distinct(F.when(F.col("tag").startswith(p), F.col("bug_id"))).alias(k) for k, p in kinds.items()]
    )


BUG_WORK_BY_CYCLE_SQL = """
WITH l AS (SELECT * FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
t AS (SELECT id, unnest(regexp_extract_all(lower(coalesce(cf_qa_whiteboard, '')), '\\[([^\\]]*)\\]', 1)) AS tag FROM l),
c AS (SELECT id, tag, CAST(nullif(regexp_extract(tag, '(\\d+)$', 1), '') AS BIGINT) AS cycle FROM t)
SELECT cycle,
       count(DISTINCT CASE WHEN starts_with(tag, 'qa-verified') THEN id END) AS verified,
       count(DISTINCT CASE WHEN starts_with(tag, 'qa-investig') THEN id END) AS investigated,
       count(DISTINCT CASE WHEN starts_with(tag, 'qa-triage') THEN id END) AS triaged,
       count(DISTINCT CASE WHEN starts_with(tag, 'qa-uplift-') THEN id END) AS uplifted
FROM c WHERE cycle IS NOT NULL GROUP BY cycle
"""


def incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile incidents by platform, by severity and by month (UTC), each in its last reported state.

    One pass with grouping sets gives the three breakdowns; ``dimension``
    names the breakdown and ``value`` its group, null where it is unknown.
    """
    incidents = keep_last(Tables(spark, tables_dir).incidents, "id").select(
        "platform", "severity", F.date_format("ts", "yyyy-MM").alias("month"))
    sets = incidents.groupingSets([["platform"], ["severity"], ["month"]], "platform", "severity", "month").agg(
        F.count(F.lit(1)).alias("incidents"), F.grouping_id().alias("_gid")
    )
    # grouping_id bits: platform 4, severity 2, month 1.
    names = {3: "platform", 5: "severity", 6: "month"}
    dimension = F.coalesce(*[F.when(F.col("_gid") == gid, name) for gid, name in names.items()])
    return sets.select(dimension.alias("dimension"), F.coalesce("platform", "severity", "month").alias("value"), "incidents")


INCIDENT_COUNTS_SQL = """
WITH i AS (SELECT *, strftime(ts, '%Y-%m') AS month FROM incidents
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT 'platform' AS dimension, platform AS value, count(*) AS incidents FROM i GROUP BY platform
UNION ALL SELECT 'severity', severity, count(*) FROM i GROUP BY severity
UNION ALL SELECT 'month', month, count(*) FROM i GROUP BY month
"""


# Age buckets (days open) of the open-bug backlog report, as (label, lower bound) pairs.
AGE_BUCKETS = [("0-7", 0), ("8-30", 8), ("31-90", 31), ("91-365", 91), ("366+", 366)]


def open_bug_age(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open QA-found bugs (current snapshot without a resolution) per product and age bucket.

    Age is whole UTC days from creation to the as_of date; bugs created
    after as_of are left out.
    """
    latest = latest_bugs(Tables(spark, tables_dir).bugs)
    open_bugs = latest.filter(is_qa_found() & (F.coalesce(trim_ws("resolution"), F.lit("")) == ""))
    age = F.datediff(date_lit(as_of), F.to_date(iso_utc("creation_time")))
    bucket = None
    for label, lower in reversed(AGE_BUCKETS):
        bucket = F.when(age >= lower, F.lit(label)) if bucket is None else bucket.when(age >= lower, F.lit(label))
    aged = open_bugs.select("product", age.alias("age"), bucket.alias("age_bucket")).filter(F.col("age") >= 0)
    return aged.groupBy("product", "age_bucket").agg(
        F.count(F.lit(1)).alias("bugs"), F.max("age").cast("long").alias("oldest_days"))


OPEN_BUG_AGE_SQL = f"""
WITH l AS (SELECT * FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
o AS (SELECT product, DATE '2026-01-01' - CAST(try_strptime(creation_time, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS age FROM l
      WHERE coalesce(lower(cf_qa_whiteboard) LIKE '%qa-found-in-%', false)
        AND coalesce(trim(resolution, {_WS}), '') = '')
SELECT product, CASE WHEN age >= 366 THEN '366+' WHEN age >= 91 THEN '91-365' WHEN age >= 31 THEN '31-90'
                     WHEN age >= 8 THEN '8-30' ELSE '0-7' END AS age_bucket,
       CAST(count(*) AS BIGINT) AS bugs, max(age) AS oldest_days
FROM o WHERE age >= 0 GROUP BY ALL
"""


def is_open(resolution: Column | str = "resolution") -> Column:
    """Whether a bug has no resolution yet: null or blank."""
    return F.coalesce(trim_ws(resolution), F.lit("")) == ""


def blocker_progress(bugs: DataFrame) -> DataFrame:
    """Per tracking bug: everything it depends on, directly or through other bugs, resolved and open."""
    latest = latest_bugs(bugs).select("id", "keywords", "depends_on", is_open().alias("open"))
    known = latest.select(F.col("id").alias("node"), "open")
    links = latest.select(F.col("id").alias("from"), F.explode("depends_on").alias("node")).join(known.select("node"), "node")
    tracking = latest.filter(F.array_contains("keywords", "meta")).select(F.col("id").alias("start"))
    reached = reachable(links, tracking).join(known, "node")
    blocks = F.col("node") != F.col("start")
    counts = reached.groupBy(F.col("start").alias("bug_id")).agg(
        F.count_if(blocks).alias("blockers"), F.count_if(blocks & ~F.col("open")).alias("resolved_blockers"),
        F.count_if(blocks & F.col("open")).alias("open_blockers"), F.max("steps").cast("long").alias("depth"))
    return counts.withColumn("progress", F.when(F.col("blockers") > 0, F.col("resolved_blockers") / F.col("blockers")))


def tracking_bug_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each tracking bug is, over all its dependencies; ``depth`` is how many steps away the farthest one is."""
    return blocker_progress(Tables(spark, tables_dir).bugs)


# Paths of up to 30 steps, which is more than the export tables hold.
TRACKING_BUG_PROGRESS_SQL = f"""
WITH RECURSIVE l AS (SELECT * FROM bugs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
e AS (SELECT DISTINCT d.id AS src, d.dst FROM (SELECT id, unnest(depends_on) AS dst FROM l) d JOIN l ON l.id = d.dst),
r AS (SELECT id AS root, id AS node, 0 AS steps FROM l WHERE list_contains(keywords, 'meta')
      UNION SELECT root, dst, steps + 1 FROM r JOIN e ON src = node WHERE steps < 30),
n AS (SELECT root, node, min(steps) AS steps FROM r GROUP BY ALL),
c AS (SELECT root, count(*) FILTER (WHERE node <> root) AS blockers,
             count(*) FILTER (WHERE node <> root AND coalesce(trim(resolution, {_WS}), '') <> '') AS resolved, max(steps) AS depth
      FROM n JOIN l ON l.id = node GROUP BY root)
SELECT root AS bug_id, blockers, resolved AS resolved_blockers, blockers - resolved AS open_blockers,
       CAST(depth AS BIGINT) AS depth, CASE WHEN blockers > 0 THEN resolved / blockers END AS progress
FROM c
"""


def backlog_weeks(bugs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per product and week (Monday 00:00 UTC): QA-found bugs reported, resolved, and open at the week's end.

    Bugs become one entry per product and week they change the backlog in;
    running sums over a calendar without gaps give the balance.
    """
    rows = bug_rows(latest_bugs(bugs)).filter(is_qa_found("qa_whiteboard") & F.col("created_at").isNotNull())
    closed = ~is_open()
    known = rows.filter(~closed | F.col("resolved_at").isNotNull())

    def week(at: Column | str) -> Column:
        return F.to_date(F.date_trunc("week", at))

    def entry(at: Column, **counts: int) -> Column:
        return F.struct(week(at).alias("week"), *[F.lit(counts.get(c, 0)).alias(c) for c in ("reported", "resolved", "balance")])

    left = F.when(closed, F.greatest("created_at", "resolved_at"))
    entries = F.array(entry(F.col("created_at"), reported=1, balance=1),
                      entry(F.when(closed, F.col("resolved_at")), resolved=1), entry(left, balance=-1))
    changes = known.select("product", F.explode(entries).alias("e")).select("product", "e.*").filter("week is not null").groupBy(
        "product", "week").agg(*[F.sum(c).alias(c) for c in ("reported", "resolved", "balance")])
    last = F.date_sub(week(ts_lit(as_of)), 7)
    calendar = known.groupBy("product").agg(F.min(week("created_at")).alias("first")).filter(F.col("first") <= last).select(
        "product", F.explode(F.sequence("first", last, F.expr("interval 7 days"))).alias("week"))
    changes = changes.withColumnRenamed("product", "of")
    joined = calendar.join(changes, F.col("product").eqNullSafe(F.col("of")) & (calendar["week"] == changes["week"]), "left")
    so_far = Window.partitionBy("product").orderBy(calendar["week"])
    return joined.select("product", calendar["week"], *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("reported", "resolved")],
                         F.coalesce(F.sum("balance").over(so_far), F.lit(0)).cast("long").alias("open"))


def bug_backlog_trend(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekly backlog of QA-found bugs per product, from its first bug to the last full week before ``as_of``."""
    return backlog_weeks(Tables(spark, tables_dir).bugs, as_of)


BUG_BACKLOG_TREND_SQL = f"""
WITH n AS ({_NORMALIZED_SQL}),
b AS (SELECT product, created_at, resolved_at, coalesce(trim(resolution, {_WS}), '') <> '' AS closed FROM n
      WHERE coalesce(lower(qa_whiteboard) LIKE '%qa-found-in-%', false) AND created_at IS NOT NULL),
k AS (SELECT product, created_at, CASE WHEN closed THEN resolved_at END AS closed_at FROM b WHERE NOT closed OR resolved_at IS NOT NULL),
w AS (SELECT product, unnest(generate_series(date_trunc('week', min(created_at)), TIMESTAMP '2025-12-22', INTERVAL 7 DAY)) AS week
      FROM k GROUP BY product)
SELECT w.product, CAST(week AS DATE) AS week,
       count(*) FILTER (WHERE created_at >= week AND created_at < week + INTERVAL 7 DAY) AS reported,
       count(*) FILTER (WHERE closed_at >= week AND closed_at < week + INTERVAL 7 DAY) AS resolved,
       count(*) FILTER (WHERE created_at < week + INTERVAL 7 DAY AND (closed_at IS NULL OR closed_at >= week + INTERVAL 7 DAY)) AS open
FROM w JOIN k ON k.product IS NOT DISTINCT FROM w.product GROUP BY w.product, week
"""
