"""What the next fetch has to get again: broken or absent pages, and records that others name but no export holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.operators.store import materialize
from qalens.plans.common import Tables
from qalens.sources.pages import last_pages

BLOCK = 10_000  # page numbers listed by one row at a time


def pages_to_fetch(pages: DataFrame) -> DataFrame:
    """``(fetch_id, page_no)`` of pages that came malformed or never came.

    The pages of a scan run from 1 to the highest that landed. If that one
    is sound but does not end the scan, the next one is due as well.
    """
    landed = materialize(last_pages(pages).select("fetch_id", "page_no", F.col("items").isNull().alias("broken"), "ends"))
    scans = landed.groupBy("fetch_id").agg(
        F.max("page_no").alias("last"), F.max_by(F.expr("not broken and not ends"), "page_no").alias("goes_on"))
    blocks = scans.where("last > 0").select(
        "fetch_id", "last", F.explode(F.expr(f"sequence(0, (last - 1) div {BLOCK})")).alias("block"))
    numbers = blocks.select("fetch_id", F.explode(F.expr(
        f"sequence(block * {BLOCK} + 1, least(last, (block + 1) * {BLOCK}))")).alias("page_no"))
    absent = numbers.join(landed, ["fetch_id", "page_no"], "left_anti")
    due = scans.where("goes_on").select("fetch_id", (F.col("last") + 1).alias("page_no"))
    return landed.where("broken").select("fetch_id", "page_no").unionByName(absent).unionByName(due)


def missing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(kind, key, needed_by)``: runs, cases, issues and bugs that some record names and no export holds.

    ``needed_by`` counts the records that name the key. Old snapshots count
    too, on both sides.
    """
    t = Tables(spark, tables_dir)

    def named(kind: str, rows: DataFrame, key, source: str, record: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), key.cast("string").alias("key"),
                           F.lit(source).alias("source"), F.col(record).cast("string").alias("record"))

    def held(kind: str, rows: DataFrame, key) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), key.cast("string").alias("key"))

    needs = reduce(DataFrame.unionByName, [
        named("run", t.test_results, F.col("run_id"), "results", "id"),
        named("case", t.test_results, F.col("case_id"), "results", "id"),
        named("issue", t.worklogs, F.col("issue_key"), "worklogs", "id"),
        named("issue", t.work_items, F.col("fields.parent.key"), "issues", "key"),
        named("bug", t.bugs.select("id", F.explode("depends_on").alias("other")), F.col("other"), "bugs", "id"),
    ])
    runs = t.test_plans.select(F.explode("entries").alias("entry")).select(F.explode("entry.runs").alias("run"))
    present = reduce(DataFrame.unionByName, [
        held("run", runs, F.col("run.id")), held("case", t.test_cases, F.col("id")),
        held("issue", t.work_items, F.col("key")), held("bug", t.bugs, F.col("id")),
    ])
    lacking = needs.where("key != ''").join(present, ["kind", "key"], "left_anti")
    return lacking.groupBy("kind", "key").agg(F.count_distinct("source", "record").alias("needed_by"))


MISSING_RECORDS_SQL = """
WITH needs AS (
  SELECT 'run' AS kind, CAST(run_id AS VARCHAR) AS key, 'result ' || id AS record FROM test_results
  UNION ALL SELECT 'case', CAST(case_id AS VARCHAR), 'result ' || id FROM test_results
  UNION ALL SELECT 'issue', issue_key, 'worklog ' || id FROM worklogs
  UNION ALL SELECT 'issue', fields.parent.key, 'issue ' || key FROM work_items
  UNION ALL SELECT 'bug', CAST(unnest(depends_on) AS VARCHAR), 'bug ' || id FROM bugs
),
runs AS (SELECT unnest(e.runs) AS r FROM (SELECT unnest(entries) AS e FROM test_plans)),
present AS (
  SELECT 'run' AS kind, CAST(r.id AS VARCHAR) AS key FROM runs
  UNION SELECT 'case', CAST(id AS VARCHAR) FROM test_cases
  UNION SELECT 'issue', key FROM work_items
  UNION SELECT 'bug', CAST(id AS VARCHAR) FROM bugs
)
SELECT kind, key, count(DISTINCT record) AS needed_by FROM needs ANTI JOIN present USING (kind, key)
WHERE key <> '' GROUP BY kind, key
"""


def refetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything to fetch again; a page's key is ``fetch/page``, and nothing counts who needs it."""
    pages = pages_to_fetch(Tables(spark, tables_dir).api_pages)
    return pages.select(F.lit("page").alias("kind"), F.concat_ws("/", "fetch_id", "page_no").alias("key"),
                        F.lit(None).cast("long").alias("needed_by")).unionByName(missing_records(spark, tables_dir))
