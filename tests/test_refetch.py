"""What has to be fetched again: pages of broken scans, and records that only others name."""

import json

import duckdb

from qalens.plans import refetch
from qalens.sources.tables import DDL
from tests.compare import diff

TABLES = ["test_results", "test_plans", "test_cases", "worklogs", "work_items", "bugs"]


def wanted(spark, rows):
    """Made-up responses: (fetch, page, status, body)."""
    pages = spark.createDataFrame([(f, p, "token", "issues", s, None, b if isinstance(b, str) else json.dumps(b), i)
                                   for i, (f, p, s, b) in enumerate(rows)], DDL["api_pages"])
    return sorted(tuple(r) for r in refetch.pages_to_fetch(pages).collect())


def test_pages(spark, monkeypatch):
    monkeypatch.setattr(refetch, "BLOCK", 3)
    more, end = {"issues": [{}], "nextPageToken": "t"}, {"issues": [{}]}
    assert wanted(spark, [
        (1, 1, 200, more), (1, 2, 200, end),                       # complete
        (2, 1, 200, more), (2, 2, 500, end),                       # the last page failed, so none is known to follow
        (3, 9, 200, more), (3, 2, 200, more),                      # gaps, and more to come
        (4, 1, 500, more), (4, 1, 200, more), (4, 2, 200, '{"is'),  # made good; cut off
        (5, 4, 200, end), (5, 4, 200, end),                        # a repeated delivery
    ]) == [(2, 2), (3, 1), *[(3, n) for n in range(3, 9)], (3, 10), (4, 2), (5, 1), (5, 2), (5, 3)]
    assert wanted(spark, []) == []


def test_the_whole_list_has_each_key_once(spark, data_dir):
    rows = refetch.refetch_list(spark, f"{data_dir}/odd")
    assert rows.columns == ["kind", "key", "needed_by"]
    assert rows.count() == rows.select("kind", "key").distinct().count()
    assert rows.where("(kind = 'page') != (needed_by is null)").isEmpty()


def test_records_that_exports_lack(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    kept = {"test_plans": "id % 2 = 0", "test_cases": "id % 3 = 0", "work_items": "crc32(key) % 2 = 0", "bugs": "id % 2 = 0"}
    for name in TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").where(kept.get(name, "true")).write.parquet(f"{scratch}/{name}.parquet")
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scratch}/{name}.parquet/*.parquet')")
    rows = refetch.missing_records(spark, scratch)
    assert {r.kind for r in rows.select("kind").distinct().collect()} == {"run", "case", "issue", "bug"}
    problem = diff(rows, con, refetch.MISSING_RECORDS_SQL)
    assert problem is None, problem
