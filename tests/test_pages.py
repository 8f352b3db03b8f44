"""Landed response pages: every envelope shape, the audit of scans, and the case export."""

import json

import pytest

from qalens.operators.store import EmptyBatchError, VersionedTable
from qalens.plans import reports
from qalens.sources.pages import audit, cases_from, quarantined, read_pages
from qalens.sources.tables import DDL

ITEM = "key string, summary string"


def landed(spark, rows):
    """Made-up responses: (fetch, page, paging, items_key, status, next link, body)."""
    return spark.createDataFrame(
        [(*r[:6], r[6] if r[6] is None or isinstance(r[6], str) else json.dumps(r[6]), i) for i, r in enumerate(rows)],
        DDL["api_pages"])


def ends(spark, *rows):
    return {r.fetch_id: (r.pages, r.records, r.malformed_pages, r.last_page_ends_scan)
            for r in audit(landed(spark, rows)).collect()}


def test_records_out_of_every_envelope(spark):
    # Made-up response pages for the test, including an error envelope and deliberately broken JSON.
    pages = spark.createDataFrame([(f, p, b if isinstance(b, str) else json.dumps(b)) for f, p, b in [
        (1, 0, {"issues": [{"key": "A-1"}, {"key": "A-2"}]}),
        (3, 0, {"issues": "not a list"}),
        (4, 0, [{"key": "B-1"}, {"key": "B-2", "summary": "s"}]),
        (5, 0, {"key": "C-1", "summary": "one object"}),
        (6, 0, {"errorMessages": ["denied"]}),
        (7, 0, "{not json"),
    ]], "fetch_id long, page_no int, body string")
    got = [(r.fetch_id, r.position, r.key) for r in read_pages(pages, "issues", ITEM).orderBy("seq").collect()]
    assert got == [(1, 0, "A-1"), (1, 1, "A-2"), (4, 0, "B-1"), (4, 1, "B-2"), (5, 0, "C-1")]


def test_each_way_to_end_a_scan(spark):
    got = ends(
        spark,
        (1, 1, "short_page", "cases", 200, None, {"limit": 2, "cases": [{}, {}]}),
        (2, 1, "short_page", "cases", 200, None, {"limit": 2, "cases": [{}]}),
        (3, 1, "token", "issues", 200, None, {"issues": [{}], "nextPageToken": "t", "isLast": False}),
        (4, 1, "token", "issues", 200, None, {"issues": [{}]}),
        (5, 1, "total", "worklogs", 200, None, {"worklogs": [{}], "startAt": 0, "total": 2}),
        (5, 2, "total", "worklogs", 200, None, {"worklogs": [{}], "startAt": 1, "total": 2}),
        (6, 1, "cursor", "data", 200, None, {"data": [], "paging": {"next": "c"}}),
        (7, 1, "cursor", "data", 200, None, {"data": [], "paging": {}}),
        (8, 1, "link", None, 200, "https://example.test/2", [{}]),
        (8, 2, "link", None, 200, None, [{}]),
    )
    assert {k for k, v in got.items() if v[3]} == {2, 4, 5, 7, 8}
    assert got[5] == (2, 2, 0, True)


def test_failed_and_broken_last_pages_never_end_a_scan(spark):
    first = ("token", "issues", 200, None, {"issues": [{}], "nextPageToken": "t"})
    got = ends(
        spark,
        (1, 1, *first), (1, 2, "token", "issues", 429, None, {"errorMessages": ["rate limited"]}),
        (2, 1, *first), (2, 2, "token", "issues", 200, None, {"errorMessages": ["rate limited"]}),
        (3, 1, *first), (3, 2, "token", "issues", 200, None, '{"issues": [{}'),
        (4, 1, *first), (4, 2, "token", "issues", 503, None, None), (4, 2, "token", "issues", 200, None, {"issues": []}),
    )
    assert {k: v[2:] for k, v in got.items()} == {1: (1, False), 2: (1, False), 3: (1, False), 4: (0, True)}


def test_case_export_keeps_the_newest_typed_copy_of_complete_fetches(spark):
    old = {"id": 1, "title": "old"}
    new = {"id": 1, "title": "new", "suite_id": "7", "custom_sub_test_suites": [3, 4], "updated_on": 5,
           "labels": ["a", {"title": "b"}, {"title": None, "name": "c"}, 9]}
    pages = landed(spark, [
        (1, 1, "short_page", "cases", 200, None, {"limit": 2, "cases": [old, {"id": 2, "labels": []}]}),
        (1, 2, "short_page", "cases", 200, None, {"limit": 2, "cases": [{"title": "no id"}]}),
        (2, 1, "short_page", "cases", 200, None, {"limit": 9, "cases": [new, 3]}),
        (3, 1, "short_page", "cases", 200, None, {"limit": 1, "cases": [{"id": 4}]}),  # cut off after a full page
        (4, 2, "short_page", "cases", 200, None, {"limit": 9, "cases": [{"id": 5}]}),  # its first page never came
    ])
    got = {r.id: r for r in cases_from(pages).collect()}
    assert set(got) == {1, 2}
    assert (got[1].title, got[1].suite_id, got[1].updated_on, got[1].custom_sub_test_suites) == ("new", None, 5, [3, 4])
    assert got[1].labels == ["a", "b", "c", None]
    assert got[2].labels == [] and got[2].title is None
    assert sorted((r.fetch_id, r.reason) for r in quarantined(pages).collect()) == [
        (1, "item without an id"), (2, "item without an id")]


def test_stored_case_export_survives_a_run_without_complete_fetches(spark, scratch):
    def land(name, rows):
        landed(spark, rows).write.parquet(f"{scratch}/{name}/api_pages.parquet")
        return f"{scratch}/{name}"

    good = land("good", [(1, 1, "short_page", "cases", 200, None, {"limit": 9, "cases": [{"id": 1}]})])
    bad = land("bad", [(1, 1, "short_page", "cases", 503, None, None)])
    reports.case_export(spark, good, f"{scratch}/w")
    with pytest.raises(EmptyBatchError):
        reports.case_export(spark, bad, f"{scratch}/w")
    assert [r.id for r in VersionedTable(spark, f"{scratch}/w/tables/case_export").read().collect()] == [1]
    assert [r.reason for r in VersionedTable(spark, f"{scratch}/w/tables/case_export_quarantine").read().collect()] == ["malformed page"]
