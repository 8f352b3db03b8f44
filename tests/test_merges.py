"""Merges and table storage on small hand-made tables."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from qalens.operators.store import EmptyBatchError, VersionedTable, append_snapshot, export_csv, publish_jdbc

T = dt.datetime
DDL = "k long, v string, cur timestamp"


def rows(df, cols=("k", "v", "cur")):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _sequential(snapshots):
    table = {}
    for k, v, cur, _ in sorted(snapshots, key=lambda r: r[3]):
        if k not in table:
            table[k] = (k, v, cur)
        elif cur is not None and (table[k][2] is None or table[k][2] < cur):
            table[k] = (k, v, cur)
    return sorted(table.values())


def test_versioned_table_switches_after_write(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read() is None
    table.write(spark.createDataFrame([(1, "a", None)], DDL))
    table.write(table.read().withColumn("v", F.lit("b")))
    assert table.current_version() == 1
    assert rows(table.read()) == [(1, "b", None)]
    with pytest.raises(EmptyBatchError):
        table.write(spark.createDataFrame([], DDL), require_rows=True)
    assert rows(table.read()) == [(1, "b", None)] and table.current_version() == 1


def test_snapshot_rerun_replaces_date(spark, scratch):
    path = f"{scratch}/snap"
    day1 = spark.createDataFrame([(dt.date(2026, 1, 1), 1), (dt.date(2026, 1, 1), 2)], "snapshot_date date, n long")
    append_snapshot(day1, path)
    append_snapshot(spark.createDataFrame([(dt.date(2026, 1, 2), 5)], "snapshot_date date, n long"), path)
    append_snapshot(spark.createDataFrame([(dt.date(2026, 1, 1), 9)], "snapshot_date date, n long"), path)
    got = sorted((str(r[0]), r[1]) for r in spark.read.parquet(path).select("snapshot_date", "n").collect())
    assert got == [("2026-01-01", 9), ("2026-01-02", 5)]


def test_csv_export(spark, scratch):
    df = spark.createDataFrame([("p1", 'say "hi"', 1.5), ("p2", "x", -1.0)], "project string, raw string, pct double")
    export_csv(df, f"{scratch}/by", by=["project"])
    back = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/by")
    assert sorted((r["project"], r["raw"]) for r in back.collect()) == [("p1", 'say "hi"'), ("p2", "x")]
    export_csv(df.limit(0), f"{scratch}/empty", by=["project"])
    files = [f for f in os.listdir(f"{scratch}/empty") if f.endswith(".csv")]
    assert files and open(f"{scratch}/empty/{files[0]}").read().startswith("project,raw,pct")


def test_publish_jdbc_strips_and_nulls_nan(spark):
    url = "jdbc:derby:memory:qalens_test;create=true"
    df = spark.createDataFrame([("a 💥", float("nan")), ("b", 1.0)], "title string, rate double")
    publish_jdbc(df, url, "ISSUES", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = spark.read.jdbc(url, "ISSUES", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert sorted((r[0], r[1]) for r in back.collect()) == [("a ", None), ("b", 1.0)]


def test_report_round_trip(spark, scratch):
    from qalens.operators.store import replace_table
    from qalens.sources.reports import read_report_csv, scan_report_table

    df = spark.createDataFrame([("p1", 'line one\nline "two"', 99.5), ("p2", "x", -1.0)],
                               "project string, title string, pct double")
    replace_table(spark, df, f"{scratch}/table")
    assert scan_report_table(spark, f"{scratch}/table", "pct > 0").count() == 1
    export_csv(df, f"{scratch}/csv")
    back = read_report_csv(spark, f"{scratch}/csv", "project string, title string, pct double")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_flatten_issues_absent_paths(spark):
    from qalens.plans.work_items import flatten_issues

    df = spark.createDataFrame([("K-1", ("s", None, ["a", "b"], 2.7, "2025-03-01T23:30:00.000-0800"))],
                               "key string, fields struct<summary:string, assignee:struct<emailAddress:string>, "
                               "labels:array<string>, story_points:double, created:string>")
    row = flatten_issues(df, {"key": "key", "summary": "fields.summary", "assignee": "fields.assignee.emailAddress",
                              "labels": "fields.labels", "story_points": "fields.story_points",
                              "created_at": "fields.created", "team": "fields.eng_team.value"}).first()
    assert row["assignee"] == "Not Assigned" and row["labels"] == "a,b" and row["story_points"] == 2
    assert row["team"] is None and row["created_at"] == dt.datetime(2025, 3, 2, 7, 30)


def test_uncommitted_version_is_ignored(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.write(spark.createDataFrame([(1, "a", None)], DDL))
    # A writer that died after writing its folder but before committing leaves an orphan.
    spark.createDataFrame([(9, "orphan", None)], DDL).write.parquet(table.version_path(table.next_version()))
    assert rows(table.read()) == [(1, "a", None)]
    version = table.write(spark.createDataFrame([(2, "b", None)], DDL))
    assert version == 2 and rows(table.read()) == [(2, "b", None)]


def test_refused_renames_are_errors():
    from qalens.operators.store import rename

    class Refusing:
        def rename(self, source, target):
            return False

    with pytest.raises(OSError):
        rename(Refusing(), "a", "b")


def test_empty_rerun_empties_its_date(spark, scratch):
    path, kind = f"{scratch}/dated", "snapshot_date date, n long"
    for day in (1, 2):
        append_snapshot(spark.createDataFrame([(dt.date(2026, 1, day), day)], kind), path, f"2026-01-0{day}")
    append_snapshot(spark.createDataFrame([], kind), path, "2026-01-01")
    assert [r.n for r in spark.read.parquet(path).collect()] == [2]
