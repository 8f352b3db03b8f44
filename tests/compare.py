"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "test_cases", "test_plans", "test_results", "milestones", "work_items", "worklogs", "bugs",
    "sessions", "crash_events", "trains", "builds", "repo_issues", "users", "incidents",
    "ci_tasks",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _sortable(x):
    if isinstance(x, float):
        return round(x, 4)
    if isinstance(x, tuple):
        return tuple(_sortable(y) for y in x)
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def same_rows(a, b) -> bool:
    """Equal as multisets, floats within a relative 1e-9."""
    if len(a) != len(b):
        return False
    if all(_close(x, y) for x, y in zip(a, b)):
        return True
    rest = list(b)
    for row in a:
        for i, other in enumerate(rest):
            if _close(row, other):
                del rest[i]
                break
        else:
            return False
    return True


def diff(spark_df, con, sql, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols = spark_df.columns
    a = rows_of_spark(spark_df)
    b = rows_of_duck(con, sql, cols)
    if same_rows(a, b):
        return None
    only_a = [r for r in a if not any(_close(r, x) for x in b)][:limit]
    only_b = [r for r in b if not any(_close(r, x) for x in a)][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
