"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

import importlib

import pytest

from tests.compare import diff, duck

MODULES = ["testing", "bugs", "work_items", "releases", "repos", "builds", "reviews", "item_history", "refetch"]


def _pairs():
    out = []
    for name in MODULES:
        module = importlib.import_module(f"qalens.plans.{name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                out.append(pytest.param(name, job, attr, id=job))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("module,job,sql", _pairs())
def test_matches_reference_sql(spark, tables, module, job, sql):
    path, con = tables
    mod = importlib.import_module(f"qalens.plans.{module}")
    result = getattr(mod, job)(spark, path)
    problem = diff(result, con, getattr(mod, sql))
    assert problem is None, problem
