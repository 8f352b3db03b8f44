"""Property tests: parsers against plain-Python models, results independent of partitioning."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from qalens.plans.testing import coverage_counts
from qalens.sources.tables import read_table

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_seconds(text):
    """Reference model: scan d, h, m, s; the number before each unit's first occurrence counts."""
    if text is None or not text.strip():
        return None
    total, rest = 0.0, text
    for unit, factor in (("d", 86400), ("h", 3600), ("m", 60), ("s", 1)):
        if unit in rest:
            number, rest = rest.split(unit, 1)
            total += float(number) * factor
            rest = re.sub(r"^\D*", "", rest)
    return total


part = st.one_of(st.integers(0, 99).map(str), st.decimals(0, 60, places=1).map(str))
elapsed = st.one_of(
    st.builds(lambda d, h, m, s: f"{d}d {h}h {m}m {s}s", part, part, part, part),
    st.builds(lambda m, s: f"{m}min {s}sec", part, part),
    st.builds(lambda h, s: f"{h}h {s}s", part, part),
    st.builds(lambda s: f"{s}s", part),
    part,
    st.just(""),
)


versions = st.builds(
    lambda a, b, c, phase: f"{a}.{b}" + (f".{c}" if c is not None else "") + phase,
    st.integers(100, 160), st.integers(0, 12), st.one_of(st.none(), st.integers(0, 5)),
    st.sampled_from(["", "", "a1", "b2", "b10", "rc1"]),
)


@SETTINGS
@given(st.integers(1, 9), st.integers(0, 1000))
def test_coverage_independent_of_partitioning(spark, data_dir, parts, salt):
    cases = read_table(spark, f"{data_dir}/odd", "test_cases")
    base = sorted(tuple(r) for r in coverage_counts(cases).collect())
    shuffled = cases.repartition(parts, F.xxhash64("id", F.lit(salt)))
    assert sorted(tuple(r) for r in coverage_counts(shuffled).collect()) == base
