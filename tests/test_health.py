"""Test health, arrival-order history, incremental folding and distributed numbering."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from qalens.operators.ranking import number_rows
from qalens.plans.common import Tables
from qalens.plans.health_state import HealthStore, health_from_state, merge_states, partial_state
from qalens.plans.testing import arrival_history, executions_from, health_from_executions

EX = "result_id long, case_id long, title string, status_id long, seconds double, executed_at timestamp, seq long"


def t(h):
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)


def test_health_example(spark):
    ex = spark.createDataFrame([(1, 7, "c", 1, 10.0, t(1), 1), (2, 7, "c", 2, 99.0, t(2), 2),
                                (3, 7, "c", 5, 20.0, t(3), 3)], EX)
    row = health_from_executions(ex).first()
    assert (row.executions, row.mean_seconds, row.pass_rate, row.last_status) == (2, 15.0, 0.5, 5)
    assert (row.status_history_1, row.status_history_2, row.status_history_3) == (2, 1, None)


def test_health_without_scored_results(spark):
    ex = spark.createDataFrame([(1, 7, "c", 2, 10.0, t(1), 1), (2, 7, "c", None, 5.0, t(2), 2)], EX)
    row = health_from_executions(ex).first()
    assert (row.executions, row.mean_seconds, row.pass_rate, row.last_status) == (0, None, None, None)


def test_arrival_example(spark):
    ex = spark.createDataFrame([(1, 7, "c", 1, 1.0, t(3), 1), (2, 7, "c", 5, 1.0, t(2), 2),
                                (3, 7, "c", 4, 1.0, t(1), 3)], EX)
    row = arrival_history(ex).first()
    assert (row.latest_status, row.history_1, row.history_2, row.history_3) == (1, 4, 5, None)


def _sequential_history(events):
    holder, pushes = None, []
    for seq, ts, status in sorted(events):
        if holder is None:
            holder = (ts, seq, status)
        elif ts > holder[0]:
            pushes.append(holder[2])
            holder = (ts, seq, status)
        else:
            pushes.append(status)
    hist = list(reversed(pushes))[:4]
    return holder[2], hist + [None] * (4 - len(hist))


def test_arrival_matches_sequential_model(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    seq = 0
    for case in range(60):
        events = []
        for _ in range(rng.randint(1, 12)):
            seq += 1
            events.append((seq, t(rng.randint(0, 6)), rng.choice([1, 2, 4, 5])))
        for s, ts, st in events:
            rows.append((s, case, "c", st, 1.0, ts, s))
        expected[case] = _sequential_history(events)
    got = {r.case_id: (r.latest_status, [r.history_1, r.history_2, r.history_3, r.history_4])
           for r in arrival_history(spark.createDataFrame(rows, EX)).collect()}
    assert got == expected


def test_folding_any_split_equals_batch(spark):
    rng = random.Random(9)
    rows = [(i, rng.randint(1, 8), f"t{i}", rng.choice([1, 1, 2, 3, 4, 5, None]), float(rng.randint(1, 50)),
             t(rng.randint(0, 40)), i) for i in range(300)]
    ex = spark.createDataFrame(rows, EX)
    expected = sorted(tuple(r) for r in health_from_executions(ex).collect())
    state = partial_state(ex.limit(0))
    for lo, hi in ((0, 50), (50, 190), (190, 300)):
        state = merge_states(state.unionByName(partial_state(ex.filter((F.col("seq") >= lo) & (F.col("seq") < hi)))))
    got = sorted(tuple(r) for r in health_from_state(state).collect())
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:3] == b[:3] and a[5:] == b[5:]
        assert (a[3] is None and b[3] is None) or abs(a[3] - b[3]) < 1e-9
        assert (a[4] is None and b[4] is None) or abs(a[4] - b[4]) < 1e-9


def test_number_rows_of_one_large_key(spark):
    n = 200_000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 < 9, "hot").when(F.col("id") % 20 == 9, "small").alias("key"), "id",
        F.when(F.col("id") % 97 > 0, F.pmod(F.xxhash64("id"), F.lit(5000))).alias("v"), F.repeat(F.lit("x"), 50).alias("other"))
    order = [F.col("v").desc(), F.col("id").desc()]
    got = number_rows(df, "key", -F.floor(F.col("v") / 100), order, "pos")
    assert got.columns == ["key", "id", "v", "other", "pos"]
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    assert got.count() == n
    assert got.select("id", "pos").exceptAll(want.select("id", "pos")).isEmpty()


def test_refolding_and_repeated_results_count_once(spark, data_dir, scratch):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    results, mid = tables.test_results, tables.test_results.agg(F.percentile_approx("seq", 0.5)).first()[0]
    store = HealthStore(spark, f"{scratch}/h")
    assert store.read_health().collect() == []
    for batch, part in ((0, F.col("seq") < mid - 50), (0, F.col("seq") < mid), (1, F.col("seq") > mid - 100), (2, F.lit(True)), (3, F.lit(False))):
        store.fold(results.filter(part), tables.test_plans, tables.test_cases, batch)
    got = sorted(tuple(r) for r in store.read_health().collect())
    want = sorted(tuple(r) for r in health_from_executions(executions_from(tables.test_plans, results, tables.test_cases)).collect())
    assert [g[:3] + g[5:] for g in got] == [w[:3] + w[5:] for w in want]
    assert all(abs((g[3] or 0) - (w[3] or 0)) < 1e-6 and abs((g[4] or 0) - (w[4] or 0)) < 1e-9 for g, w in zip(got, want))
