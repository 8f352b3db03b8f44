"""The stored history of issues ends up the same, however their snapshots arrive."""

import random

from pyspark.sql import functions as F

from qalens.plans import reports


def stored(spark, root):
    rows = reports.Warehouse(spark, root).table("issue_history").read()
    return sorted((r.key, str(r.valid_from)[:10], str(r.valid_to)[:10], r.status, r.assignee, r.snapshots) for r in rows.collect())


def land(spark, folder, snapshots):
    """Made-up issue snapshots: (key, day of 2025 or text, status, assignee, seq)."""
    rows = [(k, (d if isinstance(d, str) else f"2025-{1 + d // 28:02d}-{1 + d % 28:02d}T00:00:00.000+0000"), s, a, q)
            for k, d, s, a, q in snapshots]
    flat = spark.createDataFrame(rows, "key string, updated string, status string, email string, seq long")
    fields = F.struct("updated", F.struct(F.col("status").alias("name")).alias("status"),
                      F.struct(F.col("email").alias("emailAddress")).alias("assignee"))
    flat.select("key", fields.alias("fields"), "seq").write.parquet(f"{folder}/work_items.parquet")
    return folder


def model(snapshots):
    counted = {}
    for key, day, status, email, seq in snapshots:
        if not isinstance(day, str) and seq >= counted.get((key, day), (-1,))[0]:
            counted[key, day] = (seq, status, email or "Not Assigned")
    out = []
    for (key, day), (_, status, email) in sorted(counted.items()):
        date = f"2025-{1 + day // 28:02d}-{1 + day % 28:02d}"
        if out and out[-1][0] == key and out[-1][3:5] == [status, email]:
            out[-1][5] += 1
            continue
        if out and out[-1][0] == key:
            out[-1][2] = date
        out.append([key, date, "None", status, email, 1])
    return sorted(map(tuple, out), key=lambda r: r[:2])


def test_late_repeated_and_unreadable_snapshots(spark, scratch):
    rng = random.Random(4)
    snapshots = [(f"QA-{rng.randrange(6)}", rng.randrange(300), rng.choice(["Open", "Done", None]), rng.choice([None, "a@example.test"]), i)
                 for i in range(400)]
    snapshots += [("QA-1", "soon", "Lost", None, 400), ("QA-7", "2025-02-30", "Lost", None, 401)]
    parts = [snapshots[i::3] for i in range(3)]
    folders = [land(spark, f"{scratch}/part{i}", part) for i, part in enumerate(parts)]
    for folder in [folders[2], folders[0], folders[0], folders[1], folders[2]]:
        reports.issue_history(spark, folder, f"{scratch}/warehouse")
    assert stored(spark, f"{scratch}/warehouse") == model(snapshots)


def test_a_late_snapshot_splits_and_joins_periods(spark, scratch):
    first = [("QA-1", 0, "A", None, 0), ("QA-1", 90, "A", None, 1), ("QA-2", 5, "A", None, 2), ("QA-2", 6, "B", None, 3), ("QA-2", 7, "A", None, 4)]
    late = [("QA-1", 50, "B", None, 5), ("QA-2", 6, "A", None, 6)]
    reports.issue_history(spark, land(spark, f"{scratch}/a", first), f"{scratch}/w")
    assert [r[5] for r in stored(spark, f"{scratch}/w")] == [2, 1, 1, 1]
    reports.issue_history(spark, land(spark, f"{scratch}/b", late), f"{scratch}/w")
    assert [(r[0], r[3], r[5]) for r in stored(spark, f"{scratch}/w")] == [("QA-1", "A", 1), ("QA-1", "B", 1), ("QA-1", "A", 1), ("QA-2", "A", 3)]
