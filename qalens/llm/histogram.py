"""Cut points in a weighted key order, found by refining histograms.

Rows carry a fixed-width hexadecimal key and a weight. To find the key below
which a wanted weight lies, the exact weights below evenly spaced candidate
keys are summed over all partitions, then the candidates are refined inside
the one interval that still holds the cut, until the cut is close enough.
Only one row per cut reaches the driver each time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP = 3  # hexadecimal digits added each time: 4096 candidates inside every open interval


class Cut(NamedTuple):
    """Rows with a smaller key than ``key`` weigh ``weight`` together."""

    key: str
    weight: int


def find_cuts(keys: DataFrame, wanted: Sequence[tuple[int, float, float]], width: int, *,
              may_exceed: bool = True) -> list[Cut]:
    """For each ``(part, weight, tolerance)`` the cut whose rows weigh about that much.

    ``keys`` has the columns ``part`` int, ``key`` string of ``width`` digits
    and ``weight`` long. A cut is off by at most its tolerance, or else it is
    the best one between two neighbouring keys. Without ``may_exceed`` no cut
    weighs more than wanted.
    """
    spark = keys.sparkSession
    result = [Cut("", 0)] * len(wanted)
    unsettled = dict.fromkeys(range(len(wanted)), Cut("", 0))  # the interval that holds the cut, and what lies below
    size = 0
    while unsettled:
        known, size = size, min(width, size + STEP)
        intervals = F.broadcast(spark.createDataFrame(
            [(i, wanted[i][0], low.key, int(low.weight), float(wanted[i][1])) for i, low in unsettled.items()],
            "cut int, part int, outer string, below long, target double"))
        running = Window.partitionBy("part", "outer").orderBy("inner").rowsBetween(Window.unboundedPreceding, 0)
        rows = (
            keys.withColumn("outer", F.substring("key", 1, known))
            .join(F.broadcast(intervals.select("part", "outer").distinct()), ["part", "outer"], "left_semi")
            .groupBy("part", "outer", F.substring("key", 1, size).alias("inner"))
            .agg(F.sum("weight").alias("weight"))
            .withColumn("upto", F.sum("weight").over(running))
            .join(intervals, ["part", "outer"])
            .groupBy("cut")
            .agg(F.min(F.when(F.col("below") + F.col("upto") > F.col("target"),
                              F.struct("inner", F.col("below") + F.col("upto") - F.col("weight"),
                                       F.col("below") + F.col("upto")))).alias("held"),
                 F.max(F.col("below") + F.col("upto")).alias("all"))
            .collect()
        )
        found = {row["cut"]: row for row in rows}
        for i, low in list(unsettled.items()):
            target, tolerance = wanted[i][1:]
            row = found.get(i)
            if row is None or row["held"] is None:  # no more weight than wanted
                result[i] = Cut(low.key + "g", row["all"] if row else low.weight)
                del unsettled[i]
                continue
            inner, below, upto = row["held"]
            exceed = may_exceed and upto - target < target - below
            if min(target - below, upto - target if may_exceed else tolerance + 1) <= tolerance or size == width:
                result[i] = Cut(inner + "g", upto) if exceed else Cut(inner, below)  # "g" follows every digit
                del unsettled[i]
            else:
                unsettled[i] = Cut(inner, below)
    return result
