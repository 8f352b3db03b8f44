"""Row numbering inside groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.operators.dedup import _cols


def number_rows(df: DataFrame, keys, step: Column, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Number rows 1, 2, ... per key in ``order`` without sending a whole key to one task.

    ``step`` is a number that never falls along ``order``, such as the days
    back from now where the newest rows come first. Rows are numbered within
    one step of a key, and the rows of all its lower steps are added. The
    largest unit of work is one step of one key. ``order`` must be a total
    order; a null step comes last.
    """
    keys = _cols(keys)
    stepped = df.withColumn("_step", F.coalesce(step.cast("long"), F.lit(2**63 - 1)))
    before = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    lower = stepped.groupBy(*keys, "_step").agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_step").alias("_same"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_lower"))
    within = F.row_number().over(Window.partitionBy(*keys, "_step").orderBy(*order))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("_step") == F.col("_same")]
    return (stepped.withColumn("_within", within).join(lower, same)
            .withColumn(col, (F.col("_lower") + F.col("_within")).cast("int")).select(*df.columns, col))
