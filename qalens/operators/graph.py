"""Reachability in tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.operators.store import materialize

PLAIN = 8  # steps taken one link at a time before jumps get longer


def _nearest(paths: DataFrame, start: str) -> DataFrame:
    return paths.groupBy(start, "node").agg(F.min("steps").alias("steps"))


def reachable(links: DataFrame, starts: DataFrame) -> DataFrame:
    """``(start, node, steps)``: what each ``start`` reaches over links ``(from, node)``, and in how few steps.

    A start reaches itself in none; cycles and repeated links change nothing.
    At first every round follows one more link from where the last one came
    to, so the work grows with the answer. Where paths go on, jumps over
    twice as many links are made for each further round: a chain of a
    thousand links takes about fifteen rounds.
    """
    jumps = links.select("from", "node").distinct().withColumn("steps", F.lit(1))
    found = materialize(starts.select("start", F.col("start").alias("node"), F.lit(0).alias("steps")).distinct())
    size, number = None, 0
    while True:
        state = found.agg(F.count("*"), F.sum("steps")).first()
        if state == size:
            return found
        size = state
        border = found.where(F.col("steps") == number) if number <= PLAIN else found
        if number > PLAIN:
            longer = jumps.alias("a").join(jumps.alias("b"), F.col("a.node") == F.col("b.from")).select(
                "a.from", "b.node", (F.col("a.steps") + F.col("b.steps")).alias("steps"))
            jumps = materialize(_nearest(jumps.unionByName(longer), "from"))
        further = border.alias("f").join(jumps.alias("j"), F.col("f.node") == F.col("j.from")).select(
            "f.start", "j.node", (F.col("f.steps") + F.col("j.steps")).alias("steps"))
        found = materialize(_nearest(found.unionByName(further), "start"))
        number += 1
