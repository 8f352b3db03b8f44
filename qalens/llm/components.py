"""Connected components of a table of links, by alternating star contraction.

Every round hangs the neighbours of each node on the smallest node known
there. Links shrink to stars around the smallest node of their component
within a few rounds; a node with very many links only costs a partial
aggregation and a join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.operators.store import materialize


def _hang(sides: DataFrame) -> DataFrame:
    """``(a, b)`` with ``b`` below or above ``a``: all of ``a``'s neighbours and their smallest node."""
    smallest = sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("top"))
    return sides.join(smallest, "a")


def _contract(links: DataFrame) -> DataFrame:
    """One round: larger neighbours first, then each node with its smaller ones."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (_hang(both).where("b > a and b != top").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct())
    small = _hang(large)
    return (small.select(F.col("b").alias("a"), F.col("top").alias("b"))
            .unionAll(small.select("a", F.col("top").alias("b")))
            .where("a != b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node."""
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        links = materialize(_contract(links))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select("b", "b").distinct())
