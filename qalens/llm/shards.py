"""Splitting documents into shards of nearly equal bytes with one exchange.

The order is that of a text's hash, so copies of one text lie side by side.
Boundaries come from a histogram sort: exact bytes below candidate keys are
counted over all partitions and the candidates refined until each shard is
close enough to its share. Then every document moves once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalens.llm.frames import digits, packed
from qalens.llm.histogram import find_cuts
from qalens.operators.store import materialize

ROW_BYTES = 8
SLOT_GROUP = 20_000  # rows that one task numbers at a time


def shard_documents(docs: DataFrame, shards: int = 24, *, tolerance: float = 0.02, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Add ``size`` (bytes of the text plus eight), ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Each boundary is off by at most ``tolerance`` of a shard, or by half a
    document where documents are larger than that. Copies of a text share a
    shard unless a boundary has to cut through their group. A null text
    counts as an empty one; rows that agree in id and text stay together.
    Columns of the input named like an added one are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        packed(docs, "size", "shard", "slot"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.concat(digits(F.xxhash64(text)), digits(F.xxhash64(F.col(id_col)))).alias("key"),
    )
    keys = materialize(keyed.select(F.lit(0).alias("part"), "key", F.col("size").alias("weight")))
    rows, total = keys.agg(F.count("*"), F.coalesce(F.sum("weight"), F.lit(0))).first()
    share = total / shards
    cuts = [c.key for c in find_cuts(keys, [(0, share * i, share * tolerance) for i in range(1, shards)], 32)]
    borders = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<string>")

    groups = max(64, math.ceil(rows / shards / SLOT_GROUP))
    shard = F.size(F.filter(borders, lambda border: border <= F.col("key"))).alias("shard")
    group = F.pmod(F.xxhash64(F.lit(1), F.substring("key", 17, 16)), F.lit(groups)).alias("group")
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keys.select(shard, group).groupBy("shard", "group").count()
               .select("shard", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    place = Window.partitionBy("shard", "group").orderBy("key")
    return (
        keyed.select("row", "size", "key", shard, group)
        .withColumn("place", F.row_number().over(place) - 1)
        .join(offsets, ["shard", "group"])
        .select("row.*", "size", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"))
    )
