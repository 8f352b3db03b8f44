"""Groups of near copies: an exact Jaccard join over word shingles.

The join treats small and large sets differently. A small set lists all its
subsets of the sizes that a partner must share with it; sets with a common
subset are linked without looking further. A large set scans the inverted
lists of its rarest shingles, one of which every partner must have. The
border between the two is the size at which they cost the same.

Large groups never turn into all their pairs. Equal sets are one node. In
each inverted list every set is first compared with one hub, the set most
like the others. Only sets that this leaves in different groups are compared
with each other, and exact lower bounds on their difference sort out most of
these pairs before any set is read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalens.llm.components import components
from qalens.llm.frames import shared_if_few, small_batches
from qalens.llm.shingles import LARGE, SKETCH, SLOTS, WIDE_SKETCH, node_of, rarest, shingle_set, sketch, slots_of, subset_keys
from qalens.llm.words import texts_of
from qalens.operators.store import materialize

LARGEST_SMALL = 48  # sets beyond this size always count as large
SCAN_COST = 8  # what one shingle of a large set costs, in subsets of a small one
SKETCH_WORDS = SKETCH // 64
SHORT_WORDS = 4  # of the sketches that inverted lists carry


def _shared(size: int, percent: int) -> int:
    """The fewest shingles that a set of ``size`` shares with any partner."""
    return -(-percent * size // 100)


def _subsets(size: int, percent: int) -> int:
    return sum(comb(size, missing) for missing in range(size - _shared(size, percent) + 1))


def _border(sizes: dict[int, int], percent: int) -> int:
    """The largest size of small sets: where listing subsets plus scanning lists costs least."""
    def cost(border: int) -> int:
        small = sum(n * _subsets(s, percent) for s, n in sizes.items() if s <= border)
        scanned = (s for s in sizes if s >= _shared(border + 1, percent))
        return small + SCAN_COST * sum(sizes[s] * (s - _shared(s, percent) + 1) for s in scanned)

    return min(range(LARGEST_SMALL + 1), key=cost)


def _tallied(docs: DataFrame, width: int) -> tuple[np.ndarray, dict[int, int]]:
    """How often shingles fall into each of a fixed number of slots, and how many small sets there are of each size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, sizes = np.zeros(SLOTS, dtype=np.int64), np.zeros(LARGEST_SMALL + 1, dtype=np.int64)
        for batch in batches:
            met = [slots_of(shingle_set(text, width)) for text in texts_of(batch.column(0))]
            if met:
                slots += np.bincount(np.concatenate(met), minlength=SLOTS)
                sizes += np.bincount([len(m) for m in met if len(m) <= LARGEST_SMALL], minlength=len(sizes))
        keys = np.concatenate([np.flatnonzero(slots), -1 - np.flatnonzero(sizes)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(np.concatenate([slots[slots > 0], sizes[sizes > 0]]))], ["slot", "n"])

    found = (docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
             .toArrow())
    slot, n = found["slot"].to_numpy(), found["n"].to_numpy()
    common = np.zeros(SLOTS, dtype=np.int64)
    common[slot[slot >= 0]] = n[slot >= 0]
    return common, {int(-1 - s): int(c) for s, c in zip(slot[slot < 0], n[slot < 0], strict=True) if s < -1}


def _described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, size, node, sketch, rare, subsets)``: what the join needs of each document's set."""
    common, sizes = _tallied(docs, width)
    border = _border(sizes, percent)
    scanned = _shared(border + 1, percent)
    shared = docs.sparkSession.sparkContext.broadcast(common)
    longs = pa.list_(pa.int64())
    subset = pa.struct([("size", pa.int32()), ("key", pa.int64())])
    kind = pa.struct([("size", pa.int32()), ("node", pa.int64()), ("sketch", longs), ("wide", longs),
                      ("rare", longs),
                      ("subsets", pa.list_(subset))])

    @F.arrow_udf("struct<size:int,node:long,sketch:array<long>,wide:array<long>,"
                 "rare:array<long>,subsets:array<struct<size:int,key:long>>>")
    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in texts_of(batch):
                shingles = shingle_set(text, width)
                size = len(shingles)
                row = {"size": size, "node": None, "sketch": None, "wide": None, "rare": [], "subsets": []}
                if size:
                    row["node"] = node_of(shingles)
                    row["sketch"] = sketch(shingles)
                    if size >= LARGE:
                        row["wide"] = sketch(shingles, WIDE_SKETCH)
                    if size >= scanned:
                        row["rare"] = rarest(shingles, shared.value, size - _shared(size, percent) + 1).view(np.int64)
                    if size <= border:
                        row["subsets"] = [{"size": int(s), "key": int(k)} for s, k in
                                          zip(*subset_keys(shingles, size - _shared(size, percent)), strict=True)]
                rows.append(row)
            yield pa.array(rows, kind)

    return materialize(docs.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*"))


def _alike(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether sets of these sizes with so many common shingles are similar enough."""
    return 100 * common >= percent * (size_a + size_b - common)


def _small_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links from the smallest set with a given subset to every other that this subset suffices for."""
    listed = nodes.select("node", F.col("size").alias("n"), F.inline("subsets")).withColumnRenamed("size", "common")
    first = (listed.groupBy("key", "common").agg(F.min(F.struct("n", "node")).alias("first"), F.count("*").alias("many"))
             .where("many > 1"))
    return (listed.join(first, ["key", "common"])
            .where((F.col("node") != F.col("first.node")) & _alike(F.col("common"), F.col("n"), F.col("first.n"), percent))
            .select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct())


def _possible(a: str, b: str, words: int, percent: int) -> Column:
    """Whether sketches of so many words leave it open that two sets are similar.

    Similar sets of ``n`` and ``m`` shingles differ in at most
    ``(n + m) * (100 - percent) / (100 + percent)`` of them, and their
    sketches in no more bits than that.
    """
    differing = (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(words))
    bits = reduce(Column.__add__, differing)
    return bits * (100 + percent) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (100 - percent)


def _folded(words: int) -> Column:
    """A sketch of fewer words that still has the parities of all shingles."""
    return F.array(*[reduce(Column.bitwiseXOR, (F.col("sketch")[i] for i in range(start, SKETCH_WORDS, words)))
                     for start in range(words)])


def _unless_sketches_differ(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that the sets' whole sketches don't rule out."""
    sketches = nodes.select("node", F.struct("size", "sketch", "wide").alias("s"))
    n, m = F.col("of_a.size"), F.col("of_b.size")
    bits = F.aggregate(F.zip_with("of_a.wide", "of_b.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), Column.__add__)
    return (
        pairs.distinct()
        .join(sketches.select(F.col("node").alias("a"), F.col("s").alias("of_a")), "a")
        .join(sketches.select(F.col("node").alias("b"), F.col("s").alias("of_b")), "b")
        .where(_possible("of_a", "of_b", SKETCH_WORDS, percent))
        .where(bits.isNull() | (bits * (100 + percent) <= (n + m) * (100 - percent))).select("a", "b")
    )


def _may_meet_here(n: Column, at_n: Column, m: Column, at_m: Column, percent: int) -> Column:
    """Whether two sets can be similar if the shingles at these places are the first that they share."""
    return (100 + percent) * F.least(n - at_n, m - at_m) >= percent * (n + m)


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets, made again from the texts, are similar enough."""
    pairs = materialize(pairs)
    needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                         .join(nodes.select("node", "doc_id"), "node"))

    @F.arrow_udf("struct<node:long,set:array<long>>")
    def shingles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sets = [shingle_set(text, width) for text in texts_of(batch)]
            yield pa.StructArray.from_arrays(
                [pa.array([node_of(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "set"])

    # Rows that share an id may hold other texts: the node tells which of them is meant.
    sets = materialize(docs.join(shared_if_few(needed), "doc_id").select("node", shingles("text").alias("s"))
                       .where("node = s.node").select("node", "s.set"))
    if sets.count() > needed.count():  # only where whole rows repeat
        sets = sets.dropDuplicates(["node"])
    sides = (pairs.join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
             .join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return materialize(sides.where(_alike(common, F.size("set_a"), F.size("set_b"), percent)).select("a", "b"))


def _large_links(docs: DataFrame, nodes: DataFrame, described: DataFrame, known: DataFrame, width: int,
                 percent: int) -> DataFrame:
    """Links that, with the ``known`` ones, group sets just as all links between large sets would."""
    listed = described.select("node", "size", F.posexplode("rare").alias("at", "shingle"))
    often = listed.groupBy("shingle").agg(F.count("*").alias("many"), F.min("size").alias("least")).where("many > 1")
    # Rarer shingles come first: a partner that shares none of those before has to be small, perhaps smaller than any here.
    reach = (100 + percent) * (F.col("size") - F.col("at")) >= percent * (F.col("size") + F.col("least"))
    entries = materialize(listed.join(often.select("shingle", "least"), "shingle").where(reach).drop("least").distinct())
    # A set most of whose rare shingles occur elsewhere is close to the origin of its copies: a good hub.
    alone = entries.groupBy("node").agg((F.first("size") * (100 - percent) - 100 * F.count("*")).alias("alone"))
    entries = materialize(entries.join(alone, "node"))

    hubs = entries.groupBy("shingle").agg(F.min(F.struct("alone", "node", "size", "at")).alias("hub"))
    n, m = F.col("size"), F.col("hub.size")
    near_hub = (
        entries.join(hubs, "shingle")
        .where((F.col("node") != F.col("hub.node")) & _may_meet_here(n, F.col("at"), m, F.col("hub.at"), percent))
        .select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b"))
    )
    near_hub = _unless_sketches_differ(near_hub, nodes, percent)
    links = known.unionAll(_verified(near_hub, docs, nodes, width, percent))

    # What is left: sets in one list, neither of them its hub, that are still in different groups.
    groups = components(links)
    grouped = (entries.join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    mixed = (grouped.groupBy("shingle")
             .agg(F.min(F.struct("alone", "node", "component")).alias("hub"), F.min("component").alias("low"),
                  F.max("component").alias("high"), F.count("*").alias("many"))
             .where("low != high and many > 2").select("shingle", "hub"))
    short = nodes.select("node", F.struct("node", "size", _folded(SHORT_WORDS).alias("sketch")).alias("s"))
    members = materialize(grouped.join(mixed, "shingle").where("node != hub.node").join(short, "node")
                          .select("shingle", "at", "component", "s", (F.col("component") == F.col("hub.component")).alias("main")))
    a, b = members.where("not main").alias("l"), members.alias("r")
    pairs = (
        a.join(b, "shingle")
        .where((F.col("l.component") != F.col("r.component")) & (F.col("r.main") | (F.col("l.s.node") < F.col("r.s.node")))
               & _may_meet_here(F.col("l.s.size"), F.col("l.at"), F.col("r.s.size"), F.col("r.at"), percent)
               & _possible("l.s", "r.s", SHORT_WORDS, percent))
        .select(F.greatest("l.s.node", "r.s.node").alias("a"), F.least("l.s.node", "r.s.node").alias("b"))
    )
    return links.unionAll(_verified(_unless_sketches_differ(pairs, nodes, percent), docs, nodes, width, percent))


def group_near_copies(docs: DataFrame, *, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of ``width``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100; ``component_id`` is
    the smallest id that links lead to. Words stand between ASCII white
    space and count in lower case (A-Z). A text shorter than ``width`` words
    is one shingle. Null texts and texts without words have no shingles and
    are linked with nothing; a row without an id has no component. Shingles
    and whole sets are compared by 64-bit hashes.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = _described(docs, width, percent)
    with_words = described.where("node is not null and doc_id is not null")
    nodes = materialize(with_words.select("doc_id", "size", "node", "sketch", "wide").dropDuplicates(["node"]))
    small = _small_links(with_words.where(F.size("subsets") > 0).select("size", "node", "subsets").dropDuplicates(["node"]), percent)
    groups = components(_large_links(docs, nodes, with_words, small, width, percent))
    members = (described.select("doc_id", F.col("size").cast("long").alias("n_shingles"), "node").join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    # Written first: Spark splits a large group's share of a join only where no aggregation is part of the same stage.
    firsts = materialize(members.groupBy("component").agg(F.min("doc_id").alias("first")))
    return members.join(firsts, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("component_id"))
