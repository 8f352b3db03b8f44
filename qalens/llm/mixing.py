"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size says how often its documents are wanted
on average. Whole copies are certain; the rest is drawn, some documents being
likelier than others: they are ranked by random odds over inclusion odds, and
the first of them are taken until the source's words are reached. The random
numbers come from hashes of the ids, so a rerun draws the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalens.llm.frames import digits, packed
from qalens.llm.histogram import find_cuts
from qalens.operators.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
RANK_DIGITS = 16
FINE = 1000  # steps that a document's favour is told apart by
FILLS = 4  # times that what is still missing is filled with documents small enough for it


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all words by weight; no source gives more than ``most`` times its size.

    What exceeds a limit is shared again among the others, until no source
    is above its own.
    """
    targets = [0.0] * len(sizes)
    left, free = share * sum(sizes), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] >= most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i] if full else unit * weights[i])
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), *, share: float = 1.5, most: int = 2,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                favour: Column | None = None) -> DataFrame:
    """Add ``size`` (words), ``source_size``, the source's ``target`` in words, and ``copies`` to take of each document.

    Sources in code point order, null last, weigh ``weights`` in turn. Each
    source's taken words come within a thousandth of its target, or as near as
    whole documents allow: off by half of one at most. A null text has no words
    and is never repeated. The list of sources is part of the recipe and is
    worked out on the driver; documents are not. Rows that share an id are
    drawn together. Columns named like an added one are replaced.

    ``favour`` tells how likely documents of one source are to be drawn,
    relative to each other; null counts as 0, and what is least likely is
    drawn last. By default it is the square root of their words: longer texts
    bear repeating better than stubs.
    """
    spark = docs.sparkSession
    source = F.col(source_col).cast("string")
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    favour = F.sqrt(words) if favour is None else favour
    sized = docs.select(
        packed(docs, "size", "source_size", "target", "copies"),
        source.alias("source"),
        words.alias("size"),
        F.greatest(F.round(favour * FINE), F.lit(1)).cast("long").alias("favour"),  # whole numbers add up the same in any order
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 12) + 0.5) / F.lit(2.0**52)).alias("random"),
        F.substring(digits(F.xxhash64(F.lit(seed + 1), F.col(id_col))), 1, 3).alias("tie"),
    )
    small = materialize(sized.select("source", "size", "favour", "random", "tie"))
    found = small.groupBy("source").agg(F.sum("size"), F.sum(F.col("size").cast("decimal(20,0)") * F.col("favour"))).collect()
    found.sort(key=lambda t: (t[0] is None, t[0] or ""))
    totals = [(name, size) for name, size, _ in found]
    usual = [float(favoured / size) if size else 1.0 for _, size, favoured in found]  # favour of a source's average word
    targets = source_targets([t[1] for t in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    wanted = [t / size if size else 0.0 for t, (_, size) in zip(targets, totals, strict=True)]
    recipe = F.broadcast(spark.createDataFrame(
        [(part, name, size, target, min(most, int(times)), times - min(most, int(times)), usual[part])
         for part, ((name, size), target, times) in enumerate(zip(totals, targets, wanted, strict=True))],
        "part int, recipe_source string, source_size long, target double, whole int, chance double, usual double"))

    own = F.least(F.col("chance") * F.col("favour") / F.col("usual"), F.lit(1 - 1e-9))  # a document's own chance
    odds = (F.col("random") / (1 - F.col("random"))) / (own / (1 - own))
    rank = F.floor(odds / (1 + odds) * F.lit(2.0**52 - 1))  # keeps the order of the odds
    key = F.when(F.col("chance") > 0, F.concat(F.lpad(F.hex(rank), RANK_DIGITS - 3, "0"), "tie"))

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.join(recipe, F.col("source").eqNullSafe(F.col("recipe_source"))).withColumn("key", key)

    keys = ranked(small).where(F.col("key").isNotNull() & (F.col("size") > 0)).select(
        "part", "key", F.col("size").alias("weight"))
    missing = {i: t - min(most, int(w)) * totals[i][1] for i, (t, w) in enumerate(zip(targets, wanted, strict=True))}
    steps: list[tuple[int, str, str, int]] = []  # drawn: from one key to below another, if no larger than that
    reached = dict.fromkeys(missing, "")

    def drawn() -> DataFrame:
        return F.broadcast(spark.createDataFrame(steps, "part int, from string, below string, largest long")
                           .groupBy("part").agg(F.collect_list(F.struct("from", "below", "largest")).alias("steps")))

    def is_drawn(size: str) -> Column:
        return F.coalesce(F.exists("steps", lambda s: (F.col("key") >= s["from"]) & (F.col("key") < s["below"])
                                   & (F.col(size) <= s["largest"])), F.lit(False))

    for fill in range(FILLS + 1):
        missing = {i: gap for i, gap in missing.items() if gap >= 1 and gap > targets[i] / 1000}
        if not missing:
            break
        if fill == FILLS:  # one more document where that comes nearer than leaving the gap
            gaps = F.broadcast(spark.createDataFrame(list(missing.items()), "part int, gap double"))
            nearest = (keys.join(gaps, "part").join(drawn(), "part", "left").where(~is_drawn("weight"))
                       .groupBy("part").agg(F.min(F.struct(F.abs(F.col("weight") - F.col("gap")), "key", "weight")).alias("n")))
            steps += [(part, n[1], n[1] + "g", n[2]) for part, n in nearest.collect() if n[0] < missing[part]]
            break
        limits = F.broadcast(spark.createDataFrame(
            [(i, reached[i], int(gap)) for i, gap in missing.items()], "part int, from string, largest long"))
        fitting = keys.join(limits, "part").where("key >= from and weight <= largest")
        parts = list(missing)
        cuts = find_cuts(fitting, [(i, missing[i], targets[i] / 1000) for i in parts], RANK_DIGITS, may_exceed=False)
        for i, cut in zip(parts, cuts, strict=True):
            steps.append((i, reached[i], cut.key, int(missing[i])))
            missing[i] -= cut.weight
            reached[i] = max(reached[i], cut.key)
    return (
        ranked(sized).join(drawn(), "part", "left")
        .select("row.*", "size", "source_size", "target",
                (F.col("whole") + is_drawn("size").cast("int")).alias("copies"))
    )
