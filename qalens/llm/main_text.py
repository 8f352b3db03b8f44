"""The main text of web pages, without what surrounds it.

A page is read as a flat list of text blocks. A small decision tree tells for
each whether it belongs to the article, from its own word count and share of
linked words, those of its two neighbours, and where the markup puts it. The
tree is trained on the labelled blocks below, and becomes a Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalens.llm.frames import packed
from qalens.llm.markup import blocks_of_page

# Made-up pages, one a line. A block is written as its label (+ belongs to the article, - does not), its words,
# its linked words after a slash, and its place: a aside, o outside an article, u unmarked, i inside content, t article.
LABELLED = """
-1/1a -1/1a -2/2a -12a +9t +64t +31t +3t +88t +1t -9a
-1/1a -1/1a -6o +7t +45t +12/3t +6/6t +2t +71t -14a -25a -40a
-4o -30o +11t +5t +4t +52t +1/1t +3t -38o -9o -3/3o
-2/2o -2/2o +8t +120t +60/4t +2t +15t -45a -33a -7a -60a
-3a -1a +2t +1t +1t +4t +2t -8a -2a
-5a -22a -70a -1/1a -3/2a -110a
-1/1a -3/3a +2t +17t +20t +5t -4a
-2/2a +3t +6t +1t +2t +2/2t +4t -1/1a
+1t
+5t
+14t -3a
-1/1a +4t
+9t +2t
-30a
-2a
-9/9a +1t +1t -2a +16t -8a +5/5t +3t
-1/1u -1/1u -2/2u -1/1u +8u +54u +37u +6u +80u +41/3u -3/3u -2/2u -9/2u
-3/3u -2/2u -4u +10u +33u +95u +4u +29u +47u -5/5u -6/6u -11u
-1/1u -3/3u -1/1u +7u +26u +62u -8/4u -5u -2/2u
-5u -2/2u -2/2u +12u +140u +18u +75u -4/4u -7/7u -9u -3u
-2/2u -2/2u -1u -3u -6/3u -2/2u -8u
+60u +45u +22u +71u +5u +38u
+8u +35u +4u +90u
+150u
+24u +19u
-1/1u -2/2u -1/1u -4/4u
-4/4i -3/3i -5/5i +9i +48i +3i +66i +12i +2i +30/5i -3/3i -6/6i -4/4i
+6i +4i +27i +110i +1i +53i -5/5i -8/7i
+10i +2i +7i +1i +5i -2/2i -2/2i
-12a -3/3a +8i +40i +21/2i +9i -16a -50a -28a
"""
PLACES = "aouit"
FEATURES = ["words", "linked", "words_before", "linked_before", "words_after", "linked_after", "place"]
DEPTH = 8


class Node(NamedTuple):
    """Up to ``limit`` of the feature the first branch holds; a leaf has no feature and says whether a block ``belongs``."""

    belongs: bool
    feature: str | None = None
    limit: float = 0.0
    up_to: Node | None = None
    above: Node | None = None


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the labelled blocks."""
    rows, labels = [], []
    for page in LABELLED.strip().splitlines():
        blocks = []
        for block in page.split():
            words, _, linked = block[1:-1].partition("/")
            blocks.append((int(words), int(linked or 0) / int(words), PLACES.index(block[-1]) - 2))
            labels.append(block[0] == "+")
        around = [(0, 0.0, 0), *blocks, (0, 0.0, 0)]
        rows += [(*own[:2], *before[:2], *after[:2], own[2]) for before, own, after in zip(around, blocks, around[2:])]
    return np.array(rows, dtype=float), np.array(labels)


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = DEPTH) -> Node:
    """A decision tree whose splits leave the least mixed branches; the first of equally good ones is taken."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return Node(bool(share >= 0.5))
    best = (len(labels) * share * (1 - share), 0, 0.0)
    for feature in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            mixed = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if mixed < best[0] - 1e-9:
                best = (mixed, feature, limit)
    low = rows[:, best[1]] <= best[2]
    if low.all() or not low.any():
        return Node(bool(share >= 0.5))
    return Node(bool(share >= 0.5), FEATURES[best[1]], float(best[2]),
                grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


@cache
def learned_tree() -> Node:
    return grow(*labelled_blocks())


def decision(node: Node, features: dict[str, Column]) -> Column:
    """The tree as one expression over ``features``."""
    if node.feature is None:
        return F.lit(node.belongs)
    return F.when(features[node.feature] <= node.limit, decision(node.up_to, features)).otherwise(decision(node.above, features))


def _blocks(html: Column) -> Column:
    """The blocks of a page: their text, words, share of linked words, and place."""
    fields = [("text", pa.string()), ("words", pa.int32()), ("linked", pa.float64()), ("place", pa.int32())]

    @F.arrow_udf("array<struct<text:string,words:int,linked:double,place:int>>")
    def read(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([[(b.text, b.words, b.linked / b.words, b.place) for b in blocks_of_page(page.as_py() or "")]
                            for page in batch], pa.list_(pa.struct(fields)))

    return read(html.cast("string"))


def extract_main_text(pages: DataFrame, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text``: the blocks of a page's article in order, with an empty line between them.

    A page without an article, an empty or a null one has an empty text. A
    column of that name is replaced.
    """
    def belongs(block: Column, place: Column) -> Column:
        before, after = F.get("blocks", place - 1), F.get("blocks", place + 1)
        return decision(learned_tree(), {
            "words": block["words"], "linked": block["linked"], "place": block["place"],
            "words_before": F.coalesce(before["words"], F.lit(0)), "linked_before": F.coalesce(before["linked"], F.lit(0.0)),
            "words_after": F.coalesce(after["words"], F.lit(0)), "linked_after": F.coalesce(after["linked"], F.lit(0.0))})

    read = pages.select(packed(pages, text_col), _blocks(F.col(html_col)).alias("blocks"))
    kept = F.transform(F.filter("blocks", belongs), lambda block: block["text"])
    return read.select("row", F.array_join(kept, "\n\n").alias("main_text")).select("row.*", F.col("main_text").alias(text_col))
