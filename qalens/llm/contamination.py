"""Finding and removing test items that leaked into documents.

All test items go into one suffix automaton. A document's words are read
through it once; wherever the longest match reaches the window length, the
words under the window are marked. Documents with too large a marked share
are contaminated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalens.llm.automaton import SuffixAutomaton
from qalens.llm.frames import packed, shared_if_few
from qalens.llm.words import letter_words, texts_of
from qalens.operators.store import materialize

BLOCK_WORDS = 200_000  # words of test items in one automaton; more items take further passes
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_ITEM_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # the same for characters


class WindowMatcher:
    """Occurrences of any ``window`` consecutive words of an item, or of a whole shorter item."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.names = [name for name, _ in items]
        self.automaton = SuffixAutomaton([words for _, words in items])
        lengths = [len(words) for _, words in items if words]
        self.least = min([window, *lengths])
        self.short = {state: kept for state, found in self.automaton.whole.items()
                      if (kept := [(size, item) for size, item in found if size < window])}
        self.holders: dict[int, set[int]] = {}  # the state of a window -> the items that hold it
        for item, (_, words) in enumerate(items):
            for _, state, length in self.automaton.matches(words, window):
                self.holders.setdefault(self._window(state, length), set()).add(item)

    def _window(self, state: int, length: int) -> int:
        return self.automaton.ancestor(state, self.window)

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """Marked spans of words as ``[start, end]``, in order and apart, and the items found."""
        spans: list[list[int]] = []
        items: set[int] = set()
        for position, state, length in self.automaton.matches(words, self.least):
            longest = 0
            if length >= self.window:
                longest = self.window
                items |= self.holders[self._window(state, length)]
            for size, item in self.short.get(state, ()):
                if size <= length:
                    longest = max(longest, size)
                    items.add(item)
            if longest:
                start = position + 1 - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, position + 1])
        return spans, items


def _matchers(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[WindowMatcher]:
    """Matchers that together hold all test items, each of a bounded number of words."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.regexp_count("text", F.lit(_ITEM_WORD)))).first()[0] or 0
    blocks = 1 + total // BLOCK_WORDS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
        yield WindowMatcher([(r["id"], letter_words(r["text"].encode())) for r in rows], window)


def _marked(text: Column, before: Column, matcher: WindowMatcher, spark) -> Column:
    shared = spark.sparkContext.broadcast(matcher)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>")
    def mark(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            rows = []
            for text, known in zip(texts_of(texts), earlier, strict=True):
                words = letter_words(text)
                spans, items = shared.value.find(words)
                names = {shared.value.names[i] for i in items} - {None}
                if known.is_valid:
                    found = known.as_py()
                    names |= set(found["items"])
                    spans = _joined(spans + [[s["start"], s["end"]] for s in found["spans"]])
                rows.append({"n_words": len(words), "spans": [{"start": s, "end": e} for s, e in spans],
                             "items": sorted(names)})
            yield pa.array(rows, kind)

    return mark(text, before)


def _joined(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_overlaps(docs: DataFrame, benchmark: DataFrame, *, window: int = 13, percent: int = 5, text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``overlap``: n_words, n_hit, spans of marked words, the items found, and whether that is contamination.

    A document is contaminated if at least ``percent`` of its words, and at
    least one, stand inside an occurrence. Words are runs of letters, digits
    and characters beyond ASCII, with A-Z in lower case. An item shorter than
    the window counts only as a whole; items without words never match. Items
    without an id mark words but are not listed. A null text has no words.
    A column named ``overlap`` is replaced.
    """
    spark, text = docs.sparkSession, F.col(text_col)
    matchers = _matchers(benchmark, window, item_id, item_text)
    first = next(matchers)
    before = F.lit(None).cast("struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>")
    found = docs.select(packed(docs, "overlap"), text.alias("text"), before.alias("before"))
    same_text = F.array(*[F.xxhash64(F.lit(seed), "text") for seed in (1, 2)])
    # A task holds one automaton at a time; only what it finds is kept until the last pass.
    marks = [materialize(found.select(same_text.alias("key"), _marked(F.col("text"), F.col("before"), matcher, spark).alias("m"))
                         .where(F.size("m.spans") > 0).dropDuplicates(["key"])) for matcher in matchers]
    if marks:
        earlier = reduce(DataFrame.unionAll, marks).groupBy("key").agg(F.struct(
            F.lit(0).cast("long").alias("n_words"), F.flatten(F.collect_list("m.spans")).alias("spans"),
            F.flatten(F.collect_list("m.items")).alias("items")).alias("before"))
        found = found.drop("before").withColumn("key", same_text).join(shared_if_few(earlier), "key", "left")
    found = found.select("row", _marked(F.col("text"), F.col("before"), first, spark).alias("found")).select(
        "row.*", F.col("found").alias("overlap"))
    hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("overlap", F.struct(
        "overlap.n_words", hit.alias("n_hit"), "overlap.spans", "overlap.items",
        ((hit > 0) & (100 * hit >= percent * F.col("overlap.n_words"))).alias("contaminated")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **rule) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return find_overlaps(docs, benchmark, **rule).where("not overlap.contaminated").select(*docs.columns)


def with_spans_removed(docs: DataFrame, benchmark: DataFrame, *, long_span: int = 50, text_col: str = "text",
                       **rule) -> DataFrame:
    """All documents, without passages of test items.

    Contaminated documents lose every marked span, with what stands between
    its words. The others lose the spans of at least ``long_span`` words:
    a long passage is a leak however small its share of the document.
    """

    @F.arrow_udf("string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            out = []
            for text, removed in zip(texts_of(texts), spans, strict=True):
                if text and removed.is_valid:
                    places = [m.span() for m in _WORD.finditer(text)]
                    for span in reversed(removed.as_py()):
                        text = text[: places[span["start"]][0]] + text[places[span["end"] - 1][1]:]
                out.append(text)
            yield pa.array(out, pa.binary()).cast(pa.string())

    long = F.filter("overlap.spans", lambda s: s["end"] - s["start"] >= long_span)
    spans = F.when(F.col("overlap.contaminated"), F.col("overlap.spans")).otherwise(long)
    return find_overlaps(docs, benchmark, text_col=text_col, **rule).withColumn(
        text_col, cut(F.col(text_col), spans)).select(*docs.columns)
