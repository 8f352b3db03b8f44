"""How the sources of each language differ in the terms they use.

Terms are counted where the texts lie. A term of up to eight bytes becomes one
64-bit word and one of up to sixteen two, so that a radix sort brings equal
terms together and their runs are counted; longer terms are sorted by bytes,
in a bucket for each length. Only the counts move. Shares of terms are
smoothed and kept as whole numbers, so every difference is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.llm.frames import shared_if_few
from qalens.llm.words import blocks_of
from qalens.operators.store import materialize

CHUNK = 1 << 23  # bytes of text whose terms are sorted together
WORD = 8  # bytes
UNIT = 1_000_000_000  # shares are counted in billionths
EXTRA = 5  # added to each term's count
# ASCII letters in lower case; other ASCII characters separate terms, bytes of longer characters stay.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 0 for b in range(256)], dtype=np.uint8)
COUNTS = "lang string, source string, term string, n long, docs long"


def radix_order(words: Sequence[np.ndarray]) -> np.ndarray:
    """The order of rows by 64-bit words, the last one given counting most; equal rows keep their order.

    NumPy sorts 16-bit numbers by counting them, so each word takes four such sorts.
    """
    order = np.arange(len(words[0]))
    for word in words:
        for digit in range(0, 64, 16):
            part = ((word >> np.uint64(digit)) & np.uint64(0xFFFF)).astype(np.uint16)
            if part.any():
                order = order[np.argsort(part[order], kind="stable")]
    return order


def _runs(changes: np.ndarray, groups: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of one term in one group start, how long they are, and how many documents each holds.

    Rows are sorted by term, group and document; ``changes`` marks where a term differs from the one before.
    """
    first = changes | np.append(True, groups[1:] != groups[:-1])
    starts = np.flatnonzero(first)
    new_doc = first | np.append(True, docs[1:] != docs[:-1])
    return starts, np.diff(np.append(starts, len(docs))), np.add.reduceat(new_doc.astype(np.int64), starts)


def _texts(padded: np.ndarray) -> pa.Array:
    """Strings from rows of UTF-8 bytes filled up with zeros."""
    used = padded != 0
    ends = np.append(0, np.cumsum(used.sum(axis=1)))
    return pa.Array.from_buffers(pa.large_string(), len(padded), [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(padded[used]))])


def count_terms(texts: Sequence[bytes], groups: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """``(terms, groups, counts, documents)`` of each distinct term in each group; ``texts`` are ordered by group."""
    sizes = np.array([len(t) + 1 for t in texts])
    text = np.zeros(int(sizes.sum()) + 2 * WORD, dtype=np.uint8)  # the zeros behind are read with the last terms
    text[: int(sizes.sum())] = _LETTERS[np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8)]
    edges = np.flatnonzero(np.diff((text != 0).view(np.int8), prepend=np.int8(0)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    docs = np.searchsorted(np.cumsum(sizes), starts, side="right")
    eight = np.ndarray(len(text) - WORD + 1, dtype=">u8", buffer=text, strides=(1,))

    def word(at: np.ndarray, length: np.ndarray) -> np.ndarray:
        unused = (8 * (WORD - np.minimum(length, WORD))).astype(np.uint64)
        return eight[at].astype(np.uint64) >> unused << unused

    short, middle = lengths <= WORD, (lengths > WORD) & (lengths <= 2 * WORD)
    for chosen in (short, middle):
        at, length, doc = starts[chosen], lengths[chosen], docs[chosen]
        if len(at):
            words = [word(at, length)] if chosen is short else [word(at + WORD, length - WORD), word(at, length)]
            order = radix_order(words)
            words, doc = [w[order] for w in words], doc[order]
            changes = np.append(True, np.logical_or.reduce([w[1:] != w[:-1] for w in words]))
            run, n, held = _runs(changes, groups[doc], doc)
            padded = np.column_stack([w[run].astype(">u8").view(np.uint8).reshape(-1, WORD) for w in reversed(words)])
            yield _texts(padded), groups[doc[run]], n, held
    rest = ~(short | middle)
    for length in np.unique(lengths[rest]):
        chosen = rest & (lengths == length)
        terms = np.ndarray(len(text) - length + 1, dtype=f"S{length}", buffer=text, strides=(1,))[starts[chosen]]
        order = np.argsort(terms, kind="stable")
        terms, doc = terms[order], docs[chosen][order]
        run, n, held = _runs(np.append(True, terms[1:] != terms[:-1]), groups[doc], doc)
        yield _texts(terms[run].view(np.uint8).reshape(-1, length)), groups[doc[run]], n, held


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the terms of ``(lang, source, text)`` rows; each group also gets a row without a term."""
    waiting: list[tuple[tuple[str, str], bytes]] = []
    size = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            group, text = (lang.as_py(), source.as_py()), text.as_py().encode("utf-8", "replace")
            if len(text) > CHUNK:
                yield from _count_long(group, text)
                continue
            if size + len(text) > CHUNK:
                yield from _counted(waiting)
                waiting, size = [], 0
            waiting.append((group, text))
            size += len(text) + 1
    yield from _counted(waiting)


def _table(names: list[tuple[str, str]], terms: pa.Array, groups: np.ndarray, n: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([name[i] for name in names], pa.string()).take(pa.array(groups)) for i in (0, 1)]
    return pa.RecordBatch.from_arrays(
        [*columns, terms.cast(pa.string()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
        ["lang", "source", "term", "n", "docs"])


def _counted(waiting: list[tuple[tuple[str, str], bytes]]) -> Iterator[pa.RecordBatch]:
    if waiting:
        waiting.sort(key=lambda row: row[0])
        names = sorted({group for group, _ in waiting})
        place = {name: i for i, name in enumerate(names)}
        every, none = np.arange(len(names)), np.zeros(len(names), dtype=np.int64)
        yield _table(names, pa.nulls(len(names), pa.string()), every, none, none)
        groups = np.array([place[group] for group, _ in waiting])
        for terms, group, n, docs in count_terms([text for _, text in waiting], groups):
            yield _table(names, terms, group, n, docs)


def _count_long(group: tuple[str, str], text: bytes) -> Iterator[pa.RecordBatch]:
    """A text of its own: counts of its parts are added first, so that it counts as one document."""
    total: dict[str, int] = {}
    parts: list[bytes] = []
    for block in [*blocks_of(text), None]:
        if parts and (block is None or sum(map(len, parts)) > CHUNK):
            for terms, _, counts, _ in count_terms([b" ".join(parts)], np.zeros(1, dtype=np.int64)):
                for term, n in zip(terms.to_pylist(), counts.tolist(), strict=True):
                    total[term] = total.get(term, 0) + n
            parts = []
        parts.append(block)
    n = np.fromiter(total.values(), dtype=np.int64, count=len(total))
    yield _table([group], pa.nulls(1, pa.string()), np.zeros(1, dtype=np.int64), np.zeros(1), np.zeros(1))
    yield _table([group], pa.array(list(total), pa.string()), np.zeros(len(n), dtype=np.int64), n, np.ones(len(n)))


def _share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths, at least one; decimals keep large counts exact."""
    return F.expr(f"1 + cast({UNIT} * cast({n} + {EXTRA} as decimal(28,0)) div ({total} + {EXTRA} * {terms}) as long)")


def _shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    if int(n.max(initial=0)) + EXTRA >= 2**63 // UNIT:
        n, total = n.astype(object), total.astype(object)
    return (1 + UNIT * (n + EXTRA) // (total + EXTRA * terms)).astype(np.int64)


def audit_sources(docs: DataFrame, *, least_docs: int = 30, top: int = 50, lang_col: str = "lang", source_col: str = "source",
                  text_col: str = "text") -> DataFrame:
    """Compare every source of a language with each other one, and with the language as a whole.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row
    for each other source of the language: the sum over all terms of how far
    their shares are apart. Part ``term`` lists the ``top`` terms that a source
    uses more than its language does. A language's terms are those in at least
    ``least_docs`` of its documents; nulls count as empty texts. Shares are in
    billionths, and every term counts five more than it occurs.

    Each task gets the table of sources, which has one row per language and
    source, and holds one number per pair of them: no more than the report itself.
    """
    spark = docs.sparkSession
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept = materialize(
        plain.mapInArrow(_count_batches, COUNTS)
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
                                     F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("term").isNull() | (F.col("docs") >= least_docs)).drop("docs"))
    each = kept.select("lang", "term", "lang_n", F.explode("sources").alias("s")).select("lang", "term", "lang_n", "s.*")
    langs = kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = materialize(each.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang"))

    over = (each.where("term is not null and n > 0").join(shared_if_few(totals), ["lang", "source"])
            .withColumn("p", _share("n", "total", "terms")).withColumn("q", _share("lang_n", "lang_total", "terms"))
            .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                   (F.col("p") - F.col("q")).alias("value")))
    apart = _distances(kept, totals)
    apart = apart.unionByName(apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (over.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).select(*columns)
            .unionByName(apart.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(place)).select(*columns)))


def _distances(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, source, item, value``: each pair of sources once, and how far their shares are apart over all terms."""
    sources: dict[str, list] = {}
    for row in totals.select("lang", "source", "total", "terms").orderBy("lang", "source").toLocalIterator():
        sources.setdefault(row.lang, []).append(row)
    shared = kept.sparkSession.sparkContext.broadcast({
        lang: ({r.source: i for i, r in enumerate(rows)}, np.array([r.total for r in rows], dtype=np.int64), rows[0].terms)
        for lang, rows in sources.items()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in set(names):
                place, total, terms = shared.value[lang]
                apart = sums.setdefault(lang, np.zeros((len(total), len(total)), dtype=np.int64))
                rows = batch.filter(pa.array(names == lang) if len(names) else None)
                rows = rows.filter(rows.column(1).is_valid())
                if not rows.num_rows:
                    continue
                lists = rows.column(2)
                used = lists.flatten()
                n = np.zeros((rows.num_rows, len(total)), dtype=np.int64)
                at = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
                n[at, [place[s] for s in used.field("source").to_pylist()]] = used.field("n").to_numpy()
                shares = _shares(n, total, terms)
                for i in range(len(total) - 1):
                    apart[i, i + 1 :] += np.abs(shares[:, i + 1 :] - shares[:, i : i + 1]).sum(axis=0)
        for lang, apart in sums.items():
            names = pa.array(list(shared.value[lang][0]), pa.string())
            one, other = np.triu_indices(len(apart), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(one), pa.string()), names.take(pa.array(one)), names.take(pa.array(other)),
                 pa.array(apart[one, other])], ["lang", "source", "item", "value"])

    return (kept.select("lang", "term", "sources").mapInArrow(add_up, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
