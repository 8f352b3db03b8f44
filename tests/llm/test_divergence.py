"""The source audit against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from qalens.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, value long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_audit(docs, least, top):
    groups, docs_with, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in docs:
        groups[lang or "", source or ""].update(terms_of(text))
        docs_with[lang or ""].update(set(terms_of(text)))
    for lang, held in docs_with.items():
        kept = [t for t, n in held.items() if n >= least]
        sources = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, each = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for source, own in each.items():
            pairs = [(-sum(abs(own[t] - each[o][t]) for t in kept), o.encode()) for o in each if o != source]
            over = [(whole[t] - own[t], t.encode()) for t in kept if sources[source][t] and own[t] > whole[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return out


def some_docs(seed=1):
    """Made-up documents: terms of all lengths, nulls, empty texts, sources without terms, and repeated rows."""
    rng = random.Random(seed)
    vocabulary = ["a", "Äpfel", "to", "eightlet", "ninelette", "sixteen-letters", "sixteenletterssx", "seventeenletterss",
                  "x" * 40, "x" * 41, "日本語の文章です", "É", "é", "A", "aa", "12", "ab_c", "𝒳"]
    rows = [(i, rng.choice([" ", "\n", ", "]).join(rng.choices(vocabulary, k=rng.randrange(40))), rng.choice(["en", "de", None, ""]),
             rng.choice(["web", "Books", "ü", None]), i) for i in range(300)]
    return rows + rows[:20] + [(None, None, None, "none"[:0], 0), (900, "", "xx", "empty", 0), (901, None, "xx", None, 0),
                               (902, "only once", "fr", "s", 0)]


def test_audit_equals_plain_counting(spark):
    rows = some_docs()
    got = divergence.audit_sources(spark.createDataFrame(rows, DOCS).repartition(5), least_docs=30, top=5)
    assert {tuple(r) for r in got.collect()} == plain_audit(rows, 30, 5)


def test_long_texts_and_full_chunks_count_once(monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK", 300)
    monkeypatch.setattr("qalens.llm.words.BLOCK", 50)
    import pyarrow as pa

    rows = some_docs(3)[:200] + [(1000, "far long words " * 60, "en", "web", 0)]
    batch = pa.table({"lang": [r[2] or "" for r in rows], "source": [r[3] or "" for r in rows], "text": [r[1] or "" for r in rows]})
    n, docs = Counter(), Counter()
    for part in divergence._count_batches(iter(batch.to_batches(max_chunksize=40))):
        for row in part.to_pylist():
            if row["term"] is not None:
                n[row["lang"], row["source"], row["term"]] += row["n"]
                docs[row["lang"], row["source"], row["term"]] += row["docs"]
    want_n, want_docs = Counter(), Counter()
    for _, text, lang, source, _ in rows:
        want_n.update((lang or "", source or "", t) for t in terms_of(text))
        want_docs.update({(lang or "", source or "", t) for t in terms_of(text)})
    assert n == want_n and docs == want_docs


def test_radix_order_is_stable_and_by_bytes():
    rng = np.random.default_rng(1)
    low, high = (rng.integers(0, 3, 500, dtype=np.uint64) << np.uint64(s) for s in (62, 20))
    assert divergence.radix_order([low, high]).tolist() == sorted(range(500), key=lambda i: (int(high[i]), int(low[i])))


def test_shares_of_huge_counts_stay_exact():
    n, total = np.array([[2**40, 3]]), np.array([2**41, 2**41])
    assert divergence._shares(n, total, 7).tolist() == [[1 + 10**9 * (c + 5) // (2**41 + 35) for c in (2**40, 3)]]


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], DOCS)).collect() == []
