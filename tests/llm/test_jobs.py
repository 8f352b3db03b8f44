"""The jobs over whole tables: every column they promise, against plain Python on small made-up tables."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from qalens.llm import jobs
from qalens.llm.chat import chat_digests

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SPEECH = {"en": "the cat and the dog went to the house with a friend because it was late",
          "de": "der hund und die katze gingen mit einem freund nach hause weil es schon dunkel war"}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: near and exact copies, test items, licence phrases, nulls, empty and blank texts, and a long one."""
    rng = random.Random(11)
    items = [(i, " ".join(f"item{i}w{j}" for j in range(size))) for i, size in enumerate((30, 13, 5))] + [(7, None), (8, "")]
    texts = []
    for i in range(240):
        lang = rng.choice(["en", "de"])
        good = rng.random() < 0.5
        words = rng.choices(SPEECH[lang].split(), k=rng.randrange(5, 120)) if good else rng.choices(["|", "!!!", "BUY", "88"], k=40)
        texts.append((" ".join(words), lang, good))
    texts += [(texts[i][0], *texts[i][1:]) for i in range(0, 30, 2)]
    texts += [(items[0][1].upper() + " and more", "en", True), ("x " * 400 + items[1][1], "en", True), (items[2][1], "en", True),
              ("Under the MIT License; Apache License, Version 2.0. CC BY NC", "en", True), (None, None, None), ("", "en", None),
              (" \n\t ", "de", None), ("12 34", None, None), ("lone", "en", None), ("the cat " * 9000, "en", True)]
    rows = [(i, t, lang, rng.choice(["web", "books", None]), len(t or "")) for i, (t, lang, _) in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, int(t[2]), 0) for i, t in enumerate(texts) if t[2] is not None],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, rows, items, [t[2] for t in texts]


def by_id(frame):
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_near_copy_groups(spark, tables):
    path, docs, *_ = tables
    sets = {}
    for i, text, *_ in docs:
        words = SPACED.findall(lower(text))
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = by_id(jobs.near_copy_groups(spark, path))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_chat_digests(spark):
    turns = [(1, 0, "system", "be kind"), (1, 2, "assistant", "é<|im_end|>\n"), (1, 1, "user", None), (2, 0, "assistant", ""),
             (2, 1, "assistant", "again"), (3, 0, "user", "only \\ this")]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        own = sorted(t[1:] for t in turns if t[0] == conv)
        loss = "".join(text or "" for _, role, text in own if role == "assistant")
        told = "".join(f"{role}\n{text or ''}\n" for _, role, text in own)
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), sha(told), len(loss), sha(loss))
        assert r.formatted_chars > len(told)


def test_languages(spark, tables):
    path, docs, *_ = tables
    got = by_id(jobs.document_languages(spark, path))
    assert {i: r.held_out for i, r in got.items()} == {d[0]: zlib.crc32(str(d[0]).encode()) % 3 == 1 for d in docs}
    assert all(0 <= r.score <= 1 for r in got.values())
    for i, text, lang, *_ in docs:
        if not re.search("[^\\W\\d_]", text or ""):
            assert got[i].lang_pred == "und"
        elif len(text) > 30 and "the" in text.split() + ["the"] * ("der" in text.split()):
            assert got[i].lang_pred == lang


def test_benchmark_overlaps(spark, tables):
    path, docs, items, _ = tables
    windows = {}
    for i, text in items:
        words = LETTERS.findall(lower(text))
        windows[i] = {tuple(words[j : j + 13]) for j in range(max(1, len(words) - 12))} if words else set()
    got = by_id(jobs.benchmark_overlaps(spark, path))
    for i, text, *_ in docs:
        words, hit, found = LETTERS.findall(lower(text)), set(), set()
        for item, parts in windows.items():
            for part in parts:
                for j in range(len(words) - len(part) + 1):
                    if tuple(words[j : j + len(part)]) == part:
                        hit |= set(range(j, j + len(part)))
                        found.add(str(item))
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words))


def test_quality(spark, tables):
    path, docs, _, good = tables
    got = by_id(jobs.document_quality(spark, path))
    assert {i: r.held_out for i, r in got.items()} == {d[0]: zlib.crc32(str(d[0]).encode()) % 5 == 0 for d in docs}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    judged = [got[i].predicted == label for i, label in enumerate(good[:240]) if got[i].held_out]
    assert sum(judged) >= 0.95 * len(judged) > 20


def test_licence_notices(spark, tables):
    path, docs, *_ = tables
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = by_id(jobs.licence_notices(spark, path))
    for i, text, *_ in docs:
        words = LETTERS.findall(lower(text))
        places = [(j, label) for phrase, label in phrases.items() for j in range(len(words))
                  if words[j : j + len(phrase.split())] == phrase.split()]
        r, starts, labels = got[i], [p[0] for p in places], {p[1] for p in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_shards(spark, tables):
    path, docs, *_ = tables
    got = by_id(jobs.document_shards(spark, path))
    held = defaultdict(list)
    for i, text, *_ in docs:
        r = got[i]
        assert (r.size, r.text_crc32, r.law) == (len((text or "").encode()) + 8, zlib.crc32((text or "").encode()), "bytes")
        held[r.shard].append(r.slot)
    assert set(held) <= set(range(24)) and all(sorted(slots) == list(range(len(slots))) for slots in held.values())


def test_mix(spark, tables):
    path, docs, *_ = tables
    got = by_id(jobs.source_mix(spark, path))
    sizes, sources = {d[0]: len(SPACED.findall(d[1] or "")) for d in docs}, Counter()
    for i, _, _, source, _ in docs:
        sources[source] += sizes[i]
    for i, _, _, source, _ in docs:
        r = got[i]
        assert (r.size, r.source_size) == (sizes[i], sources[source]) and r.taken in (0, r.size, 2 * r.size)
    assert sum({d[3]: got[d[0]].target for d in docs}.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_tokens_of_odd_texts(spark, tables):
    path, docs, *_ = tables
    got = by_id(jobs.document_tokens(spark, path))
    assert all((r.n_tokens > 0) == bool(SPACED.search(docs[i][1] or "")) for i, r in got.items())


def test_whole_tables_may_be_empty(spark, tables, scratch):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.near_copy_groups, jobs.document_languages, jobs.document_tokens, jobs.benchmark_overlaps, jobs.document_quality,
                jobs.licence_notices, jobs.document_shards, jobs.source_mix, jobs.source_differences):
        assert job(spark, scratch).collect() == [], job.__name__
