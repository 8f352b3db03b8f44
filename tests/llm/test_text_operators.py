"""Operators that read each document once, against plain versions of the same rules."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from qalens.llm import contamination, language, licences, quality, words
from qalens.llm.automaton import SuffixAutomaton
from qalens.llm.shingles import shingle_set
from qalens.llm.tokens import PieceCounter, token_count

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_long_texts_in_blocks_give_the_same_shingles_and_n_grams(monkeypatch):
    rng = random.Random(9)
    parts = ["a", "B", "Ünder", "Σας", " ", " ", "\n", "\x0b", "7", "-", "x" * 40]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randrange(1, 300))) for _ in range(50))]

    def described():
        return [(shingle_set(t.encode(), 3).tolist(), language._ranked(t).tolist()) for t in texts]

    whole = described()
    monkeypatch.setattr(words, "BLOCK", 16)
    assert all("".join(words.blocks_of(t)) == t for t in texts) and len(list(words.blocks_of("a b " * 20))) > 3
    assert described() == whole


def test_automaton_finds_the_longest_match_everywhere():
    rng = random.Random(3)
    items = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(9))] for _ in range(12)]
    stored = {tuple(i[j:k]) for i in items for k in range(len(i) + 1) for j in range(k)}
    text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(400)]
    got = {position: length for position, _, length in SuffixAutomaton(items).matches(text)}
    for end in range(len(text)):
        longest = max((n for n in range(1, 10) if n <= end + 1 and tuple(text[end + 1 - n : end + 1]) in stored), default=0)
        assert got.get(end, 0) == longest


@pytest.fixture()
def leaked(spark):
    """Made-up test items and documents that repeat some of them whole, in part, edited or not at all."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "ß9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 12, 13, 14, 40])))) for i in range(20)]
    items += [(20, ""), (21, None), (2, items[2][1]), (None, "only here " * 7)]
    texts = [None, "", "?!", items[4][1].upper()]
    for _ in range(80):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40)))]
        words = (rng.choice(items)[1] or "").split()
        cut = rng.randrange(len(words) + 1)
        parts += [", ".join(words[cut:]), " ".join(rng.choices(vocabulary, k=rng.randrange(400)))]
        texts.append(". ".join(parts))
    return items, list(enumerate(texts))


@pytest.mark.parametrize("block_words", [200_000, 60])
def test_overlaps_equal_those_of_all_windows(spark, leaked, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    items, texts = leaked
    windows = {}
    for item, text in items:
        found = words_of(text)
        for j in range(max(1, len(found) - 12)) if found else ():
            windows.setdefault(tuple(found[j : j + 13]), set()).add(item)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, overlap int")
    got = contamination.find_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in got.collect():
        found = words_of(dict(texts)[row.doc_id])
        hit, names = set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(found) - size + 1):
                if holders := windows.get(tuple(found[j : j + size])):
                    hit |= set(range(j, j + size))
                    names |= {str(h) for h in holders if h is not None}
        o = row.overlap
        assert (o.n_words, o.n_hit, o["items"]) == (len(found), len(hit), sorted(names))
        assert {w for s in o.spans for w in range(s.start, s.end)} == hit
        assert o.contaminated == (bool(hit) and 20 * len(hit) >= len(found))


def test_contaminated_documents_go_or_lose_the_passage(spark):
    passage = " ".join(f"q{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"Before, {passage}! After."), (2, "Clean."), (3, None),
                                  (4, passage + " word" * 900)], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = contamination.without_contaminated(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    cut = {r.doc_id: r.text for r in contamination.with_spans_removed(docs, items).collect()}
    assert cut[1] == "Before, ! After." and cut[2] == "Clean." and cut[3] is None and cut[4].startswith("q0 ")
    short = contamination.with_spans_removed(docs, items, long_span=20).where("doc_id = 4").first().text
    assert short == " word" * 900
    long = " ".join(f"q{i}" for i in range(300))
    whole = spark.createDataFrame([(5, f"Start {long} end" + " word" * 9700)], docs.select("doc_id", "text").schema)
    assert contamination.without_contaminated(whole, spark.createDataFrame([(1, long)], items.schema)).count() == 1
    assert contamination.with_spans_removed(whole, spark.createDataFrame([(1, long)], items.schema)).first().text == (
        "Start  end" + " word" * 9700)
    assert contamination.without_contaminated(docs, items.limit(0)).count() == 4
    assert contamination.without_contaminated(docs.limit(0), items).count() == 0


def test_licence_phrases_and_edited_notices(spark):
    texts = {
        1: "x\nReleased under the MIT License. Under the mit license!", 2: "Apache License, Version 2.0; CC-BY-NC",
        3: "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated "
           "documentation files (the Software), to deal in the Software without restriction",
        4: "Permission is hereby granted to leave.", 5: None, 6: "",
    }
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts.items()], "doc_id long, text string, licence string")
    got = {r.doc_id: r.licence for r in licences.find_licences(docs).collect()}
    assert [tuple(p) for p in got[1].phrases] == [(2, "mit"), (6, "mit")]
    assert [tuple(p) for p in got[2].phrases] == [(0, "apache-2"), (5, "cc-by-nc")]
    assert [n.label for n in got[3].notices] == ["mit"] and got[3].notices[0].share < 1
    assert not got[4].notices and not got[5].n_words and not got[6].n_words
    short = licences.NoticeMatcher({"mit licensed": "mit", "": "none"})
    assert short.find([b"is", b"mit", b"licensed", b"to", b"deal"]) == ([(1, "mit")], [])


def test_any_paragraph_of_a_notice_tells_the_licence():
    matcher = licences.NoticeMatcher()
    found = {
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\n * IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY,\n * FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE\n * AUTHORS "
        "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER\n * LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM,\n * OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE\n * SOFTWARE.": {"mit"},
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following "
        "disclaimer.": {"bsd"},
        "You should have received a copy of the GNU General Public License\nalong with this program. If not, see the site.": {"gpl"},
        "https://creativecommons.org/licenses/by-nc/4.0/": {"cc-by-nc"},
        "https://creativecommons.org/licenses/by/4.0/ and https://creativecommons.org/licenses/by-nc-sa/4.0/": set(),
        "The software is provided with a list of conditions.": set(),
        **{f"""This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
        This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details. You should have
        received a copy of the GNU {kind}General Public License along with this {what}.""": {label}
           for kind, label in (("", "gpl"), ("Lesser ", "lgpl"), ("Affero ", "agpl")) for what in ("program", "library", "tool")},
    }
    for text, labels in found.items():
        assert {n[2] for n in matcher.find(words.letter_words(text.encode()))[1]} == labels
    for label, paragraphs in licences.TEMPLATES.items():
        for text in paragraphs:
            assert {n[2] for n in matcher.find(words.letter_words(text.encode()))[1]} == {label}


def test_piece_counts_equal_greedy_splitting(spark):
    rng = random.Random(6)
    first = {"".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(25)}
    later = {"".join(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(25)}

    def greedy(word):
        at = n = 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in (later if at else first)), None)
            if end is None:
                return 1
            at, n = end, n + 1
        return n

    counter = PieceCounter(first, later)
    words = ["".join(rng.choices("abcd", weights=[9, 9, 9, 1], k=rng.randrange(1, 14))) for _ in range(3000)]
    assert [counter.count(w) for w in words] == [greedy(w) for w in words]
    docs = spark.createDataFrame([(" ".join(words[:50]),), (None,), ("  ",)], "text string")
    got = [r[0] for r in docs.select(token_count(F.col("text"), counter, spark)).collect()]
    assert got == [sum(map(greedy, words[:50])), 0, 0]


def test_pieces_of_words_without_a_marked_start_and_of_unknown_characters():
    counter = PieceCounter(["", "a", "ab"], ["1", "2", "20", "a", "b", "\u4e2d", "xyz"], by_bytes=True)
    counts = {"2012": 4, "\u4e2d" * 280: 281, "ab\U0001f600ab": 7, "\U0001f600": 5, "xya": 4, "axyz": 2, "abxy": 3}
    assert {w: counter.count(w) for w in counts} == counts
    assert PieceCounter(["a"], ["b"], by_bytes=True).count("b") == 4  # the mark is three bytes, too

    rng = random.Random(12)
    for _ in range(60):
        first, later = ({"".join(rng.choices("ab\u00f1", k=rng.randrange(1, 5))) for _ in range(9)} for _ in range(2))
        first.add("")
        counter = PieceCounter(first, later, by_bytes=True)
        for word in ("".join(rng.choices("ab\u00f1\u4e2d", k=rng.randrange(1, 12))) for _ in range(50)):
            at = max(e for e in range(len(word) + 1) if word[:e] in first)
            n = 1
            while at < len(word):
                end = next((e for e in range(len(word), at, -1) if word[at:e] in later), None)
                n += 1 if end else len(word[at].encode())
                at = end or at + 1
            assert counter.count(word) == n, (first, later, word)


def test_grams_and_distances_equal_plain_counting():
    # Made-up texts of letters, signs and a broken character.
    rng = random.Random(8)
    texts = ["", " ", "..", "a", "...Ab  c!"] + ["".join(rng.choice("aBé漢😀 .1\n\ud800") for _ in range(rng.randrange(30))) for _ in range(300)]
    for text in texts:
        plain = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        grams = [plain[i:i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1)]
        want = sorted(sum(ord(c) << 21 * (len(g) - 1 - i) for i, c in enumerate(g)) for g in grams if g != " " and (len(g) < 3 or g[1] != " "))
        assert sorted(language.grams_of(text).tolist()) == want
    learnt = language._ranked("the cat and the hat")
    places = np.full((len(learnt), 2), language.PLACES)
    places[np.argsort(np.argsort(learnt)), 0] = np.arange(len(learnt))
    profiles = language.Profiles(["x", "y"], np.sort(learnt), places)
    own = language._ranked("the hen").tolist()
    far = sum(abs(places[i, 0] - n) if (i := np.searchsorted(profiles.grams, g)) < len(learnt) and profiles.grams[i] == g else language.PLACES
              for n, g in enumerate(own))
    assert language.nearest("the hen", profiles) == ("x", 1 - far / (language.PLACES * len(own)))
    assert language.nearest(None, profiles) == language.nearest("12 !", profiles) == ("und", 0.0)


def test_languages_by_profile(spark):
    # Made-up sentences of two invented languages.
    rng = random.Random(7)
    speak = {"x": ["bar", "lor", "öm", "ti"], "y": ["shu", "kek", "wo", "zin"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(speak[lang], k=rng.randrange(1, 4))) for _ in range(n))

    rows = [(lang, text(lang, 60)) for lang in "xy" for _ in range(20)] + [(None, "bar"), ("y", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    tests = [(lang, text(lang, n)) for lang in "xy" for n in (3, 10, 500)] + [("und", None), ("und", " 12 ?")]
    frame = spark.createDataFrame(tests, "lang string, text string")
    got = frame.select("lang", language.language_of(F.col("text"), profiles, spark).alias("l")).collect()
    assert all(r.lang == r.l.language and 0 <= r.l.score <= 1 for r in got)
    none = language.learn_profiles(frame.limit(0))
    assert frame.select(language.language_of(F.col("text"), none, spark)["language"]).distinct().collect() == [("und",)]


def test_quality_model_on_held_out_documents(spark):
    # Made-up prose and made-up junk.
    rng = random.Random(8)

    def text(good):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
        return " ".join(words).capitalize() + "." if good else " | ".join(w.upper() for w in words)

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)] + [(600, None, 1), (601, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn(
        "statistics", quality.statistics_of(F.col("text")))
    model = quality.fit(docs.where("doc_id % 5 > 0"))
    scored = docs.select("doc_id", "label", quality.score_of(F.col("statistics"), model, spark).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.3) == r.label for r in scored if r.doc_id < 600 and r.doc_id % 5 == 0)
    unlearned = quality.fit(docs.limit(0))
    assert {r[0] for r in docs.select(quality.score_of(F.col("statistics"), unlearned, spark)).collect()} == {0.5}
