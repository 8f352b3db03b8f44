"""Chats, shards, mixes and vector search: exact round trips and their promises on odd rows."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from qalens.llm import topk
from qalens.llm.chat import END, START, format_chats, read_loss, read_turns
from qalens.llm.mixing import mix_sources, source_targets
from qalens.llm.shards import shard_documents
from qalens.llm.topk import top_matches


def test_chats_are_read_back_exactly(spark):
    # Made-up turns; some texts imitate the template's markers.
    rng = random.Random(2)
    parts = [START, END, "<|im_next|>", "<|nl|>", "<\\|", "<", "\\", "|", "\n", "ok", "é😀", "$1", ""]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "a\nb<|", None]),
             rng.choice([None, "".join(rng.choices(parts, k=5))])) for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(60, None, "user", "no turn"), (60, 0, "assistant", "x"), (60, 0, "assistant", "x"), (None, 1, "user", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    chats = format_chats(turns)
    back = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted")
    want = defaultdict(list)
    for conv, turn, role, text in rows:
        want[conv].append((-1 if turn is None else turn, role or "", text or ""))
    got = back.collect()
    assert len(got) == len(want)
    for r in got:
        told = sorted((t[0], t[1], t[2]) for t in want[r.conv_id])
        assert sorted((t.role, t.text) for t in r.turns) == sorted(t[1:] for t in told)
        assert [t.role for t in r.turns if t.role != "a\nb<|"] == [t[1] for t in told if t[1] != "a\nb<|"]
        assert r.loss == "".join(t.text for t in r.turns if t.role == "assistant")
        blocks = 1 + sum(a.role != b.role for a, b in zip(r.turns, r.turns[1:]))
        assert r.formatted.count(START) == blocks
    assert format_chats(turns.limit(0)).count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rng = random.Random(3)
    texts = ["x" * rng.randrange(400) + str(i) for i in range(3000)] + ["copy" * 40] * 1500 + [None, "", "é" * 9]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)
    got = shard_documents(docs, 8).collect()
    assert len(got) == len(rows)
    slots, sizes, places = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        assert r.size == len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        places[r.text].add(r.shard)
    share = sum(sizes.values()) / 8
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(s - share) <= 0.05 * share for s in sizes.values())
    hot = places.pop("copy" * 40)
    assert all(len(p) == 1 for p in places.values()) and max(hot) - min(hot) == len(hot) - 1
    assert shard_documents(docs.limit(0), 8).count() == 0
    assert {r.shard for r in shard_documents(docs.limit(1), 1).collect()} == {0}


def test_targets_share_what_full_sources_leave():
    assert source_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert source_targets([10, 0], [1, 1], 1.5, 2) == [15, 0]
    assert source_targets([], [], 1.5, 2) == []


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", "c", None]), "t") for i in range(2500)]
    rows += [(9000, None, "a", "t"), (9001, " \n", "empty", "t"), (9002, "w " * 20_000, "b", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    for s in target:  # "b" holds one document as large as all its others
        nearest = 10_000 if s == "b" else max(3, 0.003 * target[s])
        assert abs(taken[s] - target[s]) <= nearest
    again = mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in again}
    assert mix_sources(docs.limit(0)).count() == 0


def test_favoured_documents_are_drawn_more_often(spark):
    rows = [(i, "one two three four", "a") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = mix_sources(docs, share=0.3, favour=F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3)).collect()
    drawn = [sum(r.copies for r in got if r.doc_id % 3 == kind) for kind in range(3)]
    assert sum(drawn) == pytest.approx(1800, abs=5)
    assert drawn[0] < 10 and drawn[2] / drawn[1] == pytest.approx(2, rel=0.15)  # chances of 0, 0.3 and 0.6
    texts = [(i, "word " * (1 if i % 2 else 16), "a") for i in range(4000)]
    got = mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string"), share=0.2).collect()
    long, short = (sum(r.copies for r in got if r.size == size) for size in (16, 1))
    assert long / short == pytest.approx(4, rel=0.3)


@pytest.mark.parametrize("block", [4096, 5])
def test_best_matches_equal_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK", block)
    rng = random.Random(5)
    vectors = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(150)] + [[0.25] * 6] * 150 + [[9e4] * 6]
    odd = [None, [0.5, None], [math.nan], [math.inf, 0.0], [], [0.5, 0.5]]
    rows = list(enumerate(vectors + odd))
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, rank int").repartition(6)
    got = defaultdict(list)
    for r in top_matches(docs, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert got.pop(q) == [(i, -s) for s, i in scores[:7]]
    assert not got
    assert top_matches(docs.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert top_matches(docs.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_matches_of_large_components_equal_python_integers(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(300)]
    for i, size in ((5, 1e6), (6, 2e6), (7, -2e6), (10, 1e6), (20, 3.0)):
        rows[i][1][0] = size
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_matches(frame, frame.vec_id % 10 == 0).collect()}
    whole = {i: [int(np.floor(1024 * c)) for c in v] for i, v in rows}
    for query in range(0, 300, 10):
        scores = sorted(((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query))[:10]
        assert [got[query, k + 1] for k in range(10)] == [(i, -s) for s, i in scores]
    frame = spark.createDataFrame([(0, [3e15, 0.0]), (1, [3e15, 1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="64 bits"):
        top_matches(frame, frame.vec_id == 0).collect()
