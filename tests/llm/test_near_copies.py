"""Near-copy groups against all pairs compared by brute force."""

import random

import pytest

from qalens.llm.components import components
from qalens.llm.near_copies import group_near_copies

SCHEMA = "doc_id long, text string, component_id string, node string"


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_texts():
    """Originals of many lengths with copies from exact to far, and odd rows."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c", "A b\x0bc", "a b c"]
    for size in (6, 9, 10, 11, 12, 19, 20, 21, 30, 45, 80, 200, 4000):
        for _ in range(3):
            words = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts += [" ".join(words), " ".join(words).upper(), " ".join(words[:-1]), " ".join(words[1:] + ["end"])]
            texts += [edited(words, rng, n) for n in (1, 1, 2, 3, max(1, size // 60), max(1, size // 30))]
    base = [f"common{i}" for i in range(150)]
    texts += [edited(base, rng, rng.randrange(6)) for _ in range(150)]  # one large group, near and less near
    return list(enumerate(texts))


def brute_force(rows, width, percent):
    sets, parent = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 60)])
def test_same_groups_as_all_pairs(spark, width, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in group_near_copies(docs, width=width, percent=percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(7, text, "", ""), (7, text, "", ""), (None, text, "", ""), (9, text + " more", "", "")], SCHEMA)
    got = sorted((r.doc_id or 0, r.component_id) for r in group_near_copies(docs).collect())
    assert got == [(0, None), (7, 7), (7, 7), (9, 7)]
    assert group_near_copies(docs.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 700)] + [(3, 3)]
    rng.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(101), 0), **dict.fromkeys(range(500, 700), 500)}
