"""Reachability on made-up links: cycles, long chains, repeated links and unknown ids."""

import random

from qalens.operators.graph import reachable
from qalens.plans.bugs import blocker_progress
from qalens.sources.tables import DDL


def steps_from(links, start):
    found, border = {start: 0}, [start]
    while border:
        border = [b for a in border for x, b in links if x == a and b not in found and not found.update({b: found[a] + 1})]
    return found


def test_shortest_steps_equal_a_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(80)] + [(1, 1), (1, 2), (1, 2), (2, 1)]
    links += [(100 + i, 101 + i) for i in range(30)]
    got = reachable(spark.createDataFrame(links, "from long, node long"), spark.createDataFrame([(s,) for s in (1, 2, 7, 100, 500)], "start long"))
    want = {(s, node, n) for s in (1, 2, 7, 100, 500) for node, n in steps_from(links, s).items()}
    assert {tuple(r) for r in got.collect()} == want


def test_progress_over_a_chain_of_a_thousand_bugs_and_a_cycle(spark):
    def bug(i, blockers, resolution="FIXED", keywords=(), seq=None):
        return {"id": i, "depends_on": blockers, "resolution": resolution, "keywords": list(keywords), "seq": seq or i}

    rows = [bug(i, [i + 1, i + 1]) for i in range(1, 1000)] + [bug(1000, [])]
    rows += [bug(2000, [1, 9999], None, ["meta"]), bug(2001, [2002], None, ["META", "meta"]), bug(2002, [2003], " "),
             bug(2003, [2001, 2002], "WONTFIX"), bug(2004, [2004], None, ["meta"]), bug(2005, [1], None, ["meta"], 5000),
             bug(2005, [], None, ["meta"], 6000), bug(2006, [1], None, ["metadata"])]
    got = {r.bug_id: tuple(r)[1:] for r in blocker_progress(spark.createDataFrame(rows, DDL["bugs"])).collect()}
    assert got == {2000: (1000, 1000, 0, 1000, 1.0), 2001: (2, 1, 1, 2, 0.5), 2004: (0, 0, 0, 0, None), 2005: (0, 0, 0, 0, None)}
