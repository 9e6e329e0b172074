"""Connected components against union-find, on chains, stars and random graphs."""

from __future__ import annotations

import random

from jobsync.operators import clusters


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_random_graph_with_loops_and_repeats(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += links[:20] + [(7, 7), (900, 900)]
    links += [(1000, 1000 + i) for i in range(1, 60)]
    got = clusters.connected(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {r.node: r.label for r in got} == union_find(links)
    assert len(got) == len({r.node for r in got})


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    order = list(range(10_000))
    random.Random(5).shuffle(order)
    rounds = []
    stage = clusters.stage
    monkeypatch.setattr(clusters, "stage", lambda df, name: rounds.append(name) or stage(df, name))
    got = clusters.connected(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"))
    assert {r.label for r in got.select("label").distinct().collect()} == {0}
    assert got.count() == 10_000
    assert len(rounds) <= 16


def test_no_links(spark):
    assert clusters.connected(spark.createDataFrame([], "a long, b long")).count() == 0
