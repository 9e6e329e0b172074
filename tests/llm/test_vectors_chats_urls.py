"""Vector operators against brute force; chat and url operators on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsync.llm import conversations, near_vectors, neighbours, url_filter

BAD = [(9001, None), (9002, [0.0] * 16), (9003, [math.nan] * 16), (9004, [1.0, None] + [0.0] * 14), (9005, [math.inf] + [0.0] * 15)]


def embeddings(spark, rows):
    return spark.createDataFrame([(int(i), None if v is None else [None if x is None else float(x) for x in v], 1, "own") for i, v in rows],
                                 "vec_id long, embedding array<float>, label int, vec string")


def clustered(seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(60, 16))
    v = np.concatenate([rng.normal(size=(500, 16)), *[c + rng.normal(size=(8, 16)) * 0.15 for c in centres], np.tile(centres[0], (30, 1))])
    return (v * rng.uniform(0.5, 2, size=(len(v), 1))).astype(np.float32)


def test_near_vectors_are_those_of_a_full_comparison(spark):
    v = clustered(1)
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in near_vectors.near_vectors(embeddings(spark, [*enumerate(v), *BAD])).collect()}
    links = np.array([got[i].n_links for i in range(len(v))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.97 * near.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in BAD) and len(got) == len(v) + len(BAD)
    assert near_vectors.near_vectors(embeddings(spark, [])).count() == 0


def test_cells_with_many_vectors_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    rng = np.random.default_rng(2)
    v = rng.normal(size=16) + rng.normal(size=(120, 16)) * 0.02
    assert {r.n_links for r in near_vectors.near_vectors(embeddings(spark, enumerate(v))).collect()} == {119}


@pytest.mark.parametrize("count, groups", [(5000, 5), (8000, 4), (3000, 0)])
def test_graph_of_one_shard_finds_neighbours_in_tight_groups(count, groups):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(count, 64))
    if groups:
        v = rng.normal(size=(groups, 64))[rng.integers(groups, size=count)] + v * 0.1
    v = (v / np.linalg.norm(v, axis=1)[:, None]).astype(np.float32)
    asked = v[::40]
    found = neighbours.look_up(v, neighbours.build(v), asked, 20, neighbours.BEAM)
    best = np.argsort(-(asked @ v.T), axis=1)[:, :20]
    assert np.mean([len({*a} & {*b}) / 20 for a, b in zip(found.tolist(), best.tolist())]) >= 0.95


def test_neighbours_recall_and_ties(spark):
    v = clustered(3)
    out = neighbours.neighbours(embeddings(spark, [*enumerate(v), *BAD]), F.col("vec_id") % 20 == 0, k=10).collect()
    score = v.astype(float) @ v.astype(float).T
    found, asked = 0, range(0, len(v), 20)
    for q in asked:
        rows = sorted((r for r in out if r.query_id == q), key=lambda r: r.rank)
        best = sorted((i for i in range(len(v)) if i != q), key=lambda i: (-score[q, i], i))[:10]
        assert [r.rank for r in rows] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        found += len({r.vec_id for r in rows} & set(best))
    assert found >= 0.95 * 10 * len(asked)
    few = neighbours.neighbours(embeddings(spark, [(0, v[0]), (1, v[1]), (2, v[1])]), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", 1, None, "user", "hi <|im_end|>", 1.0), ("t", 2, 1, "assistant", "a<||b", 0.0), ("t", 3, 1, "assistant", None, 5.0),
            ("t", 4, 3, "us\ner", "more", 1.0), ("u", 1, 2, "user", "circle", 1.0), ("u", 2, 1, "user", "circle", 1.0)]
    messages = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")
    out = (conversations.formatted(messages, 2).withColumn("turns", conversations.parsed(F.col("formatted")))
           .withColumn("learnt", conversations.learnt(F.col("segments"))).orderBy("rank").collect())
    assert [(r.tree, r.leaf) for r in out] == [("t", 4), ("t", 2)]
    assert [tuple(t) for t in out[0].turns] == [("user", "hi <|im_end|>"), ("assistant", ""), ("us\ner", "more")]
    assert out[1].learnt == "a<||b" and "".join(s.text for s in out[1].segments) == out[1].formatted


def test_long_conversation(spark):
    rows = [(5, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(300)] + [(6, None, None, None)]
    got = {r.conv_id: r for r in conversations.digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[5].n_turns == 300 and got[5].loss_chars == sum(len(f"turn {i}") for i in range(1, 300, 2)) and got[6].n_turns == 1


def test_url_rules_and_trust(spark):
    link = '<a href="http://bad.net/x">'
    rows = [(1, "http://A.Example.org/es/1?q", None), (2, "x://example.org/en/2#a", ""), (3, "no scheme", None), (4, None, None),
            (5, "http://bad.net/block/1", ""), (6, "http://bad.net/block/2", ""), (7, "http://bad.net/else", ""),
            (8, "http://friend.info/a", link), (9, "http://good.info/a", "")]
    rules = [*url_filter.RULES, url_filter.Rule("block", "bad.net", "/block/")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("own"))
    got = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert (got[2].rule, got[2].verdict) == ("org/", "allow")
    assert all((got[i].host, got[i].path, got[i].rule, got[i].verdict) == ("", "", None, "allow") for i in (3, 4))
    assert got[7].rule is None and got[7].verdict == "block" and got[8].verdict == "block" and got[9].verdict == "allow"


def test_trust_equals_the_solved_equations(spark):
    rng = np.random.default_rng(4)
    n = 30
    counts = rng.integers(1, 5, (n, n)) * (rng.random((n, n)) < 0.1) * (1 - np.eye(n, dtype=int))
    counts[5] = 0  # links nowhere
    links = spark.createDataFrame([(f"h{i}", f"h{j}", int(counts[i, j])) for i, j in zip(*counts.nonzero())], "src string, dst string, n long")
    allowed, blocked = (np.arange(n) % 7 == 0) * 1.0, (np.arange(n) % 7 == 3) * 1.0
    seeds = spark.createDataFrame([(f"h{i}", float(allowed[i]), float(blocked[i])) for i in range(n)], "host string, allowed double, blocked double")
    got = {r.host: r for r in url_filter.trust(links, seeds).collect()}
    for name, m, start in (("trust", counts, allowed), ("distrust", counts.T, blocked)):
        part = m / np.maximum(m.sum(axis=1, keepdims=True), 1)
        want = np.linalg.solve(np.eye(n) - url_filter.FOLLOWED * part.T, start)
        assert all(abs((got[f"h{i}"][name] if f"h{i}" in got else 0.0) - want[i]) < 0.1 for i in range(n))


def test_sites_under_one_suffix_share_no_trust(spark):
    pages = spark.createDataFrame([("www.shop.co.uk", ""), ("bank.co.uk", "//a.example.com/x")], "host string, html string")
    got = {(r.src, r.dst) for r in url_filter.host_links(pages).collect()}
    assert got == {("www.shop.co.uk", "shop.co.uk"), ("shop.co.uk", "www.shop.co.uk"), ("bank.co.uk", "a.example.com"),
                   ("a.example.com", "example.com"), ("example.com", "a.example.com")}
