"""Hard negatives against a full comparison of small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsync.llm import hard_negatives


def expected(rows, anchors, least=80, most=100):
    out = []
    for a, label, vec in (r for r in rows if r[0] in anchors):
        score = {i: sum(x * y for x, y in zip(vec, v)) for i, _, v in rows}
        order = sorted((i for i, _, _ in rows if i != a), key=lambda i: (-score[i], i))
        labels = {i: one for i, one, _ in rows}
        for p in [i for i in order if labels[i] == label][:5]:
            fits = [i for i in order if labels[i] != label and least * score[p] <= 100 * score[i] <= most * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fits[:5])]
    return sorted(out)


def mine(spark, rows, kind="long"):
    table = spark.createDataFrame([(i, one, v, "x") for i, one, v in rows], f"vec_id long, label int, vec array<{kind}>, bucket string")
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())


@pytest.mark.parametrize("bucket_bytes", [4 << 20, 20_000])
def test_equals_a_full_comparison(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(hard_negatives, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(hard_negatives, "FIRST", 20)
    monkeypatch.setattr(hard_negatives, "ASKED", 30)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8)) * 40
    # Labels hold a third of all rows, tight groups, equal vectors and vectors of very unequal length.
    v = np.concatenate([centres[rng.integers(12, size=500)] + rng.normal(size=(500, 8)) * 9, np.tile(centres[0], (60, 1))]) * rng.choice([0.2, 1, 5], size=(560, 1))
    rows = [(i, int(x), [int(y) for y in w]) for i, (x, w) in enumerate(zip(rng.choice(5, size=560, p=[0.36, 0.2, 0.2, 0.2, 0.04]), v))]
    rows.append((560, 1, [0] * 8))
    assert mine(spark, rows) == expected(rows, {r[0] for r in rows if r[0] % 10 == 0})


def test_odd_rows(spark):
    good = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 1.0]), (2, 2, [1.0, 0.75]), (3, 2, [1.0]), (4, 2, [2.0, 2.0]), (20, 3, [-1.0, 0.0])]
    bad = [(5, None, [1.0, 1.0]), (6, 2, None), (7, 2, [1.0, None]), (8, 2, [math.nan, 1.0]), (9, 2, [math.inf, 1.0])]
    assert mine(spark, good + bad, "double") == [(0, 1, 1, 2, 2.0, 1.75)]
    assert mine(spark, good + bad + good, "double") == [(0, 1, 1, 2, 2.0, 1.75)]
    assert mine(spark, [], "double") == mine(spark, good[:1], "double") == []


def test_large_whole_numbers_are_scored_exactly(spark):
    big = 1 << 30
    rows = [(0, 1, [big, 1]), (1, 1, [big, 3]), (2, 1, [big, 2]), (3, 2, [big, 1]), (4, 2, [big, 2])]
    assert mine(spark, rows) == expected(rows, {0})
