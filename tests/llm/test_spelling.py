"""Spelling variants against a full comparison of made-up words."""

from __future__ import annotations

import itertools
import random

import pytest

from jobsync.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def expected(counts: dict[str, int]):
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w] and max(words[v] for v in near[w]) >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def found(spark, counts: dict[str, int]):
    occurrences = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)], "word string, n int")
    return sorted((tuple(r) for r in spelling.variants(occurrences).collect()), key=lambda r: r[0])


@pytest.mark.parametrize("block", [20_000, 16])
def test_equals_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "ASKED", 50)
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(500)}
    words |= {"".join(w) for w in itertools.product("xy", repeat=6)} | {"z" * k for k in range(4, 40)}
    counts = {w: rng.choice([1, 3, 4, 7, 9, 20, 50]) for w in sorted(words)}
    assert found(spark, counts) == expected(counts)


def test_chains_of_forms_lead_to_one_root(spark):
    counts = {"aaaaa" + "b" * k: 3 * 2 ** k for k in range(8)}
    got = found(spark, counts)
    assert got == expected(counts) and {r[2] for r in got} == {"aaaaa" + "b" * 7}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ça va, NAÏVE café-bar! x2y", "a"), (2, None, "b"), (3, "", "c"), (4, "日本 don’t", "d"), (1, "Va", "a")],
                                 "doc_id long, text string, word string")
    assert sorted((r.doc_id, r.word) for r in spelling.words(docs).collect()) == [
        (1, "bar"), (1, "café"), (1, "naÏve"), (1, "va"), (1, "va"), (1, "x"), (1, "y"), (1, "Ça"), (4, "don"), (4, "t")]
    assert found(spark, {}) == []


def test_very_long_words(spark):
    long = "ab" * 20_000
    got = found(spark, {long: 9, long[1:]: 4, long[:-1] + "c": 3})
    assert {r[1] for r in got} == {None, long} and {r[2] for r in got} == {long}
