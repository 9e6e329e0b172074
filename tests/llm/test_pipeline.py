"""The corpus pipeline over made-up documents with odd rows: what each stage removes."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from jobsync.sinks import stage

WORDS = [a + b for a in ("ba", "de", "fi", "go", "ku", "la", "mo", "ne") for b in ("ra", "st", "lin", "tor", "vex", "nd")]


def test_each_stage_keeps_all_but_what_it_is_for(spark, data_dir):
    rng = random.Random(12)
    one, two, three = (" ".join(rng.choice(WORDS) for _ in range(90)) + "." for _ in range(3))
    secret = "password = hunter2hunter2"  # made up for the test
    rows = [(1, one), (1, two), (None, three), (2, one), (3, None), (4, ""), (5, f"{' '.join(reversed(two.split()))} {secret}")]
    docs = spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    columns, left = docs.columns, []
    for name, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, f"{data_dir}/sf0.001"), "pipeline_test")
        left.append(Counter(r.doc_id for r in docs.collect()))
        if name == "secrets masked":
            assert secret not in "".join(r.text or "" for r in docs.collect())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    toxic, near, masked, balanced, encoded = left
    assert toxic == Counter([1, 1, None, 2, 3, 4, 5])
    assert near == masked == Counter([1, 1, None, 3, 4, 5])
    assert set(balanced) == set(masked) and encoded == balanced
