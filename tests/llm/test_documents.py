"""Document operators against brute force, round trips and held-out accuracy.

All texts, credentials and insults here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsync.llm import licences, mixing, near_copies, pieces, secrets, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, bag string"
WORDS = [a + b for a in ("ba", "de", "fi", "go", "ku", "la", "mo", "ne") for b in ("ra", "st", "lin", "tor", "vex", "nd", "")]
ODD = [(900, None), (901, ""), (902, " \n "), (903, "word"), (904, "x" * 300_000), (905, "a b c " * 20_000), (906, "é▁漢 \U0001F600 <|")]


def documents(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), "own", "own") for i, t in rows], DOCS)


def sentence(rng, n=8):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def text(rng, sentences=10):
    return " ".join(sentence(rng) for _ in range(sentences))


def similarity(a, b):
    def bag(t):
        words = re.findall(r"[^\W_]+", t.lower())
        return Counter(zip(*[words[k:] for k in range(5)])) if len(words) >= 5 else Counter([tuple(words)])

    x, y = bag(a), bag(b)
    return sum((x & y).values()) / sum((x | y).values())


def test_near_copies_are_those_of_a_full_comparison(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(25):
        base = text(rng, 12).split()
        for changes in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    label = list(range(len(rows)))
    for i, a in rows:
        for j, b in rows[:i]:
            if i // 6 == j // 6 and similarity(a, b) >= 0.8:
                lo, hi = sorted((label[i], label[j]))
                label = [lo if x == hi else x for x in label]
    found = near_copies.near_copies(documents(spark, rows + ODD + [rows[7]])).collect()
    got = {r.doc_id: r for r in found if r.kept or r.doc_id != 7}
    assert len(found) == len(rows) + len(ODD) + 1 and sum(r.kept for r in found if r.group_id == label[7]) == 1
    got.setdefault(7, next(r for r in found if r.doc_id == 7))
    assert [got[i].group_id for i, _ in rows] == label
    assert all(got[i].kept for i, _ in ODD)
    assert all(got[i].kept == (label[i] == i) for i, _ in rows)


def test_copies_with_other_typography_or_without_spaces(spark):
    rng = random.Random(8)
    plain = " ".join(f"{text(rng, 1)[:-1]} don't - \"{rng.choice(WORDS)}\"." for _ in range(12))
    curly = plain.replace("'", "\u2019").replace(" - ", "\u00a0\u2014\u00a0").replace(' "', " \u201c").replace('"', "\u201d")
    han = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(200))
    edited = han[:100] + "\u3001" + han[101:150] + "\u3002\n" + han[150:]
    got = {r.doc_id: r.group_id for r in near_copies.near_copies(documents(spark, [(1, plain), (2, curly), (3, han), (4, edited)])).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3}


def test_signatures_estimate_the_weighted_similarity():
    a, b = np.array([0, 0, 0, 1, 1, 1]), np.array([1, 2, 3, 1, 2, 4]).astype(np.uint64)
    times = np.array([9, 2, 1, 5, 2, 3])
    agree = [np.mean(np.equal(*near_copies.signatures(a, b + np.uint64(10 * k), times, 2))) for k in range(60)]
    assert abs(np.mean(agree) - 7 / 15) < 0.03


def test_groups_among_bags_match_pairwise_overlap():
    rng = np.random.default_rng(2)
    bags = [np.unique(rng.integers(0, 40, 30)).astype(np.uint32) for _ in range(60)]
    near = [[len(np.intersect1d(x, y)) / len(np.union1d(x, y)) >= 0.5 for y in bags] for x in bags]
    label = np.arange(60)
    for _ in range(60):
        label = np.array([min(label[j] for j in range(60) if near[i][j]) for i in range(60)])
    assert (near_copies.groups_among(bags, 0.5) == label).all()


def test_copies_leave_one_document_of_each_group(spark):
    rng = random.Random(3)
    same, other = text(rng), text(rng)
    left = near_copies.drop_near_copies(documents(spark, [(4, same), (2, same), (2, same), (7, other)]))
    assert sorted(r.doc_id for r in left.collect()) == [2, 7]
    assert left.columns == documents(spark, []).columns
    assert near_copies.near_copies(documents(spark, [])).count() == 0


def test_unlike_texts_stay_whatever_their_ids(spark):
    rng = random.Random(9)
    one, two, three, four = (text(rng) for _ in range(4))
    rows = [(1, one), (1, two), (None, three), (None, four), (None, one), (5, three), (None, None), (6, "")]
    left = near_copies.drop_near_copies(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([(1, one), (1, two), (5, three), (None, four), (None, None), (6, "")])


def test_toxicity_on_held_out_documents_and_the_sentence_at_fault(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        t, bad = text(rng), i % 5 == 0
        if bad:
            t += " You " + rng.choice(["blockhead", "dunderhead", "nitwit"]) + rng.choice(["", "s"]) + " again. " + text(rng, 3)
        rows.append((i, t))
        labels.append((i, None if i == 3 else int(bad)))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score(documents(spark, rows + [(1000 + i, t) for i, t in ODD]), labels).collect()
    own = [r for r in got if r.doc_id < 900 and r.held_out]
    assert len(own) > 100 and all(r.predicted == (r.doc_id % 5 == 0) for r in own)
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 907
    for r in own:
        assert all(re.search("head|nitwit", r.text[s.start:s.end]) for s in r.offending)
    clean = toxicity.drop_toxic(documents(spark, rows), labels)
    assert clean.count() == 720 and clean.columns == documents(spark, []).columns


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score(documents(spark, ODD), none).collect()} == {0.0}
    assert toxicity.score(documents(spark, []), none).count() == 0


def test_secret_patterns():
    key = "AKIA" + "Q7" * 8
    t = f"é Password: hunter22x, token=short api_key = 'abcdefgh12' {key} {'0a' * 16} AKIA77 {'f' * 31}"
    found = [(k, t[a:b]) for k, a, b, _ in secrets.find(t)[0]]
    assert found == [("assign", "Password: hunter22x"), ("assign", "api_key = 'abcdefgh12"), ("access", key), ("hex", "0a" * 16)]


def test_inferred_formats_find_credentials_without_a_name(spark):
    rng = random.Random(5)
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"{text(rng, 2)} token = \"{hexes(40)}\" internationalisation{rng.choice(WORDS)} x") for i in range(150)]
    bare = hexes(12) + "1f" + hexes(12)
    rows += [(500, f"see {bare} there"), (501, "see internationalisations there"), (502, None)]
    got = {r.doc_id: r for r in secrets.secrets(documents(spark, rows)).collect()}
    assert [(s.kind, s.start, s.end) for s in got[500].spans] == [("format", 4, 30)] and not got[500].found
    assert not got[501].spans and not got[502].spans
    masked = {r.doc_id: r for r in secrets.redact(documents(spark, rows)).collect()}
    assert masked[500].text == "see [secret] there" and masked[500].n_chars == 18
    assert masked[501].text == rows[151][1] and masked[502].text is None


def test_rows_are_converted_a_few_at_a_time():
    seen = []
    parts = pieces.converted([pd.Series(["a", None] * pieces.HELD)], lambda t: seen.append(t) or [1])
    assert len(next(parts)) == pieces.HELD and len(seen) == pieces.HELD // 2
    assert sum(map(len, parts)) == pieces.HELD


def test_pieces_have_the_best_score_and_restore_every_text(spark):
    vocabulary = pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec = pieces.Codec(vocabulary)
    score = {vocabulary.pieces[i]: s for i, s in vocabulary.scores.items()}
    for t in ["The thorn and other things.", "naturally  spaced", "été", "an\tunit 42"]:
        marked = "▁" + t.replace(" ", "▁")
        best = [0.0]
        for end in range(1, len(marked) + 1):
            best.append(max([best[a] + score[marked[a:end]] for a in range(end) if marked[a:end] in score] + [best[-1] + codec.uncovered]))
        ids = codec.encode(t)
        assert sum(vocabulary.scores.get(i, codec.uncovered) for i in ids) == best[-1]
    rng = random.Random(6)
    rows = ODD + [(i, text(rng)) for i in range(20)]
    back = documents(spark, rows).select("doc_id", "text", pieces.encode("text", vocabulary).alias("ids"))
    assert all(r.text == r.back for r in back.select("text", pieces.decode("ids", vocabulary).alias("back")).collect())


def test_mixing_reaches_the_shares(spark):
    rng = random.Random(7)
    tongues = {"x": WORDS[:20], "y": WORDS[20:40], "z": WORDS[40:]}
    rows = [(i, " ".join(rng.choices(tongues[d], k=rng.randrange(5, 80))), d) for i in range(600) for d in ["x" if i % 6 else rng.choice("yz")]]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(i, t) for i, t in ODD if i != 905], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, d) for i, _, d in rows if i % 2 == 0], "doc_id long, domain string")
    out = mixing.mix(docs, labelled, {"x": 0.5, "y": 0.3, "z": 0.2})
    total = out.select(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("domains")[d]) for d in "xyz"]).first()
    assert np.allclose(np.array(total) / sum(total), [0.5, 0.3, 0.2], atol=0.005)
    assert out.filter("rate < 0 OR copies < 0").isEmpty() and out.count() == docs.count()
    assert {r.rate for r in mixing.mix(docs, labelled.limit(0), {"x": 1.0}).collect()} == {1.0}


@pytest.mark.parametrize(("quoted", "found"), [
    ("Junk. Released under the MIT License.\nMore", ["MIT"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("x\nLicensed under the Apache License, Version 2.0.\nThis work is licensed under the GNU General Public License, version 3.", ["Apache-2.0", "GPL-3.0"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and files, subject to the following conditions:\n\n"
     "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n\n"
     "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY\nOF ANY KIND.", ["MIT"]),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("no full stop here\nLicensed under either of Apache License, Version 2.0 or the [MIT license](LICENSE-MIT) at your option.", ["Apache-2.0", "MIT"]),
    ("This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n"
     " * License as published by the Free Software Foundation; either\n * version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1"]),
    ("                GNU AFFERO GENERAL PUBLIC LICENSE\n                   Version 3, 19 November 2007\n", ["AGPL-3.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that\n"
     "the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("Made available under the terms of the Eclipse Public License 2.0 which comes with it.", ["EPL-2.0"]),
    ("Released under CC0.", ["CC0-1.0"]),
    ("The text is available under the Creative Commons Attribution-ShareAlike 3.0 License; more", ["CC-BY-SA-3.0"]),
    ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause\nint x;", ["GPL-2.0", "BSD-3-Clause"]),
    ("/* SPDX-License-Identifier: LicenseRef-Own */ and more", ["LicenseRef-Own"]),
    ('{"license": "ISC", "main": "x.js"}', ["ISC"]), ("## License\n\nMIT\n", ["MIT"]),
    ("This code is not licensed under the MIT License.", []), ("Released under the supervision of MIT.", []),
    ("A driving licence is required.", []), ("", []),
])
def test_licence_rules(quoted, found):
    assert [name for _, _, name in licences.licences(licences.known_sentences(quoted))] == found


def test_licences_of_odd_documents(spark):
    assert {len(r.licences) for r in licences.scan(documents(spark, ODD)).collect()} == {0}


def test_span_digest(spark):
    one = secrets.secrets(documents(spark, [(1, "token=abcdefgh")])).select(F.sha2(secrets.listed("found"), 256)).first()[0]
    assert one == hashlib.sha256(b"assign:0:14").hexdigest()


@pytest.mark.parametrize("text", ["MIT License" + "-" * 200_000 + "x", "MIT License" + "(" * 200_000 + "x", "Software." + "\n" * 200_000 + "x",
                                  "license " * 40_000], ids=["dashes", "brackets", "lines", "names"])
def test_licence_scan_takes_time_in_proportion_to_long_texts(text):
    start = time.process_time()
    licences.known_sentences(text)
    assert time.process_time() - start < 5


@pytest.mark.parametrize("title", ["MIT License", "The MIT License (MIT)", "-- MIT License (-) (2020) --", "# MIT License #", "MIT License ((Expat)",
                                   "Apache License\nsee MIT License\nMIT License"])
def test_licence_titles(title):
    assert licences.known_sentences(title)[-1][2] == "names MIT"


def test_ids_decode_to_every_text(spark):
    # Made-up texts: none, empty, repeated, marks, odd spaces and characters outside the vocabulary.
    texts = [None, "", "a b", "a b", " two  spaces ", "\u2581mark \u2581", "\U0001F9EA \u0e01\n\t\r\x00", "x" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in pieces.round_trip(rows).collect()}
    assert len(got) == len(texts) and all(r["restored"] for r in got.values())
    assert got[0]["ids"] is None and got[1]["ids"] == [] and got[2]["ids"] == got[3]["ids"]


@pytest.mark.parametrize("seed", range(20))
def test_secrets_equal_a_plain_search(seed):
    # Made-up credentials and near misses in any order.
    rng = random.Random(seed)
    parts = ["token", "API_KEY", "passwd", "=", ": ", "'", '"', " ", "\n", "\u2003", "AKIA", "Z9" * 7, "0f" * 17, "b" * 31, "caf\u00e9", "word", "x_/y+" * 4]
    t = "".join(rng.choices(parts, k=300))
    group = {"assign": 2, "access": 0, "hex": 0}
    want = [(kind, m.start(), m.end()) for kind, p in (("assign", secrets.ASSIGN), ("access", secrets.ACCESS), ("hex", secrets.HEX))
            for m in p.finditer(t) if len(m[group[kind]]) >= secrets.LEAST[kind]]
    found, others = secrets.find(t)
    assert [s[:3] for s in found] == sorted(want, key=secrets.order) and want
    assert [o[:3] for o in others] == [("format", m.start(), m.end()) for m in secrets.LONG.finditer(t) if len(m[0]) >= secrets.LEAST["format"]
                                       and all(m.end() <= a or b <= m.start() for _, a, b in want)]


def test_ordinary_text_is_learnt_from_every_distinct_long_string(spark):
    rows = [(i, f"{'ab' * 10} {'z' * 50_000} {'xy' * 10}{i + 10} token={'d' * 20}") for i in range(40)] + [(99, None)]
    seen = secrets.strings(documents(spark, rows).repartition(7))
    got = secrets.Ordinary.of(seen.filter("kind = 'format'"))
    assert {s: got.counts[s] for s in ("a", "ab", "ba", "b ", "z", "zz", "z ", "x", "xy", "yx")} == {
        "a": 1, "ab": 10, "ba": 9, "b ": 1, "z": 1, "zz": 49_999, "z ": 1, "x": 40, "xy": 400, "yx": 360}
    assert [tuple(r) for r in seen.filter("kind <> 'format'").collect()] == [("assign", "d" * 20)]
