"""Licences named or quoted in documents.

A licence is named by a statement ("licensed under the MIT License"), a field ("License: MIT"),
a title on a line of its own or an SPDX line.  These are found anywhere, whatever stands before
or after them in the sentence, and one may name several licences.

A licence is quoted by its sentences.  Each sentence of a text is normalised (lower case, words
only, "licence" as "license") and looked up among known licence sentences.  Names and sentences
give a sequence of identifiers.  Ordered rules then name the licences: a rule matches
identifiers that follow each other, longer rules first, and those that are in no rule are
passed over.

Line ends are ambiguous: licence texts are wrapped, short notices stand on lines of their own.
A text is therefore cut twice, at sentence ends only and also at line ends, and a sentence may
come from either.

Defined results: a null text counts as empty; texts without a known sentence or name have empty
lists; a name without a version gives the family ("GPL"), for Creative Commons 4.0; "or later"
and "only" are left out; an SPDX line gives every licence of its expression, known or not;
spans count characters, end exclusive; repeated rows are reported each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.pyship import ship_by_value
from jobsync.sources.tables import read_table

ship_by_value(__name__)

# Normalised sentences of common licences, as patterns over the whole sentence.
SENTENCES = {
    "mit grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software .* subject to the following conditions( the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software)?",
    "mit notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted",
    "boost grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license .*",
    "zlib grant": r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely .*",
    "as is": r"(the|this) software is provided (as is|by the copyright holders and contributors as is) .*",
    "no liability": r"in no event shall .* (liable|liability) .*",
    "apache compliance": r"you may not use this file except in compliance with the license",
    "apache copy": r"you may obtain a copy of the license at .*",
    "apache basis": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis .*",
    "bsd forms": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met.*",
    "bsd source": r"(1 )?redistributions of source code must retain the above copyright notice .*",
    "bsd binary": r"(2 )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd names": r"(3 )?neither the name of .* may be used to endorse or promote products derived from this software .*",
    "cc0 waiver": r"to the extent possible under law .* waived all copyright and related or neighbou?ring rights to .*",
    "public domain": r"this is free and unencumbered software released into the public domain",
    "all rights": r"all rights reserved",
}
# Which sentences, in this order, are which licence; "names X" alone is X.
RULES = [
    ("MIT", ["mit grant", "mit notice", "as is", "no liability"]),
    ("MIT", ["mit grant", "mit notice", "as is"]),
    ("MIT", ["mit grant", "as is"]),
    ("ISC", ["isc grant", "as is", "no liability"]),
    ("ISC", ["isc grant"]),
    ("0BSD", ["0bsd grant", "as is", "no liability"]),
    ("0BSD", ["0bsd grant"]),
    ("BSL-1.0", ["boost grant"]),
    ("Zlib", ["zlib grant"]),
    ("Apache-2.0", ["names Apache-2.0", "apache compliance", "apache copy", "apache basis"]),
    ("Apache-2.0", ["names Apache-2.0", "apache copy", "apache basis"]),
    ("BSD-3-Clause", ["bsd forms", "bsd source", "bsd binary", "bsd names"]),
    ("BSD-2-Clause", ["bsd forms", "bsd source", "bsd binary"]),
    ("CC0-1.0", ["cc0 waiver"]),
    ("Unlicense", ["public domain"]),
    ("Proprietary", ["all rights"]),
]
TELLING = re.compile("licen[sc]|permission|redistribution|software|rights")  # every known sentence has one
KNOWN = re.compile("|".join(f"(?P<s{k}>{p})" for k, p in enumerate(SENTENCES.values())))
IDENTIFIERS = list(SENTENCES)
AT_ENDS = re.compile(r"(?:[^.!?\n]|[.!?](?!\s|$)|\n(?![^\S\n]*\n))+")
AT_LINES = re.compile(r"(?:[^.!?\n]|[.!?](?!\s|$))+")
NOT_WORD = re.compile(r"\W+")

# Names are looked for in lower-case text.  In these patterns a space stands for GAP: whatever
# parts the words of a sentence, also the target of a Markdown link.
GAP = r"(?:(?:\]\([^\s()]{0,200}\)|(?!\]\()[^\w.!?]|_){1,80})"
VERSION = r"(?:(?: )?(?:version|v)?\.?\s?(\d(?:\.\d)?)(?:\.0)?(?![^\W_]|\.\d))?"
PUBLISHED = r"(?: as published by the free software foundation(?: either)?)?"
GNU = r"(?:(?:the )?gnu )?"
# Family and the pattern of its names; the last group, if any, is the version.
FAMILIES = [
    ("AGPL", GNU + r"(?:affero general public licen[sc]e(?: \(?agpl\)?)?|agpl)" + PUBLISHED + VERSION),
    ("LGPL", GNU + r"(?:(?:lesser|library) general public licen[sc]e(?: \(?lgpl\)?)?|lgpl)" + PUBLISHED + VERSION),
    ("GPL", GNU + r"(?:general public licen[sc]e(?: \(?gpl\)?)?|gpl)" + PUBLISHED + VERSION),
    ("GFDL", GNU + r"(?:free documentation licen[sc]e|gfdl|fdl)" + VERSION),
    ("MPL", r"(?:mozilla public licen[sc]e(?: \(?mpl\)?)?|mpl)" + VERSION),
    ("EPL", r"(?:eclipse public licen[sc]e(?: \(?epl\)?)?|epl)" + VERSION),
    ("EUPL", r"(?:european union public licen[sc]e(?: \(?eupl\)?)?|eupl)" + VERSION),
    ("CDDL", r"(?:common development and distribution licen[sc]e(?: \(?cddl\)?)?|cddl)" + VERSION),
    ("OFL", r"(?:sil )?(?:open font licen[sc]e(?: \(?ofl\)?)?|ofl)" + VERSION),
    ("Artistic", r"(?:perl )?artistic(?: licen[sc]e)?" + VERSION),
    ("Apache", r"(?:apache|asl)(?: software)?(?: licen[sc]e)?" + VERSION
     + r"(?: the licen[sc]e)?(?: you may not use this file except in compliance with the licen[sc]e)?"),
    ("CC0", r"(?:creative commons )?(?:cc0|creative commons zero|cc zero)" + VERSION + r"(?: universal)?(?: public domain dedication)?"),
    ("CC-BY", r"(?:creative commons|cc)(?: cc)? (?:by|attribution)(?P<terms>(?: (?:nc|non ?commercial|sa|share ?alike|nd|no ?deriv\w*))*)"
     r"(?: licen[sc]e)?" + VERSION + r"(?: (?:international|unported|generic))?(?: (?:public )?licen[sc]e)?"),
    ("BSD-3-Clause", r"(?:bsd 3 clause|(?:3|three) clause bsd|new bsd|modified bsd)(?: licen[sc]e)?"),
    ("BSD-2-Clause", r"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?"),
    ("0BSD", r"(?:0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause)(?: licen[sc]e)?"),
    ("BSD", r"bsd(?: style)?(?: licen[sc]e)?"),
    ("MIT", r"(?:mit|expat)(?: x11)?(?: licen[sc]e)?"),
    ("ISC", r"isc(?: licen[sc]e)?"),
    ("BSL-1.0", r"(?:boost software licen[sc]e|bsl)(?: version)?(?: 1\.0)?"),
    ("Zlib", r"zlib(?: libpng)?(?: licen[sc]e)?"),
    ("Unlicense", r"unlicen[sc]e"),
    ("WTFPL", r"(?:do what the fuck you want to public licen[sc]e|wtfpl)"),
]
DEFAULT = {"CC-BY": "4.0", "CC0": "1.0"}


def spaced(pattern: str) -> str:
    return pattern.replace(" ", GAP)


NAME = "(?:" + "|".join(f"(?P<f{k}>{spaced(p)})" for k, (_, p) in enumerate(FAMILIES)) + r")(?![^\W_])"
LINKING = (r"(?:(?:the|a|an|terms|conditions|provisions|and|or|of|either|both|any|one|following|same|very|permissive|liberal|standard|"
           r"free|open|source|osi|approved|dual|licen[sc]es?|at|your|option|later|version|only)" + GAP + "){0,12}")
FIRST, NEXT = re.compile(f"(?:{GAP})?" + LINKING + f"(?P<name>{NAME})"), re.compile(r"\+?" + GAP + LINKING + f"(?P<name>{NAME})")
STATED = re.compile(
    r"(?:(?:released|licen[sc]ed|relicen[sc]ed|sublicen[sc]ed|distributed|redistributed|available|provided|published|offered|shared|placed|modify it)"
    + spaced(r"(?: [^\W_]+){0,4}? under") + "|(?:covered|governed|bound)" + GAP + "(?:by|under)|subject" + GAP + r"to)\b")
BEFORE = re.compile(r"(?P<this>\bthis \w+ is )\Z|(?:\b(?:not|never|no longer)|n['\u2019]t)\s+\Z|[^\W_]\Z")  # a "this" opens the statement, the others undo it
FIELD = re.compile(r"licen[sc]es?\b[\"'*_ \t]{0,9}(?:[:=]{1,9}|is\b|\n[-=\s]{0,80}\n(?=[^\n]{1,60}(?:\n|$)))")
TITLED = re.compile("licen[sc]e|universal|international")  # every title has one
BESIDE = r"(?:[^\w\n(]|\((?![^\w()\n]*\w[^()\n]*\)))*+"  # no words, and not the start of words in brackets
TITLE = re.compile(rf"[^\w\n]*+(?:the )?(?P<name>{NAME}){BESIDE}(?:\([^()\n]*\)|(?:\d+ )?[a-z]+ \d{{4}})?[^\w\n]*+$", re.M)
SPDX_ID = r"[A-Za-z0-9](?:[\w.+:-]*[\w+])?"
SPDX = re.compile(rf"(?i:licen[sc]e-identifier):[ \t]*(\(*{SPDX_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{SPDX_ID}\)*)*)")
SPDX_PART = re.compile(rf"(WITH[ \t]+)?({SPDX_ID})")
WHOLE_NAME = re.compile(NAME + r"(?:-only|-or-later|\+)?")


def licence_of(name: re.Match) -> str:
    """The licence that a match of NAME stands for."""
    k = next(k for k in range(len(FAMILIES)) if name[f"f{k}"] is not None)
    family, at = FAMILIES[k][0], name.re.groupindex[f"f{k}"]
    if VERSION not in FAMILIES[k][1]:
        return family
    last = name.re.groupindex.get(f"f{k + 1}", name.re.groups + 1)
    version = next((name[g] for g in range(last - 1, at, -1) if g != name.re.groupindex["terms"] and name[g]), None) or DEFAULT.get(family)
    if family == "CC-BY":
        terms = name["terms"]
        family += "".join(f"-{short.upper()}" for short, what in (("nc", "nc|commercial"), ("nd", "nd|deriv"), ("sa", "sa|alike")) if re.search(what, terms))
    return family + (f"-{version if '.' in version else version + '.0'}" if version else "")


def named_licences(text: str) -> list[tuple[int, int, str]]:
    """(start, end, "names X") of what names a licence in a text, in order."""
    plain = text.replace("\u0130", "i").lower()  # the one letter whose lower case is longer
    found = {}  # by where the name stands

    def add(start: int, name: re.Match | None) -> None:
        while name:
            found.setdefault(name.start("name"), (start, name.end(), f"names {licence_of(name)}"))
            if name := NEXT.match(plain, name.end()):
                start = name.start("name")

    for m in STATED.finditer(plain):
        if name := FIRST.match(plain, m.end()):
            before = BEFORE.search(plain[max(0, m.start() - 60):m.start()])
            if before is None or before["this"]:
                add(m.start() - len(before[0] if before else ""), name)
            else:
                found[name.start("name")] = None
    if "licen" in plain:
        for m in FIELD.finditer(plain):
            add(m.start(), FIRST.match(plain, m.end()))
    line, seen = -1, 0
    for telling in TITLED.finditer(plain):
        start = plain.rfind("\n", seen, telling.start()) + 1
        seen = telling.start()
        if line >= 0 and not start:  # still the same line
            continue
        line = start
        if m := TITLE.match(plain, line):
            found.setdefault(m.start("name"), (*m.span("name"), f"names {licence_of(m)}"))
    for m in SPDX.finditer(text) if "e-identifier" in plain else ():
        for part in SPDX_PART.finditer(text, *m.span(1)):
            if part[1] is None and part[2] not in ("AND", "OR", "NONE", "NOASSERTION"):
                whole = WHOLE_NAME.fullmatch(part[2].lower())
                found[part.start(2)] = (*part.span(2), f"names {licence_of(whole) if whole else part[2]}")
    return [found[k] for k in sorted(found) if found[k]]


def known_sentences(text: str) -> list[tuple[int, int, str]]:
    """(start, end, identifier) of a text's licence names and sentences, in order."""
    found = {}
    if TELLING.search(text.lower()):
        for cut in (AT_LINES, AT_ENDS):
            for m in cut.finditer(text):
                plain = m[0].lower()
                if TELLING.search(plain):
                    plain = NOT_WORD.sub(" ", plain).strip().replace("licence", "license")
                    if hit := KNOWN.fullmatch(plain):
                        start = m.start() + len(m[0]) - len(m[0].lstrip())
                        found[start] = (start, m.end(), IDENTIFIERS[int(hit.lastgroup[1:])])
    return sorted([*found.values(), *named_licences(text)])


def licences(sentences: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, licence) of the rules that a sequence of sentences fulfils."""
    names, found, k = [s[2] for s in sentences], [], 0
    longest_first = sorted(RULES, key=lambda r: -len(r[1]))
    while k < len(names):
        rule = next((r for r in longest_first if names[k:k + len(r[1])] == r[1]), None)
        if rule is None and names[k].startswith("names "):
            rule = (names[k].removeprefix("names "), names[k:k + 1])
        if rule:
            found.append((sentences[k][0], sentences[k + len(rule[1]) - 1][1], rule[0]))
        k += len(rule[1]) if rule else 1
    return found


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` and ``sentences``, both with where they are."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spans = lambda found, name: [{"start": a, "end": b, name: what} for a, b, what in found]
        for b in batches:
            each = [known_sentences(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "licences": [spans(licences(s), "licence") for s in each],
                                "sentences": [spans(s, "sentence") for s in each]})

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "doc_id long, licences array<struct<start:int,end:int,licence:string>>, sentences array<struct<start:int,end:int,sentence:string>>")


def licences_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return scan(read_table(spark, tables, "documents"))
