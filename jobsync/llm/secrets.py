"""Secrets in documents: three written patterns, and formats inferred from what they find.

The patterns find assignments to a telling name (``token = "..."``), cloud access
keys and long hexadecimal runs.  What they find over the whole corpus serves as
labelled credentials: for each kind, a prefix tree of the credentials' characters is
reduced to a probabilistic automaton by merging states whose continuations are
statistically compatible (ALERGIA, with Hoeffding's bound).  Ordinary text is described
by how often each character follows another in all other distinct long strings of the corpus.
Every such string is then scored by how much better a credential format explains it than
ordinary text does, which finds credentials that no pattern names.

Formats are inferred from about EXAMPLES distinct credentials a kind, chosen by hash, of
at most LONGEST characters each, one task a kind; all else covers every text.  Texts are
read twice; only their distinct long strings are shuffled.

Defined results: a null text counts as empty; spans count characters, end exclusive;
without any pattern match in the corpus no format is known and only patterns count;
repeated rows are reported each.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsync.pyship import ship_by_value
from jobsync.sinks import stage
from jobsync.sources.tables import read_table

ship_by_value(__name__)

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG = re.compile(r"[A-Za-z0-9+/_=-]+")
MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")  # plain numbers and plain words are no credentials
LEAST = {"assign": 8, "access": 16, "hex": 32, "format": 16}  # characters
KINDS = list(LEAST)  # in the order in which spans of one start are listed

EXAMPLES = 1_000
LONGEST = 256
CONFIDENCE = 0.05  # of the compatibility test: smaller merges more
MARGIN = 0.7  # nats a character by which a credential format must beat ordinary text
SYMBOLS = 68  # characters of a credential: letters in either case, digits and +/_.=-
SPANS = "array<struct<kind:string,start:int,end:int>>"


def order(span: tuple) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def find(text: str) -> tuple[list[tuple[str, int, int, str]], list[tuple[str, int, int, str]]]:
    """(kind, start, end, credential) of the pattern matches, in order, and of the other long strings."""
    found, others = [], []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    at = 0
    for word in text.split():
        if len(word) >= LEAST["format"]:  # shorter ones hold none of the rest
            at = text.index(word, at)
            for kind, pattern in (("access", ACCESS), ("hex", HEX), ("format", LONG)):
                for m in pattern.finditer(word):
                    if len(m[0]) >= LEAST[kind]:
                        (others if kind == "format" else found).append((kind, at + m.start(), at + m.end(), m[0]))
            at += len(word)
    found.sort(key=order)
    if found:
        starts, reach = [f[1] for f in found], [0, *accumulate((f[2] for f in found), max)]
        others = [o for o in others if reach[bisect_left(starts, o[2])] <= o[1]]
    return found, others


def strings(documents: DataFrame) -> DataFrame:
    """The distinct ``value`` of each ``kind``: credentials that the patterns find, and the other long strings ("format")."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame(sorted({(s[0], s[3]) for t in b["text"] for spans in find(t) for s in spans}), columns=["kind", "value"])

    return documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, "kind string, value string").distinct()


def examples(credentials: DataFrame, most: int) -> DataFrame:
    """``most`` credentials of each kind (all, if fewer).  Those whose hash is too large to be among them
    are left out first, so that no task meets all of a kind."""
    short = credentials.filter(F.length("value") <= LONGEST)
    share = F.broadcast(short.groupBy("kind").agg((3 * most / F.count(F.lit(1))).alias("share")))
    place = F.pmod(F.xxhash64("value"), F.lit(1 << 30)) / float(1 << 30)
    near = short.join(share, "kind").filter(place < F.col("share"))
    by_hash = Window.partitionBy("kind").orderBy(place, "value")
    return near.withColumn("at", F.row_number().over(by_hash)).filter(F.col("at") <= most).select("kind", "value")


def steps(string: str) -> list[str]:
    """A string's first character, each pair of neighbours, and its last character before a blank."""
    return [string[0], *map("".join, pairwise(string)), string[-1] + " "]


class Ordinary:
    """Ordinary text: how often each character follows another in the long strings of the corpus."""

    def __init__(self, counts: dict[str, int]):
        self.counts, self.totals = Counter(counts), Counter()
        for step, n in counts.items():
            self.totals[step[:-1]] += n

    @classmethod
    def of(cls, long_strings: DataFrame) -> Ordinary:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts: Counter = Counter()
            for b in batches:
                for s in b["value"]:
                    counts.update(steps(s))
            yield pd.DataFrame(counts.items(), columns=["step", "n"])

        sums = long_strings.select("value").mapInPandas(run, "step string, n long").groupBy("step").agg(F.sum("n").alias("n"))
        return cls({r["step"]: r["n"] for r in sums.collect()})  # at most one row for each pair of SYMBOLS characters

    def likelihood(self, string: str) -> float:
        """Log likelihood of a string of the corpus, judged by the other strings."""
        own, at = Counter(steps(string)), Counter(string)
        at[""] = 1
        return sum(n * math.log((max(self.counts[step] - n, 0) + 0.5) / (max(self.totals[step[:-1]] - at[step[:-1]], 0) + 0.5 * SYMBOLS + 0.5))
                   for step, n in own.items())


class Automaton:
    """A probabilistic automaton: per state, how often each character follows and how often strings end."""

    def __init__(self, follow: list[dict[str, list[int]]], ends: list[int]):
        self.follow, self.ends = follow, ends  # follow[state][character] = [next state, count]

    @classmethod
    def tree(cls, strings: list[str]) -> Automaton:
        """The prefix tree of the strings."""
        follow, ends = [{}], [0]
        for s in strings:
            q = 0
            for c in s:
                step = follow[q].get(c)
                if step is None:
                    follow[q][c] = step = [len(follow), 0]
                    follow.append({})
                    ends.append(0)
                step[1] += 1
                q = step[0]
            ends[q] += 1
        return cls(follow, ends)

    @cached_property
    def totals(self) -> list[int]:
        """``total`` of every state of a finished automaton."""
        return [self.total(q) for q in range(len(self.ends))]

    def total(self, q: int) -> int:
        return self.ends[q] + sum(n for _, n in self.follow[q].values())

    def alike(self, q: int, r: int) -> bool:
        """Whether all continuations of two states occur about as often."""
        todo = [(q, r)]
        while todo:
            q, r = todo.pop()
            m, n = self.total(q), self.total(r)
            if not m or not n:
                continue
            bound = math.sqrt(0.5 * math.log(2 / CONFIDENCE)) * (1 / math.sqrt(m) + 1 / math.sqrt(n))
            if abs(self.ends[q] / m - self.ends[r] / n) > bound:
                return False
            for symbol in self.follow[q].keys() | self.follow[r].keys():
                a, b = self.follow[q].get(symbol), self.follow[r].get(symbol)
                if abs((a[1] if a else 0) / m - (b[1] if b else 0) / n) > bound:
                    return False
                if a and b:
                    todo.append((a[0], b[0]))
        return True

    def fold(self, q: int, r: int) -> None:
        """Adds the tree below r to q."""
        todo = [(q, r)]
        while todo:
            q, r = todo.pop()
            self.ends[q] += self.ends[r]
            for symbol, (to, n) in self.follow[r].items():
                if symbol in self.follow[q]:
                    self.follow[q][symbol][1] += n
                    todo.append((self.follow[q][symbol][0], to))
                else:
                    self.follow[q][symbol] = [to, n]

    def reduce(self) -> Automaton:
        """Merges compatible states, nearest to the start first."""
        kept, open_ = [0], deque((0, s) for s in sorted(self.follow[0]))
        while open_:
            parent, symbol = open_.popleft()
            q = self.follow[parent][symbol][0]
            if q in kept:
                continue
            twin = next((k for k in kept if self.alike(k, q)), None)
            if twin is None:
                kept.append(q)
                open_.extend((q, s) for s in sorted(self.follow[q]))
            else:
                self.follow[parent][symbol][0] = twin
                before = {k: set(self.follow[k]) for k in kept}
                self.fold(twin, q)
                open_.extend((k, s) for k in kept for s in sorted(self.follow[k].keys() - before[k]))
        number = {q: i for i, q in enumerate(kept)}
        return Automaton([{s: [number[t], n] for s, (t, n) in self.follow[q].items()} for q in kept], [self.ends[q] for q in kept])

    def likelihood(self, string: str) -> float:
        """Log likelihood of a string; what was never seen counts as half an occurrence."""
        out, q = 0.0, 0
        for c in string:
            to, n = self.follow[q].get(c, (q, 0))
            out += math.log((n + 0.5) / (self.totals[q] + 0.5 * SYMBOLS + 0.5))
            q = to
        return out + math.log((self.ends[q] + 0.5) / (self.totals[q] + 0.5 * SYMBOLS + 0.5))


def infer(documents: DataFrame, most: int = EXAMPLES) -> dict[str, Automaton | Ordinary]:
    """The automaton of each kind of credential, and ordinary text ("format")."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        a = Automaton.tree(sorted(rows["value"])).reduce()
        steps = [[[symbol, *step] for symbol, step in f.items()] for f in a.follow]
        return pd.DataFrame({"kind": rows["kind"].iloc[:1], "automaton": [json.dumps([steps, a.ends])]})

    seen = stage(strings(documents), "long_strings")
    models = {"format": Ordinary.of(seen.filter("kind = 'format'"))}
    for r in examples(seen.filter("kind <> 'format'"), most).groupBy("kind").applyInPandas(run, "kind string, automaton string").collect():
        steps, ends = json.loads(r["automaton"])
        models[r["kind"]] = Automaton([{symbol: [to, n] for symbol, to, n in f} for f in steps], ends)
    return models


def locate(text: str, models: dict[str, Automaton | Ordinary]) -> tuple[list[tuple], list[tuple]]:
    """The pattern matches of a text, and all its secrets: also the long strings that some
    credential format explains clearly better than ordinary text does."""
    found, others = find(text)
    formats = [m for kind, m in models.items() if kind != "format"]
    if not formats:
        return found, found
    more = []
    for s in others:
        if not MIXED.match(s[3]):
            continue
        least = models["format"].likelihood(s[3]) + MARGIN * len(s[3])
        if any(m.likelihood(s[3]) >= least for m in formats):
            more.append(s)
    return found, sorted(found + more, key=order)


def secrets(documents: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """``doc_id``, ``found`` (pattern matches in order) and ``spans`` (with those of the inferred formats)."""
    models = infer(documents, most)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            both = [locate(t, models) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], **{
                name: [[dict(zip(("kind", "start", "end"), s)) for s in x[k]] for x in both]
                for k, name in enumerate(("found", "spans"))}})

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, f"doc_id long, found {SPANS}, spans {SPANS}")


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many secrets of each written pattern it holds, a digest of
    where they are, and all spans, those of inferred formats included."""
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets(read_table(spark, tables, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed("found"), 256).alias("base_sha256"),
        listed("spans").alias("spans"))


def redact(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mask``, and ``n_chars``, where present, set anew
    for the texts that changed."""
    models = infer(documents)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            out, at = [], 0
            for _, start, end, _ in locate(text, models)[1] if text else ():
                if start >= at:
                    out += [text[at:start], mask]
                at = max(at, end)
            return "".join(out) + text[at:] if out else text

        return pd.Series([one(t) for t in texts], dtype=object)

    out = documents.withColumn("_masked", masked("text"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("text").eqNullSafe(F.col("_masked")), F.col("n_chars"))
                             .otherwise(F.length("_masked").cast(kind)))
    return out.withColumn("text", F.col("_masked")).select(documents.columns)
