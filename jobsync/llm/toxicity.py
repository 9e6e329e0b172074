"""Toxicity of documents, learnt from document labels, with the offending sentences.

Labels say that a document is toxic, not where.  Each document is a bag of
sentences; a sentence is toxic with probability ``p = sigmoid(bias + sum of its
word weights)`` and the document if any of its sentences is (noisy-or):
``1 - product(1 - p)``.  Training on document labels therefore pushes the weight
onto the sentences that explain them, and the same sentence scores locate the
passage in new documents.

The model is fitted in one task on a bounded sample of labelled documents
(``train_docs``); every document is then scored over its whole text where it is
read, without a shuffle.

Defined results: a null text counts as empty; a text without words scores 0; a
label that is null, or of an unknown document, is ignored; with no toxic label at
all every score is 0; repeated document rows are scored each.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.pyship import ship_by_value
from jobsync.sources.tables import read_table

ship_by_value(__name__)

TRAIN_DOCS = 6_000
THRESHOLD = 0.3
EPOCHS = 300
PREFIXES = (4, 5, 6)  # letters that inflected and compounded forms of a word share
RELIABLE = 15.0  # least log-likelihood ratio between a feature and the label: chance alone hardly ever gives it

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")


def features(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


def sentences(text: str) -> Iterator[tuple[int, int, set[str]]]:
    """(start, end, lower-case words) of each sentence that has words."""
    for m in SENTENCE.finditer(text):
        if words := set(WORD.findall(m[0].lower())):
            yield m.start(), m.end(), words


def telling(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """The features that toxic documents hold more often than chance explains, numbered."""
    in_all: Counter[str] = Counter()
    in_toxic: Counter[str] = Counter()
    for text, bad in zip(texts, toxic):
        found = {f for w in set(WORD.findall(text.lower())) for f in features(w)}
        in_all.update(found)
        if bad:
            in_toxic.update(found)
    rate = toxic.mean()
    kept = {}
    for f, k in in_toxic.items():
        n = in_all[f]
        if k > n * rate:
            rest = (n - k) * math.log((n - k) / n / (1 - rate)) if n > k else 0.0
            if 2 * (k * math.log(k / n / rate) + rest) >= RELIABLE:
                kept[f] = len(kept)
    return kept


def fit(texts: list[str], toxic: list[bool], epochs: int = EPOCHS) -> tuple[dict[str, float], float]:
    """Feature weights and bias that fit the noisy-or of sentence scores to document labels.
    Without both labels present, nothing can be told apart and every score is 0."""
    y = np.asarray(toxic, dtype=bool)
    if not y.any() or y.all():
        return {}, -math.inf
    known = telling(texts, y)
    # One row for each sentence with a known feature, and one for all other sentences of a document.
    column: list[int] = []
    row_of: list[int] = []
    doc_of: list[int] = []
    times_of: list[int] = []
    for d, text in enumerate(texts):
        others = 0
        for _, _, words in sentences(text):
            if found := {known[f] for w in words for f in features(w) if f in known}:
                column.extend(found)
                row_of.extend([len(doc_of)] * len(found))
                doc_of.append(d)
                times_of.append(1)
            else:
                others += 1
        doc_of.append(d)
        times_of.append(others)
    col, row, doc, times = (np.asarray(x, dtype=np.int64) for x in (column, row_of, doc_of, times_of))
    weight, bias = np.zeros(len(known)), -6.0
    mean, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for t in range(1, epochs + 1):
        p = 1 / (1 + np.exp(-(bias + np.bincount(row, weight[col], minlength=len(doc)))))
        none = np.exp(np.bincount(doc, times * np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(texts)))
        slope = np.where(y, -none / np.maximum(1 - none, 1e-9), 1.0)[doc] * p * times
        grad = np.append(np.bincount(col, slope[row], minlength=len(known)) + 0.01 * weight, slope.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad * grad
        move = 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return {f: float(weight[i]) for f, i in known.items()}, float(bias)


class Judge:
    """Scores texts by a fitted model."""

    def __init__(self, weights: dict[str, float], bias: float, threshold: float = THRESHOLD):
        self.weights, self.bias, self.threshold = weights, bias, threshold
        self.heads = {f.rstrip("-")[:PREFIXES[0]] for f in weights}  # how any word with a weight begins
        self.log_other = math.log1p(-self.chance(0.0))

    def chance(self, z: float) -> float:
        if self.bias == -math.inf:
            return 0.0
        return min(1 / (1 + math.exp(-max(z + self.bias, -700))), 1 - 1e-12)

    def __call__(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """A document's score, and (start, end, score) of its sentences at or over the threshold."""
        log_none, found, heads, n = 0.0, [], self.heads, PREFIXES[0]
        for start, end, words in sentences(text):
            if hits := [w for w in words if w[:n] in heads]:
                p = self.chance(sum(self.weights.get(f, 0.0) for w in hits for f in features(w)))
                log_none += math.log1p(-p)
                if p >= self.threshold:
                    found.append((start, end, p))
            else:
                log_none += self.log_other
        return max(0.0, -math.expm1(log_none)), found


def train(documents: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> tuple[dict[str, float], float]:
    """The model from at most ``train_docs`` labelled documents, chosen by a hash of
    their id, leaving out the held-out quarter."""
    chosen = (labels.filter(F.col("toxic").isNotNull() & ~held_out())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(train_docs))
    sample = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [r for b in batches for r in zip(b["doc_id"], b["text"], b["toxic"])]
        rows.sort()
        weights, bias = fit([r[1] for r in rows], [r[2] == 1 for r in rows])
        yield pd.DataFrame({"word": [None, *weights], "weight": [bias, *weights.values()]})

    model = {r["word"]: r["weight"] for r in sample.repartition(1).mapInPandas(run, "word string, weight double").collect()}
    return model, model.pop(None, -math.inf)


def held_out():
    """Whether a document belongs to the quarter that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score(documents: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from the
    threshold on) and ``offending`` (spans, in characters, of the sentences at or over it).
    Columns of those names in ``documents`` are replaced."""
    judge = Judge(*train(documents, labels, train_docs), threshold)

    @F.pandas_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        rows = [judge(t) for t in texts]
        return pd.DataFrame({"score": [r[0] for r in rows],
                             "offending": [[{"start": a, "end": b, "score": p} for a, b, p in r[1]] for r in rows]})

    return (documents.withColumn("_judged", judged(F.coalesce("text", F.lit(""))))
            .withColumn("held_out", held_out())
            .withColumn("score", F.col("_judged.score"))
            .withColumn("predicted", (F.col("_judged.score") >= threshold).cast("int"))
            .withColumn("offending", F.col("_judged.offending")).drop("_judged"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score and verdict, with the sentences that caused it."""
    scored = score(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted", "offending")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not judged toxic, with their own columns."""
    judge = Judge(*train(documents, labels))

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([judge(t)[0] < THRESHOLD for t in texts], dtype=bool)

    return documents.filter(clean(F.coalesce("text", F.lit(""))))
