"""Hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as high.

An anchor's positives are the rows of its own label with the largest inner products with it.
Its hard negatives for a positive are the best rows of other labels whose score is between LEAST
and MOST percent of the positive's.  The search is exact.

All rows are cut by length into buckets, written as one row each: the vectors, and for each
coordinate the bucket's rows in order of their unit vectors' value there.  A score of at least t with
an anchor a means an angle of at most acos(t / (length of a * longest of the bucket)) to it, and with
it a range of feasible values in each coordinate.  For the anchor's FOCUS largest coordinates, the
rows in those ranges are looked up in the sorted lists and intersected; only what is left is scored.
The threshold t starts at what the first rows of the bucket reach, so a bucket whose rows are too
short or point elsewhere costs a few look-ups.  Where the ranges hold most of a bucket, all of it is scored.

Anchors are dealt into blocks, each of which meets every bucket in a task of its own; a task returns
at most as many rows as asked for.  So memory is that of one bucket and one block at any size.

Defined results: rows with a null id, label, vector or component, or a component that is not finite,
take no part; zero vectors do; of rows with one id the smallest label and vector counts; shorter vectors
end in zeros; equal scores are in order of ids; fewer rows than asked for are all returned; a negative
positive score has no negatives.  Whole-number vectors are scored in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsync.llm.vectors import matrix
from jobsync.pyship import ship_by_value
from jobsync.sinks import stage

ship_by_value(__name__)

POSITIVES, NEGATIVES = 5, 5
LEAST, MOST = 80, 100  # percent of the positive's score
BUCKET_BYTES = 4 << 20  # vectors of a bucket
ASKED = 4096  # anchors of a block
FOCUS = 3
FIRST = 256
SLACK = 1e-6  # rounding in angles
EXACT = float(1 << 53)  # whole numbers that doubles hold

BUCKET = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("lists", pa.binary())])


class Bucket:
    """Vectors of similar length with their sorted coordinate lists."""

    def __init__(self, row: dict, kind: type) -> None:
        self.ids, self.labels = (np.frombuffer(row[k], dtype=np.int64) for k in ("ids", "labels"))
        self.vectors = np.frombuffer(row["vectors"], dtype=kind).reshape(len(self.ids), -1)
        self.lists = np.frombuffer(row["lists"], dtype=np.int32).reshape(self.vectors.shape[1], -1)
        self.floats = self.vectors.astype(np.float64)
        length = np.sqrt((self.floats ** 2).sum(axis=1))
        self.longest = float(length.max())
        self.units = self.floats / np.where(length > 0, length, 1)[:, None]
        self.largest = float(np.abs(self.floats).max(initial=0))

    @staticmethod
    def lists_of(vectors: np.ndarray) -> np.ndarray:
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        return np.argsort(vectors / np.where(length > 0, length, 1)[:, None], axis=0, kind="stable").T.astype(np.int32)

    def score(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        if self.vectors.dtype == np.int64 and self.largest * float(np.abs(anchor).max(initial=0)) * len(anchor) >= EXACT:
            return self.vectors[rows] @ anchor
        return (self.floats[rows] @ anchor.astype(np.float64)).astype(self.vectors.dtype)

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows that may score ``least`` or more with ``anchor``."""
        length = math.sqrt(float((anchor.astype(np.float64) ** 2).sum()))
        if least <= 0 or not length * self.longest:
            return slice(None) if least <= 0 else np.array([], dtype=np.int64)
        cosine = least / (length * self.longest)
        if cosine > 1 + SLACK:
            return np.array([], dtype=np.int64)
        angle, unit = math.acos(min(1.0, cosine)) + SLACK, anchor / length
        ranges = []
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            own = math.acos(max(-1.0, min(1.0, float(unit[f]))))
            low, high = math.cos(min(math.pi, own + angle)) - SLACK, math.cos(max(0.0, own - angle)) + SLACK
            values = self.units[:, f]
            a, b = (int(np.searchsorted(values, x, side, sorter=self.lists[f])) for x, side in ((low, "left"), (high, "right")))
            ranges.append((b - a, a, b, f, low, high))
        ranges.sort(key=lambda x: x[0])
        size, a, b, f, _, _ = ranges[0]
        if 2 * size > len(self.ids):
            return slice(None)
        rows = self.lists[f][a:b]
        for _, _, _, f, low, high in ranges[1:]:
            values = self.units[rows, f]
            rows = rows[(values >= low) & (values <= high)]
        return rows


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties by smaller id."""
    if len(ids) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def positives_in(bucket: Bucket, anchor: np.ndarray, anchor_id: int, label: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the bucket's k best others of the anchor's label."""
    same = np.flatnonzero((bucket.labels == label) & (bucket.ids != anchor_id))
    if len(same) > FIRST:
        least = np.partition(bucket.score(anchor, same[:FIRST]), FIRST - k)[FIRST - k]
        rows = bucket.feasible(anchor, float(least))
        if not isinstance(rows, slice):
            same = rows[(bucket.labels[rows] == label) & (bucket.ids[rows] != anchor_id)]
    scores = bucket.score(anchor, same)
    top = best(bucket.ids[same], scores, k)
    return bucket.ids[same][top], scores[top]


def negatives_in(bucket: Bucket, anchor: np.ndarray, label: int, wanted: np.ndarray, k: int,
                 least: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each positive score of ``wanted``, (ids, scores) of the bucket's k best rows of other labels in its range."""
    def within(rows: np.ndarray, scores: np.ndarray, positive: float) -> np.ndarray:
        return np.flatnonzero((bucket.labels[rows] != label) & (100 * scores >= least * positive) & (100 * scores <= most * positive))

    every = np.arange(len(bucket.ids))
    first = every[:FIRST]
    scores, needed = bucket.score(anchor, first), math.inf
    for positive in wanted:
        reached = np.sort(scores[within(first, scores, positive)])
        needed = min(needed, float(reached[-k]) if len(reached) >= k else least * float(positive) / 100)
    rows = bucket.feasible(anchor, needed)
    rows = every if isinstance(rows, slice) else rows
    scores = bucket.score(anchor, rows)
    for positive in wanted:
        fits = within(rows, scores, positive)
        top = fits[best(bucket.ids[rows[fits]], scores[fits], k)]
        yield bucket.ids[rows[top]], scores[top]


def usable(rows: DataFrame) -> DataFrame:
    """(``vec_id``, ``label``, ``vec``) of the rows that take part, each id once."""
    whole = isinstance(rows.schema["vec"].dataType.elementType, T.IntegralType)
    finite = F.forall("vec", lambda x: x.isNotNull() if whole else x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kind = "array<long>" if whole else "array<double>"
    good = (rows.select("vec_id", F.col("label").cast("long").alias("label"), F.col("vec").cast(kind).alias("vec"))
            .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite))
    return good.groupBy("vec_id").agg(F.min(F.struct("label", "vec")).alias("row")).select("vec_id", "row.*")


def buckets(rows: DataFrame, width: int, count: int, kind: type) -> DataFrame:
    """One row per bucket of ``rows``, longest vectors first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            own = pa.Table.from_batches(held)
            vectors = np.ascontiguousarray(matrix(own.column("vec")).astype(kind))
            row = [TaskContext.get().partitionId(), own.column("vec_id").to_numpy().tobytes(), own.column("label").to_numpy().tobytes(),
                   vectors.tobytes(), Bucket.lists_of(vectors).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, BUCKET.types)], schema=BUCKET)

    length = F.aggregate("vec", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    parts = max(1, math.ceil(count * width * 8 / BUCKET_BYTES))
    # Many vectors may be equally long, so their ids part them.
    return (rows.repartitionByRange(parts, length.desc(), F.xxhash64("vec_id"))
            .mapInArrow(run, "bucket int, ids binary, labels binary, vectors binary, lists binary"))


def in_every_bucket(indexed: DataFrame, last: int, anchors: DataFrame, blocks: int, kind: type, schema: str,
                    search: Callable[[Bucket, dict], Iterator[tuple]]) -> DataFrame:
    """What ``search`` yields for each bucket and anchor."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            bucket = Bucket(left.to_pylist()[0], kind)
            vectors = matrix(right.column("vec"))
            for row, vec in zip(right.drop_columns(["vec"]).to_pylist(), vectors):
                found.extend(search(bucket, row | {"vec": vec}))
        score = pa.int64() if kind is np.int64 else pa.float64()
        columns = zip(*found) if found else [[] for _ in names]
        return pa.table({name: pa.array(list(x), score if "score" in name else pa.int64()) for name, x in zip(names, columns)})

    left = indexed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(last)))))
    return left.groupBy("bucket", "block").cogroup(right.groupBy("bucket", "block")).applyInArrow(run, schema)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST) -> DataFrame:
    """For every row of ``rows`` (``vec_id``, ``label``, ``vec``) that ``anchors`` selects and each of its
    ``positives`` best rows of the same label: the ``negatives`` best of other labels between ``least`` and
    ``most`` percent of the positive's score.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``."""
    good = stage(usable(rows), "hard_negatives_rows")
    count, width, shortest = good.agg(F.count(F.lit(1)), F.max(F.size("vec")), F.min(F.size("vec"))).first()
    whole = isinstance(good.schema["vec"].dataType.elementType, T.LongType)
    number, kind = ("long", np.int64) if whole else ("double", np.float64)
    width = max(width or 0, 1)
    if count and shortest < width:
        good = good.withColumn("vec", F.concat("vec", F.array_repeat(F.lit(0).cast(number), F.lit(width) - F.size("vec"))))
    indexed = stage(buckets(good, width, count, kind), "hard_negatives_buckets")
    last = indexed.agg(F.max("bucket")).first()[0] or 0
    asked = good.filter(anchors)
    blocks = max(1, math.ceil(asked.count() / ASKED))

    def own_label(bucket: Bucket, row: dict) -> Iterator[tuple]:
        ids, scores = positives_in(bucket, row["vec"], row["vec_id"], row["label"], positives)
        for i, s in zip(ids.tolist(), scores.tolist()):
            yield row["vec_id"], i, s

    def other_labels(bucket: Bucket, row: dict) -> Iterator[tuple]:
        wanted = np.array([x["positive_score"] for x in row["positives"]], dtype=kind)
        for positive, (ids, scores) in zip(row["positives"], negatives_in(bucket, row["vec"], row["label"], wanted, negatives, least, most)):
            for i, s in zip(ids.tolist(), scores.tolist()):
                yield row["vec_id"], positive["positive_id"], i, positive["positive_score"], s

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = (in_every_bucket(indexed, last, asked, blocks, kind, f"anchor_id long, positive_id long, positive_score {number}", own_label)
             .withColumn("n", F.row_number().over(first)).filter(F.col("n") <= positives)
             .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = stage(asked.join(pairs, "vec_id"), "hard_negatives_positives")
    rank = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (in_every_bucket(indexed, last, asked, blocks, kind,
                            f"anchor_id long, positive_id long, negative_id long, positive_score {number}, negative_score {number}", other_labels)
            .withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
