"""Near copies among documents: BagMinHash signatures, banded, then verified.

A document is the multiset of its five-word shingles; two documents are linked when
their weighted Jaccard similarity (shared occurrences over all occurrences) is at
least 0.8.  Words are lower-cased runs of Unicode letters, marks and digits, so
punctuation and white space of any script don't matter.  In scripts written without
spaces (Chinese, Japanese, Thai ...) each letter is a word, so an edit changes few shingles.

Signatures: every shingle owns a Poisson process over (time, weight).  Weight levels
are whole occurrences, grouped into the intervals (0,1], (1,2], (2,4], (4,8] ... with
a process of their own each, so a shingle that occurs w times needs log w of them; of
the last interval, points above w are skipped.  Each point falls on one component of
the signature, which keeps the earliest.  Two documents agree in a component with a
probability equal to their weighted Jaccard similarity.

Candidates share all components of one of 21 bands of 6 (a pair at similarity 0.8 is
missed with probability 0.002, at 0.9 with 1e-7).  Documents with equal multisets
form one class and are compared once.  Within a bucket, members are first compared
with one pivot, round after round, while that joins many.  Buckets whose members are
then still in different groups are compared in full, block by block inside tasks that
return only which members belong together; of buckets with the same members, one is.
So a bucket of copies costs one comparison a copy, pairs are never listed, and no link
between groups is lost.  Multisets, the largest part of what is written, only move for
documents that share a bucket, and not for pairs whose sizes rule the similarity out.

Defined results: a null text counts as empty; a text without words is linked to
nothing; a text of fewer than five words is one shingle.  Every row is a document of its
own: ids may be null or repeat, with equal or with unlike texts.  Null ids come last, so a
group's id is null only if all of its documents' are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsync.llm.bitmaps import with_partner, without_partner
from jobsync.operators.clusters import connected
from jobsync.pyship import ship_by_value
from jobsync.sinks import stage
from jobsync.sources.tables import read_table

ship_by_value(__name__)

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 21, 6
SIZE = BANDS * ROWS
WORTHWHILE = 2  # a pivot round is followed by another if it linked over one in so many of the open bucket members
BLOCK = 1024  # bucket members compared at once
COLUMNS = 4096
NODE = "_near_copies_row"  # a number for each row
SPAN = 1 << 20  # bytes hashed at once
SLICE = 4 << 20  # bytes of text sketched at once, more for one longer text

BASE = 0x9E3779B97F4A7C15
# Scripts that put no spaces between words.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
BETWEEN_LETTERS = rf"(?=[{UNSPACED}&&\p{{L}}])|(?<=[{UNSPACED}])(?=[\p{{L}}\p{{N}}])"
# Bytes of words, once no other characters beyond ASCII are left between them.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def powers(base: int) -> np.ndarray:
    out = np.full(SPAN, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sketcher:
    """Turns texts, given as one byte buffer with offsets, into multisets and signatures."""

    def __init__(self) -> None:
        self.up, self.down = powers(BASE), powers(pow(BASE, -1, 1 << 64))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every word."""
        letter = LETTERS[data]
        breaks = offsets[1:-1][offsets[1:-1] < len(data)]
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        first[breaks] = letter[breaks]
        last = letter.copy()
        last[:-1] &= ~letter[1:]
        last[breaks[breaks > 0] - 1] = letter[breaks[breaks > 0] - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes = np.empty(len(start), dtype=np.uint64)
        i = 0
        while i < len(start):
            at = start[i]
            j = int(np.searchsorted(end, at + SPAN, "right"))
            if j <= i:  # one word longer than a span
                hashes[i] = int.from_bytes(hashlib.blake2b(data[at:end[i]].tobytes(), digest_size=8).digest(), "little")
                i += 1
                continue
            part = data[at:end[j - 1]].astype(np.uint64) + np.uint64(1)
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(part * self.up[:len(part)], out=sums[1:])
            hashes[i:j] = (sums[end[i:j] - at] - sums[start[i:j] - at]) * self.down[start[i:j] - at]
            i = j
        return mix(hashes), np.searchsorted(offsets, start, "right") - 1

    def shingles(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text number, shingle, occurrences) by text and shingle."""
        word, text = self.words(data, offsets)
        n = len(word)
        padded = np.append(text, np.full(SHINGLE, -1))
        total = np.zeros(n, dtype=np.uint64)
        for k in range(SHINGLE):
            same = padded[k:n + k] == text
            total += np.where(same, np.append(word[k:], np.zeros(min(k, n), dtype=np.uint64)), np.uint64(0)) * np.uint64(2 * k + 3)
            total = total * np.uint64(BASE)
        opens = np.append(True, text[1:] != text[:-1])[:n]
        use = opens | (padded[SHINGLE - 1:n + SHINGLE - 1] == text)
        # Text number and 44 bits of the shingle in one number sort fast.
        key = np.sort(text[use].astype(np.uint64) << np.uint64(44) | mix(total[use]) >> np.uint64(20))
        at = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        return ((key[at] >> np.uint64(44)).astype(np.int64), key[at] & np.uint64((1 << 44) - 1),
                np.diff(np.append(at, len(key))))


def signatures(text: np.ndarray, shingle: np.ndarray, times: np.ndarray, texts: int) -> np.ndarray:
    """The earliest point of each component, by text."""
    earliest = np.full((texts, SIZE), np.inf)
    flat = earliest.reshape(-1)
    low, high, level = 0, 1, 0
    while len(shingle):
        rate = high - low
        seed = mix(shingle + np.uint64(level * BASE % (1 << 64)))
        owner, most, when = text, times, np.zeros(len(seed))
        point = 0
        while len(seed):
            draw = mix(seed + np.uint64(point * 0xD1342543DE82EF95 % (1 << 64)))
            when = when - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)) / rate
            spot = mix(draw)
            hit = when < np.inf
            if rate > 1:  # height of the point within its interval
                hit = low + (spot >> np.uint64(12)).astype(np.float64) / (1 << 52) * rate <= most
            np.minimum.at(flat, (owner * SIZE + (spot % np.uint64(SIZE)).astype(np.int64))[hit], when[hit])
            opens = np.append(True, owner[1:] != owner[:-1])  # rows are in order of their text
            go = when < earliest[owner[opens]].max(axis=1)[np.cumsum(opens) - 1]
            seed, owner, most, when = seed[go], owner[go], most[go], when[go]
            point += 1
        low, high, level = high, high * 2, level + 1
        more = times > low
        text, shingle, times = text[more], shingle[more], times[more]
    return earliest


def sketch(nodes: pa.Array, ids: pa.Array, texts: pa.Array, sketcher: Sketcher) -> Iterator[pa.RecordBatch]:
    """node, doc_id, bag (32-bit numbers, one for each occurrence), bag_id and bands of each text."""
    n = len(texts)
    wide = texts.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], dtype=np.int64)[wide.offset:wide.offset + n + 1]
    data = np.frombuffer(wide.buffers()[2] or b"", dtype=np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE, "right")) - 1)
        part = offsets[i:j + 1]
        text, shingle, times = sketcher.shingles(data[part[0]:part[-1]], part - part[0])
        earliest = signatures(text, shingle, times, j - i)
        bands = mix(np.ascontiguousarray(earliest).view(np.uint64))
        weights = np.array([pow(BASE, k + 1, 1 << 64) for k in range(ROWS)], dtype=np.uint64)
        bands = mix((bands.reshape(j - i, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        each = mix(np.repeat(shingle, times) + nth.astype(np.uint64) * np.uint64(BASE))
        ends = np.cumsum(np.bincount(text, times, minlength=j - i).astype(np.int64))
        bags = [np.sort((each[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(np.append(0, ends), ends)]
        yield pa.RecordBatch.from_arrays([
            nodes.slice(i, j - i),
            ids.slice(i, j - i),
            pa.array([b or None for b in bags], pa.binary()),
            pa.array([hashlib.blake2b(b, digest_size=16).digest() if b else None for b in bags], pa.binary()),
            pa.array([x if b else [] for x, b in zip(bands.view(np.int64).tolist(), bags)], pa.list_(pa.int64())),
        ], ["node", "doc_id", "bag", "bag_id", "bands"])
        i = j


def parted(text: Column) -> Column:
    """Lower-case text with only ASCII characters between its words."""
    lower = F.lower(text)
    words = F.regexp_replace(lower, r"[^\p{L}\p{M}\p{N}]+", " ")
    # The unspaced scripts all start at U+0E00, and few texts have letters from there on.
    words = F.when(words.rlike(r"[\x{E00}-\x{10FFFF}]"), F.regexp_replace(words, BETWEEN_LETTERS, " ")).otherwise(words)
    return F.when(F.octet_length(lower) == F.length(lower), lower).otherwise(words)


def sketches(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher()
        for b in batches:
            yield from sketch(b.column(0), b.column(1), b.column(2), sketcher)

    return documents.select(F.col(NODE).alias("node"), "doc_id", parted(F.coalesce("text", F.lit(""))).alias("text")).mapInArrow(
        run, "node long, doc_id long, bag binary, bag_id binary, bands array<long>")


@F.pandas_udf(T.DoubleType())
def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two bags."""
    def one(x: bytes, y: bytes) -> float:
        p, q = np.frombuffer(x, dtype=np.uint32), np.frombuffer(y, dtype=np.uint32)
        both = np.sort(np.concatenate([p, q]))
        shared = int((both[1:] == both[:-1]).sum())
        return shared / (len(both) - shared)

    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=float)


def linked(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose bags are at least as similar as asked."""
    return (pairs.join(bags.toDF("a", "bag_a"), "a").join(bags.toDF("b", "bag_b"), "b")
            .filter(overlap("bag_a", "bag_b") >= similarity).select("a", "b"))


def groups_among(bags: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each bag, the first bag that it reaches over links: every pair is compared exactly,
    by multiplying the incidence matrix of the occurrences that several bags hold."""
    n = len(bags)
    size = np.array([len(b) for b in bags], dtype=np.float32)
    item, owner = np.concatenate(bags), np.repeat(np.arange(n), size.astype(np.int64))
    order = np.argsort(item, kind="stable")
    item, owner = item[order], owner[order]
    opens = np.append(True, item[1:] != item[:-1])
    column = np.cumsum(opens) - 1
    several = np.bincount(column)[column] > 1
    column, owner = (np.cumsum(opens & several) - 1)[several], owner[several]
    shared = np.zeros((n, n), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((n, COLUMNS), dtype=np.float32)
        part[owner[lo:hi], column[lo:hi] - first] = 1
        shared += part @ part.T
    near = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-3
    np.fill_diagonal(near, True)
    label = np.arange(n)
    while True:
        lower = np.where(near, label[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def joined_in_buckets(members: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """(a, b) for documents of one bucket that links connect, each with the first it reaches.
    A bucket of more than BLOCK members is dealt into blocks, and each two blocks are a task's
    work, so no task holds more than two blocks."""
    # Near copies share many bands, so many buckets have the same members; their hashes' sum tells.
    alike = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
    buckets = alike.groupBy("n", "who").agg(F.min("key").alias("key")).select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = (members.join(buckets, "key")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node"))

    def run(rows: pa.Table) -> pa.Table:
        ids = rows.column("node").to_numpy()
        label = groups_among([np.frombuffer(b, dtype=np.uint32) for b in rows.column("bag").to_pylist()], similarity)
        moved = label != np.arange(len(ids))
        return pa.table({"a": ids[label][moved], "b": ids[moved]})

    return dealt.join(bags, "node").groupBy("key", "i", "j").applyInArrow(run, "a long, b long").distinct()


def groups(documents: DataFrame, similarity: float) -> DataFrame:
    """(``node``, ``doc_id``, ``class_id``, ``group_id``, ``kept``) for each row of ``documents``, which
    have a number of their own in the column NODE."""
    sketched = stage(sketches(documents), "near_copies_sketches")
    own = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "node")
    classes = stage(sketched.filter("bag_id IS NOT NULL").groupBy("bag_id").agg(
        F.min(own).alias("first"), F.first("bands").alias("bands"), F.first(F.octet_length("bag")).alias("size")), "near_copies_classes")
    members = classes.select("first.node", "size", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stage(members.join(shared, "key", "left_semi"), "near_copies_buckets")
    bags = stage(with_partner(sketched.select("node", "bag"), "node", members.select("node").distinct()), "near_copies_bags")

    links, grouped, turn, going = None, members.withColumn("label", F.col("node")), 0, True
    while going:
        pivots = grouped.groupBy("key").agg(
            F.min_by(F.struct("node", "label", "size"), F.struct(F.xxhash64("node", F.lit(turn)), "node")).alias("pivot"))
        # A pivot meets all others of its bucket now, and so needs no comparison there later.
        others = stage(grouped.join(pivots, "key").filter("node <> pivot.node"), "near_copies_others")
        pairs = (others.filter("label <> pivot.label")
                 .filter(F.least("size", "pivot.size") >= similarity * F.greatest("size", "pivot.size"))
                 .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct())
        found = stage(linked(pairs, bags, similarity), "near_copies_links")
        links = found if links is None else links.union(found)
        labels = connected(links, "near_copies_groups")
        grouped = others.select("key", "node", "size").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        apart = grouped.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x <> y")
        grouped = stage(grouped.join(apart, "key", "left_semi"), "near_copies_open")
        # Pivots pay while they join many; what they leave apart is compared in full below.
        going, turn = found.count() * WORTHWHILE > grouped.count(), turn + 1
    links = links.union(stage(joined_in_buckets(grouped, bags, similarity), "near_copies_links"))
    labels = connected(links, "near_copies_groups").join(classes.select("first.node", "first"), "node")
    tops = labels.groupBy("label").agg(F.min("first").alias("top"))
    tops = labels.join(tops, "label").select(F.col("first").alias("class"), "top")
    return (sketched.select("node", "doc_id", "bag_id").join(classes.select("bag_id", "first"), "bag_id", "left")
            .withColumn("class", F.coalesce("first", own)).join(tops, "class", "left")
            .withColumn("top", F.coalesce("top", "class"))
            .select("node", "doc_id", F.col("class.doc_id").alias("class_id"), F.col("top.doc_id").alias("group_id"),
                    (F.col("node") == F.col("top.node")).alias("kept")))


def near_copies(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``; ``class_id``, the smallest id with the same
    multiset of shingles; ``group_id``, the smallest id reachable over links; and
    ``kept``, true for one document of each group, one with that id."""
    return groups(documents.withColumn(NODE, F.monotonically_increasing_id()), similarity).drop("node")


def near_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of equal wordings and group of near copies."""
    return near_copies(read_table(spark, tables, "documents"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The documents that no earlier one nearly equals, with their own columns: one of each group."""
    # Row numbers hold only within one reading, so the numbered rows are written.
    numbered = stage(documents.withColumn(NODE, F.monotonically_increasing_id()), "near_copies_documents")
    repeats = stage(groups(numbered, SIMILARITY).filter("NOT kept").select(F.col("node").alias(NODE)), "near_copies_repeats")
    return without_partner(numbered, NODE, repeats).drop(NODE)
