"""Spelling variants: words one edit apart, grouped around the form that is written most.

Words are counted over the whole corpus.  Two words are near if one inserted, deleted or
replaced character turns one into the other.  A word's form is its most frequent near word, if
that is at least TIMES as frequent; following forms leads to the root that its variants share.

Near words are found in sorted lists.  A word's edit distances to a list are rows of a matrix, one
for each character of a listed word, of which only the three cells next to the diagonal can
be 1 or less.  Listed words that share a prefix share its rows, so each row is worked out once
for the whole range of the list with that prefix (the ranges follow from the lengths of the
prefixes that neighbours in the list have in common), and a range whose row has no cell below
2 is skipped.  All words of a list are looked up at once, range by range, as array operations.

Words one edit apart agree in their first half or in their last.  So the lists are those of
words with one first half, and of reversed words with one last half, by length; they are
dealt over tasks by that half.  A list of more than BLOCK words is dealt into blocks, and each
two blocks are one piece of work, so no task holds more than two blocks, and no pair is lost.

Defined results: null and empty texts have no words; letters are those from A to Z and from
U+00C0 to U+00FF, and only A to Z are lower-cased; of equally frequent near words the
smallest in code-point order is the form; an empty corpus gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsync.pyship import ship_by_value
from jobsync.sinks import stage

ship_by_value(__name__)

SHORTEST = 5  # characters of a word
LEAST = 3  # occurrences of a word
TIMES = 2
BLOCK = 20_000  # words of a list looked up at once
ASKED = 8_192
NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FAR = 2


def lower_ascii(word: Column) -> Column:
    ascii_only = F.octet_length(word) == F.length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def words(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``word``) for every word of every text, lower-cased."""
    runs = documents.select("doc_id", F.explode(F.split("text", NOT_LETTERS)).alias("run")).filter("run <> ''")
    return runs.select("doc_id", lower_ascii(F.col("run")).alias("word"))


class SortedWords:
    """Sorted words of several lists, one after the other."""

    def __init__(self, texts: list[str], opens: np.ndarray) -> None:
        """``opens`` marks the first word of each list."""
        self.length = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.begin = np.cumsum(self.length) - self.length
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.int32)
        self.common = np.zeros(len(texts), dtype=np.int64)  # characters shared with the word before
        same, depth = np.flatnonzero(~opens), 0
        while len(same):
            same = same[(self.length[same] > depth) & (self.length[same - 1] > depth)]
            same = same[self.codes[self.begin[same] + depth] == self.codes[self.begin[same - 1] + depth]]
            depth += 1
            self.common[same] = depth

    def branches(self) -> Iterator[np.ndarray]:
        """For each depth, the first word of every range that shares one character more."""
        longer, depth = np.arange(len(self.length)), 0
        while len(longer):
            longer = longer[self.length[longer] > depth]
            yield longer[self.common[longer] <= depth]
            depth += 1

    def letter(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        inside = (at >= 0) & (at < self.length[word])
        return np.where(inside, self.codes[np.where(inside, self.begin[word] + at, 0)], -1)

    def one_edit_apart(self, asked: np.ndarray, first: np.ndarray, last: np.ndarray, shared: np.ndarray,
                       branches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(asked word, listed word) for all that differ by one edit.  Each asked word is looked up
        from position ``first`` up to ``last``, where all words have its first ``shared`` characters."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        word = low = high = np.array([], dtype=np.int64)
        row = np.zeros((3, 0), dtype=np.int8)  # distances to the asked word's first depth - 1, depth, depth + 1 letters
        for depth, starts in enumerate(branches):
            new = shared == depth
            if new.any():
                word, low, high = (np.concatenate(x) for x in ((word, asked[new]), (low, first[new]), (high, last[new])))
                row = np.concatenate([row, np.tile(np.array([[1], [0], [1]], dtype=np.int8), int(new.sum()))], axis=1)
            if not len(word):
                continue
            a, b = np.searchsorted(starts, low), np.searchsorted(starts, high)
            count = b - a
            parent = np.repeat(np.arange(len(word)), count)
            at = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + a[parent]
            end = np.append(starts, len(self.length))[at + 1]
            word, low, high, row = word[parent], starts[at], np.minimum(end, high[parent]), row[:, parent]
            letter, own = self.codes[self.begin[low] + depth], self.length[word]
            shorter = np.minimum(row[1] + 1, row[0] + (letter != self.letter(word, np.full(len(word), depth - 1))))
            equal = np.minimum(np.minimum(row[2], shorter) + 1, row[1] + (letter != self.letter(word, np.full(len(word), depth))))
            longer = np.minimum(equal + 1, row[2] + (letter != self.letter(word, np.full(len(word), depth + 1))))
            row = np.minimum(np.stack([shorter, equal, longer]), FAR).astype(np.int8)
            row[np.arange(depth, depth + 3)[:, None] > own] = FAR
            # The first word of a range may end here, and is then compared in full.
            cell = own - depth
            whole = (self.length[low] == depth + 1) & (cell >= 0) & (cell <= 2)
            hit = np.flatnonzero(whole)[row[cell[whole], np.flatnonzero(whole)] == 1]
            found.append((word[hit], low[hit]))
            go = row.min(axis=0) < FAR
            word, low, high, row = word[go], low[go], high[go], row[:, go]
        return (np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])) if found else (low, low)


def pairs_in_lists(rows: pa.Table) -> pa.Table:
    """Both directions of every near pair within the lists of ``rows``, which are whole and sorted."""
    texts, n = rows.column("text").to_pylist(), rows.column("n").to_numpy()
    keys = [rows.column(k).combine_chunks().dictionary_encode() for k in ("back", "size", "half", "i", "j")]
    codes = np.stack([k.indices.to_numpy() if isinstance(k, pa.DictionaryArray) else k.combine_chunks().indices.to_numpy() for k in keys])
    opens = np.append(True, (codes[:, 1:] != codes[:, :-1]).any(axis=0))
    listed = SortedWords(texts, opens)
    back, size, own, across = (rows.column(k).to_numpy() for k in ("back", "size", "own", "j"))
    across = across != rows.column("i").to_numpy()
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(texts))
    which = np.cumsum(opens) - 1
    asked = np.flatnonzero(listed.length == size)
    branches = list(listed.branches())
    out: dict[str, list] = {"word": [], "near": [], "near_n": []}
    for some in (asked[k:k + ASKED] for k in range(0, len(asked), ASKED)):
        a, b = listed.one_edit_apart(some, starts[which[some]], ends[which[some]], size[some] // 2, branches)
        # Two blocks are compared with each other only; pairs that agree in both halves count once.
        use = ~across[a] | (own[a] != own[b])
        for x, y in zip(a[use].tolist(), b[use].tolist()):
            one, two = texts[x], texts[y]
            if back[x]:
                one, two, half = one[::-1], two[::-1], int(size[x]) // 2
                if one[:half] == two[:half]:
                    continue
            out["word"].append(one), out["near"].append(two), out["near_n"].append(n[y])
            if len(one) != len(two):
                out["word"].append(two), out["near"].append(one), out["near_n"].append(n[x])
    return pa.table(out, schema=pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]))


def whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of at least BLOCK rows that end where a list ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < BLOCK:
            continue
        rows = pa.Table.from_batches(held)
        last = {k: rows.column(k)[-1].as_py() for k in ("back", "size", "half", "i", "j")}
        cut = rows.num_rows - 1
        while cut and all(rows.column(k)[cut - 1].as_py() == x for k, x in last.items()):
            cut -= 1
        if cut:
            yield rows.slice(0, cut)
        held = rows.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(``word``, ``near``, ``near_n``) for each two words of ``vocabulary`` (``word``, ``n``, each
    word once) that are one edit apart, in both directions."""
    size = F.length("word")
    lists = (vocabulary.withColumn("back", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("text", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
             .withColumn("size", F.explode(F.array(size, size - 1)))
             .withColumn("half", F.expr("substring(text, 1, size div 2)"))
             .select("back", "size", "half", "text", "n"))
    key = ["back", "size", "half"]
    large = (lists.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).filter("blocks > 1"))
    dealt = (lists.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "text", "own", "n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_lists(batches):
            yield from pairs_in_lists(rows).to_batches()

    return (dealt.repartition(*key, "i", "j").sortWithinPartitions(*key, "i", "j", "text")
            .mapInArrow(run, "word string, near string, near_n long"))


def roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where following ``forms`` (``word``, ``form``) from each word ends.  Every
    step doubles the distance covered, and forms grow more frequent, so few steps are needed."""
    reached = stage(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = stage(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def variants(occurrences: DataFrame, shortest: int = SHORTEST, least: int = LEAST, times: float = TIMES) -> DataFrame:
    """One row per distinct ``word`` of ``occurrences`` with at least ``shortest`` characters and
    ``least`` occurrences: ``word``; its ``form`` or null; its ``root``; ``n``, how often it occurs;
    ``n_near``, its number of near words; and ``form_n``."""
    vocabulary = stage(occurrences.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                       .filter(F.col("n") >= least), "spelling_vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = (vocabulary.join(near, "word", "left")
             .withColumn("form_n", F.when(-F.col("best.less") >= times * F.col("n"), -F.col("best.less")))
             .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
    found = stage(found, "spelling_forms")
    return (found.join(roots(found.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
