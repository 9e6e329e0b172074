"""SentencePiece encoding and decoding with a given vocabulary.

Encoding finds the segmentation of a text whose pieces have the highest sum of
scores.  An Aho-Corasick automaton over all pieces reports, for each position, every
piece that ends there (a match and its output links), and one pass of Viterbi relaxes
the best score at that position from where those pieces begin.  A character that no
piece covers becomes its UTF-8 bytes, so every text decodes to itself.

No piece continues past a space after other characters, so the best segmentation of a
text is that of its words, and each task remembers the words it has met.

Defined results: a null text gives null ids and decodes to null; an empty text gives no
ids; repeated rows are encoded each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobsync.pyship import ship_by_value
from jobsync.sources.tables import read_table

ship_by_value(__name__)

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED = 200_000  # words a task keeps
HELD = 256  # rows converted at a time, as a text's ids take several times its room
UNCOVERED = 10.0  # how far a character given as bytes scores below the lowest piece

BYTES = (1, 0.0, -1)  # in place of a piece: one character given as its bytes


class Vocabulary:
    """Pieces with their scores, and the ids of the 256 bytes."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {i: model.get_score(i) for i in plain}
        if len(self.bytes) < 256:
            raise ValueError(f"{path} has no pieces for single bytes, so it can't encode every text")
        if any(re.search(f"[^{SPACE}]{SPACE}", self.pieces[i]) for i in plain):
            raise ValueError(f"{path} has pieces that span words")


class Codec:
    """Encodes and decodes texts; made once in each task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for i, score in vocabulary.scores.items():
            piece = vocabulary.pieces[i]
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        self.uncovered = min(vocabulary.scores.values()) - UNCOVERED
        self.known: dict[str, list[int]] = {}
        self.spelled = [vocabulary.pieces[i].replace(SPACE, " ").encode() if i in vocabulary.scores else b"" for i in range(len(vocabulary.pieces))]
        for b, i in vocabulary.bytes.items():
            self.spelled[i] = bytes([b])
        self.mark = [vocabulary.bytes[b] for b in SPACE.encode()]

    def reach(self, score: list[float | None], at: int) -> float:
        """The score of a position where no piece ends: characters before it are given as bytes."""
        start = at
        while score[start] is None:
            start -= 1
        for p in range(start, at):
            score[p + 1] = score[p] + self.uncovered
        return score[at]

    def best(self, word: str) -> list[int]:
        """The ids of the segmentation with the highest score."""
        n = len(word)
        score: list[float | None] = [0.0] + [None] * n
        last = [BYTES] * (n + 1)
        for end, piece in self.automaton.iter(word):
            length, gain, _ = piece
            end += 1
            before = score[end - length]
            if before is None:  # no piece ends there
                before = self.reach(score, end - length)
            total, known = before + gain, score[end]
            if known is None or total > known:
                score[end], last[end] = total, piece
        ids: list[int] = []
        while n:
            length, _, i = last[n]
            ids += [i] if i >= 0 else [self.vocabulary.bytes[b] for b in reversed(word[n - 1].encode("utf-8", "surrogatepass"))]
            n -= length
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        ids: list[int] = []
        # A literal space mark is given as bytes, so that it doesn't come back as a space.
        for n, part in enumerate(text.split(SPACE)):
            ids += self.mark if n else []
            ids += self.words((part if n else " " + part).replace(" ", SPACE))
        return ids

    def words(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self.known
        for word in WORD.findall(text):
            if (found := known.get(word)) is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                found = known[word] = self.best(word)
            ids += found
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def converted(batches: Iterable[pd.Series], convert: Callable) -> Iterator[pd.Series]:
    """Every value converted, a few rows at a time; null stays null."""
    for rows in batches:
        for at in range(0, len(rows), HELD):
            yield pd.Series([None if r is None else convert(r) for r in rows.iloc[at:at + HELD]], dtype=object)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """The ids of a text column, as array<int>."""
    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from converted(batches, Codec(vocabulary).encode)

    return ids(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text of a column of ids."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from converted(batches, Codec(vocabulary).decode)

    return texts(ids)


def encoded(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and their number ``n_tokens`` (0 for a null text)."""
    return (documents.select("doc_id", encode("text", Vocabulary(model or default_model())).alias("ids"))
            .withColumn("n_tokens", F.coalesce(F.size("ids"), F.lit(0))))


def round_trip(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens``, and whether the ids decode to the very text (``restored``)."""
    vocabulary = Vocabulary(model or default_model())
    return (documents.select("doc_id", "text", encode("text", vocabulary).alias("ids"))
            .select("doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"),
                    decode("ids", vocabulary).eqNullSafe(F.col("text")).alias("restored")))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token ids, each decoded again to show that nothing is lost."""
    return round_trip(read_table(spark, tables, "documents"))
