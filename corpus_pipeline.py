"""Raw documents to training tokens: toxic documents go, one of each group of near copies
stays, secrets are masked, languages are balanced, and what is left is encoded.

Each stage takes (spark, docs, tables folder) and returns the documents that the next one
works on; ``run`` writes each stage's result before the next reads it, so a lost executor
costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsync.llm import mixing, near_copies, pieces, secrets, toxicity
from jobsync.sinks import stage
from jobsync.sources.tables import read_table


def toxic_go(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def near_copies_go(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_copies.drop_near_copies(docs)


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.redact(docs)


def languages_balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.repeat_to_balance(docs, read_table(spark, sf_dir, "labels"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pieces.encoded(docs)


STAGES = [
    ("toxic documents go", toxic_go),
    ("near copies go", near_copies_go),
    ("secrets masked", secrets_masked),
    ("languages balanced", languages_balanced),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table: the token ids of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
