"""A map of bits that tells, without a shuffle, which rows can't have a partner in another table.

Joining a wide table with a few keys would otherwise move all of the wide table.  The map has BITS
bits whatever the size of the data (8 MB), so it is always broadcast.  With very many keys
it rules out fewer rows, but never one that has a partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 15  # bits of one piece, as Spark's bitmap functions have them
BITS = PIECE << 11


def slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def with_possible(rows: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``, false only where ``keys`` lacks the value of ``key``."""
    at = slot(F.col(key))
    pieces = keys.select(at.alias("slot")).groupBy(F.expr(f"slot div {PIECE}").alias("_piece")).agg(
        F.bitmap_construct_agg(F.col("slot") % PIECE).alias("_bits"))
    place = F.col("_slot") % PIECE
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2
    return (rows.withColumn("_slot", at).withColumn("_piece", F.expr(f"_slot div {PIECE}"))
            .join(F.broadcast(pieces), "_piece", "left").withColumn(name, F.coalesce(bit == 1, F.lit(False)))
            .drop("_slot", "_piece", "_bits"))


def with_partner(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``keys``."""
    return with_possible(rows, key, keys, "_possible").filter("_possible").drop("_possible").join(keys, key, "left_semi")


def without_partner(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in ``keys``."""
    marked = with_possible(rows, key, keys, "_possible")
    unsure = marked.filter("_possible").join(keys, key, "left_anti")
    return marked.filter("NOT _possible").unionByName(unsure).drop("_possible")
