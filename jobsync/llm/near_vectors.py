"""Near copies among embeddings: lattice hashing, then exact cosines.

Each of TABLES tables projects the unit vectors at random onto LATTICES spaces of eight
dimensions and decodes each projection to the nearest point of the E8 lattice, the densest
packing there; the points together name a cell.  A vector is also put into neighbouring
cells: those where one of its points is replaced by the nearest one of the other half of
the lattice.  Vectors that meet in any cell are compared by cosine in double precision.
At a cosine of 0.9 two vectors fail to meet with probability 0.02, at 0.95 with 0.001.

Equal vectors are compared once and counted as often as they occur.  A cell with many
vectors is dealt into blocks, and each two blocks are compared by one matrix product; tasks
return counts and which vectors belong together, never pairs.  A pair that meets in several
cells counts in the first of them alone, which each task can tell from the two vectors.

Cells get emptier by about a factor of ten with each further lattice: use more for over some
ten million vectors, with more tables to make up for it.

Defined results: null, zero and non-finite vectors have no links and stay; of vectors of
unequal length the shorter end in zeros; repeated rows count as further vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.llm.vectors import classes, matrix, usable
from jobsync.operators.clusters import connected
from jobsync.pyship import ship_by_value
from jobsync.sinks import stage
from jobsync.sources.tables import read_table

ship_by_value(__name__)

COSINE = 0.9
TABLES, LATTICES = 10, 3
SCALE = 0.35  # of a projected unit vector, in lattice units
BLOCK = 1024  # vectors of a cell compared at once
SEED = 20


def nearest_even(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest whole points with an even sum, and their squared distances."""
    point = np.rint(y)
    error = y - point
    worst = np.abs(error).argmax(axis=-1)[..., None]
    step = np.where(np.take_along_axis(error, worst, -1) >= 0, 1.0, -1.0) * (point.sum(axis=-1, keepdims=True) % 2)
    np.put_along_axis(point, worst, np.take_along_axis(point, worst, -1) + step, -1)
    return point, ((y - point) ** 2).sum(axis=-1)


def cells(unit: np.ndarray, tables: int, lattices: int) -> np.ndarray:
    """The cells of each vector: an array by vector, table and cell, its own cell first."""
    rng = np.random.default_rng(SEED)
    project = rng.normal(size=(unit.shape[1], tables * lattices * 8)) * SCALE
    y = (unit @ project).reshape(len(unit), tables, lattices, 8)
    # E8 is made of the even whole points and of the same points moved by a half.
    (a, da), (b, db) = nearest_even(y), nearest_even(y - 0.5)
    codes = rng.integers(1, 1 << 62, size=(tables, lattices, 8)) | 1
    a = ((2 * a).astype(np.int64) * codes).sum(axis=-1)
    b = ((2 * b + 1).astype(np.int64) * codes).sum(axis=-1)
    own, other = np.where(da <= db, a, b), np.where(da <= db, b, a)
    home = own.sum(axis=-1, keepdims=True)
    return np.concatenate([home, home - own + other], axis=-1) * np.int64(0x9E3779B97F4A7C1) + np.arange(tables)[:, None]


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches, cut anew so that rows of equal first column stay together."""
    rest = None
    for b in batches:
        t = pa.Table.from_batches([b])
        t = t if rest is None else pa.concat_tables([rest, t])
        key = t.column(0).to_numpy()
        if len(key):
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield t.slice(0, cut)
            rest = t.slice(cut)
    if rest is not None and len(rest):
        yield rest


def compare(rows: pa.Table, cosine: float, tables: int, lattices: int) -> pa.RecordBatch:
    """For vectors of some cells: how many others each is linked with, and the first it reaches."""
    key, cell, side, ids, times = (rows.column(k).to_numpy() for k in ("unit", "cell", "side", "class_id", "times"))
    unit = unit_rows(matrix(rows.column("vec")))
    opens = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    found = []
    for a, b in zip(opens, np.append(opens[1:], len(key))):
        near = np.triu(unit[a:b] @ unit[a:b].T >= cosine, 1)
        if side[a:b].any():  # two blocks: each alone is compared elsewhere
            near &= side[a:b, None] != side[None, a:b]
        i, j = np.nonzero(near)
        if len(i):
            found.append(np.stack([i, j]) + a)
    i, j = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
    if len(i):
        involved, at = np.unique(np.append(i, j), return_inverse=True)
        own = cells(unit[involved], tables, lattices)
        p, q = at[:len(i)], at[len(i):]
        here = cell[i]
        undecided, first = np.arange(len(i)), np.zeros(len(i), dtype=bool)
        for t in range(tables):
            x, y = own[p[undecided], t], own[q[undecided], t]
            shared = np.where((x[:, :, None] == y[:, None, :]).any(axis=2), x, np.iinfo(np.int64).max).min(axis=1)
            first[undecided] = shared == here[undecided]
            undecided = undecided[shared == np.iinfo(np.int64).max]
            if not len(undecided):
                break
        i, j = i[first], j[first]
    links = np.bincount(i, times[j], len(ids)) + np.bincount(j, times[i], len(ids))
    label = ids.copy()
    while len(i):
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        if (before == label).all():
            break
    use = links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[use]), pa.array(links[use].astype(np.int64)), pa.array(label[use])],
                                      ["class_id", "links", "reaches"])


def near_vectors(embeddings: DataFrame, cosine: float = COSINE, tables: int = TABLES, lattices: int = LATTICES) -> DataFrame:
    """One row per vector: ``vec_id``; ``n_links``, the other vectors at that cosine or nearer;
    ``component_id``, the smallest id reachable over links; ``kept``, whether it is that vector."""
    one_each, members = classes(usable(embeddings), "near_vectors")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                each = cells(unit_rows(matrix(b.column(1))), tables, lattices).reshape(len(b), -1)
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(list(each), pa.list_(pa.int64()))], ["class_id", "cells"])

    placed = one_each.select("class_id", "vec").mapInArrow(place, "class_id long, cells array<long>")
    placed = stage(placed.select("class_id", F.explode(F.array_distinct("cells")).alias("cell")), "near_vectors_cells")
    full = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        "cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = (placed.join(full, "cell").withColumn("own", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "cell",
                     (F.col("own") > F.col("other")).cast("int").alias("side"), "class_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            yield compare(rows, cosine, tables, lattices)

    found = stage(dealt.join(one_each, "class_id").select("unit", "cell", "side", "class_id", "times", "vec")
                  .repartition("unit").sortWithinPartitions("unit")
                  .mapInArrow(run, "class_id long, links long, reaches long"), "near_vectors_links")
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected(found.select(F.col("class_id").alias("a"), F.col("reaches").alias("b")), "near_vectors_groups")
    by_class = (one_each.select("class_id", "times").join(links, "class_id", "left")
                .join(groups.toDF("class_id", "component_id"), "class_id", "left"))
    linked = members.join(by_class, "class_id").select(
        "vec_id", (F.col("times") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "class_id").alias("component_id"))
    rest = embeddings.select("vec_id").join(members.select("vec_id"), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-equal vectors among all embeddings."""
    return near_vectors(read_table(spark, tables, "embeddings"))
