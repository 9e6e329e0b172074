"""Nearest neighbours by inner product: a navigable small-world graph for each shard.

The vectors are dealt over shards of at most SHARD_ROWS.  Each shard gets a hierarchy of
graphs: every vector is in the lowest layer, one in SPARSER of a layer's in the next.  Links
lead to near vectors in different directions, so a search walks from the few vectors of the
top layer down to a query's neighbourhood.  A shard's index is one row: its vectors, and for
each layer the nodes and a flat array of WIDTH neighbours a node.  Queries visit every shard
in blocks, and the shards' best are merged and scored in double precision.

The largest inner product is the smallest distance once all vectors are given the same length
by one further component, which the index adds.  Inserting and searching handle many vectors
at once, as matrix operations.

A layer is built from the one above it: its first nodes keep their links, and each further one
looks for its neighbours from the nearest nodes above, as queries do.

Recall of the 20 nearest against a full comparison, 64 dimensions, one shard, a beam of 100: 1.00 for
5,000 vectors in 5 tight groups and for 8,000 in 4; for vectors without any groups, the hardest
case, 0.98 of 10,000 and 0.92 of 25,000, where a beam of 200 finds 0.97.

Defined results: null, zero and non-finite vectors take no part; of vectors of unequal length
the shorter end in zeros; equal vectors are indexed once and all found, ties by smaller id;
with fewer than k others, all are returned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsync.llm.vectors import classes, matrix, usable
from jobsync.pyship import ship_by_value
from jobsync.sinks import stage
from jobsync.sources.tables import read_table

ship_by_value(__name__)

SHARD_ROWS = 20_000
SHARDS = 12  # at least, so that a small index still uses several cores
QUERY_ROWS = 20_000  # queries of one block
WIDTH = 32  # neighbours of a node
SPARSER = 16
BEAM = 150  # candidates kept during a search
BUILD_BEAM = 64
UPPER_BEAM = 32
ENTRIES = 8  # nodes from which a search sets out in the next layer
BATCH = 512
INDEX = "shard int, ids binary, vectors binary, layers array<binary>"


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nearest nodes found (-1 where fewer) and their scores, best first.
    ``start`` has the nodes from which each query sets out."""
    n, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n, len(vectors)), dtype=bool)
    seen[rows[:, None], start] = True
    ids = np.full((n, beam), -1)
    score = np.full((n, beam), -np.inf, dtype=np.float32)
    ids[:, :start.shape[1]] = start
    score[:, :start.shape[1]] = np.einsum("qd,qsd->qs", queries, vectors[start])
    done = np.zeros((n, beam), dtype=bool)
    step = min(4, beam)
    while len(rows):
        open_ = np.where(done[rows] | (ids[rows] < 0), -np.inf, score[rows])
        pick = np.argpartition(-open_, step - 1, axis=1)[:, :step] if step < beam else np.tile(np.arange(beam), (len(rows), 1))
        real = np.take_along_axis(open_, pick, 1) > -np.inf
        going = real.any(axis=1)
        rows, pick, real = rows[going], pick[going], real[going]
        if not len(rows):
            break
        done[rows[:, None], pick] = True
        next_ = np.where(real[:, :, None], links[ids[rows[:, None], pick]], -1).reshape(len(rows), -1)
        next_.sort(axis=1)
        fresh = (next_ >= 0) & ~seen[rows[:, None], next_]
        fresh[:, 1:] &= next_[:, 1:] != next_[:, :-1]
        r, c = np.nonzero(fresh)
        seen[rows[r], next_[r, c]] = True
        gain = np.full(next_.shape, -np.inf, dtype=np.float32)
        gain[r, c] = np.einsum("nd,nd->n", queries[rows[r]], vectors[next_[r, c]])
        all_score = np.concatenate([score[rows], gain], axis=1)
        top = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        score[rows] = np.take_along_axis(all_score, top, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], np.where(fresh, next_, -1)], axis=1), top, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros(next_.shape, dtype=bool)], axis=1), top, 1)
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)


def spread_out(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of each node's candidates (-1: none), WIDTH to link with: the nearest, but first those that
    are nearer to the node than to any candidate chosen before them."""
    own = np.einsum("nd,ncd->nc", vectors[nodes], vectors[near])
    own[(near < 0) | (near == nodes[:, None])] = -np.inf
    order = np.argsort(-own, axis=1, kind="stable")
    near, own = np.take_along_axis(near, order, 1), np.take_along_axis(own, order, 1)
    own[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf  # repeated candidates have equal scores
    with_each = vectors[near] @ vectors[near].transpose(0, 2, 1)
    kept = np.zeros(near.shape, dtype=bool)
    for c in range(near.shape[1]):
        kept[:, c] = (own[:, c] > -np.inf) & ~(kept & (with_each[:, c] > own[:, c, None])).any(axis=1)
    rank = np.where(own == -np.inf, 2, ~kept) * near.shape[1] + np.arange(near.shape[1])
    take = np.argsort(rank, axis=1)[:, :WIDTH]
    out = np.where(np.take_along_axis(own, take, 1) > -np.inf, np.take_along_axis(near, take, 1), -1)
    return np.pad(out, ((0, 0), (0, WIDTH - out.shape[1])), constant_values=-1)


def link(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, start: np.ndarray) -> None:
    """Puts the ``new`` nodes, which follow those already linked, into ``links``; ``start`` has nodes near each."""
    among = vectors[new] @ vectors[new].T
    np.fill_diagonal(among, -np.inf)
    near = np.argsort(-among, axis=1)[:, :BUILD_BEAM] + new[0]
    if new[0]:
        # Links among the newest nodes come from one product; links to older ones from a search.
        near = np.concatenate([near, search(vectors[:new[0]], links[:new[0]], vectors[new], start, BUILD_BEAM)[0]], axis=1)
    links[new] = spread_out(vectors, new, near)
    # Link back, and choose anew where a node then has too many.
    to, by = links[new].reshape(-1), new.repeat(WIDTH)
    to, by = to[to >= 0], by[to >= 0]
    order = np.argsort(to, kind="stable")
    to, by = to[order], by[order]
    nodes, first, count = np.unique(to, return_index=True, return_counts=True)
    nth = np.arange(len(to)) - np.repeat(first, count)
    for lo in range(0, int(count.max()) if len(count) else 0, WIDTH):
        some = nodes[count > lo]
        part = (nth >= lo) & (nth < lo + WIDTH)
        row = np.searchsorted(some, to[part])
        back = np.full((len(some), WIDTH), -1, dtype=np.int64)
        back[row, nth[part] - lo] = by[part]
        for s in range(0, len(some), BATCH):
            links[some[s:s + BATCH]] = spread_out(vectors, some[s:s + BATCH], np.concatenate([links[some[s:s + BATCH]], back[s:s + BATCH]], axis=1))


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The links of each layer, the lowest first.  ``vectors`` are in random order, and each layer holds
    the first of them, so a node has the same number in all its layers."""
    sizes = [len(vectors)]
    while sizes[-1] > BATCH:
        sizes.append(sizes[-1] // SPARSER)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, WIDTH), -1, dtype=np.int64)
        done = len(layers[0]) if layers else 0
        if layers:
            links[:done] = layers[0]
        for a in range(done, size, BATCH):
            new = np.arange(a, min(a + BATCH, size))
            link(vectors, links, new, entries(vectors, layers, vectors[new]) if layers else new[:, None])
        layers.insert(0, links)
    return layers


def entries(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Nodes of the lowest of ``layers`` near each query.  The top layer is small enough to compare in full,
    so that a search sets out from the right group even where groups are far apart."""
    start = np.argsort(-(queries @ vectors[:len(layers[-1])].T), axis=1)[:, :ENTRIES]
    for links in layers[-2::-1]:
        start = search(vectors[:len(links)], links, queries, start, UPPER_BEAM)[0][:, :ENTRIES]
        start = np.where(start < 0, start[:, :1], start)
    return start


def look_up(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, k: int, beam: int) -> np.ndarray:
    """The k nearest nodes of each query, best first, -1 where there are fewer."""
    start = entries(vectors, layers[1:] or layers[-1:], queries)
    return search(vectors, layers[0], queries, start, max(beam, k))[0][:, :k]


def index(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per shard of ``vectors`` (``class_id``, ``vec``)."""
    longest = vectors.agg(F.max(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0] or 1.0

    def run(rows: pa.Table) -> pa.Table:
        order = np.random.default_rng(rows.num_rows).permutation(rows.num_rows)
        own = matrix(rows.column("vec")).astype(np.float64)[order]
        level = np.sqrt(np.maximum(longest - (own * own).sum(axis=1), 0))
        flat = (np.column_stack([own, level]) / math.sqrt(longest)).astype(np.float32)
        layers = [links.astype(np.int32).tobytes() for links in build(flat)]
        return pa.table({"shard": pa.array([rows.column("shard")[0].as_py()], pa.int32()), "ids": [rows.column("class_id").to_numpy()[order].tobytes()],
                         "vectors": [own.tobytes()], "layers": [layers]},
                        schema=pa.schema([("shard", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()),
                                          ("layers", pa.list_(pa.binary()))]))

    return (vectors.withColumn("shard", F.pmod(F.xxhash64("class_id"), F.lit(shards)).cast("int"))
            .groupBy("shard").applyInArrow(run, INDEX))


def nearest_classes(indexed: DataFrame, queries: DataFrame, shards: int, blocks: int, k: int, beam: int) -> DataFrame:
    """(``query``, ``class_id``, ``score``): each shard's k best for ``queries`` (``query``, ``vec``)."""
    def run(shard: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query": [], "class_id": [], "score": []}
        if len(shard) and len(asked):
            row = shard.to_pylist()[0]
            ids = np.frombuffer(row["ids"], dtype=np.int64)
            own = np.frombuffer(row["vectors"], dtype=np.float64).reshape(len(ids), -1)
            flat = own.astype(np.float32)
            layers = [np.frombuffer(x, dtype=np.int32).astype(np.int64).reshape(-1, WIDTH) for x in row["layers"]]
            for a in range(0, len(asked), BATCH):
                part = asked.slice(a, BATCH)
                q = matrix(part.column("vec")).astype(np.float64)
                found = look_up(flat, layers, q.astype(np.float32), k, beam)
                i, j = np.nonzero(found >= 0)
                node = found[i, j]
                out["query"].append(part.column("query").to_numpy()[i])
                out["class_id"].append(ids[node])
                out["score"].append(np.einsum("nd,nd->n", q[i], own[node]))
        return pa.table({name: np.concatenate(x) if x else np.array([], dtype=np.float64 if name == "score" else np.int64) for name, x in out.items()})

    left = indexed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = (queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(run, "query long, class_id long, score double")


def neighbours(embeddings: DataFrame, asked: Column, k: int = 20, beam: int = BEAM) -> DataFrame:
    """For every vector that ``asked`` selects, its ``k`` nearest others: ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the inner product."""
    one_each, members = classes(usable(embeddings), "neighbours")
    shards = max(SHARDS, math.ceil(one_each.count() / SHARD_ROWS))
    indexed = stage(index(one_each, shards), "neighbours_index")
    queries = members.filter(asked).withColumnRenamed("vec_id", "query_id")
    unlike = queries.select("class_id").distinct().join(one_each, "class_id").select(F.col("class_id").alias("query"), "vec")
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    # A query's own class may hold it alone, so one more than k is kept of classes and of their members.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "class_id")
    found = (nearest_classes(indexed, unlike, shards, blocks, k + 1, beam)
             .withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n"))
    first = Window.partitionBy("class_id").orderBy("vec_id")
    listed = members.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1).drop("n")
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.withColumnRenamed("class_id", "query").join(found, "query").join(listed, "class_id")
            .filter("vec_id <> query_id").withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
