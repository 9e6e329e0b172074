"""The distributed ordering helpers against pandas, on data where one key holds
most rows and the sort spans many partitions."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from jobsync.operators.ordering import global_index, greatest_before, previous_in_group


def skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = [("HOT" if rnd.random() < 0.6 else f"K{rnd.randint(0, 40)}", i, rnd.choice(["a", "b", None]))
            for i in range(n)]
    return spark.createDataFrame(rows, "k string, t bigint, s string").repartition(7), rows


def test_previous_in_group_matches_pandas(spark):
    df, rows = skewed(spark)
    got = previous_in_group(df, ["k"], [F.col("t")], ["s"]).select("k", "t", "prev_s", "_has_prev").collect()
    pdf = pd.DataFrame(rows, columns=["k", "t", "s"]).sort_values(["k", "t"])
    pdf["prev"] = pdf.groupby("k")["s"].shift(1)
    pdf["has"] = pdf.groupby("k").cumcount() > 0
    want = {(r.k, r.t): (None if pd.isna(r.prev) else r.prev, r.has) for r in pdf.itertuples()}
    assert len(got) == len(rows)
    assert all(want[(r.k, r.t)] == (r.prev_s, r._has_prev) for r in got)


def test_global_index_is_a_dense_order(spark):
    df, rows = skewed(spark)
    got = global_index(df, [F.col("k"), F.col("t")], "i").select("k", "t", "i").collect()
    order = sorted((k, t) for k, t, _ in rows)
    assert sorted((r.i, r.k, r.t) for r in got) == [(i + 1, k, t) for i, (k, t) in enumerate(order)]


def test_greatest_before_also_where_one_group_fills_partitions(spark):
    rnd = random.Random(7)
    rows = [("hot" if i % 3 else f"k{i % 5}", i, rnd.randrange(1000)) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, at int, v int").repartition(7)
    want, most = [], {}
    for k, at, v in rows:
        want.append((k, at, v, most.get(k)))
        most[k] = max(v, most.get(k, v))
    got = greatest_before(df, ["k"], [F.col("at")], "v", "earlier")
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
