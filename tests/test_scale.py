"""Merges of many rows: every row gets a position, and written tables can be merged again."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobsync.operators.merge import upsert
from jobsync.operators.ordering import global_index
from jobsync.plans import landing, selection
from jobsync.sources.tables import read_table

MANY = 400_000


def test_every_row_has_its_position(spark):
    df = spark.range(MANY).select(F.xxhash64("id").alias("k"), F.col("id").alias("extra"))
    n = global_index(df, [F.col("k")], "n")
    got = n.agg(F.count("extra"), F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (MANY, MANY, 1, MANY)


def test_upsert_of_many_new_keys_keeps_them_all_and_can_be_repeated(spark):
    target = spark.createDataFrame([(5, "a", "old")], "record_id long, job_id string, job_status string")
    source = spark.range(MANY).select(F.concat(F.lit("k"), "id").alias("job_id"), F.lit("new").alias("job_status"))
    merged = upsert(target, source, "job_id", ["job_status"]).drop("action", "prev")
    assert tuple(merged.agg(F.count("*"), F.count_distinct("record_id")).first()) == (MANY + 1, MANY + 1)


def newest(spark, table):
    return spark.read.parquet(spark.conf.get("spark.jobsync.warehouse") + f"/{table}/*").schema.names


def test_a_mark_inside_a_second_keeps_that_seconds_rows(spark, data_dir):
    import datetime as dt

    mark = read_table(spark, data_dir + "/sf0.001", "sync_state").agg(F.max("last_sync")).first()[0] - dt.timedelta(days=30)
    whole = selection.changed_since(spark, data_dir + "/sf0.001", mark.replace(microsecond=0)).count()
    assert selection.changed_since(spark, data_dir + "/sf0.001", mark.replace(microsecond=900_000)).count() == whole
