"""Tables that grow by folders or keep their changes beside them read as if they were written whole."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from jobsync import parts
from jobsync.operators.merge import upsert
from jobsync.plans import contacts, landing
from jobsync.sources.tables import read_table


def test_appends_write_new_rows_only_and_can_be_merged_into(spark, data_dir, scratch):
    root, name = data_dir + "/sf0.001", os.path.basename(scratch)
    given = read_table(spark, root, "target_jobs")
    new = landing.append_minimal_jobs(spark, root, name=name).count()
    landing.append_minimal_jobs(spark, root, name=name)
    folders = parts.last_parts(spark, name).folders
    assert [spark.read.parquet(f).count() for f in folders] == [given.count(), new, new]
    table = parts.read_parts(spark, name)
    assert table.schema == given.schema and table.count() == given.count() + 2 * new
    assert table.agg(F.count_distinct("record_id")).first()[0] == table.count()
    source = spark.createDataFrame([("NW-new", "Won")], "job_id string, job_status string")
    merged = upsert(table, source, "job_id", ["job_status"])
    assert merged.count() == table.count() + 1 == merged.agg(F.count_distinct("record_id")).first()[0]


def test_an_append_that_stopped_before_its_commit_leaves_nothing(spark, scratch, monkeypatch):
    spark.createDataFrame([(7, "a")], "record_id long, job_id string").write.parquet(scratch + "/given")
    rows, name = spark.createDataFrame([("b",), (None,), ("b",)], "job_id string"), os.path.basename(scratch)
    add = lambda: parts.add_rows(rows, [F.col("job_id")], name, scratch + "/given")
    with monkeypatch.context() as m:
        m.setattr(parts, "append", lambda *a: 1 / 0)
        try:
            add()
        except ZeroDivisionError:
            pass
    assert parts.last_parts(spark, name) is None
    add()
    parts.add_rows(rows.limit(0), [F.col("job_id")], name, scratch + "/given")
    add()
    got = sorted((r["record_id"], r["job_id"] or "") for r in parts.read_parts(spark, name).collect())
    assert got == [(7, "a"), (8, ""), (9, "b"), (10, "b"), (11, ""), (12, "b"), (13, "b")]


def test_reports_count_every_outcome(spark, data_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(contacts, "append", lambda df, name: seen.append({r["outcome"]: r["rows"] for r in df.collect()}))
    rows = contacts.backfill_contacts(spark, data_dir + "/sf0.001")
    recent = contacts.backfill_recent_contacts(spark, data_dir + "/sf0.001")
    assert set(seen[0]) == {"updated", "unchanged", "not found"} and sum(seen[0].values()) == rows.count()
    assert seen[0]["updated"] == rows.filter("changed").count()
    assert set(seen[1]) == {"updated", "skipped", "not found", "failed"} and sum(seen[1].values()) == recent.count()
