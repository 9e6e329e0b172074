"""Merge rules and properties: first-row update, insert, blank handling, every-row
update, idempotence and no lost target rows."""

from __future__ import annotations

from jobsync.operators.merge import update_matching, upsert

TARGET = [(1, "NW-1", "a@x", "Old"), (2, "NW-1", "b@x", "Old"), (3, "NW-2", "c@x", "Old"),
          (4, "  ", "d@x", "Old"), (5, None, None, None)]
SCHEMA = "record_id bigint, job_id string, email string, status string"


def tables(spark, src_rows):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(src_rows, "job_id string, email string, status string")
    return t, s


def by_id(df):
    return {r.record_id: r for r in df.collect() if r.record_id is not None}


def test_upsert_updates_first_row_and_inserts(spark):
    t, s = tables(spark, [("NW-1", "", "New"), ("NW-2", None, "New"), ("NW-3", "e@x", "New")])
    m = upsert(t, s, "job_id", ["email", "status"])
    rows = by_id(m)
    assert (rows[1].email, rows[1].status, rows[1].action) == ("", "New", "updated")   # blank clears
    assert (rows[2].email, rows[2].status, rows[2].action) == ("b@x", "Old", "kept")   # second row kept
    assert (rows[3].email, rows[3].status) == ("c@x", "New")                            # null keeps
    assert rows[4].action == "kept" and rows[5].action == "kept"
    created = [r for r in m.collect() if r.action == "created"]
    assert [(r.job_id, r.record_id, r.status) for r in created] == [("NW-3", 6, "New")]
    assert m.count() == len(TARGET) + 1


def test_patch_never_overwrites_with_blanks(spark):
    t, s = tables(spark, [("NW-1", " ", "New")])
    rows = by_id(upsert(t, s, "job_id", ["email", "status"], policy="patch"))
    assert (rows[1].email, rows[1].status) == ("a@x", "New")


def test_update_matching_writes_every_row_of_a_key(spark):
    t, s = tables(spark, [("NW-1", "z@x", "New")])
    rows = by_id(update_matching(t, s, "job_id", ["email", "status"]))
    assert rows[1].email == rows[2].email == "z@x"
    assert rows[3].email == "c@x" and rows[3].action == "kept"


def test_upsert_is_idempotent(spark):
    t, s = tables(spark, [("NW-1", "q@x", "New"), ("NW-9", "n@x", "New")])
    once = upsert(t, s, "job_id", ["email", "status"]).drop("action", "prev")
    twice = upsert(once, s, "job_id", ["email", "status"]).drop("action", "prev")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
