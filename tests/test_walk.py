"""Searches of landed documents at any depth."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

from jobsync.sources import walk
from jobsync.sources.walk import harvest, profile_paths


def pages(spark, bodies, feed="board"):
    return spark.createDataFrame([(feed, "r", i + 1, b if isinstance(b, str) else json.dumps(b), dt.datetime(2026, 1, 1))
                                  for i, b in enumerate(bodies)],
                                 "feed string, request string, page int, body string, landed_at timestamp")


def test_job_ids_at_any_depth(spark):
    docs = [{"a": {"job_ids": [1, 2]}, "b": [{"job_ids": [2, "3", None, [4], 5.0]}]}, {"job_ids": None}, "{bad"]
    got = sorted(r.job_id for r in harvest(pages(spark, docs), "job_ids").distinct().collect())
    assert got == ["1", "2", "3", "5"]


def test_a_key_with_escapes_is_found(spark):
    docs = [r'{"job\u005fids": [1]}', {"other": [2]}, {"jobs": {"job_ids": [3]}}]
    assert sorted(r.job_id for r in harvest(pages(spark, docs), "job_ids").collect()) == ["1", "3"]


def test_many_matches_of_one_document_are_sent_in_parts():
    n = 2 * walk.HELD + 5
    body = json.dumps({"a": {"job_ids": list(range(n))}, "b": {"job_ids": [str(n)]}})
    parts = list(walk._harvest("job_ids", [])(iter([pd.DataFrame({"body": [body, "{bad"]})])))
    assert max(map(len, parts)) <= walk.HELD
    assert sorted(int(i) for p in parts for i in p.job_id) == list(range(n + 1))


def test_invoice_refs_only_under_to_invoice_params(spark):
    doc = {"value": {"active": {"s": {"sections": {"to_invoice": {"params": {"works_order_ids": [7, "8"],
                                                                            "customer_invoice_ids": [9]}},
                                                   "other": {"params": {"works_order_ids": [1]}}}}}}}
    got = sorted((r.kind, r.id) for r in harvest(pages(spark, [doc]), "invoice_refs").collect())
    assert got == [("customer_invoice", "9"), ("works_order", "7"), ("works_order", "8")]


def test_invoice_objects_need_a_truthy_number(spark):
    doc = {"x": [{"invoice_number": 0, "job_id": 1}, {"invoice_id": 12, "job_number": "NW-1", "total": 2.5,
                                                      "nested": {"invoice_number": "A", "amount": 3.0}}]}
    got = sorted(((r.invoice_id, r.invoice_number, r.job_id, r.amount)
                  for r in harvest(pages(spark, [doc]), "invoice_objects").collect()), key=repr)
    assert got == sorted([(None, "A", None, "3"), ("12", None, "NW-1", "2.5")], key=repr)


def test_profile_counts_every_value(spark):
    doc = {"a": [1, "x", None], "b": {"c": True}}
    got = {(r.path, r.type): r.occurrences for r in profile_paths(pages(spark, [doc, doc], "f")).collect()}
    assert got[("$", "object")] == 2 and got[("$.a[]", "number")] == 2 and got[("$.b.c", "boolean")] == 2
