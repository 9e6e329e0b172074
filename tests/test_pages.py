"""The paged-feed scan: every stop rule on built pages, and the whole scan against
a plain-Python paging reader over the sample tables (odd rows included)."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from jobsync.plans.landing import scan_pages
from jobsync.sources.pages import RECORD_KEYS, FEED_RULES, scan_records, with_record_json

T0 = dt.datetime(2026, 1, 1)


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(f, r, p, b if isinstance(b, str) else json.dumps(b), T0 + dt.timedelta(seconds=s))
         for f, r, p, b, s in rows], "feed string, request string, page int, body string, landed_at timestamp")


def scanned(spark, rows):
    out = with_record_json(scan_records(pages_df(spark, rows))).collect()
    return sorted((r.feed, r.request, r.page, r.position, json.loads(r.record)["n"]) for r in out)


def test_missing_paging_means_one_page(spark):
    rows = [("active_jobs", "r", 1, {"value": [{"n": 1}]}, 0), ("active_jobs", "r", 2, {"value": [{"n": 2}]}, 1)]
    assert scanned(spark, rows) == [("active_jobs", "r", 1, 0, 1)]


def test_stops_before_missing_invalid_and_empty_pages(spark):
    tp = {"total_pages": 9}
    rows = [("active_jobs", "gap", 1, {"value": [{"n": 1}], "paging": tp}, 0),
            ("active_jobs", "gap", 3, {"value": [{"n": 3}], "paging": tp}, 0),
            ("active_jobs", "bad", 1, {"value": [{"n": 1}], "paging": tp}, 0),
            ("active_jobs", "bad", 2, '{"value": [{"n": 2}', 0),
            ("active_jobs", "bad", 3, {"value": [{"n": 3}], "paging": tp}, 0),
            ("active_jobs", "empty", 1, {"value": [{"n": 1}], "paging": tp}, 0),
            ("active_jobs", "empty", 2, {"value": [], "paging": tp}, 0),
            ("active_jobs", "empty", 3, {"value": [{"n": 3}], "paging": tp}, 0),
            ("active_jobs", "nofirst", 2, {"value": [{"n": 2}], "paging": tp}, 0)]
    assert scanned(spark, rows) == [("active_jobs", "bad", 1, 0, 1), ("active_jobs", "empty", 1, 0, 1),
                                    ("active_jobs", "gap", 1, 0, 1)]


def test_records_total_over_first_page_size(spark):
    rows = [("closed_search", "s", p, {"data": [{"n": p * 10 + i} for i in range(2 if p < 3 else 1)],
                                       "recordsTotal": 5}, p) for p in (1, 2, 3, 4)]
    got = scanned(spark, rows)
    assert [g[2] for g in got] == [1, 1, 2, 2, 3]


def test_link_rules_and_latest_landing(spark):
    rows = [("modified_jobs", "m", 1, {"jobs": [{"n": 1}], "next_page_url": "x"}, 0),
            ("modified_jobs", "m", 2, {"jobs": [{"n": 2}], "next_page_url": None}, 0),
            ("modified_jobs", "m", 3, {"jobs": [{"n": 3}], "next_page_url": None}, 0),
            ("created_jobs", "c", 1, {"jobs": [{"n": 1}]}, 0),
            ("invoices", "i", 1, {"invoices": [{"n": 1}], "meta": {"next_page": 2}}, 0),
            ("invoices", "i", 2, {"invoices": [{"n": 2}], "meta": {"next_page": None}}, 0),
            ("works_orders", "w", 1, {"data": [{"n": 1}], "links": {"next": "y"}}, 0),
            ("works_orders", "w", 1, {"data": [{"n": 9}], "links": {"next": None}}, 5)]
    assert scanned(spark, rows) == [("created_jobs", "c", 1, 0, 1), ("invoices", "i", 1, 0, 1),
                                    ("invoices", "i", 2, 0, 2), ("modified_jobs", "m", 1, 0, 1),
                                    ("modified_jobs", "m", 2, 0, 2), ("works_orders", "w", 1, 0, 9)]


def _is_null_or_absent(doc, path):
    cur = doc
    for k in path.split("."):
        if not isinstance(cur, dict) or k not in cur:
            return True
        cur = cur[k]
    return cur is None


def _records(feed, doc):
    key, _ = FEED_RULES.get(feed, (None, None))
    if feed == "board":
        return [doc["value"]] if isinstance(doc, dict) and doc.get("value") is not None else None
    keys = [key] if key else RECORD_KEYS
    for k in keys:
        if isinstance(doc, dict) and isinstance(doc.get(k), list):
            return doc[k]
    return None


def reference_scan(pdf):
    """A paging client: pages from 1 upward, latest landing of each, stop rules per feed."""
    latest = {}
    for r in pdf.itertuples():
        k = (r.feed, r.request, r.page)
        if k not in latest or r.landed_at > latest[k][0]:
            latest[k] = (r.landed_at, r.body)
    out = []
    for feed, request in sorted({(f, q) for f, q, _ in latest}):
        rule = FEED_RULES.get(feed, (None, "total_pages"))[1]
        page, size = 1, None
        while (feed, request, page) in latest:
            try:
                doc = json.loads(latest[(feed, request, page)][1])
            except ValueError:
                break
            recs = _records(feed, doc)
            if not recs:
                break
            out += [(feed, request, page, i, json.dumps(x, sort_keys=True)) for i, x in enumerate(recs)]
            if rule == "total_pages":
                last = page >= ((doc.get("paging") or {}).get("total_pages") or 0)
            elif rule == "records_total":
                size = size or len(recs)
                last = page >= max(math.ceil((doc.get("recordsTotal") or 0) / size), 1)
            else:
                last = _is_null_or_absent(doc, rule)
            if last:
                break
            page += 1
    return sorted(out)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_scan_matches_paging_client(spark, data_dir, sample):
    root = f"{data_dir}/{sample}"
    got = sorted((r.feed, r.request, r.page, r.position, json.dumps(json.loads(r.record), sort_keys=True))
                 for r in scan_pages(spark, root).collect())
    pdf = spark.read.parquet(f"{root}/landed_pages.parquet").toPandas()
    want = reference_scan(pdf)
    assert len(got) == len(want)
    assert [g[:4] for g in got] == [w[:4] for w in want]
