"""The searches of landed documents at any depth, compared over the sample tables
with a plain recursive Python version of each rule."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest

from jobsync.plans import landing


def _bodies(root: str, feeds=None, with_keys: bool = False):
    con = duckdb.connect()
    where = "" if feeds is None else "WHERE feed IN (%s)" % ", ".join(f"'{f}'" for f in feeds)
    rows = con.execute(f"SELECT DISTINCT feed, request, page, landed_at, body FROM '{root}/landed_pages.parquet' {where}"
                       ).fetchall()
    out = []
    for feed, request, page, _, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        out.append(((feed, request, page), doc) if with_keys else (feed, doc))
    return out


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return str(v)


def _values(doc, path=()):
    yield doc, path
    if isinstance(doc, dict):
        for k, v in doc.items():
            yield from _values(v, path + (k,))
    elif isinstance(doc, list):
        for v in doc:
            yield from _values(v, path + ("[]",))


def _truthy(v):
    return not (v is None or v is False or v == "" or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_job_ids(spark, data_dir, sample):
    root = f"{data_dir}/{sample}"
    want = set()
    for _, doc in _bodies(root):
        for v, _ in _values(doc):
            if isinstance(v, dict) and isinstance(v.get("job_ids"), list):
                want |= {_text(m) for m in v["job_ids"] if _text(m) is not None}
    got = {r[0] for r in landing.export_job_ids(spark, root).collect()}
    assert got == want and want


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_invoice_refs(spark, data_dir, sample):
    root = f"{data_dir}/{sample}"
    want = set()
    for _, doc in _bodies(root, ["board"]):
        for v, p in _values(doc):
            if isinstance(v, dict) and p[-3:] == ("sections", "to_invoice", "params"):
                for field, kind in (("works_order_ids", "works_order"), ("customer_invoice_ids", "customer_invoice")):
                    if isinstance(v.get(field), list):
                        want |= {(kind, _text(m)) for m in v[field] if _text(m) is not None}
    got = {tuple(r) for r in landing.harvest_invoice_refs(spark, root).collect()}
    assert got == want and want


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_statuses_and_types(spark, data_dir, sample):
    root = f"{data_dir}/{sample}"
    want = set()
    for _, doc in _bodies(root):
        for v, _ in _values(doc):
            if isinstance(v, dict):
                for k, x in v.items():
                    if isinstance(x, str) and x:
                        if k in ("job_status", "status_name", "status", "job_status_name"):
                            want.add(("status", x))
                        elif k in ("job_type_name", "job_type"):
                            want.add(("type", x))
    got = {tuple(r) for r in landing.distinct_statuses_types(spark, root).collect()}
    assert got == want and want


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_invoice_objects(spark, data_dir, sample):
    root = f"{data_dir}/{sample}"

    def first(o, *names):
        for n in names:
            if o.get(n) is not None:
                return _text(o[n])
        return None

    want = Counter()
    for key, doc in _bodies(root, with_keys=True):
        for v, _ in _values(doc):
            if isinstance(v, dict) and (_truthy(v.get("invoice_number")) or _truthy(v.get("invoice_id"))):
                want[key + (first(v, "invoice_id"), first(v, "invoice_number"), first(v, "job_id", "job_number"),
                            first(v, "amount", "total"))] += 1
    got = Counter(tuple(r) for r in landing.harvest_invoice_objects(spark, root).collect())
    assert got == want and want


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_json_path_profile(spark, data_dir, sample):
    root = f"{data_dir}/{sample}"

    def kind(v):
        if isinstance(v, dict):
            return "object"
        if isinstance(v, list):
            return "array"
        if isinstance(v, str):
            return "string"
        if isinstance(v, bool):
            return "boolean"
        if v is None:
            return "null"
        return "number"

    want = Counter()
    for feed, doc in _bodies(root):
        for v, p in _values(doc):
            path = "$" + "".join("[]" if k == "[]" else "." + k for k in p)
            want[(feed, path, kind(v))] += 1
    got = {(r[0], r[1], r[2]): r[3] for r in landing.profile_json_paths(spark, root).collect()}
    assert got == dict(want)
