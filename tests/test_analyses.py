"""Jobs whose result plain SQL cannot state, checked against brute-force Python
versions over the sample tables: quota filling, contact clusters, per-row
failure isolation, and rerunning an incremental sync from its new mark."""

from __future__ import annotations

import json
import re

import duckdb
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jobsync.plans import analysis
from jobsync.plans.analysis import contact_clusters, invoice_likelihood_model, map_with_quarantine
from jobsync.plans.selection import fill_invoice_quota
from jobsync.plans.sql import oracle_queries
from jobsync.sources.tables import SYNC_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SYNC_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _truthy(v):
    return not (v is None or v is False or v == "" or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0))


def _job_number(rec: dict):
    iid, ijid = rec.get("internal_id"), rec.get("internal_job_id")
    if iid not in (None, ""):
        return "NW-" + str(iid).replace("NW-", "", 1)
    if ijid not in (None, ""):
        return "NW-" + str(ijid)
    return None


def _latest_active_jobs(con):
    """Summaries of the latest landed active-list request, first per job number."""
    scan = oracle_queries()["scan_pages"]
    rows = con.execute(f"SELECT * FROM ({scan}) WHERE feed = 'active_jobs'").fetchall()
    landed = dict(con.execute(
        "SELECT request, max(landed_at) FROM landed_pages WHERE feed = 'active_jobs' GROUP BY request").fetchall())
    read = {r[1] for r in rows}
    latest = max(read, key=lambda q: (landed[q], q))
    seen, jobs = set(), []
    for _, req, page, pos, rec in sorted(r for r in rows if r[1] == latest):
        rec = json.loads(rec)
        num = _job_number(rec)
        if num is None or num in seen:
            continue
        seen.add(num)
        jobs.append((num, rec))
    return jobs


def _num(v) -> float:
    try:
        return float(v)
    except (TypeError, ValueError):
        return 0.0


def _identifiers(row) -> set[str]:
    job = row["job"]
    cust = job.get("customer") or {}
    contacts = [row.get("site_contact"), job.get("site_address"), job.get("main_contact"), job.get("billing_contact"),
                cust.get("main_contact"), cust.get("billing_contact"), cust.get("postal_address"),
                cust.get("physical_address")]
    out = set()
    for c in contacts:
        for item in (c or {}).get("contact_items") or []:
            t, v = item.get("contact_type"), item.get("contact_val")
            if v is None:
                continue
            if t == "email" and v.strip().lower():
                out.add("e:" + v.strip().lower())
            elif t in ("phone", "phone_mob"):
                digits = re.sub(r"[^0-9]", "", v)
                if len(digits) >= 7:
                    out.add("p:" + digits)
    return out


def test_contact_clusters_match_union_find(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck(root)
    rows = con.execute("""
        SELECT job, site_contact FROM job_details
        WHERE result = 'success' AND job IS NOT NULL AND job.id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job.id ORDER BY fetched_at DESC, requested_id) = 1""").fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict[str, str] = {}
    for job, site in rows:
        num = job["internal_id"] or (f"NW-{job['internal_job_id']}" if job["internal_job_id"] else None)
        if num is None:
            continue
        parent.setdefault(num, num)
        for ident in _identifiers({"job": job, "site_contact": site}):
            if ident in owner:
                a, b = find(owner[ident]), find(num)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[ident] = num
    comps: dict[str, list[str]] = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    want = sorted((n, min(members), len(members)) for members in comps.values() for n in members)
    got = sorted(tuple(r) for r in contact_clusters(spark, root).collect())
    assert got == want
    assert max(size for _, _, size in want) > 1


def test_quarantine_isolates_failing_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    out = map_with_quarantine(spark, root)
    rows = out.collect()
    failed = [r for r in rows if r["error"] is not None]
    passed = [r for r in rows if r["error"] is None]
    assert failed and passed
    assert all(r["job_number"] is None and r["created_day"] is None for r in failed)
    assert all(r["job_number"] is not None for r in passed)
    total = duck(root).execute(
        "SELECT count(*) FROM job_details WHERE result = 'success' AND job IS NOT NULL").fetchone()[0]
    assert len(rows) == total


def test_invoice_model_beats_baseline_and_hand_rules_on_heldout_jobs(spark, data_dir):
    from jobsync.plans.details import invoice_candidates

    root = f"{data_dir}/sf0.01"
    held = invoice_likelihood_model(spark, root).filter("heldout").cache()
    r = held.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("pos"),
                 F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc")).first()
    assert r["n"] > 50
    assert r["acc"] >= max(r["pos"], 1 - r["pos"]) + 0.1
    rules = invoice_candidates(spark, root).filter(F.col("reason") == "priority").select(
        "job_number", F.lit(1).alias("flag"))
    rule_acc = (held.join(rules, "job_number", "left")
                .agg(F.avg((F.coalesce("flag", F.lit(0)) == F.col("label")).cast("double"))).first()[0])
    assert r["acc"] > rule_acc


def test_invoice_model_scores_jobs_after_an_observed_count(spark, monkeypatch):
    rows = spark.range(60).select(F.concat(F.lit("NW-"), "id").alias("job_number"), F.lit("Service").alias("job_type"),
                                  F.when(F.col("id") % 2 == 0, "paid").otherwise("active").alias("status"), F.lit("tap").alias("description"),
                                  F.lit(1.0).alias("age_days"), (F.col("id") % 2 == 0).cast("double").alias("label"),
                                  (F.col("id") % 5 == 0).alias("heldout"))
    monkeypatch.setattr(analysis, "invoice_training_rows", lambda *_: rows)
    seen = Observation()
    spark.range(1).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 1}
    got = invoice_likelihood_model(spark, "").collect()
    assert len(got) == 60 and all(r.predicted == r.label for r in got)
