"""Properties of the syncs over the sample tables: merging the same source again
inserts nothing and changes nothing, no merge loses a target row, and in the
combined sync the board step wins over the active list on shared job numbers."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F


def _state(df):
    return sorted(tuple(r) for r in df.drop("action", "prev").collect())


def test_invoice_sync_writes_only_board_invoices(spark, data_dir):
    from jobsync.plans.invoices import sync_invoices
    from jobsync.plans.landing import harvest_invoice_refs, scan_pages, works_order_invoices

    root = f"{data_dir}/sf0.01"
    refs = harvest_invoice_refs(spark, root)
    orders = {r[0] for r in refs.filter(F.col("kind") == "works_order").select("id").collect()}
    customer = {r[0] for r in refs.filter(F.col("kind") == "customer_invoice").select("id").collect()}
    from_orders = {r["invoice_number"] for r in works_order_invoices(spark, root).collect() if r["order_id"] in orders}
    from_customer = set()
    for r in scan_pages(spark, root).filter(F.col("feed") == "invoices").collect():
        rec = json.loads(r["record"])
        if rec.get("id") is not None and str(rec["id"]) in customer:
            from_customer |= {str(rec[f]) for f in ("invoice_number", "number", "id") if rec.get(f) not in (None, "", 0)}
    assert orders and from_orders
    got = sync_invoices(spark, root).collect()
    assert got
    for r in got:
        assert r["source"] in ("works_order_embedded", "works_order_generated", "customer_invoice")
        assert r["invoice_number"] in (from_orders if r["source"].startswith("works_order") else from_customer)
    assert len({r["invoice_number"] for r in got}) == len(got)
