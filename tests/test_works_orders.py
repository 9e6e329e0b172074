"""Works orders, closed jobs and landed invoices as complete table rows, over cases made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from jobsync.plans import audits, invoices, works_orders

DAY = dt.datetime(2026, 5, 1)


@pytest.fixture()
def folder(spark, data_dir, scratch):
    """Writes the given landed pages beside sample details and tables without rows."""

    def write(pages: list[tuple]) -> str:
        rows = [(feed, "r", 1, json.dumps(body), DAY) for feed, body in pages]
        spark.createDataFrame(rows, "feed string, request string, page int, body string, landed_at timestamp").write.parquet(f"{scratch}/landed_pages.parquet")
        for name in ("target_invoices", "target_jobs"):
            spark.read.parquet(f"{data_dir}/odd/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
        spark.read.parquet(f"{data_dir}/odd/job_details.parquet").write.parquet(f"{scratch}/job_details.parquet")
        return scratch

    return write


def written(module, monkeypatch) -> list:
    tables, real = [], module.write_version
    monkeypatch.setattr(module, "write_version", lambda df, name: tables.append(real(df, name)))
    return tables


def test_orders_and_the_invoices_they_carry_are_written(spark, folder, monkeypatch):
    orders = [{"id": 1, "order_number": "PO-1", "total": "12", "created_at": "2026-01-02"},
              {"id": 2, "order_number": "PO-2", "total": 50, "customer": {"name": "Ada"}, "job_number": "7"},
              {"id": 3, "order_number": "PO-3", "customer_name": "Bo", "invoices": [
                  {"number": "I-1", "total": 80, "amount_paid": "80", "status": "Paid"}, {"total": 1}, None]},
              {"id": 4, "invoice": {"id": 9, "status": "Draft", "total": 5}}, {"total": 3}]
    root, tables = folder([("works_orders", {"data": orders, "links": {"next": None}})]), written(works_orders, monkeypatch)
    rows = {r.invoice_number: r for r in works_orders.sync_works_orders(spark, root).collect()}
    assert set(rows) == {"PO-1", "PO-2"}
    assert (rows["PO-1"].total, rows["PO-1"].invoice_date, rows["PO-1"].action) == (Decimal("0.01"), dt.date(2026, 1, 2), "created")
    assert (rows["PO-2"].total, rows["PO-2"].customer, rows["PO-2"].job_number) == (50, "Ada", "7")
    table = {r.invoice_number: r for r in tables[0].collect()}
    assert set(table) == {"PO-1", "PO-2", "I-1", "9"} and len({r.record_id for r in table.values()}) == 4
    assert (table["PO-1"].invoice_status, table["PO-1"].done, table["9"].invoice_status) == ("Ready to invoice", False, "Draft")
    assert (table["I-1"].amount_paid, table["I-1"].done, table["I-1"].customer) == (80, True, "Bo")


def test_paid_invoices_on_the_board_owe_nothing(spark, folder, monkeypatch, scratch):
    board = {"result": "success", "value": {"active": {"S": {"sections": {"to_invoice": {"params": {
        "job_ids": [], "works_order_ids": [], "customer_invoice_ids": [1, 2]}}}}}}}
    feed = [{"id": 1, "invoice_number": "A", "total": 100, "amount_paid": 100, "status": "Paid", "customer_name": "Ada"},
            {"id": 2, "invoice_number": "B", "total": 100, "amount_paid": 30, "status": "Sent", "customer_name": "Ada"}]
    root = folder([("board", board), ("invoices", {"invoices": feed, "meta": {"next_page": None}})])
    tables = written(invoices, monkeypatch)
    assert invoices.sync_invoices(spark, root).count() == 2
    tables[0].write.parquet(f"{scratch}/after/target_invoices.parquet")
    owed = audits.outstanding_by_customer(spark, f"{scratch}/after").collect()
    assert [(r.customer, r.total, r.paid, r.outstanding) for r in owed] == [("Ada", 200, 130, 70)]
