"""Jobs whose result plain SQL can state, compared with their reference SQL run by
DuckDB over the same tables (sample and odd rows)."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import importlib

import duckdb
import pytest

from jobsync.plans.sql import oracle_queries
from jobsync.sources.tables import SYNC_TABLES

MODULES = ["audits", "changes", "details", "landing", "selection", "invoices", "jobs_sync", "contacts", "analysis", "reconcile",
           "customers", "job_invoices", "completion", "billing", "tracking", "works_orders",
           "jobsync.streaming.jobs"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m if "." in m else f"jobsync.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def _json_value(x):
    """JSON compared by value: integral numbers as integers, keys sorted."""
    if isinstance(x, float) and x.is_integer():
        return int(x)
    if isinstance(x, list):
        return [_json_value(y) for y in x]
    if isinstance(x, dict):
        return {k: _json_value(y) for k, y in x.items()}
    return x


def norm(v):
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(_json_value(json.loads(v)), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


@pytest.mark.parametrize("days", [0, 30])
def test_quote_followups_for_other_days(spark, data_dir, days):
    from jobsync.plans.invoices import export_quote_followups

    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SYNC_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    day_filter = "WHERE sent_date = DATE '2027-01-01' - INTERVAL 7 DAY"
    sql = oracle_queries()["export_quote_followups"]
    assert day_filter in sql
    sql = sql.replace(day_filter, "" if days == 0 else day_filter.replace("7 DAY", f"{days} DAY"))
    want = sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(norm(x) for x in r) for r in export_quote_followups(spark, root, days_ago=days).collect()),
                 key=repr)
    assert got == want and want
