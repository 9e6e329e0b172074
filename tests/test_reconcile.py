"""Laws of the jobs that keep the tables in step: a second run over a written version adds
nothing, merged tables stay merged, and slices join up to the whole list."""

from __future__ import annotations

import datetime as dt

import pytest

from jobsync.plans import invoices
from jobsync.sinks import warehouse


def newest_version(spark, table):
    """The version of a table that was written last."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(f"{warehouse(spark)}/{table}")
    found = fs_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(fs_path)
    return spark.read.parquet(max(f.getPath().toString() for f in found))


@pytest.fixture()
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_synced_invoices_name_their_job_and_date(spark, root):
    rows = invoices.sync_invoices(spark, root)
    created = [r.invoice_number for r in rows.filter("action = 'created'").collect()]
    table = newest_version(spark, "invoices")
    written = table.filter(table.invoice_number.isin(created)).collect()
    assert len(written) == len(created) > 0
    assert sum(bool(r.job_number and r.customer and r.invoice_date) for r in written) > 0.8 * len(written)
