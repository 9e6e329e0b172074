"""Completing rows twice changes nothing the second time."""

from __future__ import annotations

from jobsync.plans import completion
from jobsync.sources.tables import read_table


def rerun(spark, data_dir, monkeypatch, job, table):
    """The job's rows, and those of a second run over the table that the first wrote."""
    written = []
    real = completion.write_version
    monkeypatch.setattr(completion, "write_version", lambda df, name: written.append(real(df, name)))
    first = job(spark, f"{data_dir}/odd").collect()
    monkeypatch.setattr(completion, "read_table", lambda s, root, name: written[0] if name == table else read_table(s, root, name))
    return first, job(spark, f"{data_dir}/odd").collect()


def test_completed_jobs_stay(spark, data_dir, monkeypatch):
    first, second = rerun(spark, data_dir, monkeypatch, completion.complete_job_rows, "target_jobs")
    assert any(r.changed for r in first) and not any(r.changed for r in second)
    assert {r[:-1] for r in first} == {r[:-1] for r in second}
    counts = spark.read.parquet(spark.conf.get("spark.jobsync.warehouse") + "/job_completions").orderBy("at").collect()
    assert sorted(r.outcome for r in counts[:3]) == sorted(completion.OUTCOMES) and sum(r.rows for r in counts[:3]) == len(first)


def test_payments_are_new_once(spark, data_dir, monkeypatch):
    first, second = rerun(spark, data_dir, monkeypatch, completion.update_invoice_payments, "target_invoices")
    assert any(r.newly_paid for r in first) and not any(r.newly_paid for r in second)
    assert {r[:-1] for r in first} == {r[:-1] for r in second}
