"""Audits of the keyed tables: duplicates, coverage, columns, blank keys, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.operators import reports
from jobsync.functions.text import is_blank
from jobsync.sinks import append
from jobsync.sources.tables import read_table

# Columns a jobs sync writes, and the key column names it tries, in order.
REQUIRED_JOB_COLUMNS = ["job_id", "customer_name", "customer_id", "site_address", "suburb", "city",
                        "billing_address", "job_status", "created_date", "quote_total"]
KEY_CANDIDATES = ["Job ID", "job_id", "job_number"]
# Contact-list columns a row needs before it counts as complete.
CONTACT_REQUIRED = ["site_address", "site_contact_name", "customer"]


def check_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Job numbers holding more than one invoice row."""
    return (reports.duplicate_keys(read_table(spark, root, "target_invoices"), "job_number", "invoice_rows")
            .withColumn("invoice_rows", F.col("invoice_rows").cast("bigint")))


def check_target_columns(spark: SparkSession, root: str, required: list[str] | None = None,
                         key_candidates: list[str] | None = None) -> DataFrame:
    """Whether the jobs table has the columns a sync writes, whether each is ever
    filled, and which key column it uses."""
    return reports.check_columns(read_table(spark, root, "target_jobs"), required or REQUIRED_JOB_COLUMNS,
                                 key_candidates or KEY_CANDIDATES)


def target_rows_by_job(spark: SparkSession, root: str) -> DataFrame:
    """The contact list grouped by job number: rows in order and last invoice number."""
    return reports.rows_by_key(read_table(spark, root, "target_contacts"), "job", "invoice")


def field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many contact-list rows have each field set."""
    return reports.field_coverage(read_table(spark, root, "target_contacts"))


def incomplete_contact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Contact-list rows lacking a site address, site contact name or customer."""
    return reports.incomplete_rows(read_table(spark, root, "target_contacts"), CONTACT_REQUIRED)


def quarantine_blank_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every target-table row with whether its key is usable; unusable rows are
    written to a quarantine folder."""
    specs = [("target_jobs", "job_id"), ("target_invoices", "invoice_number"), ("target_contacts", "job")]
    out = None
    for name, key in specs:
        t = read_table(spark, root, name)
        append(t.filter(is_blank(F.col(key))), f"quarantine/{name}_blank_keys")
        u = reports.key_usability(t, name, key)
        out = u if out is None else out.unionByName(u)
    return out


def find_in_any_column(spark: SparkSession, root: str, value: str = "NW-10000") -> DataFrame:
    """The first jobs-table row in which any text column equals the value."""
    return reports.find_in_any_column(read_table(spark, root, "target_jobs"), value).select("record_id", "job_id")


def latest_job_numbers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The 20 highest job numbers in the jobs table, compared as integers."""
    return reports.highest_numbers(read_table(spark, root, "target_jobs"), "job_id", k)


def outstanding_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced, paid and outstanding amounts per customer."""
    return reports.outstanding_by_customer(read_table(spark, root, "target_invoices"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sync run: overall success, jobs and invoices handled, errors and elapsed time."""
    return reports.run_summary(read_table(spark, root, "run_steps"))



def duplicate_job_rows(spark: SparkSession, root: str) -> DataFrame:
    """Jobs-table rows whose job number is held by more than one row: job_id,
    record_id, rows (how many rows hold the number) and first (whether this is the
    row a keyed sync updates, the lowest record_id).

    The per-number count is an aggregate that combines map-side, joined back to
    the rows, so a number held by a large share of the table never meets in one
    task; blank numbers are left out, as syncs never match them."""
    t = read_table(spark, root, "target_jobs").select("job_id", "record_id").filter(~is_blank(F.col("job_id")))
    held = (t.groupBy("job_id").agg(F.count(F.lit(1)).alias("rows"), F.min("record_id").alias("_first"))
            .filter(F.col("rows") > 1))
    return t.join(held, "job_id").select("job_id", "record_id", F.col("rows").cast("bigint"),
                                         (F.col("record_id") == F.col("_first")).alias("first"))


def sync_step_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per step of a sync run: seconds taken, rows per second and seconds per
    record.  A step that crashed (no end time) is flagged and has no rates."""
    s = read_table(spark, root, "run_steps").dropDuplicates(["run_id", "name"])
    secs = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    return s.select(
        "run_id", "name", "success", F.col("end_time").isNull().alias("crashed"), F.col("total").cast("bigint"),
        secs.alias("seconds"),
        F.when(secs > 0, F.col("total") / secs).alias("rows_per_second"),
        F.when(F.col("total") > 0, secs / F.col("total")).alias("seconds_per_record"),
    )
