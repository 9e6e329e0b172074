"""Completing rows that earlier syncs left thin: jobs without description, customer or
addresses, and invoices whose payments have come in since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.functions.address import billing_address_full, format_address
from jobsync.functions.contacts import contact_email, contact_phone, full_name, site_contact
from jobsync.functions.dates import text_utc_day
from jobsync.functions.jsonval import vpick
from jobsync.functions.keys import detail_job_number, with_prefix
from jobsync.functions.text import first_nonblank, is_blank, pick
from jobsync.operators.merge import upsert
from jobsync.plans.job_invoices import is_settled, paid_amount
from jobsync.sinks import append, stage, write_version
from jobsync.sources import details as det
from jobsync.sources.pages import scan_records
from jobsync.sources.tables import read_table

REPORTED = ["customer_name", "customer_id", "description", "detailed_description", "job_type", "job_status",
            "created_date", "site_address", "billing_address"]
OUTCOMES = ["filled", "already complete", "not found"]
PAYMENT = ["invoice_status", "amount_paid", "done"]


def detail_values() -> dict[str, Column]:
    """What a job's detail says about each column of the jobs table."""
    job = F.col("job")
    values = {
        "customer_name": job["customer_full_name"], "customer_id": job["customer_id"], "description": job["brief_description"],
        "detailed_description": job["long_description"], "job_type": job["job_type_name"],
        "job_status": first_nonblank(job["job_status"], job["status_name"]), "created_date": text_utc_day(job["created_at"]),
        "site_address": pick(format_address(job["site_address"]), job["site_address_text"], format_address("site_contact")),
        "billing_address": billing_address_full(job["customer"]),
        "suburb": job["site_address"]["address_suburb"], "city": job["site_address"]["address_city"]}
    for role, c in (("site", site_contact()), ("main", job["main_contact"]), ("billing", job["billing_contact"])):
        values |= {f"{role}_contact_name": full_name(c), f"{role}_contact_email": contact_email(c, "last"),
                   f"{role}_contact_phone": contact_phone(c, "nonempty", mobiles=True)}
    return values


def complete_job_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fill the blank columns of every jobs-table row from the job's latest detail; columns with a value
    stay.  Writes the completed table and the number of rows of each outcome to ``job_completions``."""
    target = read_table(spark, root, "target_jobs")
    values = {name: c for name, c in detail_values().items() if name in target.columns}
    latest = (det.successful(read_table(spark, root, "job_details")).groupBy(detail_job_number().alias("_number"))
              .agg(F.min_by(F.struct("job", "site_contact"), det.latest_first()).alias("d")).filter("_number IS NOT NULL")
              .select("_number", "d.*").select("_number", F.struct(*[c.alias(name) for name, c in values.items()]).alias("_new")))
    blank = {name: F.col(name).isNull() if name == "created_date" else is_blank(name) for name in values}
    useful = {name: F.col(f"_new.{name}").isNotNull() if name == "created_date" else ~is_blank(F.col(f"_new.{name}")) for name in values}
    fill = {name: F.coalesce(blank[name] & useful[name], F.lit(False)) for name in values}
    any_of = lambda names: F.array_contains(F.array(*[fill[n] for n in names]), True)
    rows = (target.withColumn("_number", F.when(~is_blank("job_id"), with_prefix("job_id"))).join(latest, "_number", "left")
            .select(*[F.when(fill[c], F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in fill else F.col(c) for c in target.columns],
                    any_of(REPORTED).alias("changed"),
                    F.when(any_of(values), "filled").when(F.col("_new").isNull(), "not found").otherwise("already complete").alias("outcome")))
    rows = stage(rows, "complete_job_rows")
    write_version(rows.drop("changed", "outcome"), "jobs")
    counts = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string").join(rows.groupBy("outcome").count(), "outcome", "left")
    append(counts.select("outcome", F.coalesce("count", F.lit(0)).alias("rows"), F.current_timestamp().alias("at")), "job_completions")
    return rows.select("record_id", "job_id", *REPORTED, "changed")


def update_invoice_payments(spark: SparkSession, root: str) -> DataFrame:
    """Bring status, paid amount and done flag of the invoices table up to date with the newest record of
    each invoice in the landed feed.  Returns the rows it wrote and whether they are newly paid."""
    number = vpick("rec", "invoice_number", "number", "public_id")
    status = F.coalesce(vpick("rec", "status"), F.lit("Unknown"))
    records = scan_records(read_table(spark, root, "landed_pages"), ["invoices"]).select(
        number.alias("invoice_number"), F.struct("landed_at", "request", "page", "position").alias("at"),
        F.struct(status.alias("invoice_status"), paid_amount("rec").alias("amount_paid"), is_settled("rec").alias("done")).alias("r"))
    newest = records.filter("invoice_number IS NOT NULL").groupBy("invoice_number").agg(F.max_by("r", "at").alias("r")).select("invoice_number", "r.*")
    merged = stage(upsert(read_table(spark, root, "target_invoices"), newest, "invoice_number", PAYMENT, insert=False), "invoice_payments")
    write_version(merged.drop("action", "prev"), "invoices")
    was_paid = F.coalesce(F.lower("prev.invoice_status") == "paid", F.lit(False))
    return merged.filter("action = 'updated'").select(
        "invoice_number", "record_id", *PAYMENT, ((F.lower("invoice_status") == "paid") & ~was_paid).alias("newly_paid"))
