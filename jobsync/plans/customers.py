"""Reports for those who deal with customers: the customer export and quote acceptance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.functions.dates import parse_instant, utc_day
from jobsync.functions.text import first_nonblank, is_blank, stripped
from jobsync.sinks import export_json, stage
from jobsync.sources import details as det
from jobsync.sources.tables import read_table

# Statuses that show that a quote was accepted, in lower case.
ACCEPTED = ["won", "completed", "invoiced", "paid"]


def customer_records(details: DataFrame) -> DataFrame:
    """One record per customer: the name on most of its jobs, its number of jobs, and the e-mail
    addresses and phone numbers of its main and billing contacts."""
    job = F.col("job")
    customer = job["customer"]
    items = F.flatten(F.array_compact(F.array(customer["main_contact"]["contact_items"], customer["billing_contact"]["contact_items"])))
    jobs = det.latest_per_job(details).filter(~is_blank(job["customer_id"])).select(
        job["customer_id"].alias("customer_id"),
        stripped(first_nonblank(job["customer_full_name"], customer["customer_full_name"])).alias("name"), items.alias("items"))
    # Counted by name and made distinct first, so that a customer with very many jobs is spread over tasks.
    names = (jobs.groupBy("customer_id", "name").agg(F.count(F.lit(1)).alias("n")).groupBy("customer_id")
             .agg(F.min_by("name", F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), F.col("name")))).alias("customer_name"),
                  F.sum("n").alias("jobs")))
    kind, value = F.col("item.contact_type"), stripped("item.contact_val")
    contacts = (jobs.select("customer_id", F.explode("items").alias("item"))
                .filter(kind.isin("email", "phone", "phone_mob") & ~is_blank("item.contact_val"))
                .select("customer_id", (kind == "email").alias("email"), F.when(kind == "email", F.lower(value)).otherwise(value).alias("value"))
                .distinct().groupBy("customer_id")
                .agg(F.sort_array(F.collect_list(F.when(F.col("email"), F.col("value")))).alias("emails"),
                     F.sort_array(F.collect_list(F.when(~F.col("email"), F.col("value")))).alias("phones")))
    none = F.array().cast("array<string>")
    return names.join(contacts, "customer_id", "left").select(
        "customer_id", "customer_name", "jobs", F.coalesce("emails", none).alias("emails"), F.coalesce("phones", none).alias("phones"))


def export_customers(spark: SparkSession, root: str) -> DataFrame:
    """One record per customer for a CRM, also written as JSON."""
    out = stage(customer_records(read_table(spark, root, "job_details")), "customers")
    export_json(out, "customers")
    return out


def quote_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how many quotes went out, how many were accepted, and what both were worth."""
    quotes = (read_table(spark, root, "job_cards")
              .select(F.col("quote.id").alias("id"), F.col("quote.published_at").alias("published_at"), "internal_id").distinct()
              .withColumn("sent", parse_instant("published_at")).filter(F.col("id").isNotNull() & F.col("sent").isNotNull()))
    totals = read_table(spark, root, "quote_totals").groupBy("id").agg(F.max("total").alias("total"))
    # A quote is accepted when the last change to an accepted status is not older than the quote.
    status = F.lower(stripped(first_nonblank("job_status", "status_name")))
    won = (read_table(spark, root, "job_updates").filter(status.isin(ACCEPTED)).groupBy("internal_id")
           .agg(F.max(parse_instant("date_last_modified")).alias("won")))
    worth = F.coalesce("total", F.lit(0).cast("decimal(18,2)"))
    accepted = F.coalesce(F.col("won") >= F.col("sent"), F.lit(False))
    return (quotes.join(totals, "id", "left").join(won, "internal_id", "left")
            .groupBy(F.trunc(utc_day("sent"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("quotes"), F.count_if(accepted).alias("accepted"),
                 F.sum(worth).cast("decimal(38,2)").alias("quoted_value"),
                 F.sum(F.when(accepted, worth).otherwise(0)).cast("decimal(38,2)").alias("accepted_value")))
