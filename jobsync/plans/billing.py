"""Reports on money: what is owed, what came in, and what was never billed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.functions.contacts import contact_email, contact_phone
from jobsync.functions.dates import DEFAULT_AS_OF, as_of_day, parse_instant
from jobsync.functions.jsonval import MONEY
from jobsync.functions.keys import detail_job_number, with_prefix
from jobsync.functions.text import contains_any, first_nonblank, is_blank, pick, stripped
from jobsync.plans.reconcile import CLOSED_WORDS
from jobsync.sinks import export_json, stage
from jobsync.sources import details as det
from jobsync.sources.tables import read_table

NOT_SENT = ["draft", "void", "ready to invoice"]  # statuses, in lower case, of invoices that no customer has
SUM = "decimal(38,2)"


def has_status(statuses: list[str], status: str = "invoice_status") -> Column:
    return F.coalesce(F.lower(status).isin(statuses), F.lit(False))


def money(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(MONEY)


def one_per_number(invoices: DataFrame) -> DataFrame:
    """The first row of each invoice number; rows without a number are left out."""
    return (invoices.filter(~is_blank("invoice_number")).groupBy("invoice_number")
            .agg(F.min_by(F.struct(*[c for c in invoices.columns if c != "invoice_number"]), "record_id").alias("r"))
            .select("invoice_number", "r.*"))


def latest_by_number(details: DataFrame, **values: Column) -> DataFrame:
    """``values`` of the latest successful detail of each job ``number``."""
    row = F.struct(*[c.alias(name) for name, c in values.items()])
    return (det.successful(details).groupBy(detail_job_number().alias("number")).agg(F.min_by(row, det.latest_first()).alias("d"))
            .filter("number IS NOT NULL").select("number", "d.*"))


def payment_reminders(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every overdue invoice with what is still owed, how late it is and whom to remind; also written as JSON."""
    owed, today = (money("total") - money("amount_paid")).cast(MONEY), as_of_day(as_of)
    overdue = (one_per_number(read_table(spark, root, "target_invoices").select(
        "record_id", "invoice_number", "job_number", "customer", "customer_email", "invoice_status", "total", "amount_paid", "due_date"))
        .withColumn("outstanding", owed)
        .filter((F.col("due_date") < today) & (F.col("outstanding") > 0) & ~has_status(["paid", *NOT_SENT])))
    billing, main = F.col("job.billing_contact"), F.col("job.main_contact")
    reach = latest_by_number(
        read_table(spark, root, "job_details"),
        mail=first_nonblank(contact_email(billing, "first_nonblank"), contact_email(main, "first_nonblank")),
        phone=first_nonblank(*[contact_phone(c, "first_nonblank", mobiles=True) for c in (billing, main)]))
    out = overdue.join(reach, F.col("number") == with_prefix("job_number"), "left").select(
        "invoice_number", "job_number", "customer", "outstanding", "due_date", F.datediff(today, "due_date").alias("days_overdue"),
        F.coalesce(first_nonblank("customer_email", "mail"), F.lit("No email")).alias("email"),
        F.coalesce("phone", F.lit("No phone")).alias("phone"))
    out = stage(out, "payment_reminders")
    export_json(out, "payment_reminders")
    return out


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per month and job type, how much was invoiced, how much of it is paid, and for how many jobs."""
    number = lambda c: F.when(~is_blank(c), with_prefix(stripped(c)))
    sent = (one_per_number(read_table(spark, root, "target_invoices").select(
        "record_id", "invoice_number", "job_number", "invoice_status", "invoice_date", "total", "amount_paid"))
        .filter(F.col("invoice_date").isNotNull() & ~has_status(NOT_SENT)).withColumn("number", number("job_number")))
    types = (read_table(spark, root, "target_jobs").groupBy(number("job_id").alias("number"))
             .agg(F.min_by(F.struct("job_type"), "record_id").alias("job")).filter("number IS NOT NULL"))
    kind = F.when(~is_blank("job.job_type"), stripped("job.job_type")).otherwise("Unknown")
    # Counted by job first, so that a month's distinct jobs need no second copy of its rows.
    by_job = (sent.join(types, "number", "left").groupBy(F.trunc("invoice_date", "month").alias("month"), kind.alias("job_type"), "number")
              .agg(F.count(F.lit(1)).alias("invoices"), F.sum(money("total")).alias("invoiced"), F.sum(money("amount_paid")).alias("paid")))
    return by_job.groupBy("month", "job_type").agg(
        F.sum("invoices").alias("invoices"), F.count("number").alias("jobs"),
        F.sum("invoiced").cast(SUM).alias("invoiced"), F.sum("paid").cast(SUM).alias("paid"))


def finished_jobs(updates: DataFrame) -> DataFrame:
    """``job_number`` and ``job_status`` of the jobs whose newest change says that they are finished."""
    version = F.struct(parse_instant("date_last_modified").alias("at"), "change_id", -F.unix_micros("received_at"))
    return (updates.filter(~is_blank("internal_id")).groupBy(F.col("internal_id").alias("job_number"))
            .agg(F.max_by(first_nonblank("job_status", "status_name"), version).alias("job_status"))
            .filter(contains_any("job_status", CLOSED_WORDS)))


def quoted_per_job(cards: DataFrame, totals: DataFrame) -> DataFrame:
    """What all quotes of a job come to; null if none has a total."""
    worth = totals.groupBy("id").agg(F.max("total").alias("total"))
    return (cards.select(F.col("internal_id").alias("job_number"), F.col("quote.id").alias("id")).distinct()
            .join(worth, "id").groupBy("job_number").agg(F.sum("total").cast(SUM).alias("quoted")))


def billed_per_job(details: DataFrame, invoices: DataFrame) -> DataFrame:
    """What all invoices of a job come to.  Those of its latest detail count before table rows of the same number."""
    given = F.when(F.size("job.invoices") > 0, F.col("job.invoices")).otherwise(F.col("invoices"))
    fetched = latest_by_number(details, given=given).select("number", F.posexplode("given").alias("at", "i")).select(
        "number", pick("i.invoice_number", "i.number", "i.id").alias("invoice_number"),
        F.struct(F.lit(0).alias("source"), (-F.col("at")).cast("long").alias("at")).alias("rank"),
        F.struct(F.col("i.status").alias("status"), F.col("i.total").alias("total")).alias("i"))
    stored = invoices.select(
        with_prefix("job_number").alias("number"), "invoice_number", F.struct(F.lit(1).alias("source"), F.col("record_id").alias("at")).alias("rank"),
        F.struct(F.col("invoice_status").alias("status"), "total").alias("i"))
    return (fetched.unionByName(stored).filter(~is_blank("invoice_number")).groupBy("number", "invoice_number").agg(F.min_by("i", "rank").alias("i"))
            .filter(~has_status(NOT_SENT, "i.status")).groupBy(F.col("number").alias("job_number")).agg(F.sum("i.total").cast(SUM).alias("billed")))


def underbilled_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Finished jobs that were never invoiced, or invoiced for less than was quoted."""
    table = lambda name: read_table(spark, root, name)
    return (finished_jobs(table("job_updates")).join(quoted_per_job(table("job_cards"), table("quote_totals")), "job_number", "left")
            .join(billed_per_job(table("job_details"), table("target_invoices")), "job_number", "left")
            .select("job_number", "job_status", "quoted", F.coalesce("billed", F.lit(0).cast(SUM)).alias("billed"))
            .filter((F.col("billed") <= 0) | (F.col("billed") < F.col("quoted"))))
