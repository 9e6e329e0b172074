"""Works orders brought into the invoices table, so that work done on order gets invoiced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.functions.dates import DEFAULT_AS_OF, as_of_day, text_utc_day
from jobsync.functions.jsonval import MONEY, first_positive, vfield, vpick, vtext
from jobsync.functions.text import pick
from jobsync.operators.merge import upsert
from jobsync.plans.invoices import PLACEHOLDER_STATUS
from jobsync.plans.job_invoices import is_settled, job_fields, paid_amount
from jobsync.plans.landing import NOMINAL, ORDER_DUE_DAYS, invoice_total
from jobsync.sinks import stage, write_version
from jobsync.sources import details as det
from jobsync.sources.pages import scan_records
from jobsync.sources.tables import read_table

REPORTED = ["invoice_number", "job_number", "customer", "credit_note", "total", "amount_paid", "invoice_date", "due_date"]


def newest_orders(records: DataFrame) -> DataFrame:
    """Per order number (else id) the record that landed last: ``order_number``, ``at``, ``order``."""
    at = F.struct("landed_at", "request", "page", "position")
    return (records.select(pick(vtext("rec", "order_number"), vtext("rec", "id")).alias("order_number"), at.alias("at"), "rec")
            .filter("order_number IS NOT NULL").groupBy("order_number")
            .agg(F.max("at").alias("at"), F.max_by("rec", "at").alias("order")))


def carried_invoices(order: str = "order") -> Column:
    """The invoices that an order holds: its list, else its single one; null when it has none."""
    many, one = F.try_variant_get(F.col(order), "$.invoices", "array<variant>"), vfield(order, "invoice")
    return F.when(F.size(many) > 0, many).when(one.isNotNull() & ~F.is_variant_null(one), F.array(one))


def jobs_of_orders(details: DataFrame) -> DataFrame:
    """Per job what its latest detail gives an invoice.  Only these few values are shuffled."""
    return (det.successful(details).filter("job.id IS NOT NULL")
            .select(F.col("job.id").alias("job_id"), "fetched_at", "requested_id",
                    F.struct(*[c.alias(name) for name, c in job_fields().items()], text_utc_day(F.col("job.created_at")).alias("creation_date")).alias("job"))
            .groupBy("job_id").agg(F.min_by("job", det.latest_first()).alias("job")))


def order_invoices(orders: DataFrame, jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Complete invoice rows of works orders: one ready-to-invoice row (``ready``) for an order without
    invoices, else the invoices that it carries.  Text that nothing gives is ''."""
    o = orders.select("at", "order_number", "order", vtext("order", "job_id").alias("job_id"), carried_invoices().alias("carried"))
    o = (o.select("*", F.col("carried").isNull().alias("ready"), F.posexplode_outer("carried").alias("place", "inv"))
         .join(jobs, "job_id", "left"))
    ready, text = F.col("ready"), lambda *c: F.coalesce(pick(*c), F.lit(""))
    either = lambda made, carried: F.when(ready, made).otherwise(carried)
    today, created = as_of_day(as_of), text_utc_day(vtext("order", "created_at"))
    own_day = F.coalesce(*[text_utc_day(vtext("inv", f)) for f in ("date", "invoice_date", "created_at")])
    from_job = [c for c in jobs.schema["job"].dataType.names if c not in ("job_number", "customer")]
    return o.select(
        "ready", "at", "place",
        either(F.col("order_number"), vpick("inv", "invoice_number", "number", "public_id", "id")).alias("invoice_number"),
        text("job.job_number", vtext("order", "job_number")).alias("job_number"),
        text("job.customer", vtext("order", "customer.name"), vtext("order", "customer_name")).alias("customer"),
        text(vtext("order", "long_description")).alias("credit_note"),
        either(first_positive("order", ["total"], NOMINAL), invoice_total("inv")).alias("total"),
        either(F.lit(NOMINAL).cast(MONEY), paid_amount("inv")).alias("amount_paid"),
        F.coalesce(own_day, created, today).alias("invoice_date"),
        either(F.date_add(today, ORDER_DUE_DAYS), text_utc_day(vtext("inv", "due_date"))).alias("due_date"),
        either(F.lit(PLACEHOLDER_STATUS), F.coalesce(vpick("inv", "status"), F.lit("Unknown"))).alias("invoice_status"),
        either(F.lit(False), is_settled("inv")).alias("done"), *[F.col(f"job.{c}") for c in from_job],
    ).filter("invoice_number IS NOT NULL")


def sync_works_orders(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every works order without an invoice brought into the invoices table as a complete
    ready-to-invoice row; the invoices that other orders carry are written as well.

    Returns the rows made from orders.  Where an order and a carried invoice share a number, the
    order's row is written; of carried invoices, that of the order landed last.  Blank values never
    overwrite those in the table."""
    orders = newest_orders(scan_records(read_table(spark, root, "landed_pages"), ["works_orders"]))
    rows = stage(order_invoices(orders, jobs_of_orders(read_table(spark, root, "job_details")), as_of), "works_order_invoices")
    columns = [c for c in rows.columns if c not in ("ready", "at", "place", "invoice_number")]
    source = (rows.groupBy("invoice_number").agg(F.max_by(F.struct(*columns), F.struct("ready", "at", "place")).alias("r"))
              .select("invoice_number", "r.*"))
    target = read_table(spark, root, "target_invoices")
    write_version(upsert(target, source, "invoice_number", columns, policy="patch").drop("action", "prev"), "invoices")
    known = target.select("invoice_number", F.lit("updated").alias("action")).distinct()
    return rows.filter("ready").join(known, "invoice_number", "left").select(*REPORTED, F.coalesce("action", F.lit("created")).alias("action"))
