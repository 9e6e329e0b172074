"""Invoice jobs: finding a job's invoices, syncing them into the invoices table,
placeholder invoices for jobs without one, and the quote follow-up list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.functions.dates import DEFAULT_AS_OF, as_of_day, parse_instant, utc_day
from jobsync.functions.jsonval import MONEY, vpick, vtext
from jobsync.functions.keys import detail_job_number, job_number, with_prefix
from jobsync.functions.text import contains_any, first_nonblank, is_blank, is_truthy, pick
from jobsync.operators.merge import upsert, with_record_ids
from jobsync.plans.common import now_utc, record_run_step
from jobsync.plans.job_invoices import (
    LANDED_FIELDS,
    by_invoice_number,
    invoice_fields_of_detail,
    job_fields,
    job_invoice_rows,
    landed_fields,
)
from jobsync.sinks import export_json, stage, write_version
from jobsync.sources import details as det
from jobsync.sources import pages as pg
from jobsync.sources.tables import read_table

# Status words of jobs whose invoices are synced.
INVOICEABLE_KEYWORDS = ["invoiced", "payment", "paid", "complete", "finish", "ready to invoice", "ready for invoice"]
# Status words of jobs that get a placeholder invoice when they have none.
PLACEHOLDER_KEYWORDS = ["quote sent", "active"]
PLACEHOLDER_STATUS = "Ready to invoice"
PLACEHOLDER_AMOUNT = 0.01
PLACEHOLDER_DUE_DAYS = 30


def _money(x: float) -> Column:
    return F.lit(x).cast(MONEY)


def _nested_number(inv: Column) -> Column:
    return pick(inv["invoice_number"], inv["number"], inv["id"])


def discover(latest: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Per job, all invoices of the first source that has any: the detail's own list,
    the list sent beside it, then invoice-feed records naming the job."""
    jobs = latest.select(detail_job_number().alias("job_number"), "job", "invoices")
    detail = jobs.select("job_number", F.lit(1).alias("rank"), F.lit("detail").alias("source"),
                         F.explode("job.invoices").alias("inv")).select(
        "job_number", "rank", "source", _nested_number(F.col("inv")).alias("invoice_number"))
    envelope = jobs.select("job_number", F.lit(2).alias("rank"), F.lit("envelope").alias("source"),
                           F.explode("invoices").alias("inv")).select(
        "job_number", "rank", "source", _nested_number(F.col("inv")).alias("invoice_number"))
    feed = (feed_records.select(with_prefix(vtext("rec", "job_number")).alias("job_number"),
                                vpick("rec", "invoice_number", "number", "public_id", "id").alias("invoice_number"))
            .join(jobs.select("job_number"), "job_number", "left_semi")
            .select("job_number", F.lit(3).alias("rank"), F.lit("feed").alias("source"), "invoice_number"))
    allr = detail.unionByName(envelope).unionByName(feed)
    best = allr.groupBy("job_number").agg(F.min("rank").alias("rank"))
    return allr.join(best, ["job_number", "rank"]).select("job_number", "source", "invoice_number").distinct()


def discover_invoices(spark: SparkSession, root: str) -> DataFrame:
    """For each job, all invoices from the first source that has any."""
    latest = det.latest_per_job(read_table(spark, root, "job_details"))
    feed = pg.scan_records(read_table(spark, root, "landed_pages"), ["invoices"])
    return discover(latest, feed)


def _status(job: Column | None = None) -> Column:
    job = F.col("job") if job is None else job
    return F.coalesce(first_nonblank(job["job_status"], job["status_name"]), F.lit(""))


def sync_status_invoices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invoices of jobs in an invoiceable status upserted into the invoices table;
    qualifying jobs without invoices get one placeholder.  When no job qualifies,
    the 20 most recently created jobs do."""
    started = now_utc()
    latest = det.latest_per_job(read_table(spark, root, "job_details"))
    jobs = latest.select("job", "site_contact", "invoices", job_number(F.col("job.internal_id"), F.col("job.internal_job_id"))
                         .alias("job_number"),
                         contains_any(_status(), INVOICEABLE_KEYWORDS).alias("ok"),
                         F.coalesce(parse_instant(F.col("job.created_at")), F.timestamp_seconds(F.lit(0)))
                         .alias("created"))
    n_ok = jobs.filter("ok").agg(F.count(F.lit(1))).scalar()
    newest = jobs.orderBy(F.col("created").desc(), F.col("job_number")).limit(20).withColumn("fallback", F.lit(True))
    chosen = (jobs.filter("ok").withColumn("fallback", F.lit(False))
              .unionByName(newest.filter(n_ok == 0)))
    about = {name: c for name, c in job_fields().items() if name != "job_number"}
    invs = chosen.select("job_number", F.col("job.id").alias("job_id"), F.coalesce("job.invoices", "invoices").alias("invs"),
                         *[c.alias(name) for name, c in about.items()])
    of_invoice = invoice_fields_of_detail(F.col("inv"), as_of)
    nested = invs.select("job_number", *about, F.explode("invs").alias("inv")).select(
        first_nonblank(F.col("inv.id"), F.col("inv.invoice_number")).alias("invoice_number"), "job_number",
        F.coalesce(F.col("inv.status"), F.lit("Unknown")).alias("invoice_status"),
        F.coalesce(F.col("inv.total"), _money(PLACEHOLDER_AMOUNT)).alias("total"),
        *about, *[c.alias(name) for name, c in of_invoice.items()])
    placeholders = invs.filter(F.coalesce(F.size("invs"), F.lit(0)) == 0).select(
        F.concat(F.lit("WO-"), F.col("job_id")).alias("invoice_number"), "job_number",
        F.lit(PLACEHOLDER_STATUS).alias("invoice_status"), _money(PLACEHOLDER_AMOUNT).alias("total"), *about,
        as_of_day(as_of).alias("invoice_date"), F.date_add(as_of_day(as_of), PLACEHOLDER_DUE_DAYS).alias("due_date"),
        _money(0.0).alias("amount_paid"), F.lit(False).alias("done"))
    columns = ["job_number", "invoice_status", "total", *about, *of_invoice]
    source = (nested.unionByName(placeholders, allowMissingColumns=True).filter(F.col("invoice_number").isNotNull())
              .groupBy("invoice_number").agg(F.min(F.struct(*columns)).alias("s"))
              .select("invoice_number", "s.*"))
    target = read_table(spark, root, "target_invoices")
    merged = stage(upsert(target, source, "invoice_number", columns), "sync_status_invoices")
    write_version(merged.drop("action", "prev"), "invoices")
    record_run_step(merged, "invoices", started)
    return merged.filter(F.col("action") != "kept").dropDuplicates(["invoice_number"]).select(
        "invoice_number", "job_number", "invoice_status", "total", "action")


def latest_search_hits(pages: DataFrame) -> DataFrame:
    """Per searched job number (lower case), the first hit of its latest landed search page."""
    lands = pg.parse_pages(pg.distinct_landings(pages, ["job_search"])).filter("valid")
    latest = (lands.groupBy(F.lower("request").alias("term"))
              .agg(F.max_by(F.col("body"), F.col("landed_at")).alias("body")))
    hit = F.try_variant_get(F.try_parse_json("body"), "$.value[0]", "variant")
    return latest.select("term", hit.alias("hit")).filter(F.col("hit").isNotNull())


def create_placeholder_invoices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One placeholder invoice per quoted or active job without invoices, and
    customer details backfilled into invoices that lack them from job search hits.
    Both are written into the invoices table."""
    latest = det.latest_per_job(read_table(spark, root, "job_details"))
    target = read_table(spark, root, "target_invoices")
    j = F.col("job")
    jobs = latest.select("job", job_number(j["internal_id"], j["internal_job_id"]).alias("job_number")).filter(
        contains_any(_status(), PLACEHOLDER_KEYWORDS) & F.col("job_number").isNotNull())
    known = target.select("job_number").filter(F.col("job_number").isNotNull()).distinct()
    new = jobs.join(known, "job_number", "left_anti").select(
        F.concat(F.lit("WO-"), j["id"]).alias("invoice_number"), F.lit("placeholder").alias("kind"),
        F.coalesce(first_nonblank(j["customer_full_name"], j["customer"]["customer_full_name"]),
                   F.lit("Unknown Customer")).alias("customer"),
        j["brief_description"].alias("description"), F.lit(None).cast("string").alias("site_address"),
        F.lit(PLACEHOLDER_STATUS).alias("invoice_status"), "job_number")
    lacking = target.filter(~is_blank(F.col("job_number")) & (
        is_blank(F.col("description")) | is_blank(F.col("customer")) | is_blank(F.col("site_address"))))
    hits = latest_search_hits(read_table(spark, root, "landed_pages"))
    back = lacking.join(hits, F.lower(F.col("job_number")) == F.col("term")).select(
        "record_id", "invoice_number", F.lit("backfilled").alias("kind"),
        vtext("hit", "customer_full_name").alias("customer"),
        vtext("hit", "brief_description").alias("description"),
        F.coalesce(first_nonblank(vtext("hit", "site_visit_title"), vtext("hit", "site_address")),
                   F.lit("Unknown")).alias("site_address"),
        "invoice_status")
    out = stage(new.select(F.lit(None).cast("bigint").alias("record_id"), "invoice_number", "kind", "customer",
                           "description", "site_address", "invoice_status", "job_number")
                .unionByName(back.withColumn("job_number", F.lit(None).cast("string"))), "placeholder_invoices")
    _write_placeholders(target, out, as_of)
    return out.select("invoice_number", "kind", "customer", "description", "site_address", "invoice_status")


def _write_placeholders(target: DataFrame, out: DataFrame, as_of) -> None:
    back = out.filter(F.col("kind") == "backfilled").select(
        "record_id", F.col("customer").alias("_c"), F.col("description").alias("_d"), F.col("site_address").alias("_s"))
    t = target.join(back, "record_id", "left")
    filled = {"customer": "_c", "description": "_d", "site_address": "_s"}
    updated = t.select(*[F.coalesce(F.col(filled[c]), F.col(c)).alias(c) if c in filled else F.col(c)
                         for c in target.columns])
    day = as_of_day(as_of)
    ph = out.filter(F.col("kind") == "placeholder").select(
        "invoice_number", "job_number", "customer", "description", "invoice_status",
        _money(0.0).alias("amount_paid"), _money(PLACEHOLDER_AMOUNT).alias("total"),
        day.alias("invoice_date"), F.date_add(day, PLACEHOLDER_DUE_DAYS).alias("due_date"),
        day.alias("creation_date"), F.lit(False).alias("done"))
    ph = with_record_ids(ph, target, [F.col("invoice_number")])
    write_version(updated.unionByName(ph, allowMissingColumns=True), "invoices")


def export_quote_followups(spark: SparkSession, root: str, days_ago: int = 7, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quoted jobs whose quote went out ``days_ago`` days before as_of (0: any day),
    with contact details, quote total and services; also written as JSON."""
    latest = det.latest_per_job(read_table(spark, root, "job_details"))
    jobs = latest.filter(_status() == "Quote Sent").select(F.col("job.id").alias("job_id"), "job")
    cards = read_table(spark, root, "job_cards").filter(F.col("quote.id").isNotNull()).distinct()
    totals = read_table(spark, root, "quote_totals").distinct()
    j = (jobs.join(cards.select("job_id", "customer", "site", "quote"), "job_id")
         .join(totals.select(F.col("id").alias("qid"), "total", "line_items"), F.col("quote.id") == F.col("qid")))
    sent = utc_day(parse_instant(F.col("quote.published_at")))
    if days_ago:
        j = j.filter(sent == F.date_sub(as_of_day(as_of), days_ago))
    out = j.select(
        F.col("job.internal_id").alias("job_number"), F.col("customer.full_name").alias("customer"),
        F.col("site.full_address").alias("address"), sent.alias("sent_date"),
        F.col("job.brief_description").alias("description"),
        F.when(is_truthy(F.col("customer.email")), F.col("customer.email")).otherwise(F.lit("No email")).alias("email"),
        F.coalesce(pick(F.col("customer.mobile"), F.col("customer.phone")), F.lit("No phone")).alias("phone"),
        F.lit("Pending").alias("status"), F.col("total").cast(MONEY).alias("total"),
        F.transform("line_items", lambda x: x["name"]).alias("services"))
    out = stage(out, "quote_followups")
    export_json(out, "quote_followups")
    return out


def sync_invoices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invoices waiting on the board (works orders and customer invoices in
    to-invoice sections) upserted into the invoices table; when the board holds
    none, the invoices of the prioritised jobs instead.  Rows carry the job number,
    customer, address, dates, line items and payment that their source gives."""
    from jobsync.plans.landing import invoice_fields, works_order_rows
    from jobsync.plans.selection import prioritize_jobs
    from jobsync.sources.walk import harvest

    started = now_utc()
    pages = read_table(spark, root, "landed_pages")
    # Written once: the board references feed two joins and the size gate.
    refs = stage(harvest(pages, "invoice_refs", ["board"]).distinct(), "board_invoice_refs")
    wo = works_order_rows(pages, as_of).join(
        refs.filter(F.col("kind") == "works_order").select(F.col("id").alias("order_id")), "order_id", "left_semi")
    inv_recs = pg.scan_records(pages, ["invoices"])
    number, _, total, status = invoice_fields(as_of=as_of)[:4]
    cust = (inv_recs.select(vtext("rec", "id").alias("id"), number, total, status, *landed_fields())
            .join(refs.filter(F.col("kind") == "customer_invoice").select("id"), "id", "left_semi")
            .select(F.lit("customer_invoice").alias("source"), "invoice_number", "invoice_status", "total", *LANDED_FIELDS))
    board = stage(wo.select(F.concat(F.lit("works_order_"), F.col("source")).alias("source"),
                            "invoice_number", "invoice_status", "total", *LANDED_FIELDS).unionByName(cust), "board_invoices")
    # The fallback scores and searches every job, so it is only built when the
    # board holds no invoice (a one-row check of the written board rows).
    if board.isEmpty():
        top = prioritize_jobs(spark, root, as_of=as_of).select("job_number")
        latest = det.latest_per_job(read_table(spark, root, "job_details"))
        found = discover(latest, inv_recs).join(top, "job_number", "left_semi")
        nested = latest.select(detail_job_number().alias("job_number"),
                               F.explode(F.coalesce("job.invoices", "invoices")).alias("inv")).select(
            _nested_number(F.col("inv")).alias("invoice_number"),
            F.coalesce(F.col("inv.status"), F.lit("Unknown")).alias("invoice_status"),
            F.coalesce(F.col("inv.total"), _money(PLACEHOLDER_AMOUNT)).alias("total"))
        chosen = (found.join(nested, "invoice_number", "left")
                  .select(F.concat(F.lit("job_"), F.col("source")).alias("source"), "invoice_number",
                          F.coalesce("invoice_status", F.lit("Unknown")).alias("invoice_status"),
                          F.coalesce("total", _money(PLACEHOLDER_AMOUNT)).alias("total"))
                  .join(by_invoice_number(job_invoice_rows(read_table(spark, root, "job_details"), as_of))
                        .select("invoice_number", *LANDED_FIELDS), "invoice_number", "left"))
    else:
        chosen = board
    source = (chosen.filter(F.col("invoice_number").isNotNull())
              .groupBy("invoice_number").agg(F.min(F.struct("source", "invoice_status", "total", *LANDED_FIELDS)).alias("s"))
              .select("invoice_number", "s.*"))
    target = read_table(spark, root, "target_invoices")
    merged = stage(upsert(target, source.drop("source"), "invoice_number", ["invoice_status", "total", *LANDED_FIELDS]),
                   "sync_invoices")
    write_version(merged.drop("action", "prev"), "invoices")
    record_run_step(merged, "invoices", started)
    return (merged.filter(F.col("action") != "kept").dropDuplicates(["invoice_number"])
            .join(source.select("invoice_number", "source"), "invoice_number", "left")
            .select("invoice_number", "source", "invoice_status", "total", "action"))
