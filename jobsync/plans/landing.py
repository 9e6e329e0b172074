"""Jobs over landed API pages (``landed_pages``): scans, validation, document
searches, the status board and the record projections of each feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.functions.address import landed_address
from jobsync.functions.dates import DEFAULT_AS_OF, as_of_day, text_utc_day
from jobsync.functions.jsonval import MONEY, first_positive, vfield, vnumeric, vpick, vtext
from jobsync.functions.text import is_truthy, pick
from jobsync.operators.ordering import global_index
from jobsync.parts import add_rows
from jobsync.plans.job_invoices import LANDED_FIELDS, landed_fields
from jobsync.sinks import append, export_json, new_version_name, stage
from jobsync.sources import board as brd
from jobsync.sources import pages as pg
from jobsync.sources import walk
from jobsync.sources.tables import read_table, table_path


# An invoice made from a works order holds this amount where none is known, and falls due after these days.
NOMINAL = 0.01
ORDER_DUE_DAYS = 30


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_pages")


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every feed, honouring each feed's paging and stop rule."""
    return pg.with_record_json(pg.scan_records(_pages(spark, root)))


def validate_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landing: copies, whether the body parses, record count and whether
    the page lies past its request's last page.  Invalid and past-the-end pages are
    written to a quarantine folder."""
    lands = pg.distinct_landings(_pages(spark, root))
    parsed = pg.parse_pages(lands)
    implied = pg.implied_last_page(parsed.select(
        "feed", "request", "page", "landed_at", "valid", "n_records", "rule", "total_pages",
        "records_total", "last_by_link"))
    last = implied.groupBy("feed", "request").agg(F.min("implied_last").alias("last_page"))
    # A valid board page is one record (the board itself), whatever it holds.
    records = F.when(F.col("valid"), F.when(F.col("feed") == "board", F.lit(1))
                     .otherwise(F.coalesce(F.col("n_records"), F.lit(0))))
    out = (parsed.join(last, ["feed", "request"], "left")
           .select("feed", "request", "page", "landed_at", F.col("copies").cast("bigint"),
                   F.col("valid").alias("valid_json"), records.cast("int").alias("records"),
                   F.coalesce(F.col("page") > F.col("last_page"), F.lit(False)).alias("beyond_last")))
    out = stage(out, "validate_landed_pages")
    bad = out.filter(~F.col("valid_json") | F.col("beyond_last")).select("feed", "request", "page", "landed_at")
    append(lands.join(bad, ["feed", "request", "page", "landed_at"]), "quarantine/landed_pages")
    return out


def export_job_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every job ID listed under a ``job_ids`` array anywhere in landed documents,
    distinct, also written as JSON."""
    ids = walk.harvest(_pages(spark, root), "job_ids").distinct()
    ids = stage(ids, "export_job_ids")
    export_json(ids, "job_ids")
    return ids


def distinct_statuses_types(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct job status and job type anywhere in landed documents."""
    return walk.harvest(_pages(spark, root), "statuses_types").distinct()


def harvest_invoice_refs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct works-order and customer-invoice IDs in any board's to-invoice sections."""
    return walk.harvest(_pages(spark, root), "invoice_refs", ["board"]).distinct()


def harvest_invoice_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice-like object nested anywhere in landed documents."""
    return walk.harvest(_pages(spark, root), "invoice_objects", carry=("feed", "request", "page"))


def profile_json_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON path per feed with its value type and count."""
    return walk.profile_paths(_pages(spark, root))


def flatten_board(spark: SparkSession, root: str) -> DataFrame:
    """One row per job listed on any landed board, with its stage and section."""
    m = brd.board_members(brd.parsed_boards(_pages(spark, root)))
    return m.select("request", "stage", "section", "position", "job_id")


def board_counts(spark: SparkSession, root: str) -> DataFrame:
    """Job IDs per stage and section of the latest board, stage totals and a grand total."""
    latest = brd.latest_board(_pages(spark, root))
    stages = latest.select(F.posexplode(F.map_entries("board.value.active")).alias("sp", "s"))
    secs = stages.select(F.col("s.key").alias("stage"),
                         F.explode_outer(F.map_entries("s.value.sections")).alias("x"))
    per = secs.select("stage", F.col("x.key").alias("section"),
                      F.when(F.col("x").isNotNull(),
                             F.coalesce(F.size(F.col("x.value.params.job_ids")), F.lit(0))).alias("ids"))
    sections = per.filter(F.col("section").isNotNull()).select(
        "stage", "section", F.greatest(F.col("ids"), F.lit(0)).cast("bigint").alias("ids"))
    stage_tot = per.groupBy("stage").agg(
        F.coalesce(F.sum(F.greatest(F.col("ids"), F.lit(0))), F.lit(0)).cast("bigint").alias("ids")
    ).select("stage", F.lit(None).cast("string").alias("section"), "ids")
    total = sections.agg(F.coalesce(F.sum("ids"), F.lit(0)).cast("bigint").alias("ids")).select(
        F.lit(None).cast("string").alias("stage"), F.lit(None).cast("string").alias("section"), "ids")
    return sections.unionByName(stage_tot).unionByName(total)


def invoice_fields(rec: str = "rec", as_of=DEFAULT_AS_OF) -> list[Column]:
    """The flat invoice columns of a landed invoice record."""
    paid = first_positive(rec, ["amount_paid", "amount", "total", "draft_claim_amount_incl_tax"])
    total = first_positive(rec, ["total", "draft_claim_amount_incl_tax"], default=paid)
    status = vtext(rec, "status")
    date = F.coalesce(*[F.when(is_truthy(vtext(rec, f)), text_utc_day(vtext(rec, f)))
                        for f in ("date", "created_at", "invoice_date")], as_of_day(as_of))

    def is_true(f: str) -> Column:
        return F.coalesce(F.try_variant_get(F.col(rec), f"$.{f}", "boolean"), F.lit(False)) & (
            F.schema_of_variant(vfield(rec, f)) == "BOOLEAN")

    done = (F.coalesce(F.lower(status) == "paid", F.lit(False))
            | (F.coalesce(is_true("is_final"), F.lit(False)) & F.coalesce(is_true("is_sent"), F.lit(False))))
    return [
        vpick(rec, "invoice_number", "number", "id").alias("invoice_number"),
        paid.cast(MONEY).alias("amount_paid"),
        total.cast(MONEY).alias("total"),
        F.when(is_truthy(status), status).otherwise(F.lit("Unknown")).alias("invoice_status"),
        date.alias("invoice_date"),
        text_utc_day(vtext(rec, "due_date")).alias("due_date"),
        done.alias("done"),
    ]


def invoice_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed invoice records normalised into flat invoice rows."""
    r = pg.scan_records(_pages(spark, root), ["invoices"])
    return r.select("request", "page", "position", *invoice_fields())


def works_order_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Landed works orders turned into invoices: embedded ones as they are, otherwise
    one ready-to-invoice row per order."""
    rows = works_order_rows(_pages(spark, root))
    return rows.withColumn("total", F.when(F.col("source") == "generated", F.col("total"))).drop(*LANDED_FIELDS)


def works_order_rows(pages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The invoices of works orders with what each order says about its job.  Those made from an order
    fall due ``ORDER_DUE_DAYS`` after as_of."""
    r = pg.scan_records(pages, ["works_orders"]).withColumn("order_id", vtext("rec", "id"))
    # Orders without an id are told apart by where they landed.
    own = F.coalesce("order_id", F.concat_ws("/", F.lit(""), "request", "page", "position"))
    first = (r.groupBy(own.alias("_own"), "order_id").agg(F.min_by(F.col("rec"), F.struct("request", "page", "position")).alias("rec")))
    invs = F.try_variant_get(F.col("rec"), "$.invoices", "array<variant>")
    one = vfield("rec", "invoice")
    has_list = F.coalesce(F.size(invs) > 0, F.lit(False))
    has_one = one.isNotNull() & ~F.is_variant_null(one)
    embedded = F.when(has_list, invs).when(has_one, F.array(one))
    e = (first.filter(embedded.isNotNull()).select("order_id", "rec", F.explode(embedded).alias("inv"))
         .select("order_id", F.lit("embedded").alias("source"),
                 vpick("inv", "invoice_number", "number", "public_id", "id").alias("invoice_number"),
                 F.coalesce(pick(vtext("inv", "status")), F.lit("Unknown")).alias("invoice_status"),
                 invoice_total("inv").alias("total"), *landed_fields("inv", "rec")))
    g = (first.filter(embedded.isNull())
         .select("order_id", F.lit("generated").alias("source"),
                 vpick("rec", "order_number", "id").alias("invoice_number"),
                 F.lit("Ready to invoice").alias("invoice_status"),
                 first_positive("rec", ["total"], NOMINAL).alias("total"), *landed_fields())
         .withColumns({"amount_paid": F.lit(NOMINAL).cast(MONEY), "done": F.lit(False),
                       "due_date": F.date_add(as_of_day(as_of), ORDER_DUE_DAYS)}))
    return e.unionByName(g)


def invoice_total(rec: str) -> Column:
    """What a landed invoice says it amounts to; null when it doesn't."""
    return F.coalesce(*[vnumeric(rec, f) for f in ("total", "claim_amount_incl_tax", "draft_claim_amount_incl_tax")])


SUMMARY_FEEDS = ["active_jobs", "closed_search", "modified_jobs", "created_jobs"]


def financial_activity(rec: str = "rec") -> Column:
    """Claimed or paid amounts or an invoice count above 0 (numbers or numeric text), or has_invoice true."""
    def pos(f: str) -> Column:
        return F.coalesce(vnumeric(rec, f, "double") > 0, F.lit(False))

    flag = F.coalesce((F.schema_of_variant(vfield(rec, "has_invoice")) == "BOOLEAN")
                      & F.try_variant_get(F.col(rec), "$.has_invoice", "boolean"), F.lit(False))
    return pos("total_claimed") | pos("total_paid") | pos("invoice_count") | flag


def financial_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Job summaries that show financial activity."""
    from jobsync.plans.common import summaries

    s = summaries(_pages(spark, root), SUMMARY_FEEDS)
    return s.filter(financial_activity()).select("feed", "request", "page", "position", "job_number")


# Closed-status search terms in the order their results are concatenated.
CLOSED_TERMS = ["completed", "invoiced", "paid"]


def closed_job_feed(spark: SparkSession, root: str) -> DataFrame:
    """The closed searches as one job list: one entry per job number at its first
    position, carrying the values of its last occurrence."""
    idx = global_index(closed_jobs(_pages(spark, root)), [F.col("first")], "ord")
    return idx.select("job_number", "ord", "v.status", "v.customer")


def closed_jobs(pages: DataFrame) -> DataFrame:
    """Per job number of the closed-status searches, where it comes first and its last values (``v``)."""
    from jobsync.plans.common import summaries

    s = summaries(pages, ["closed_search"]).filter(F.col("job_number").isNotNull())
    term = F.lit(len(CLOSED_TERMS))
    for i, t in reversed(list(enumerate(CLOSED_TERMS))):
        term = F.when(F.lower(F.col("request")).contains(t), F.lit(i)).otherwise(term)
    s = s.withColumn("term_rank", term)
    order = F.struct("term_rank", "request", "page", "position")
    vals = F.struct(pick(vtext("rec", "job_status"), vtext("rec", "status_name"), vtext("rec", "status")).alias("status"),
                    pick(vtext("rec", "customer_full_name"), vtext("rec", "customer_name")).alias("customer"),
                    pick(vtext("rec", "brief_description")).alias("description"), pick(vtext("rec", "job_type_name")).alias("job_type"),
                    landed_address("rec").alias("site_address"), text_utc_day(vtext("rec", "created_at")).alias("created_date"))
    return s.groupBy("job_number").agg(F.min(order).alias("first"), F.max_by(vals, order).alias("v"))


def append_minimal_jobs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, name: str | None = None) -> DataFrame:
    """One minimal jobs row per active-list summary on every landed page, with no key
    check; the rows are appended to the jobs table.  Only they are written: the table is then
    ``parts.read_parts(spark, name)``, and further calls with that name append to it."""
    lands = pg.parse_pages(pg.distinct_landings(_pages(spark, root), ["active_jobs"])).filter("valid")
    rows = lands.select(F.explode("records").alias("rec")).select(
        vtext("rec", "internal_id").alias("job_id"), vtext("rec", "description").alias("description"),
        vtext("rec", "job_type").alias("job_type"), vtext("rec", "status").alias("job_status"),
        as_of_day(as_of).alias("created_date"), F.lit(False).alias("has_active_works_order"))
    rows = stage(rows, "append_minimal_jobs")
    add_rows(rows, [F.col("job_id"), F.col("description")], name or f"jobs-{new_version_name()}", table_path(root, "target_jobs"))
    return rows


def invoice_drift(spark: SparkSession, root: str) -> DataFrame:
    """The landed invoice feed against the invoices table: new, missing and changed invoices."""
    from jobsync.functions.text import is_blank
    from jobsync.plans.common import newest_per_job

    r = pg.scan_records(_pages(spark, root), ["invoices"])
    r = r.withColumn(
        "number", vpick("rec", "invoice_number", "number", "public_id"))
    feed = newest_per_job(r, "number").select(
        "number", vtext("rec", "status").alias("f_status"), invoice_total("rec").alias("f_total"), F.lit(True).alias("in_feed"))
    t = read_table(spark, root, "target_invoices")
    tgt = (t.filter(~is_blank(F.col("invoice_number"))).groupBy(F.col("invoice_number").alias("number"))
           .agg(F.min_by(F.struct("invoice_status", "total"), F.col("record_id")).alias("t"))
           .select("number", F.col("t.invoice_status").alias("t_status"), F.col("t.total").alias("t_total"),
                   F.lit(True).alias("in_target")))
    j = feed.join(tgt, "number", "full")
    both = F.coalesce(F.col("in_feed"), F.lit(False)) & F.coalesce(F.col("in_target"), F.lit(False))
    return j.select(F.col("number").alias("invoice_number"),
                    F.coalesce(F.col("in_feed"), F.lit(False)).alias("in_feed"),
                    F.coalesce(F.col("in_target"), F.lit(False)).alias("in_target"),
                    (both & ~F.col("f_status").eqNullSafe(F.col("t_status"))).alias("status_differs"),
                    (both & ~F.col("f_total").cast(MONEY).eqNullSafe(F.col("t_total").cast(MONEY))).alias("total_differs"))
