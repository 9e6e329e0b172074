"""Choosing which jobs to work on: changed since a mark, overlaid with details,
tiered quotas and a prioritised top list."""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsync.functions.dates import DEFAULT_AS_OF, as_of_literal, parse_instant, utc_day
from jobsync.functions.jsonval import is_string, vtext
from jobsync.functions.keys import job_number
from jobsync.functions.text import contains_any, keyword_score
from jobsync.plans.common import summaries, summary_status_truthy
from jobsync.plans.landing import financial_activity
from jobsync.pyship import ship_by_value
from jobsync.sources import details as det
from jobsync.sources import pages as pg
from jobsync.sources.tables import read_table

ship_by_value(__name__)


def saved_mark(spark: SparkSession, root: str, feed: str = "incremental") -> Column:
    """The greatest saved mark of a feed, as a scalar subquery (no driver round trip)."""
    st = read_table(spark, root, "sync_state")
    return st.filter(F.col("feed") == feed).agg(F.max("last_sync")).scalar()


def changed_since(spark: SparkSession, root: str, mark: _dt.datetime | None = None) -> DataFrame:
    """Jobs modified since the mark (to the second) plus jobs created since its UTC
    day; every modified record, then the first created record of each job number
    absent from the modified ones."""
    pages = read_table(spark, root, "landed_pages")
    m = as_of_literal(mark) if mark is not None else saved_mark(spark, root)
    s = summaries(pages, ["modified_jobs", "created_jobs"]).filter(F.col("job_number").isNotNull())
    modified = F.date_trunc("second", parse_instant(vtext("rec", "date_last_modified")))
    left = s.filter((F.col("feed") == "modified_jobs") & (modified >= F.date_trunc("second", m))).select(
        F.lit("modified").alias("source"), "request", "page", "position", "job_number")
    created_day = utc_day(parse_instant(vtext("rec", "created_at")))
    right = s.filter((F.col("feed") == "created_jobs") & (created_day >= utc_day(m)))
    right_first = (right.groupBy("job_number")
                   .agg(F.min(F.struct("request", "page", "position")).alias("f"))
                   .join(left.select("job_number").distinct(), "job_number", "left_anti")
                   .select(F.lit("created").alias("source"), "f.request", "f.page", "f.position", "job_number"))
    return left.unionByName(right_first)


def overlay_detail(spark: SparkSession, root: str) -> DataFrame:
    """Active-list summaries overlaid with their job's latest detail: every field the
    detail declares wins, even when null; the site address moves as one unit."""
    pages = read_table(spark, root, "landed_pages")
    recs = pg.scan_records(pages, ["active_jobs"], latest_request_of="active_jobs")
    latest = det.latest_per_job(read_table(spark, root, "job_details")).select(
        F.col("job.id").alias("job_id"), F.col("job").alias("d"))
    s = recs.select("page", "position", "rec", vtext("rec", "id").alias("job_id"))
    j = s.join(latest, "job_id", "left")
    has = F.col("d").isNotNull()

    def pick_field(name: str) -> Column:
        return F.when(has, F.col("d")[name]).otherwise(vtext("rec", name))

    summary_site = F.when(is_string("rec", "site_address"), vtext("rec", "site_address"))
    return j.select("page", "position", "job_id", pick_field("internal_id").alias("internal_id"),
                    pick_field("customer_full_name").alias("customer_full_name"),
                    pick_field("job_status").alias("job_status"),
                    F.when(has, F.col("d.site_address_text")).otherwise(summary_site).alias("site_text"),
                    has.alias("has_detail"))


def latest_active_jobs(pages: DataFrame) -> DataFrame:
    """Summaries of the latest landed active-list request, first occurrence per job
    number, with their arrival order (page, position)."""
    recs = (pg.scan_records(pages, ["active_jobs"], latest_request_of="active_jobs")
            .withColumn("job_number", job_number(vtext("rec", "internal_id"), vtext("rec", "internal_job_id")))
            .filter(F.col("job_number").isNotNull()))
    return (recs.groupBy("job_number").agg(F.min_by(F.struct("page", "position", "rec"),
                                                    F.struct("page", "position")).alias("r"))
            .select("job_number", "r.page", "r.position", "r.rec"))


# Tiers of the invoice-check quota: (tier, cumulative cap, rule).  A tier takes
# jobs in arrival order until the number chosen so far reaches its cap.
QUOTA_TIERS = [(1, 20, "closed_status"), (2, 40, "financial"), (3, 60, "won"), (4, 20, "any")]


def _quota_rules() -> dict[str, Column]:
    status = summary_status_truthy()
    return {
        "closed_status": contains_any(status, ["invoiced", "paid", "completed"]),
        "financial": financial_activity(),
        "won": contains_any(status, ["won"]),
        "any": F.lit(True),
    }


def _fill(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["page", "position"])
    chosen: list[tuple[str, int]] = []
    taken: set[str] = set()
    for tier, cap, rule in QUOTA_TIERS:
        for num, ok in zip(pdf["job_number"], pdf[rule]):
            if len(chosen) >= cap:
                break
            if ok and num not in taken:
                taken.add(num)
                chosen.append((num, tier))
    return pd.DataFrame([(n, t, i + 1) for i, (n, t) in enumerate(chosen)], columns=["job_number", "tier", "rank"])


def fill_invoice_quota(spark: SparkSession, root: str) -> DataFrame:
    """Jobs picked for invoice checks by filling tiered quotas in arrival order,
    never picking a job twice.

    No tier can take more than the largest cap, and skipping already chosen jobs
    skips at most that many, so each tier's first (2 x max cap) matches in arrival
    order are enough.  Those are found with distributed top-k scans; only that
    bounded candidate set is resolved in one task.
    """
    jobs = latest_active_jobs(read_table(spark, root, "landed_pages"))
    rules = _quota_rules()
    flagged = jobs.select("job_number", "page", "position", *[r.alias(n) for n, r in rules.items()])
    bound = 2 * max(c for _, c, _ in QUOTA_TIERS)
    cands = None
    for name in rules:
        top = flagged.filter(F.col(name)).orderBy("page", "position").limit(bound)
        cands = top if cands is None else cands.unionByName(top)
    cands = cands.dropDuplicates(["job_number"])
    return (cands.groupBy(F.lit(1).alias("_all"))
            .applyInPandas(lambda pdf: _fill(pdf.drop(columns=["_all"], errors="ignore")),
                           "job_number string, tier int, rank int"))


# Invoice-likelihood score weights: substrings of status, type and description.
STATUS_WEIGHTS = [("invoice", 10), ("paid", 8), ("complete", 6), ("active", 3)]
TYPE_WEIGHTS = [("service", 5), ("repair", 5), ("maintenance", 4)]
TYPE_NO_QUOTE_POINTS = 2
DESCRIPTION_WEIGHTS = [("invoice", 3), ("payment", 3), ("paid", 3), ("complete", 3), ("bill", 3)]
RECENT_DAYS, RECENT_POINTS = 30, 2


def invoice_score(rec: str = "rec", as_of=DEFAULT_AS_OF) -> Column:
    """The additive invoice-likelihood score of a job summary."""
    jtype = vtext(rec, "job_type_name")
    created = parse_instant(vtext(rec, "created_at"))
    age_days = (F.unix_seconds(as_of_literal(as_of)) - F.unix_seconds(created)) / 86400.0
    recent = F.coalesce(age_days < RECENT_DAYS, F.lit(False))
    return (keyword_score(summary_status_truthy(rec), STATUS_WEIGHTS)
            + keyword_score(jtype, TYPE_WEIGHTS)
            + F.when(~contains_any(jtype, ["quote"]), F.lit(TYPE_NO_QUOTE_POINTS)).otherwise(F.lit(0))
            + keyword_score(vtext(rec, "brief_description"), DESCRIPTION_WEIGHTS)
            + F.when(recent, F.lit(RECENT_POINTS)).otherwise(F.lit(0))).cast("int")


def prioritize_jobs(spark: SparkSession, root: str, k: int = 50, bypass: int = 20,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """The k jobs most likely to carry invoices, ties in arrival order; lists of
    ``bypass`` jobs or fewer pass whole, in arrival order."""
    jobs = latest_active_jobs(read_table(spark, root, "landed_pages"))
    scored = jobs.select("job_number", "page", "position", invoice_score(as_of=as_of).alias("score"))
    # The top max(k, bypass + 1) rows hold the whole list exactly when it has at
    # most ``bypass`` jobs, so the size test needs no second pass over the jobs.
    top = scored.orderBy(F.col("score").desc(), "page", "position").limit(max(k, bypass + 1))
    # At most max(k, bypass + 1) rows reach these windows.
    small = F.count(F.lit(1)).over(Window.partitionBy()) <= bypass
    w = Window.orderBy(F.when(F.col("_small"), F.lit(0)).otherwise(-F.col("score")), "page", "position")
    ranked = top.withColumn("_small", small).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= F.when(F.col("_small"), F.lit(bypass)).otherwise(F.lit(k))).select(
        "job_number", "score", "rank")
