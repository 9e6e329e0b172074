"""Jobs over fetched job details (``job_details``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.functions.address import parse_address_text as split_address
from jobsync.functions.keys import JOB_PREFIX, detail_job_number
from jobsync.functions.text import contains_any, first_nonblank, is_blank, is_truthy, pick
from jobsync.operators import records
from jobsync.sources import details as det
from jobsync.sources.tables import read_table

# Status words that mark a job as closed.
CLOSED_KEYWORDS = ["completed", "invoiced", "paid"]
# Words in a job's type, status or description that suggest it carries invoices.
CANDIDATE_TYPE_WORDS = ["service", "repair", "maintenance", "installation"]
CANDIDATE_STATUS_WORDS = ["complete", "invoice", "paid", "done"]
CANDIDATE_DESCRIPTION_WORDS = ["invoice", "payment", "bill"]


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return det.latest_per_job(read_table(spark, root, "job_details"))


def unwrap_job_details(spark: SparkSession, root: str) -> DataFrame:
    """One job per successful fetch, with where its site address and invoices come from."""
    d = det.successful(read_table(spark, root, "job_details"))
    j = F.col("job")
    num = pick(j["internal_id"], F.when(is_truthy(j["internal_job_id"]),
                                        F.concat(F.lit(JOB_PREFIX), j["internal_job_id"])))
    site_source = (F.when(j["site_address"].isNotNull(), F.lit("struct"))
                   .when(~is_blank(j["site_address_text"]), F.lit("text"))
                   .when(F.col("site_contact").isNotNull(), F.lit("site_contact"))
                   .otherwise(F.lit("none")))
    count = (F.when(j["invoices"].isNotNull(), F.size(j["invoices"]))
             .when(F.col("invoices").isNotNull(), F.size("invoices")).otherwise(F.lit(0)))
    return d.select("requested_id", "fetched_at", j["id"].alias("job_id"), num.alias("job_number"),
                    site_source.alias("site_source"), count.cast("int").alias("invoice_count"))


def latest_job_details(spark: SparkSession, root: str) -> DataFrame:
    """Each requested key resolved to its job's latest successful detail, by system key
    first and then by job number."""
    return det.resolve_requested(read_table(spark, root, "job_details"))


def job_records(spark: SparkSession, root: str) -> DataFrame:
    """Each job's latest detail projected into the flat jobs-table row."""
    return records.job_record(_latest(spark, root)).select(
        "job_id", "customer_name", "description", "job_type", "job_status", "site_address",
        "billing_address", "created_date")


def contact_records(spark: SparkSession, root: str) -> DataFrame:
    """Each job's latest detail projected into the contact-list row."""
    return records.contact_record(_latest(spark, root))


def contact_roles(spark: SparkSession, root: str) -> DataFrame:
    """Each job's site, main and billing contacts, customer-level ones winning."""
    return records.contact_roles(_latest(spark, root))


def contact_items_long(spark: SparkSession, root: str) -> DataFrame:
    """Every contact item of every job's site, main and billing contacts."""
    return records.contact_items_long(_latest(spark, root))


def analyze_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Per job: whether main and billing are one contact, and whether the site contact matches either."""
    return records.contact_overlap(_latest(spark, root))


def address_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Jobs whose site suburb or city differs from the billing address's."""
    return records.address_mismatch(_latest(spark, root))


def parse_address_text(spark: SparkSession, root: str, suburbs: list[str] | None = None,
                       cities: list[str] | None = None) -> DataFrame:
    """Text site addresses split into street, suburb and city, per successful fetch."""
    d = det.successful(read_table(spark, root, "job_details")).filter(F.col("job.site_address_text").isNotNull())
    street, suburb, city = split_address(F.col("job.site_address_text"), suburbs, cities)
    return d.select(F.col("job.id").alias("job_id"), "fetched_at", street.alias("street"),
                    suburb.alias("suburb"), city.alias("city"))


def _status() -> F.Column:
    return first_nonblank(F.col("job.job_status"), F.col("job.status_name"))


def status_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per status, from their latest details, as given (case and spaces distinguish)."""
    return (_latest(spark, root).select(F.coalesce(pick(F.col("job.job_status"), F.col("job.status_name")),
                                                   F.lit("Unknown")).alias("status"))
            .groupBy("status").agg(F.count(F.lit(1)).alias("jobs")))


def status_keyword_jobs(spark: SparkSession, root: str, keywords: list[str] | None = None) -> DataFrame:
    """Jobs whose status contains any keyword, ignoring case; an empty list keeps all."""
    kw = CLOSED_KEYWORDS if keywords is None else keywords
    status = F.coalesce(pick(F.col("job.job_status"), F.col("job.status_name")), F.lit(""))
    return (_latest(spark, root).select(detail_job_number().alias("job_number"), status.alias("status"))
            .filter(contains_any("status", kw)))


def invoice_candidates(spark: SparkSession, root: str, seed: int = 0, every: int = 5) -> DataFrame:
    """Jobs likely to carry invoices by type, status or description, plus a fixed
    one-in-``every`` sample of the rest chosen by job number arithmetic (the same on every run)."""
    j = F.col("job")
    jtype = F.coalesce(j["job_type_name"], F.lit(""))
    priority = (contains_any(jtype, CANDIDATE_TYPE_WORDS) | ~contains_any(jtype, ["quote"])
                | contains_any(j["status_name"], CANDIDATE_STATUS_WORDS)
                | contains_any(j["brief_description"], CANDIDATE_DESCRIPTION_WORDS))
    digits = F.trim(j["internal_job_id"])
    n = F.when(digits.rlike(r"^-?[0-9]+$"), digits.try_cast("bigint"))
    sampled = F.coalesce(F.pmod(n + F.lit(seed), F.lit(every)) == 0, F.lit(False))
    number = F.when(n.isNotNull(), F.concat(F.lit(JOB_PREFIX), n.cast("string"))).otherwise(j["internal_id"])
    return (_latest(spark, root)
            .select(number.alias("job_number"),
                    F.when(priority, F.lit("priority")).when(sampled, F.lit("sample")).alias("reason"))
            .filter(F.col("reason").isNotNull()))


# Dates whose presence in a field marks it as change-tracking.
DEFAULT_DATE_NEEDLES = ["2026-12-30", "2026-12-31"]


def fields_containing_dates(spark: SparkSession, root: str, needles: list[str] | None = None) -> DataFrame:
    """Top-level text fields of job details that contain any of the given dates."""
    nd = needles or DEFAULT_DATE_NEEDLES
    d = det.successful(read_table(spark, root, "job_details"))
    job_type = d.schema["job"].dataType
    text_fields = [f.name for f in job_type.fields if f.dataType.typeName() == "string"]
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), F.col("job")[n].alias("value")) for n in text_fields])
    hit = F.lit(False)
    for s in nd:
        hit = hit | F.coalesce(F.col("p.value").contains(s), F.lit(False))
    return (d.select(F.col("job.id").alias("job_id"), "fetched_at", F.explode(pairs).alias("p"))
            .filter(hit).select("job_id", "fetched_at", "p.field", "p.value"))
