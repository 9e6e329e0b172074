"""Fetched job details: ``job_details(requested_id, fetched_at, result, job,
site_contact, invoices)``, one row per fetch of a job's detail.

Only fetches whose ``result`` is exactly ``success`` carry a job.  A job may be
fetched many times (a standing contract job is fetched constantly), so "the
job's detail" is the latest successful fetch, picked with ``max_by`` — an
aggregate that combines map-side, so a hot job never gathers all its fetches
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsync.functions.keys import JOB_PREFIX
from jobsync.functions.text import is_truthy


def successful(details: DataFrame) -> DataFrame:
    return details.filter((F.col("result") == "success") & F.col("job").isNotNull())


def latest_per_job(details: DataFrame) -> DataFrame:
    """Per job.id, its latest successful fetch (ties: the smaller requested_id)."""
    s = successful(details).filter(F.col("job.id").isNotNull())
    cols = s.columns
    return (
        s.groupBy(F.col("job.id").alias("_jid"))
        .agg(F.min_by(F.struct(*cols), latest_first()).alias("d"))
        .select("d.*")
    )


def latest_first():
    """Ordering key for min_by: latest fetched_at first, then the smaller requested_id."""
    return F.struct((-F.unix_micros("fetched_at")).alias("f"), F.col("requested_id"))


def job_number_keys(job: str = "job"):
    """The two spellings of a detail's job number that a lookup may use."""
    j = F.col(job)
    return F.array_distinct(F.filter(F.array(
        F.when(is_truthy(j["internal_id"]), j["internal_id"]),
        F.when(is_truthy(j["internal_job_id"]), F.concat(F.lit(JOB_PREFIX), j["internal_job_id"])),
    ), lambda x: x.isNotNull()))


def latest_by_job_number(details: DataFrame) -> DataFrame:
    """Per job number (internal_id, or 'NW-' + internal_job_id), the latest successful
    fetch.  Column ``job_key`` holds the number."""
    s = successful(details)
    cols = s.columns
    keyed = s.select(F.explode(job_number_keys()).alias("job_key"), *cols)
    return (
        keyed.groupBy("job_key")
        .agg(F.min_by(F.struct(*cols), latest_first()).alias("d"))
        .select("job_key", "d.*")
    )


def resolve_requested(details: DataFrame) -> DataFrame:
    """Each distinct requested_id resolved to a successful detail: by system key
    first, then by job number; latest fetch wins, ties by the smaller job.id."""
    s = successful(details).select(F.col("job.id").alias("job_id"), "fetched_at", "job")
    order = F.struct((-F.unix_micros("fetched_at")).alias("f"), F.col("job_id"))
    by_id = (s.filter(F.col("job_id").isNotNull()).groupBy(F.col("job_id").alias("k"))
             .agg(F.min_by(F.struct("job_id", "fetched_at"), order).alias("by_id")))
    by_num = (s.select(F.explode(job_number_keys()).alias("k"), "job_id", "fetched_at")
              .groupBy("k").agg(F.min_by(F.struct("job_id", "fetched_at"), order).alias("by_num")))
    keys = details.select(F.col("requested_id").alias("k")).distinct()
    r = keys.join(by_id, "k", "left").join(by_num, "k", "left")
    return r.select(
        F.col("k").alias("requested_id"),
        F.when(F.col("by_id").isNotNull(), F.lit("system_key"))
        .when(F.col("by_num").isNotNull(), F.lit("job_number"))
        .otherwise(F.lit("none")).alias("matched_by"),
        F.coalesce(F.col("by_id.job_id"), F.col("by_num.job_id")).alias("job_id"),
        F.coalesce(F.col("by_id.fetched_at"), F.col("by_num.fetched_at")).alias("fetched_at"),
    )
