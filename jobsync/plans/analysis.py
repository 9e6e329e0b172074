"""Analyses over the jobs: contact clusters, per-row processing with quarantine,
and a learned invoice-likelihood model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.functions.keys import detail_job_number
from jobsync.operators.clusters import components, identifiers
from jobsync.operators.quarantine import map_with_quarantine as apply_isolated
from jobsync.pyship import ship_by_value
from jobsync.sinks import new_version_name, stage, warehouse
from jobsync.sources import details as det
from jobsync.sources.tables import read_table

ship_by_value(__name__)


def contact_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Jobs grouped into clusters connected through shared contact emails or phones."""
    latest = det.latest_per_job(read_table(spark, root, "job_details"))
    j = F.col("job")
    cust = j["customer"]
    ids = identifiers([F.col("site_contact"), j["site_address"], j["main_contact"], j["billing_contact"],
                       cust["main_contact"], cust["billing_contact"], cust["postal_address"], cust["physical_address"]])
    jobs = stage(latest.select(detail_job_number().alias("node"), ids.alias("ids"))
                 .filter(F.col("node").isNotNull()), "cluster_jobs")
    nodes = jobs.select("node").distinct()
    edges = jobs.select("node", F.explode("ids").alias("ident")).distinct()
    labels = components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("job_number"), F.col("label").alias("cluster"),
                                              F.col("size").cast("bigint"))


def _parse_iso(text: str) -> _dt.datetime:
    t = text.strip()
    if len(t) == 10:
        t += "T00:00:00"
    t = t.replace("Z", "+00:00").replace(" ", "T", 1)
    d = _dt.datetime.fromisoformat(t)
    return d if d.tzinfo else d.replace(tzinfo=_dt.timezone.utc)


def job_summary_row(row: dict) -> dict:
    """A strict per-row projection of a fetched job: raises on a job without id or
    number, or with a creation date that is not an ISO instant."""
    if not row.get("job_id"):
        raise ValueError("job has no id")
    number = row.get("internal_id") or (f"NW-{row['internal_job_id']}" if row.get("internal_job_id") else None)
    if not number:
        raise ValueError("job has no number")
    created = row.get("created_at")
    if not created:
        raise ValueError("job has no creation date")
    day = _parse_iso(created).astimezone(_dt.timezone.utc).date()
    return {"job_number": number, "created_day": day}


def map_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """A strict per-row job projection applied to every successful fetch; a row that
    fails carries its error instead of failing the job."""
    d = det.successful(read_table(spark, root, "job_details")).select(
        "requested_id", "fetched_at", F.col("job.id").alias("job_id"), F.col("job.internal_id").alias("internal_id"),
        F.col("job.internal_job_id").alias("internal_job_id"), F.col("job.created_at").alias("created_at"))
    return apply_isolated(d, job_summary_row, "job_number string, created_day date",
                          keep=["requested_id", "fetched_at", "job_id"])


# Held-out share of jobs, chosen by job number arithmetic so it is stable.
HOLDOUT_EVERY = 5


def invoice_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per job from its latest detail: type, status, description, age at
    as_of and whether it carries invoices (its own or those sent beside it)."""
    from jobsync.functions.dates import DEFAULT_AS_OF, as_of_literal, parse_instant
    from jobsync.operators.records import job_status

    latest = det.latest_per_job(read_table(spark, root, "job_details"))
    j = F.col("job")
    n_inv = F.coalesce(F.size(j["invoices"]), F.lit(0)) + F.coalesce(F.size("invoices"), F.lit(0))
    age = (F.unix_seconds(as_of_literal(DEFAULT_AS_OF)) - F.unix_seconds(parse_instant(j["created_at"]))) / 86400.0
    num = F.regexp_extract(detail_job_number(), r"([0-9]+)$", 1)
    return latest.select(
        detail_job_number().alias("job_number"),
        F.coalesce(F.nullif(F.trim(j["job_type_name"]), F.lit("")), F.lit("(none)")).alias("job_type"),
        F.coalesce(F.nullif(F.lower(F.trim(job_status())), F.lit("")), F.lit("(none)")).alias("status"),
        F.lower(F.coalesce(j["brief_description"], F.lit(""))).alias("description"),
        F.coalesce(age, F.lit(0.0)).alias("age_days"),
        (n_inv > 0).cast("double").alias("label"),
        F.coalesce(F.pmod(num.try_cast("bigint"), F.lit(HOLDOUT_EVERY)) == 0, F.lit(False)).alias("heldout"),
    ).filter(F.col("job_number").isNotNull())


def invoice_likelihood_model(spark: SparkSession, root: str) -> DataFrame:
    """A logistic regression learning from job type, status, description words and
    age whether a job carries invoices.  Trained on four in five jobs (by job
    number), it scores every job; ``heldout`` marks the jobs it never saw.  The model is
    kept under ``models/invoice_likelihood``."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, Tokenizer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = stage(invoice_training_rows(spark, root), "invoice_model_rows")
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["job_type", "status"], outputCols=["type_i", "status_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_i", "status_i"], outputCols=["type_v", "status_v"], handleInvalid="keep"),
        Tokenizer(inputCol="description", outputCol="words"),
        HashingTF(inputCol="words", outputCol="words_v", numFeatures=1 << 10),
        VectorAssembler(inputCols=["type_v", "status_v", "words_v", "age_days"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    # A fitted model refers to its session, which tasks can't always be sent; the stored model is free of it.
    path = f"{warehouse(spark)}/models/invoice_likelihood/{new_version_name()}"
    pipe.fit(rows.filter(~F.col("heldout"))).save(path)
    scored = PipelineModel.load(path).transform(rows)
    return scored.select("job_number", "heldout", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("score"),
                         F.col("prediction").cast("int").alias("predicted"))
