"""Contact-list jobs: filling, rewriting and refreshing the contact columns of
``target_contacts`` from the jobs' latest details.

A contact-list row names its job by number in ``job``, with or without the
``NW-`` prefix; several rows may share a job.  Details are matched on the
prefixed number through a per-number latest-detail table (one row per number),
so every join here has a unique side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.functions.address import format_address
from jobsync.functions.contacts import CONTACT_COLUMNS, contact_email, contact_phone, full_name, site_contact
from jobsync.functions.dates import DEFAULT_AS_OF, as_of_literal
from jobsync.functions.keys import number_value, with_prefix
from jobsync.functions.text import is_blank, is_truthy
from jobsync.operators.records import J as JOB_FIELDS
from jobsync.plans.audits import CONTACT_REQUIRED
from jobsync.sinks import append, stage, stage_counted, write_version
from jobsync.sources import details as det
from jobsync.sources.tables import read_table

J = JOB_FIELDS


def _roles() -> list[tuple[str, Column]]:
    return [("site", site_contact()), ("main", J["main_contact"]), ("billing", J["billing_contact"])]


def contact_values(email: str, phone: str, mobiles: bool = False) -> list[Column]:
    """The nine contact columns of a detail under an email and phone policy."""
    out = []
    for role, c in _roles():
        out += [full_name(c).alias(f"{role}_contact_name"),
                contact_email(c, email).alias(f"{role}_contact_email"),
                contact_phone(c, phone, mobiles).alias(f"{role}_contact_phone")]
    return out


def details_by_number(spark: SparkSession, root: str, values: list[Column]) -> DataFrame:
    """Per job number, values projected from its latest successful detail."""
    latest = det.latest_by_job_number(read_table(spark, root, "job_details"))
    return latest.select(F.col("job_key").alias("_k"), *values)


def _with_key(contacts: DataFrame) -> DataFrame:
    return contacts.withColumn("_k", with_prefix(F.col("job")))


def _report(spark: SparkSession, name: str, counts: dict[str, int]) -> None:
    """Adds the number of rows of every outcome, zero included, to ``contact_reports``."""
    append(spark.createDataFrame([(name, *c) for c in counts.items()], "job string, outcome string, rows long")
           .select("job", F.current_timestamp().alias("at"), "outcome", "rows"), "contact_reports")


def backfill_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Blank contact columns of every contact-list row filled from the job's latest
    detail; supplied blanks never overwrite."""
    t = _with_key(read_table(spark, root, "target_contacts"))
    vals = details_by_number(spark, root, contact_values("first", "first_nonblank"))
    j = t.join(vals.select("_k", *[F.col(c).alias(f"_n_{c}") for c in CONTACT_COLUMNS],
                           F.lit(True).alias("_found")), "_k", "left")
    new = [F.when(is_truthy(F.col(f"_n_{c}")), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in CONTACT_COLUMNS]
    out = j.select(*[c for c in t.columns if c not in CONTACT_COLUMNS and c != "_k"], *new,
                   F.coalesce("_found", F.lit(False)).alias("_found"),
                   *[F.col(c).alias(f"_o_{c}") for c in CONTACT_COLUMNS])
    changed = F.lit(False)
    for c in CONTACT_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    out = out.withColumn("changed", changed).withColumn(
        "outcome", F.when(~F.col("_found"), F.lit("not found")).when(F.col("changed"), F.lit("updated"))
        .otherwise(F.lit("unchanged")))
    out, counts = stage_counted(out.drop(*[f"_o_{c}" for c in CONTACT_COLUMNS], "_found"), "backfill_contacts",
                                "outcome", ["updated", "unchanged", "not found"])
    base = read_table(spark, root, "target_contacts").columns
    write_version(out.select(*base), "contacts")
    _report(spark, "backfill_contacts", counts)
    return out.select("record_id", *CONTACT_COLUMNS, "changed")


def update_listed_contacts(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    """Every contact-list row of the listed jobs (all jobs when none are listed)
    rewritten with the contacts of the job's latest detail, blanks included."""
    t = _with_key(read_table(spark, root, "target_contacts"))
    vals = details_by_number(spark, root, contact_values("last", "all"))
    if keys:
        wanted = spark.createDataFrame([(k,) for k in keys], "job string").select(with_prefix("job").alias("_k"))
        vals = vals.join(wanted, "_k", "left_semi")
    j = t.join(vals.select("_k", *[F.col(c).alias(f"_n_{c}") for c in CONTACT_COLUMNS], F.lit(True).alias("_hit")),
               "_k", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    base = [c for c in t.columns if c != "_k"]
    out = j.select(*[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in CONTACT_COLUMNS else F.col(c)
                     for c in base], hit.alias("_hit"))
    out = stage(out, "update_listed_contacts")
    write_version(out.select(*base), "contacts")
    return out.filter("_hit").select("record_id", "job", *CONTACT_COLUMNS)


RECENT_MINUTES = 30
RECENT_LIMIT = 20


def recent_keys(contacts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Job numbers to refresh: those of the 20 rows modified most recently in the
    last 30 minutes; if there are none, of the 20 rows with the highest job numbers."""
    now = as_of_literal(as_of)
    recent = (contacts.filter((F.col("last_modified") > now - F.expr(f"INTERVAL {RECENT_MINUTES} MINUTES"))
                              & (F.col("last_modified") <= now))
              .orderBy(F.col("last_modified").desc(), "record_id").limit(RECENT_LIMIT))
    n = recent.agg(F.count(F.lit(1))).scalar()
    highest = (contacts.withColumn("_n", number_value(F.col("job")))
               .orderBy(F.col("_n").desc(), "record_id").limit(RECENT_LIMIT).filter(n == 0))
    return (recent.select("job").unionByName(highest.select("job"))
            .select(with_prefix("job").alias("_k")).filter(F.col("_k").isNotNull()).distinct())


def recent_profile_values() -> list[Column]:
    """Columns a refresh writes: names, first non-blank email, all phones with
    mobiles, site and postal addresses, customer; no billing contact."""
    cols = []
    for role, c in _roles()[:2]:
        cols += [full_name(c).alias(f"{role}_contact_name"),
                 contact_email(c, "first_nonblank").alias(f"{role}_contact_email"),
                 contact_phone(c, "all", mobiles=True).alias(f"{role}_contact_phone")]
    cols += [format_address(site_contact(), "compact_trim").alias("site_address"),
             format_address(J["customer"]["postal_address"], "compact_trim").alias("billing_address"),
             F.coalesce(J["customer_full_name"], F.lit("")).alias("customer")]
    return cols


def refresh_incomplete(contacts: DataFrame, keys: DataFrame, values: DataFrame,
                       small_keys: bool = False) -> DataFrame:
    """Rows of the keys examined; incomplete rows with a detail take every supplied
    column.  Adds ``outcome``: 'updated', 'skipped', 'not found' (others: null).

    ``small_keys`` marks a key set whose size is bounded by construction (a top-k),
    which is then broadcast; otherwise adaptive execution picks the join."""
    supplied = [c for c in values.columns if c != "_k"]
    t = _with_key(contacts)
    k = F.broadcast(keys) if small_keys else keys
    examined = t.join(k.withColumn("_ex", F.lit(True)), "_k", "left")
    j = examined.join(values.select("_k", *[F.col(c).alias(f"_n_{c}") for c in supplied],
                                    F.lit(True).alias("_found")), "_k", "left")
    incomplete = F.lit(False)
    for c in CONTACT_REQUIRED:
        incomplete = incomplete | is_blank(F.col(c))
    outcome = (F.when(F.col("_ex").isNull(), F.lit(None))
               .when(F.col("_found").isNull(), F.lit("not found"))
               .when(~incomplete, F.lit("skipped")).otherwise(F.lit("updated")))
    j = j.withColumn("outcome", outcome)
    base = contacts.columns
    return j.select(*[F.when(F.col("outcome") == "updated", F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
                      if c in supplied else F.col(c) for c in base], "outcome")


def backfill_recent_contacts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Incomplete contact-list rows of recently changed jobs refreshed from their
    details, with each examined row's outcome."""
    contacts = read_table(spark, root, "target_contacts")
    keys = recent_keys(contacts, as_of)
    vals = details_by_number(spark, root, recent_profile_values())
    # At most twice RECENT_LIMIT keys: the recent rows, else the highest numbers.
    out, counts = stage_counted(refresh_incomplete(contacts, keys, vals, small_keys=True), "backfill_recent_contacts",
                                "outcome", ["updated", "skipped", "not found"])
    write_version(out.drop("outcome"), "contacts")
    # All rows are written or none, so a finished refresh has no failed rows.
    _report(spark, "backfill_recent_contacts", counts | {"failed": 0})
    return out.filter(F.col("outcome").isNotNull()).select("job", "record_id", "outcome")
