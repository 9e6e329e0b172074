"""Projections of a fetched job detail into the flat rows of the target tables.

Input rows have the ``job_details`` shape: ``job`` (the nested job),
``site_contact`` and ``invoices`` beside it.  Every projection is one ``select``
of Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsync.functions.address import (
    billing_address_compact,
    billing_address_full,
    format_address,
    suburb_city_from_text,
)
from jobsync.functions.contacts import contact_email, contact_phone, full_name, site_contact
from jobsync.functions.dates import DEFAULT_AS_OF, as_of_day, text_utc_day
from jobsync.functions.keys import detail_job_number
from jobsync.functions.text import first_nonblank, is_truthy, pick

class _JobFields:
    """Fields of the ``job`` struct column.  Columns are built when used, so the
    module imports without a running Spark session."""

    def __getitem__(self, name: str) -> Column:
        return F.col("job")[name]


J = _JobFields()


def job_status(job: Column | None = None) -> Column:
    """First non-blank of job_status, status_name, else ''."""
    job = F.col("job") if job is None else job
    return F.coalesce(first_nonblank(job["job_status"], job["status_name"]), F.lit(""))


def job_record(details: DataFrame, as_of=DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """The flat jobs-table row of the full profile; columns named in ``keep`` stay beside it."""
    site_text = F.coalesce(
        F.when(J["site_address"].isNotNull(), format_address(J["site_address"], "full")),
        J["site_address_text"], F.lit(""))
    site_struct = J["site_address"]
    t_suburb, t_city = suburb_city_from_text(J["site_address_text"])
    suburb = F.coalesce(F.when(site_struct.isNotNull(), site_struct["address_suburb"]),
                        F.when(F.size(F.split(J["site_address_text"], ",")) >= 3, t_suburb), F.lit(""))
    city = F.coalesce(F.when(site_struct.isNotNull(), site_struct["address_city"]),
                      F.when(F.size(F.split(J["site_address_text"], ",")) >= 3, t_city), F.lit(""))
    site = site_contact()
    return details.select(
        *keep, detail_job_number().alias("job_id"),
        F.coalesce(pick(J["customer_full_name"], J["customer"]["customer_full_name"]), F.lit("")).alias("customer_name"),
        J["customer_id"].alias("customer_id"),
        F.coalesce(J["brief_description"], F.lit("")).alias("description"),
        F.when(is_truthy(J["long_description"]), J["long_description"]).alias("detailed_description"),
        F.coalesce(pick(J["job_type_name"]), F.lit("Unknown")).alias("job_type"),
        F.coalesce(pick(J["job_status"], J["status_name"]), F.lit("")).alias("job_status"),
        site_text.alias("site_address"),
        suburb.alias("suburb"),
        city.alias("city"),
        billing_address_full(J["customer"]).alias("billing_address"),
        F.coalesce(text_utc_day(J["created_at"]), as_of_day(as_of)).alias("created_date"),
        F.lit(False).alias("has_active_works_order"),
        full_name(site).alias("site_contact_name"),
        contact_email(site, "last").alias("site_contact_email"),
        contact_phone(site, "all").alias("site_contact_phone"),
        full_name(J["main_contact"]).alias("main_contact_name"),
        contact_email(J["main_contact"], "last").alias("main_contact_email"),
        contact_phone(J["main_contact"], "all", mobiles=True).alias("main_contact_phone"),
        full_name(J["billing_contact"]).alias("billing_contact_name"),
        contact_email(J["billing_contact"], "last").alias("billing_contact_email"),
        contact_phone(J["billing_contact"], "all", mobiles=True).alias("billing_contact_phone"),
    )


def role_columns(email: str, phone: str, mobiles: bool = False) -> list[Column]:
    """The nine contact columns from the site, main and billing contacts."""
    out = []
    for role, c in (("site", site_contact()), ("main", J["main_contact"]), ("billing", J["billing_contact"])):
        out += [full_name(c).alias(f"{role}_contact_name"),
                contact_email(c, email).alias(f"{role}_contact_email"),
                contact_phone(c, phone, mobiles).alias(f"{role}_contact_phone")]
    return out


def contact_record(details: DataFrame) -> DataFrame:
    """The contact-list row: first email and phone per role, addresses, customer, first invoice."""
    return details.select(
        J["internal_id"].alias("job"),
        F.coalesce(F.get(J["invoices"], 0)["invoice_number"], F.lit("")).alias("invoice"),
        F.coalesce(J["customer_full_name"], F.lit("")).alias("customer"),
        format_address(site_contact(), "compact").alias("site_address"),
        billing_address_compact(J["customer"]).alias("billing_address"),
        *role_columns("first", "first"),
    )


def contact_roles(details: DataFrame) -> DataFrame:
    """Site, main and billing contacts with customer-level ones winning; main is
    blanked when it is the billing contact."""
    main = F.coalesce(J["customer"]["main_contact"], J["main_contact"])
    billing = F.coalesce(J["customer"]["billing_contact"], J["billing_contact"])
    blanked = main["id"].isNotNull() & billing["id"].isNotNull() & (main["id"] == billing["id"])
    return details.select(
        detail_job_number().alias("job_number"),
        site_contact()["id"].alias("site_contact_id"),
        F.when(~blanked, main["id"]).alias("main_contact_id"),
        billing["id"].alias("billing_contact_id"),
        F.coalesce(blanked, F.lit(False)).alias("main_blanked"),
    )


def contact_items_long(details: DataFrame) -> DataFrame:
    """One row per contact item of the site, main and billing contacts."""
    roles = F.array(
        F.struct(F.lit("site").alias("role"), site_contact()["contact_items"].alias("items")),
        F.struct(F.lit("main").alias("role"), J["main_contact"]["contact_items"].alias("items")),
        F.struct(F.lit("billing").alias("role"), J["billing_contact"]["contact_items"].alias("items")),
    )
    r = details.select(detail_job_number().alias("job_number"), F.explode(roles).alias("r"))
    return r.select("job_number", F.col("r.role").alias("role"),
                    F.posexplode("r.items").alias("position", "item")).select(
        "job_number", "role", F.col("position").cast("int"),
        F.col("item.contact_type").alias("contact_type"), F.col("item.contact_val").alias("contact_val"))


def contact_overlap(details: DataFrame) -> DataFrame:
    """Whether main and billing are the same contact, and whether the site contact's
    name matches either (ignoring case, both first names set)."""
    site, main, billing = site_contact(), J["main_contact"], J["billing_contact"]

    def same_person(a: Column, b: Column) -> Column:
        ok = a.isNotNull() & b.isNotNull() & is_truthy(a["first_name"]) & is_truthy(b["first_name"])
        return F.coalesce(ok & (F.lower(full_name(a)) == F.lower(full_name(b))), F.lit(False))

    return details.select(
        detail_job_number().alias("job_number"),
        F.coalesce(main["id"].isNotNull() & billing["id"].isNotNull() & (main["id"] == billing["id"]),
                   F.lit(False)).alias("main_is_billing"),
        same_person(site, main).alias("site_is_main"),
        same_person(site, billing).alias("site_is_billing"),
    )


def address_mismatch(details: DataFrame) -> DataFrame:
    """Whether the site's suburb or city differs from the billing address's."""
    t_sub, t_city = suburb_city_from_text(J["site_address_text"])
    has_struct = J["site_address"].isNotNull()
    site_sub = F.when(has_struct, J["site_address"]["address_suburb"]).otherwise(t_sub)
    site_city = F.when(has_struct, J["site_address"]["address_city"]).otherwise(t_city)
    cust = J["customer"]
    bill = F.coalesce(cust["billing_contact"], cust["postal_address"], cust["physical_address"])
    return details.select(
        detail_job_number().alias("job_number"),
        (~site_sub.eqNullSafe(bill["address_suburb"])).alias("suburb_differs"),
        (~site_city.eqNullSafe(bill["address_city"])).alias("city_differs"),
    )
