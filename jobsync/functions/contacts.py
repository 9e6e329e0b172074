"""Contacts: names, emails and phones of a contact struct.

A contact carries ``first_name``, ``last_name`` and an ordered ``contact_items``
array of ``{contact_type, contact_val}`` where the type is ``email``, ``phone``
or ``phone_mob``.  Order matters: which email is "the" email differs by job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsync.functions.text import col_, is_blank, is_truthy


def full_name(contact: Column | str) -> Column:
    """Non-empty first and last names joined by a space; '' for a null contact."""
    c = col_(contact)
    name = F.array_join(F.filter(F.array(c["first_name"], c["last_name"]), is_truthy), " ")
    return F.when(c.isNull(), F.lit("")).otherwise(name)


def split_name(name: Column | str) -> tuple[Column, Column]:
    """First name up to the first space, and the rest; a single word is the first name."""
    parts = F.split(col_(name), " ", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def _items(contact: Column, types: tuple[str, ...], nonblank: bool) -> Column:
    items = F.coalesce(contact["contact_items"], F.array().cast(
        "array<struct<contact_type:string,contact_val:string>>"))

    def keep(x: Column) -> Column:
        cond = x["contact_type"].isin(*types)
        if nonblank:
            cond = cond & ~is_blank(x["contact_val"])
        return cond

    return F.transform(F.filter(items, keep), lambda x: x["contact_val"])


def contact_email(contact: Column | str, policy: str = "first") -> Column:
    """An email value: ``first`` or ``last`` email item (even if blank), or
    ``first_nonblank``.  '' when there is none."""
    c = col_(contact)
    if policy == "first":
        v = F.get(_items(c, ("email",), False), 0)
    elif policy == "last":
        v = F.try_element_at(_items(c, ("email",), False), F.lit(-1))
    elif policy == "first_nonblank":
        v = F.get(_items(c, ("email",), True), 0)
    else:
        raise ValueError(f"unknown email policy {policy!r}")
    return F.coalesce(v, F.lit(""))


def contact_phone(contact: Column | str, policy: str = "first", mobiles: bool = False) -> Column:
    """A phone value from ``phone`` items (and ``phone_mob`` when ``mobiles``).

    ``first``: the first item even if blank.  ``first_nonblank``: the first
    non-blank item.  ``all``: every non-blank item joined by ', ' in order.
    ``nonempty``: the same, but white space counts as a value.
    '' when there is none.
    """
    c = col_(contact)
    types = ("phone", "phone_mob") if mobiles else ("phone",)
    if policy == "first":
        v = F.get(_items(c, types, False), 0)
    elif policy == "first_nonblank":
        v = F.get(_items(c, types, True), 0)
    elif policy == "all":
        v = F.array_join(_items(c, types, True), ", ")
    elif policy == "nonempty":
        v = F.array_join(F.filter(_items(c, types, False), is_truthy), ", ")
    else:
        raise ValueError(f"unknown phone policy {policy!r}")
    return F.coalesce(v, F.lit(""))


def site_contact(job: Column | str = "job", envelope_site: Column | str = "site_contact") -> Column:
    """The site contact: the job's site address struct when it has an id, else the
    contact sent beside the job."""
    j = col_(job)
    return F.when(j["site_address"]["id"].isNotNull(), j["site_address"]).otherwise(col_(envelope_site))


# The nine contact columns of the jobs and contact-list tables, in table order.
CONTACT_COLUMNS = [f"{role}_contact_{part}" for role in ("site", "main", "billing")
                   for part in ("name", "email", "phone")]
