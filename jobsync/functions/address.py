"""Addresses: formatting address structs and splitting address text.

An address is either a struct with ``address_1`` ... ``address_postcode`` or free
text such as ``"12 Main St, Northside, New Town 0100"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsync.functions.jsonval import is_object, path, vtext
from jobsync.functions.text import col_, is_blank, is_truthy, pick

# Address parts in display order for each formatting style.
ADDRESS_STYLES = {
    "full": (["address_1", "address_2", "address_suburb", "address_city", "address_region",
              "address_country", "address_postcode"], ", "),
    "no_country": (["address_1", "address_2", "address_suburb", "address_city", "address_region",
                    "address_postcode"], ", "),
    "compact": (["address_1", "address_2", "address_suburb", "address_city", "address_postcode"], " "),
}


def format_address(addr: Column | str, style: str = "full") -> Column:
    """Non-empty parts of an address struct joined by the style's separator.

    A null struct gives ''.  ``compact_trim`` is ``compact`` that also treats a
    whitespace-only part as empty.
    """
    a = col_(addr)
    trim_blank = style == "compact_trim"
    fields, sep = ADDRESS_STYLES["compact" if trim_blank else style]
    parts = F.array(*[a[f] for f in fields])
    keep = (lambda x: ~is_blank(x)) if trim_blank else (lambda x: is_truthy(x))
    return F.when(a.isNull(), F.lit("")).otherwise(F.array_join(F.filter(parts, keep), sep))


def landed_address(rec: str) -> Column:
    """The site address of a landed record, which gives it as text or as an object; null when empty."""
    parts = ", ".join(f"{part} string" for part in ADDRESS_STYLES["full"][0])
    struct = F.try_variant_get(F.col(rec), path("site_address"), f"struct<{parts}>")
    return pick(F.when(is_object(rec, "site_address"), format_address(struct)).otherwise(vtext(rec, "site_address")))


def has_street_or_city(addr: Column | str) -> Column:
    a = col_(addr)
    return a.isNotNull() & (is_truthy(a["address_1"]) | is_truthy(a["address_city"]))


def billing_address_full(customer: Column | str) -> Column:
    """The billing contact when it has a street or city; else the postal address when
    present (even if empty); else the physical address; else ''."""
    c = col_(customer)
    return (
        F.when(c.isNull(), F.lit(""))
        .when(has_street_or_city(c["billing_contact"]), format_address(c["billing_contact"]))
        .when(c["postal_address"].isNotNull(), format_address(c["postal_address"]))
        .when(c["physical_address"].isNotNull(), format_address(c["physical_address"]))
        .otherwise(F.lit(""))
    )


def billing_address_compact(customer: Column | str) -> Column:
    """The first of billing contact and postal address that formats to non-empty text."""
    c = col_(customer)
    b = format_address(c["billing_contact"], "compact")
    p = format_address(c["postal_address"], "compact")
    return F.when(c.isNull(), F.lit("")).when(b != "", b).when(p != "", p).otherwise(F.lit(""))


def _parts(text: Column) -> Column:
    return F.transform(F.split(text, ","), lambda x: F.trim(x))


def _first_word(c: Column) -> Column:
    return F.get(F.split(c, " "), 0)


def suburb_city_from_text(text: Column | str) -> tuple[Column, Column]:
    """Suburb and city of address text: with three or more comma parts, part 2 and the
    first word of part 3; with two parts, part 2 for both; one part gives 'Unknown';
    blank text gives 'N/A'."""
    t = col_(text)
    p = _parts(t)
    n = F.size(p)
    blank = is_blank(t)
    suburb = (
        F.when(t.isNull(), None)
        .when(blank, F.lit("N/A"))
        .when(n >= 3, F.get(p, 1))
        .when(n == 2, F.get(p, 1))
        .otherwise(F.lit("Unknown"))
    )
    city = (
        F.when(t.isNull(), None)
        .when(blank, F.lit("N/A"))
        .when(n >= 3, _first_word(F.get(p, 2)))
        .when(n == 2, F.get(p, 1))
        .otherwise(F.lit("Unknown"))
    )
    return suburb, city


def _last_known_word(words: Column, known: list[str]) -> Column:
    if not known:
        return F.lit("Unknown")
    low = F.array(*[F.lit(k.lower()) for k in known])
    hits = F.filter(words, lambda w: F.array_contains(low, F.lower(w)))
    return F.coalesce(F.try_element_at(hits, F.lit(-1)), F.lit("Unknown"))


def parse_address_text(text: Column | str, suburbs: list[str] | None = None,
                       cities: list[str] | None = None) -> tuple[Column, Column, Column]:
    """Street, suburb and city of address text.

    Three or more comma parts: street part 1, suburb part 2, city the first word of
    part 3.  Two parts: part 2 is both suburb and city.  One part: the last single
    word equal (ignoring case) to a known suburb or city, else 'Unknown'.  Blank
    text gives 'N/A' for all three.  Names of several words never match a single
    word, as in the upstream tool.
    """
    t = col_(text)
    p = _parts(t)
    n = F.size(p)
    blank = is_blank(t)
    words = F.split(F.trim(t), r"\s+")
    street = F.when(t.isNull(), None).when(blank, F.lit("N/A")).otherwise(F.get(p, 0))
    suburb = (
        F.when(t.isNull(), None)
        .when(blank, F.lit("N/A"))
        .when(n >= 2, F.get(p, 1))
        .otherwise(_last_known_word(words, suburbs or []))
    )
    city = (
        F.when(t.isNull(), None)
        .when(blank, F.lit("N/A"))
        .when(n >= 3, _first_word(F.get(p, 2)))
        .when(n == 2, F.get(p, 1))
        .otherwise(_last_known_word(words, cities or []))
    )
    return street, suburb, city
