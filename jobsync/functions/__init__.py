"""Column expressions used by every projection: truthiness, keys, dates, addresses,
contacts and JSON field access.  All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from jobsync.functions.address import (
    billing_address_compact,
    billing_address_full,
    format_address,
    parse_address_text,
    suburb_city_from_text,
)
from jobsync.functions.contacts import (
    CONTACT_COLUMNS,
    contact_email,
    contact_phone,
    full_name,
    site_contact,
    split_name,
)
from jobsync.functions.dates import parse_instant, text_utc_day, utc_day
from jobsync.functions.keys import (
    bare_number,
    detail_job_number,
    job_number,
    number_value,
    strip_first_prefix,
    with_prefix,
)
from jobsync.functions.text import contains_any, first_nonblank, is_blank, is_truthy, keyword_score, pick

__all__ = [
    "CONTACT_COLUMNS", "bare_number", "billing_address_compact", "billing_address_full",
    "contact_email", "contact_phone", "contains_any", "detail_job_number", "first_nonblank",
    "format_address", "full_name", "is_blank", "is_truthy", "job_number", "keyword_score",
    "number_value", "parse_address_text", "parse_instant", "pick", "site_contact", "split_name",
    "strip_first_prefix", "suburb_city_from_text", "text_utc_day", "utc_day", "with_prefix",
]
