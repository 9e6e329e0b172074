"""Job and invoice keys.

A job has two identifiers that must never be mixed: the system key (a number
such as 200001234, called ``id`` or ``job_id``) and the job number
(``internal_id`` = ``NW-<n>`` or ``internal_job_id`` = ``<n>``).  These helpers
turn the various spellings into one canonical job number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsync.functions.text import col_, is_truthy, pick

# Prefix of a displayed job number.
JOB_PREFIX = "NW-"


def strip_first_prefix(c: Column | str, prefix: str = JOB_PREFIX) -> Column:
    """Remove the first occurrence of the prefix, wherever it is."""
    return F.regexp_replace(col_(c), r"^(.*?)" + _quote(prefix), "$1")


def bare_number(internal_id: Column | str, internal_job_id: Column | str) -> Column:
    """The job number without its prefix: from internal_id when set, else internal_job_id."""
    iid = col_(internal_id)
    return F.when(is_truthy(iid), strip_first_prefix(iid)).otherwise(
        F.when(is_truthy(internal_job_id), col_(internal_job_id))
    )


def job_number(internal_id: Column | str, internal_job_id: Column | str) -> Column:
    """'NW-' + the bare number, or null when neither field is set."""
    b = bare_number(internal_id, internal_job_id)
    return F.when(b.isNotNull(), F.concat(F.lit(JOB_PREFIX), b))


def detail_job_number(job: Column | str = "job") -> Column:
    """A fetched detail's job number: internal_id as stored, else 'NW-' + internal_job_id."""
    j = col_(job)
    return pick(
        j["internal_id"],
        F.when(is_truthy(j["internal_job_id"]), F.concat(F.lit(JOB_PREFIX), j["internal_job_id"])),
    )


def with_prefix(c: Column | str) -> Column:
    """The displayed form: the prefix added when missing."""
    c = col_(c)
    return F.when(c.isNull(), None).when(c.startswith(JOB_PREFIX), c).otherwise(
        F.concat(F.lit(JOB_PREFIX), c)
    )


def number_value(c: Column | str) -> Column:
    """The integer after an optional leading 'NW-'; 0 when blank or not an integer."""
    digits = F.regexp_replace(F.trim(col_(c)), r"^NW-", "")
    return F.coalesce(
        F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint")), F.lit(0).cast("bigint")
    )


def _quote(s: str) -> str:
    import re

    return re.escape(s)
