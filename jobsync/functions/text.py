"""Text predicates and pickers shared by every projection.

The upstream service mixes missing, null, empty and whitespace-only values, and
different jobs treat them differently: some skip only null and '' ("truthy"),
others also skip whitespace-only text ("non-blank").  Each rule is one Column
expression so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as JavaScript's trim() sees it: spaces, tabs, line breaks and the
# common Unicode spaces.
_SPACE = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
_BLANK_RE = f"^{_SPACE}*$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """Null, empty, or made only of white space."""
    c = col_(c)
    return c.isNull() | c.rlike(_BLANK_RE)


def stripped(c: Column | str) -> Column:
    """The text without its outer white space."""
    return F.regexp_replace(col_(c), f"^{_SPACE}+|{_SPACE}+$", "")


def is_truthy(c: Column | str) -> Column:
    """A text value that is neither null nor the empty string."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def pick(*cols: Column | str) -> Column:
    """The first value that is neither null nor ''.  Whitespace counts as a value."""
    return F.coalesce(*[F.when(is_truthy(c), col_(c)) for c in cols])


def first_nonblank(*cols: Column | str) -> Column:
    """The first value that has a character other than white space."""
    return F.coalesce(*[F.when(~is_blank(c), col_(c)) for c in cols])


def or_default(c: Column, default: str) -> Column:
    return F.coalesce(c, F.lit(default))


def contains_any(c: Column | str, keywords: list[str]) -> Column:
    """Whether the text contains any keyword, ignoring case.  Null reads as ''.

    An empty keyword list matches everything.
    """
    if not keywords:
        return F.lit(True)
    low = F.lower(F.coalesce(col_(c), F.lit("")))
    out = F.lit(False)
    for k in keywords:
        out = out | low.contains(k.lower())
    return out


def keyword_score(c: Column | str, weights: list[tuple[str, int]]) -> Column:
    """Sum of the weights of every keyword the text contains, ignoring case."""
    low = F.lower(F.coalesce(col_(c), F.lit("")))
    total = F.lit(0)
    for k, w in weights:
        total = total + F.when(low.contains(k.lower()), F.lit(w)).otherwise(F.lit(0))
    return total
