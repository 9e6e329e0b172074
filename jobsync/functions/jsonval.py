"""Reading fields of parsed JSON (VARIANT) records.

Records keep their JSON types: an id may be a number in one feed and a string in
another, an amount a number or a numeric string.  These helpers read a field as
text or money without losing that distinction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsync.functions.text import col_, is_truthy

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
MONEY = "decimal(18,2)"


def path(field: str) -> str:
    parts = field.split(".")
    return "$" + "".join(f"['{p}']" for p in parts)


def vtext(v: Column | str, field: str) -> Column:
    """A scalar field as text (numbers in their shortest form); null for objects,
    arrays, JSON null and absent fields."""
    return F.try_variant_get(col_(v), path(field), "string")


def vfield(v: Column | str, field: str) -> Column:
    return F.try_variant_get(col_(v), path(field), "variant")


def vtype(v: Column | str, field: str) -> Column:
    """The JSON type name of a field ('BIGINT', 'STRING', 'OBJECT<...>', 'VOID' ...); null when absent."""
    x = vfield(v, field)
    return F.when(x.isNotNull(), F.schema_of_variant(x))


def is_number(v: Column | str, field: str) -> Column:
    return F.coalesce(vtype(v, field).rlike(_NUMBER_TYPES), F.lit(False))


def is_string(v: Column | str, field: str) -> Column:
    return F.coalesce(vtype(v, field) == F.lit("STRING"), F.lit(False))


def is_object(v: Column | str, field: str) -> Column:
    return F.coalesce(vtype(v, field).startswith("OBJECT"), F.lit(False))


def is_json_null_or_absent(v: Column | str, field: str) -> Column:
    x = vfield(v, field)
    return x.isNull() | F.is_variant_null(x)


def vnumber(v: Column | str, field: str, dtype: str = MONEY) -> Column:
    """A field that is a JSON number, as ``dtype``; null for strings and others."""
    return F.when(is_number(v, field), F.try_variant_get(col_(v), path(field), dtype))


def vnumeric(v: Column | str, field: str, dtype: str = MONEY) -> Column:
    """A JSON number, or a string that reads as a number, as ``dtype``."""
    return F.try_variant_get(col_(v), path(field), dtype)


def vbool(v: Column | str, field: str) -> Column:
    """True only for a JSON true."""
    return F.coalesce(
        F.when(vtype(v, field) == "BOOLEAN", F.try_variant_get(col_(v), path(field), "boolean")),
        F.lit(False),
    )


def vpick(v: Column | str, *fields: str) -> Column:
    """The first field whose text is truthy (neither null nor ''); numbers as text.

    A JSON 0 and false are not truthy either.
    """
    outs = []
    for f in fields:
        t = vtext(v, f)
        falsy_number = is_number(v, f) & (F.try_variant_get(col_(v), path(f), "double") == 0)
        falsy_bool = vtype(v, f) == "BOOLEAN"
        outs.append(F.when(is_truthy(t) & ~falsy_number & ~F.coalesce(falsy_bool, F.lit(False)), t))
    return F.coalesce(*outs)


def first_positive(v: Column | str, fields: list[str], default: Column | float | None = 0.01) -> Column:
    """The first field that is a JSON number above 0 (strings do not count), as money."""
    cands = [F.when(vnumber(v, f) > 0, vnumber(v, f)) for f in fields]
    if default is not None:
        cands.append(default if isinstance(default, Column) else F.lit(default).cast(MONEY))
    return F.coalesce(*cands)
