"""Merging source rows into keyed target tables.

Target tables carry a unique ``record_id`` whose order defines "the first row"
of a key; keys may repeat and may be blank.  A merge returns the new state of
the whole table with an ``action`` column ('created', 'updated' or 'kept') and
``prev`` (the target's old values of the written columns, for change logs).

Inserted rows get new record ids after the table's largest.  Every merge joins
on ``record_id``: the per-key first row is found with a
map-side-combinable ``min(record_id)`` aggregate, the (unique-per-key) source is
joined to that, and only then joined to the table by ``record_id``, which is
unique.  A key held by a third of the table therefore never lands in one task.

Value rules, per write policy:

* ``overwrite`` (upsert): a null source value means "not supplied" and keeps the
  target's; '' clears it.
* ``patch``: blank source values ('' or white space) never overwrite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsync.functions.text import is_blank
from jobsync.operators.ordering import global_index
from jobsync.sinks import stage

RID = "record_id"


def first_rows(target: DataFrame, key: str) -> DataFrame:
    """Per usable key, the record_id of its first target row."""
    return (target.filter(~is_blank(F.col(key)))
            .groupBy(key).agg(F.min(RID).alias("_first")))


def _string_cols(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}


def _merge_expr(policy: str, col: str, is_str: bool, matched: Column) -> Column:
    s, t = F.col(f"_s.{col}"), F.col(f"_t.{col}")
    if policy == "overwrite":
        v = F.coalesce(s, t)
    elif policy == "patch":
        v = F.when(is_blank(s), t).otherwise(s) if is_str else F.coalesce(s, t)
    elif policy == "replace":
        v = s
    else:
        raise ValueError(f"unknown policy {policy!r}")
    return F.when(matched, v).otherwise(t)


def upsert(target: DataFrame, source: DataFrame, key: str, columns: list[str],
           policy: str = "overwrite", insert: bool = True, source_key: str | None = None) -> DataFrame:
    """Write one source row per key to the key's first target row, else insert it.

    ``source`` must hold one row per key (``source_key``, default ``key``) and the
    ``columns`` to write, named as in the target.  Returns the target's columns,
    ``action`` and ``prev`` (struct of the old values of ``columns``).
    """
    sk = source_key or key
    src = source.select(F.col(sk).alias(key), *[F.col(c) for c in columns if c != key])
    cols = [c for c in columns if c != key]
    # The keyed source feeds the update join, the insert numbering and its range
    # sampling; it is written once so its plan (scans, parses, lookups) runs once.
    keyed = stage(src.join(first_rows(target, key), key, "left"), "merge_source")
    upd = keyed.filter(F.col("_first").isNotNull()).select(
        F.col("_first").alias(RID), *[F.col(c) for c in cols]).alias("_s")
    t = target.alias("_t").join(upd, F.col(f"_t.{RID}") == F.col(f"_s.{RID}"), "left")
    matched = F.col(f"_s.{RID}").isNotNull()
    strs = _string_cols(target)
    out_cols = []
    for c in target.columns:
        if c in cols:
            out_cols.append(_merge_expr(policy, c, c in strs, matched).alias(c))
        else:
            out_cols.append(F.col(f"_t.{c}").alias(c))
    prev = F.struct(*[F.col(f"_t.{c}").alias(c) for c in cols])
    updated = t.select(*out_cols,
                       F.when(matched, F.lit("updated")).otherwise(F.lit("kept")).alias("action"),
                       F.when(matched, prev).alias("prev"))
    if not insert:
        return updated
    new = keyed.filter(F.col("_first").isNull())
    # Inserted rows get fresh record ids after the table's largest, in key order,
    # so a later merge over the result finds them as first rows.
    new = with_record_ids(new, target, [F.col(key)], "_rid")
    ins_cols = []
    types = dict((f.name, f.dataType) for f in target.schema.fields)
    for c in target.columns:
        if c == RID:
            ins_cols.append(F.col("_rid").cast(types[c]).alias(c))
        elif c == key:
            ins_cols.append(F.col(key).cast(types[c]).alias(c))
        elif c in cols:
            ins_cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            ins_cols.append(F.lit(None).cast(types[c]).alias(c))
    inserted = new.select(*ins_cols, F.lit("created").alias("action"),
                          F.lit(None).cast(prev_type(target, cols)).alias("prev"))
    return updated.unionByName(inserted)


def with_record_ids(rows: DataFrame, target: DataFrame, order: list[Column], name: str = RID) -> DataFrame:
    """``rows`` with record ids that follow the target's largest, in the given order."""
    top = target.agg(F.coalesce(F.max(RID), F.lit(0)).cast("bigint")).scalar()
    return global_index(rows, order, "_idx").withColumn(name, top + F.col("_idx")).drop("_idx")


def prev_type(target: DataFrame, cols: list[str]) -> str:
    types = dict((f.name, f.dataType.simpleString()) for f in target.schema.fields)
    return "struct<" + ",".join(f"{c}:{types[c]}" for c in cols) + ">"


def update_matching(target: DataFrame, source: DataFrame, key: str, columns: list[str],
                    target_key: Column | None = None, policy: str = "replace") -> DataFrame:
    """Write a key's source row to every target row with that key; never insert.

    ``target_key`` is the expression that gives a target row's key (default the
    ``key`` column).  The source holds one row per key, so this is an ordinary
    equi-join that Spark may split on skew.
    """
    tk = target_key if target_key is not None else F.col(key)
    src = source.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_n_{c}") for c in columns])
    src = src.withColumn("_hit", F.lit(True))
    t = target.withColumn("_k", tk).join(src, "_k", "left").withColumn(
        "_hit", F.coalesce(F.col("_hit"), F.lit(False)))
    strs = _string_cols(target)
    out = []
    for c in target.columns:
        if c in columns:
            s, old = F.col(f"_n_{c}"), F.col(c)
            if policy == "replace":
                v = s
            elif policy == "patch":
                v = F.when(is_blank(s), old).otherwise(s) if c in strs else F.coalesce(s, old)
            else:
                v = F.coalesce(s, old)
            out.append(F.when(F.col("_hit"), v).otherwise(old).alias(c))
        else:
            out.append(F.col(c))
    return t.select(*out, F.when(F.col("_hit"), F.lit("updated")).otherwise(F.lit("kept")).alias("action"))


def status_changes(merged: DataFrame, key: str, status: str, changed_at: Column) -> DataFrame:
    """``job_changes`` rows of a merge: updated rows whose status changed."""
    return (merged.filter((F.col("action") == "updated")
                          & ~F.col(status).eqNullSafe(F.col(f"prev.{status}")))
            .select(F.col(key).alias("job_id"), F.col(f"prev.{status}").alias("previous_status"),
                    F.col(status).alias("new_status"), changed_at.alias("changed_at")))
