"""Searching landed JSON documents at any depth.

Several jobs look for things wherever they sit in a document: arrays named
``job_ids``, ``to_invoice`` sections of a status board, invoice-like objects,
status and type values, or the document's shape.  The depth is unknown and the
key names are data, which Spark's typed JSON functions cannot express and
recursive queries only handle with a row cap.  So the walk is a small Python
generator run per Arrow batch in ``mapInPandas``: each task parses its own
bodies once, emits only the matches (or, for profiles, per-task counts), and
Spark distributes, de-duplicates and sums the results with ordinary shuffles.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsync.pyship import ship_by_value
from jobsync.sources.pages import distinct_landings

ship_by_value(__name__)

STATUS_KEYS = ("job_status", "status_name", "status", "job_status_name")
TYPE_KEYS = ("job_type_name", "job_type")
HELD = 20_000  # matches that a task holds before it sends them on


def _load(body: str):
    try:
        return json.loads(body), True
    except (TypeError, ValueError):
        return None, False


def json_text(v) -> str | None:
    """A scalar as the text JavaScript would print: integers without a fraction."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        return str(int(v)) if v.is_integer() else repr(v)
    if isinstance(v, (int, str)):
        return str(v)
    return None


def _truthy(v) -> bool:
    return not (v is None or v is False or v == "" or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0))


def _members(v, path: tuple) -> Iterator[tuple]:
    if isinstance(v, dict):
        return ((x, path + (k,)) for k, x in v.items())
    path += ("[]",)
    return ((x, path) for x in v)


def _nodes(doc) -> Iterator[tuple]:
    """Every value with its key path (object keys; '[]' for array elements)."""
    yield doc, ()
    # One iterator for each level: a list of all jobs isn't copied to be walked.
    levels = [_members(doc, ())] if isinstance(doc, (dict, list)) else []
    while levels:
        for v, p in levels[-1]:
            yield v, p
            if isinstance(v, (dict, list)):
                levels.append(_members(v, p))
                break
        else:
            levels.pop()


def _job_ids(doc) -> Iterator[tuple]:
    for v, p in _nodes(doc):
        if isinstance(v, dict) and isinstance(v.get("job_ids"), list):
            for m in v["job_ids"]:
                t = json_text(m)
                if t is not None:
                    yield (t,)


def _invoice_refs(doc) -> Iterator[tuple]:
    for v, p in _nodes(doc):
        if isinstance(v, dict) and len(p) >= 3 and p[-3:] == ("sections", "to_invoice", "params"):
            for field, kind in (("works_order_ids", "works_order"), ("customer_invoice_ids", "customer_invoice")):
                ids = v.get(field)
                if isinstance(ids, list):
                    for m in ids:
                        t = json_text(m)
                        if t is not None:
                            yield (kind, t)


def _first_present(obj: dict, *names):
    for n in names:
        if obj.get(n) is not None:
            return json_text(obj[n])
    return None


def _invoice_objects(doc) -> Iterator[tuple]:
    for v, _ in _nodes(doc):
        if isinstance(v, dict) and (_truthy(v.get("invoice_number")) or _truthy(v.get("invoice_id"))):
            yield (_first_present(v, "invoice_id"), _first_present(v, "invoice_number"),
                   _first_present(v, "job_id", "job_number"), _first_present(v, "amount", "total"))


def _statuses_types(doc) -> Iterator[tuple]:
    for v, _ in _nodes(doc):
        if isinstance(v, dict):
            for k, x in v.items():
                if isinstance(x, str) and x != "":
                    if k in STATUS_KEYS:
                        yield ("status", x)
                    elif k in TYPE_KEYS:
                        yield ("type", x)


def _type_name(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _path_text(p: tuple) -> str:
    return "$" + "".join("[]" if k == "[]" else "." + k for k in p)


_VISITORS = {
    "job_ids": (_job_ids, "job_id string"),
    "invoice_refs": (_invoice_refs, "kind string, id string"),
    "invoice_objects": (_invoice_objects, "invoice_id string, invoice_number string, job_id string, amount string"),
    "statuses_types": (_statuses_types, "kind string, value string"),
}

# A key without which a document has no match.
_NEEDED = {"job_ids": "job_ids", "invoice_refs": "to_invoice"}


def _harvest(kind: str, carry: list[str]):
    visit, schema = _VISITORS[kind]
    cols = carry + [c.split()[0] for c in schema.split(", ")]

    def matches(b: pd.DataFrame) -> Iterator[tuple]:
        keep = [b[c].tolist() for c in carry]
        for i, body in enumerate(b["body"]):
            doc, ok = _load(body)
            if not ok:
                continue
            pre = tuple(k[i] for k in keep)
            seen = set() if kind in ("job_ids", "invoice_refs", "statuses_types") else None
            for r in visit(doc):
                if seen is not None:
                    if r in seen:
                        continue
                    if len(seen) >= HELD:
                        seen.clear()
                    seen.add(r)
                yield pre + r

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = matches(b)
            while rows := list(islice(found, HELD)):
                yield pd.DataFrame(rows, columns=cols)

    return run


def _may_hold(key: str) -> Column:
    """Whether a JSON text can have the key, which may be written with escapes."""
    return F.col("body").contains(key) | F.col("body").contains("\\u")


def harvest(pages: DataFrame, kind: str, feeds: list[str] | None = None,
            carry: tuple[str, ...] = ()) -> DataFrame:
    """Matches of one walk over every valid landing of the feeds.

    ``carry`` names page columns copied to every match (e.g. feed, request, page); then
    each distinct landing is walked once.  Without it, bodies are walked where they are
    read, and a page that landed twice repeats its matches.  A document with very many
    matches may repeat some of them.
    """
    if carry:
        landings = distinct_landings(pages, feeds)
    else:
        landings = pages if feeds is None else pages.filter(F.col("feed").isin(feeds))
    landings = landings.select(*carry, "body")
    if kind in _NEEDED:
        landings = landings.filter(_may_hold(_NEEDED[kind]))
    schema_carry = ", ".join(f"{c} {dict(landings.dtypes)[c]}" for c in carry)
    schema = (schema_carry + ", " if carry else "") + _VISITORS[kind][1]
    return landings.mapInPandas(_harvest(kind, list(carry)), schema)


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for b in batches:
        for feed, body in zip(b["feed"].tolist(), b["body"].tolist()):
            doc, ok = _load(body)
            if not ok:
                continue
            for v, p in _nodes(doc):
                counts[(feed, _path_text(p), _type_name(v))] += 1
    # One partial count per (feed, path, type) per task; Spark sums them.
    yield pd.DataFrame([(f, p, t, n) for (f, p, t), n in counts.items()],
                       columns=["feed", "path", "type", "occurrences"])


def profile_paths(pages: DataFrame) -> DataFrame:
    """Every JSON path per feed with its value type and number of values."""
    landings = distinct_landings(pages).select("feed", "body")
    partial = landings.mapInPandas(_profile, "feed string, path string, type string, occurrences bigint")
    return partial.groupBy("feed", "path", "type").agg(F.sum("occurrences").cast("bigint").alias("occurrences"))
