"""Connected components of a graph held as a table of links.

``connected`` alternates two steps until every component is a star around its
smallest node.  In the first, each node hands its larger neighbours the smallest
node it knows; in the second, each node hands its smaller neighbours (and itself)
their common minimum.  Distances to the smallest node shrink by a constant factor
each time, so a chain of n nodes needs about log n rounds.  Both steps take a
minimum per node, which combines map-side, and join it back, so a node with a
third of all links costs a skewed join that adaptive execution splits.  Each
round's links are written out to cut the lineage.

``components`` applies it to nodes that share identifiers (jobs with the same
normalised email or phone number): every node of an identifier is linked with the
identifier's smallest node, which joins them without listing pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsync.sinks import stage

MIN_PHONE_DIGITS = 7


def identifiers(contacts: list[Column]) -> Column:
    """Normalised identifiers of a set of contacts: trimmed lower-case emails and
    phone digits (at least 7)."""
    items = F.flatten(F.array(*[F.coalesce(c["contact_items"], F.array().cast(
        "array<struct<contact_type:string,contact_val:string>>")) for c in contacts]))
    emails = F.transform(F.filter(items, lambda x: x["contact_type"] == "email"),
                         lambda x: F.concat(F.lit("e:"), F.lower(F.trim(x["contact_val"]))))
    phones = F.transform(F.filter(items, lambda x: x["contact_type"].isin("phone", "phone_mob")),
                         lambda x: F.concat(F.lit("p:"), F.regexp_replace(x["contact_val"], r"[^0-9]", "")))
    keep_email = F.filter(emails, lambda x: F.length(x) > 2)
    keep_phone = F.filter(phones, lambda x: F.length(x) >= 2 + MIN_PHONE_DIGITS)
    return F.array_distinct(F.concat(keep_email, keep_phone))


def connected(links: DataFrame, name: str = "clusters") -> DataFrame:
    """``links(a, b)`` -> ``(node, label)``: for every node of a link, the smallest
    node of its component.  Links with a null end are ignored; repeated links, links
    of a node with itself and links in either direction are allowed."""
    known = links.filter("a IS NOT NULL AND b IS NOT NULL")
    nodes = known.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = known.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges = stage(edges.distinct(), name)
    before = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        outward = (both.filter("v > u").join(smallest, "u")
                   .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        lowest = outward.groupBy("hi").agg(F.min("lo").alias("m"))
        inward = outward.join(lowest, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")).select("e.*")
        edges = stage(inward.filter("hi <> lo").distinct(), name)
        # Equal link sets have equal counts and hash sums; a set that a round leaves as it was is final.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            return nodes.join(edges, nodes["node"] == edges["hi"], "left").select(
                "node", F.coalesce("lo", "node").alias("label"))
        before = now


def components(nodes: DataFrame, edges: DataFrame, name: str = "clusters") -> DataFrame:
    """``nodes(node)``, ``edges(node, ident)`` -> ``(node, label)``: the smallest node
    of its component."""
    hubs = edges.groupBy("ident").agg(F.min("node").alias("b"))
    labels = connected(edges.join(hubs, "ident").select(F.col("node").alias("a"), "b"), name)
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
