"""Which pages to keep, by written rules and, where none fits, by trust between hosts.

A rule names a host and the start of a path, and allows or blocks; it fits the host and all
its subdomains, and the longest fitting rule decides.  For the other pages the host decides.
Hosts form a graph: a page links its host with every host it names in a link or a mail
address, and a subdomain and its parent domain stand for each other, up to the suffixes
under which anyone can register (``SUFFIX``).  Trust starts at the
hosts that have more pages allowed than blocked and follows links (personalised PageRank);
distrust starts at the others and goes backwards, to the hosts that link there.  Both are in
units of a host whose pages are all ruled one way, and are passed on until no host receives
more than ``SETTLED`` at once.  A host whose distrust exceeds its trust by ``most`` is blocked.

Defined results: a null url, or one without ``://``, has an empty host and path and is
allowed, as is a host that neither trust nor distrust reaches; null html names no host;
repeated rows are judged each.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.sinks import stage
from jobsync.sources.tables import read_table


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]
FOLLOWED = 0.85  # share of a host's trust that it passes on
SETTLED = 0.005
# Suffixes shared by unrelated sites: a country's general second level, such as co.uk.
SUFFIX = r"^(ac|co|com|edu|go|gob|gov|govt|gouv|ltd|mil|ne|net|nom|or|org|sch)\.[a-z]{2}$"
NAMED = r"(?://|@)([A-Za-z0-9.-]+\.[A-Za-z]{2,})"


def lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    return (lower(F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0)),
            F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1))


def fitting(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its name and verdict, or null."""
    def one(r: Rule) -> Column:
        own = (F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))
        return F.when(own & F.startswith("path", F.lit(r.path)), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))

    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*map(one, longest_first), nothing)


def host_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``n`` of the host graph, from ``host`` and ``html``."""
    named = (pages.filter("host <> ''").select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(NAMED), F.lit(1))).alias("dst"))
             .select("src", lower(F.col("dst")).alias("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    hosts = pages.select("host").filter("host <> ''").union(named.select("dst")).distinct()
    labels = F.split("host", r"\.")
    # a.b.c -> (a.b.c, b.c); a domain of two labels has no parent.
    up = hosts.select(F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda k: F.struct(
        F.array_join(F.slice(labels, k, F.size(labels)), ".").alias("src"),
        F.array_join(F.slice(labels, k + 1, F.size(labels)), ".").alias("dst")))).alias("e")).select("e.*").filter(F.contains("dst", F.lit(".")) & ~F.rlike("dst", F.lit(SUFFIX))).distinct()
    family = up.union(up.select("dst", "src")).withColumn("n", F.lit(1).cast("long"))
    return named.unionByName(family).filter("src <> dst").groupBy("src", "dst").agg(F.sum("n").alias("n"))


def trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` from ``seeds`` (host, allowed, blocked)."""
    both = links.select(F.lit("trust").alias("kind"), "src", "dst", "n").union(links.select(F.lit("distrust"), "dst", "src", "n"))
    total = both.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    # A host's edge to itself, which has no part, carries what it holds.
    own = total.select("kind", F.col("src").alias("host"), F.col("src").alias("dst"), F.lit(None).cast("double").alias("part"))
    edges = stage(both.join(total, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst", (F.col("n") / F.col("total")).alias("part")).union(own), "host_links")
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("allowed") - F.col("blocked"), F.lit("distrust"), F.col("blocked") - F.col("allowed"))).alias("kind", "rank")).filter("rank > 0")
    # Per host what it holds so far (rank) and what it received last and has yet to pass on (moving).
    now = stage(start.withColumn("moving", F.col("rank")), "host_seeds")
    while (now.agg(F.max("moving")).first()[0] or 0.0) > SETTLED:
        for _ in range(5):
            passed = F.col("moving") * F.col("part") * FOLLOWED
            now = (now.join(edges, ["kind", "host"], "left")
                   .select("kind", F.coalesce("dst", "host").alias("host"), F.coalesce(passed, "rank").alias("rank"), F.coalesce(passed, F.lit(0.0)).alias("moving"))
                   .groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("moving").alias("moving")))
        now = stage(now, "host_trust")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return now.groupBy("host").agg(of("trust"), of("distrust"))


def judge(pages: DataFrame, rules: list[Rule], most: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, with the host's ``trust`` and ``distrust``."""
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", "html", host.alias("host"), path.alias("path")).withColumn("found", fitting(rules))
    seeds = ruled.filter("host <> ''").groupBy("host").agg(
        F.avg(F.when(F.col("found.verdict") == "allow", 1.0).otherwise(0.0)).alias("allowed"),
        F.avg(F.when(F.col("found.verdict") == "block", 1.0).otherwise(0.0)).alias("blocked"))
    hosts = trust(host_links(ruled), seeds)
    doubt = F.col("distrust") - F.col("trust") >= most
    return ruled.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(doubt, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge(read_table(spark, tables, "pages"), RULES)
