"""Landed API pages: one row per response page of a paged feed.

Table ``landed_pages(feed, request, page, body, landed_at)`` holds every page a
sync received; ``body`` is the JSON text.  A page can land more than once, land
after its request's last page, or be truncated.  ``scan_records`` turns the
pages into one row per record, reading each request's pages from 1 upward the
way the paging client would:

* several landings of a page: the latest ``landed_at`` counts;
* reading stops before the first missing page, the first page whose body is not
  valid JSON and the first page without records;
* and after the feed's last page, which each feed announces differently
  (``FEED_RULES``).

The stop is computed without ordering a request's pages in one task: every page
proposes a cut-off ("stop before me", "stop after me", "my successor is
missing"), and the request's cut-off is the minimum, a map-side combinable
aggregate.  Page-successor detection is an anti-join on ``page + 1``.  The only
wide step that carries page bodies is the landing de-duplication, keyed on
``(feed, request, page)``; the page-metadata branch reuses its shuffle output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsync.functions.jsonval import is_json_null_or_absent, vfield
from jobsync.sinks import stage

# Per feed: the member holding the records, and how the request's last page is
# announced.  ``total_pages``: ``paging.total_pages`` (missing means 1);
# ``records_total``: ceil(recordsTotal / records on page 1); the others: the
# named link is null or absent on the last page.
FEED_RULES: dict[str, tuple[str | None, str]] = {
    "active_jobs": ("value", "total_pages"),
    "job_search": ("value", "total_pages"),
    "board": (None, "total_pages"),
    "closed_search": ("data", "records_total"),
    "modified_jobs": ("jobs", "next_page_url"),
    "created_jobs": ("jobs", "links.next"),
    "works_orders": ("data", "links.next"),
    "invoices": ("invoices", "meta.next_page"),
}
RECORD_KEYS = ["value", "data", "jobs", "invoices"]
KEY = ["feed", "request", "page"]


def _records(v: Column, feed: Column) -> Column:
    """The page's records as ARRAY<VARIANT>; a board page is its value object."""
    def arr(key: str) -> Column:
        return F.try_variant_get(v, f"$.{key}", "array<variant>")

    board_value = vfield(v, "value")
    expr = F.when(feed == "board", F.when(~is_json_null_or_absent(v, "value"), F.array(board_value)))
    for name, (key, _) in FEED_RULES.items():
        if key is not None:
            expr = expr.when(feed == name, arr(key))
    return expr.otherwise(F.coalesce(*[arr(k) for k in RECORD_KEYS]))


def _is_last_by_link(v: Column, feed: Column) -> Column:
    out = F.lit(None).cast("boolean")
    for name, (_, rule) in FEED_RULES.items():
        if rule not in ("total_pages", "records_total"):
            out = F.when(feed == name, is_json_null_or_absent(v, rule)).otherwise(out)
    return out


def _rule(feed: Column) -> Column:
    out = F.lit("total_pages")
    for name, (_, rule) in FEED_RULES.items():
        out = F.when(feed == name, F.lit(rule)).otherwise(out)
    return out


def _parsed_landings(pages: DataFrame, feeds: list[str] | None) -> DataFrame:
    p = pages if feeds is None else pages.filter(F.col("feed").isin(feeds))
    return p.select(*KEY, "landed_at", F.try_parse_json("body").alias("v"))


def latest_landings(pages: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """One row per (feed, request, page): the parsed body ``v`` of its latest landing
    (null when that body is not valid JSON).

    Bodies are parsed where they are read.  The aggregate hashes on the page as
    well as the request, so a request with very many pages is spread over many
    tasks."""
    return (_parsed_landings(pages, feeds)
            .groupBy(*KEY).agg(F.max_by("v", "landed_at").alias("v"), F.max("landed_at").alias("landed_at")))


PAGE_FACTS = ["valid", "n_records", "rule", "total_pages", "records_total", "last_by_link"]


def latest_page_facts(pages: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Per (feed, request, page): the paging facts of its latest landing.  The facts
    are taken from each body before the shuffle, so only these few small columns
    move, not the bodies."""
    facts = parse_pages(_parsed_landings(pages, feeds)).select(*KEY, "landed_at", F.struct(*PAGE_FACTS).alias("f"))
    return (facts.groupBy(*KEY)
            .agg(F.max_by("f", "landed_at").alias("f"), F.max("landed_at").alias("landed_at"))
            .select(*KEY, "landed_at", "f.*"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``v`` (the parsed body, null when invalid; kept when already parsed),
    ``records`` and the paging facts."""
    feed = F.col("feed")
    if "v" not in pages.columns:
        pages = pages.withColumn("v", F.try_parse_json(F.col("body")))
    return (
        pages
        .withColumn("records", _records(F.col("v"), feed))
        .withColumn("valid", F.col("v").isNotNull())
        .withColumn("n_records", F.size(F.col("records")))
        .withColumn("rule", _rule(feed))
        .withColumn("total_pages", F.try_variant_get(F.col("v"), "$.paging.total_pages", "bigint"))
        .withColumn("records_total", F.try_variant_get(F.col("v"), "$.recordsTotal", "bigint"))
        .withColumn("last_by_link", _is_last_by_link(F.col("v"), feed))
    )


def implied_last_page(meta: DataFrame) -> DataFrame:
    """Per (feed, request, page) of a valid page: the last page its paging facts imply
    (null when the page does not say)."""
    p1 = (meta.filter((F.col("page") == 1) & F.col("valid"))
          .select("feed", "request", F.col("n_records").alias("page_size")))
    m = meta.join(p1, ["feed", "request"], "left")
    rt_last = F.when(F.col("page_size") > 0,
                     F.greatest(F.ceil(F.coalesce(F.col("records_total"), F.lit(0)) / F.col("page_size")),
                                F.lit(1)))
    last = (
        F.when(~F.col("valid"), None)
        .when(F.col("rule") == "total_pages", F.greatest(F.coalesce(F.col("total_pages"), F.lit(1)), F.lit(1)))
        .when(F.col("rule") == "records_total", rt_last)
        .otherwise(F.when(F.col("last_by_link"), F.col("page")))
    )
    return m.withColumn("implied_last", last.cast("int"))


def request_stops(parsed: DataFrame) -> DataFrame:
    """Per (feed, request): ``rule_cut``, the page after which the paging facts or
    an invalid or empty page stop reading (null while unknown), and ``gap_cut``, the
    last page before the first missing one (0 when page 1 is missing)."""
    meta = parsed.select(*KEY, "valid", "n_records", "rule", "total_pages", "records_total", "last_by_link")
    stop_before = F.when(~F.col("valid") | F.coalesce(F.col("n_records") <= 0, F.lit(True)), F.col("page") - 1)
    # Only the page being read can end the request by its paging facts; for the
    # records-total rule the facts come from page 1, which also holds the page size.
    rt_last = F.when(F.col("n_records") > 0,
                     F.greatest(F.ceil(F.coalesce(F.col("records_total"), F.lit(0)) / F.col("n_records")),
                                F.lit(1)))
    stop_after = (
        F.when(F.col("rule") == "total_pages",
               F.when(F.col("page") >= F.coalesce(F.col("total_pages"), F.lit(0)), F.col("page")))
        .when(F.col("rule") == "records_total", F.when(F.col("page") == 1, rt_last))
        .otherwise(F.when(F.coalesce(F.col("last_by_link"), F.lit(True)), F.col("page")))
    )
    own = meta.select("feed", "request", "page", F.least(stop_before, stop_after).alias("rule_c"),
                      F.lit(None).cast("int").alias("gap_c"))
    present = meta.select(*KEY)
    successors = present.select("feed", "request", (F.col("page") - 1).alias("page"))
    gap = present.join(successors, KEY, "left_anti").select(
        "feed", "request", "page", F.lit(None).cast("int").alias("rule_c"), F.col("page").alias("gap_c"))
    return (
        own.unionByName(gap)
        .groupBy("feed", "request")
        .agg(F.min("rule_c").alias("rule_cut"), F.min("gap_c").alias("gap_cut"), F.min("page").alias("first_page"))
        .select("feed", "request", F.col("rule_cut").cast("int").alias("rule_cut"),
                F.when(F.col("first_page") > 1, F.lit(0)).otherwise(F.col("gap_cut")).cast("int").alias("gap_cut"))
    )


def request_cutoffs(parsed: DataFrame) -> DataFrame:
    """Per (feed, request): the last page a paging reader reaches (0 when none)."""
    st = request_stops(parsed)
    return st.select("feed", "request", F.least("rule_cut", "gap_cut").alias("cutoff"))


def request_reads(pages: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Per (feed, request) with at least one page read: ``cutoff`` (the last page a
    paging reader reaches) and ``request_landed_at`` (the latest landing among the
    pages it reads).  Built from the pages' small paging facts, written once so the
    cut-offs and landing times are taken from one pass over the bodies."""
    facts = stage(latest_page_facts(pages, feeds), "page_facts")
    cut = request_cutoffs(facts)
    return (facts.join(cut, ["feed", "request"]).filter(F.col("page") <= F.col("cutoff"))
            .groupBy("feed", "request")
            .agg(F.max("cutoff").alias("cutoff"), F.max("landed_at").alias("request_landed_at")))


def read_pages(pages: DataFrame, feeds: list[str] | None = None, latest_request_of: str | None = None) -> DataFrame:
    """Parsed pages a paging reader would read: one row per read page, with its
    request's landing time.  ``latest_request_of`` keeps only the most recently
    landed request of that feed (chosen on the small per-request rows).

    The stop rules work on the pages' small paging facts, which are taken before
    any shuffle.  The per-request rows are joined back; adaptive execution
    broadcasts them when small and splits a hot request's partition otherwise."""
    reads = request_reads(pages, feeds)
    if latest_request_of is not None:
        r = reads.filter(F.col("feed") == latest_request_of)
        latest = r.agg(F.max_by("request", F.struct("request_landed_at", "request")).alias("request"))
        reads = r.join(F.broadcast(latest), "request")
    parsed = parse_pages(latest_landings(pages, feeds))
    return parsed.join(reads, ["feed", "request"]).filter(F.col("page") <= F.col("cutoff")).drop("cutoff")


def scan_records(pages: DataFrame, feeds: list[str] | None = None, latest_request_of: str | None = None) -> DataFrame:
    """One row per record read: feed, request, page, position (0-based), landed_at
    (the page's), request_landed_at (its request's), rec (VARIANT)."""
    read = read_pages(pages, feeds, latest_request_of)
    return read.select(
        "feed", "request", "page", "landed_at", "request_landed_at",
        F.posexplode("records").alias("position", "rec"),
    ).withColumn("position", F.col("position").cast("int"))


def with_record_json(records: DataFrame) -> DataFrame:
    """The contract shape of a scan: feed, request, page, position, record (JSON text)."""
    return records.select("feed", "request", "page", "position", F.to_json("rec").alias("record"))


def request_landing(records: DataFrame) -> DataFrame:
    """Per (feed, request) of scanned records: when it landed (its latest read page)."""
    return records.select("feed", "request", "request_landed_at").distinct()


def distinct_landings(pages: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """One row per distinct (feed, request, page, landed_at) with its copy count and
    parsed body; identical landings count once."""
    p = pages if feeds is None else pages.filter(F.col("feed").isin(feeds))
    return (p.groupBy("feed", "request", "page", "landed_at")
            .agg(F.first("body").alias("body"), F.count(F.lit(1)).alias("copies")))
