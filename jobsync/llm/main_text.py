"""The main text of web pages, found by the distribution of text over lines.

Markup is stripped first: every block-level element is a line of its own, and elements that
say that they are menus, headers, footers, sidebars, notices, adverts, forms or reader
comments (by tag, role, or a word of their class or id) leave only blank lines.  Then the text
outside links is summed over windows of WINDOW lines.  Where the sums leave zero the text
surges, where they return to zero it dives; what lies between is kept if its densest window
holds SURGE characters, or as many as the page's densest, and so are lines of the same box,
such as a last sentence after an advert.  So short headings and sentences next to long
paragraphs stay, while lone lines elsewhere go.  On a page that marks its article
(``article``, else ``main``), only the lines in it count, and it has no gaps.

Character references are decoded, white space inside a line becomes one space, and lines are
joined in page order by a line end.

Defined results: a null or empty page gives an empty text, and so does one without text
outside such elements.  Unclosed elements end where browsers end them; a tag, comment or script
cut off by the end of the page is dropped.  Rows stay one for one, repeated ones included, and
other columns are left alone; an input column ``text`` is replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsync.pyship import ship_by_value
from jobsync.sources.tables import read_table

ship_by_value(__name__)

WINDOW = 3
SURGE = 120

# Elements whose content is not markup, and others that show no text of the page's own.
RAW = "script|style|title|textarea|iframe|noframes|xmp"
UNSEEN = set("noscript template svg math object select button".split())
TEXTS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption hr address center".split())
BOXES = set("""article aside body caption details dialog div fieldset footer form header html legend main menu nav section
summary table tbody td tfoot th thead tr""".split())
BLOCKS = TEXTS | BOXES
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
BESIDE = {"nav", "menu", "aside", "footer", "header", "form", "dialog"} | UNSEEN
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert"}
# Words of a class or id that name something beside the article.
COMMENTS = {"comment", "comments", "disqus", "respond", "replies"}
NOISE = COMMENTS | set("""ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion
nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar related recommended masthead topbar
cookie cookies consent gdpr notice banner popup modal newsletter subscribe signup share sharing social login""".split())
EDGES = re.compile(r"(?:(?:site|page|main|global|top|bottom)[-_]?)?(?:header|footer)")
LAYOUT = ("has-", "with-", "no-", "without-", "is-")  # "has-sidebar" says how a page is laid out

TOKEN = re.compile(
    r"<!--(?:.*?-->|.*\Z)"
    rf"|<(?P<raw>{RAW})(?=[\s/>])[^>]*+(?:>.*?</(?P=raw)\s*+>|.*\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=\"']++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden)(?![\w-])(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++)))?", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Region:
    """An element that lies beside the article, with the next such element around it.  A loose one
    turns out to be a frame if it holds the article's title."""

    def __init__(self, around: Region | None, loose: bool) -> None:
        self.around, self.loose, self.beside, self.titled = around, loose, True, False

    def hold_title(self) -> None:
        region = self
        while region is not None and not region.titled:
            region.titled, region.beside = True, region.beside and not region.loose
            region = region.around

    def dropped(self) -> bool:
        frames, region = [], self
        while not region.beside and region.around is not None:
            frames.append(region)
            region = region.around
        for frame in frames:
            frame.beside, frame.around = region.beside, None
        return region.beside


class Line:
    """Pieces of text with the region and link that hold them, within a box and perhaps an article."""

    def __init__(self, box: int, section: str, pieces: list[tuple[str, Region | None, bool]]) -> None:
        self.box, self.section = box, section
        shown = [(text, linked) for text, region, linked in pieces if region is None or not region.dropped()]
        self.text = " ".join("".join(text for text, _ in shown).split())
        self.unlinked = sum(len(text.strip()) for text, linked in shown if not linked)
        self.gap = not self.text and any(text.strip() for text, _, _ in pieces)


def beside_article(tag: str, rest: str, in_article: bool) -> str:
    """"fixed" or "loose" for an element that its tag or attributes put beside the article, else ""."""
    found = ""
    if tag in BESIDE and not (tag == "header" and in_article):
        if tag != "form":
            return "fixed"
        found = "loose"
    if tag in ("html", "body", "main"):
        return found
    for name, *values in ATTRIBUTE.findall(rest):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "role" and value.lower() in ROLES:
            return "fixed"
        for part in value.split() if name in ("class", "id") else ():
            words = set() if part.lower().startswith(LAYOUT) else {w.lower() for w in WORD.findall(part)}
            if words & COMMENTS:
                return "fixed"
            if tag != "article" and (words & NOISE or EDGES.fullmatch(part.lower())):
                found = "loose"
    return found


class Page:
    """Cuts a page into lines, following its open elements."""

    def __init__(self, html: str) -> None:
        self.cut: list[tuple[int, str, list]] = []
        self.open: list[tuple[str, Region | None, int]] = []
        self.count: Counter[str] = Counter()
        self.pieces: list[tuple[str, Region | None, bool]] = []
        self.region: Region | None = None
        self.box = self.boxes = 0
        for token in TOKEN.finditer(html):
            if token["text"] is not None:
                text = token["text"]
                self.pieces.append((unescape(text) if "&" in text else text, self.region, self.count["a"] > 0))
            elif token["tag"] is not None:
                tag = token["tag"].lower()
                if tag in BLOCKS:
                    self.end_line()
                if token["end"]:
                    self.end(tag)
                else:
                    self.start(tag, token["rest"])
        self.end_line()
        self.lines = [Line(*x) for x in self.cut]

    def end_line(self) -> None:
        if self.pieces:
            self.cut.append((self.box, "article" if self.count["article"] else "main" if self.count["main"] else "", self.pieces))
            self.pieces = []

    def start(self, tag: str, rest: str) -> None:
        if tag in BLOCKS and self.count["p"]:
            self.end("p")
        if tag == "li" and self.open and self.open[-1][0] == "li":
            self.end("li")
        if tag == "br":
            self.pieces.append((" ", None, False))
        if tag in EMPTY:
            return
        if tag in ("main", "h1") and self.region is not None:
            self.region.hold_title()
        self.open.append((tag, self.region, self.box))
        how = beside_article(tag, rest, self.count["article"] > 0)
        self.count[tag] += 1
        if how:
            self.region = Region(self.region, how == "loose")
        if tag in BOXES:
            self.boxes += 1
            self.box = self.boxes

    def end(self, tag: str) -> None:
        while self.count[tag]:
            last, self.region, self.box = self.open.pop()
            self.count[last] -= 1
            if last == tag:
                return


def main_text(html: str | None) -> str:
    """The main text of one page."""
    lines = Page(html or "").lines
    for section in ("article", "main"):
        inside = [line.text for line in lines if line.section == section and line.text]
        if inside:
            return "\n".join(inside)
    # Each dropped element is as long as a window, so that text on its two sides stays apart.
    spread = [x for line in lines for x in ([line] if line.text else [None] * WINDOW * line.gap)]
    weight = [x.unlinked if x else 0 for x in spread]
    sums = [sum(weight[max(0, i - WINDOW + 1):i + 1]) for i in range(len(weight))]
    enough, kept, surge = min(SURGE, max(sums, default=0)), [], None
    for i, total in enumerate([*sums, 0]):
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            if max(sums[surge:i]) >= enough:
                kept.append((surge, i - WINDOW + 1 if i < len(sums) else i))
            surge = None
    chosen = {i for a, b in kept for i in range(a, b)}
    boxes = {spread[i].box for i in chosen if spread[i] and spread[i].unlinked}
    return "\n".join(x.text for i, x in enumerate(spread) if x and (i in chosen or x.box in boxes))


@F.pandas_udf(T.StringType())
def extracted(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with the main ``text`` of each one's ``html``."""
    return pages.withColumn("text", extracted(F.coalesce("html", F.lit(""))))


def main_text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = extract(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
