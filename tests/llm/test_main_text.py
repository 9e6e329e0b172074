"""Main-text extraction on small made-up pages."""

from __future__ import annotations

import time

import pytest

from jobsync.llm.main_text import extract, main_text

LONG = "The council met on Tuesday and agreed, after a long debate, to repair the old bridge before the winter begins this year."
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"


def test_article_without_what_surrounds_it():
    html = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
    <header><h1>Site</h1></header><nav>{MENU}</nav><div class="cookie-notice">We use cookies.</div>
    <article><header><h1>The &lt;bridge&gt;</h1></header><p><b>{LONG}<br><p>Short\n  one&nbsp;here.
    <div class="ad">Buy &amp; save</div><form>Mail <input></form><aside>Related</aside><p>End.</p>
    <section id="comments"><p>{LONG}</p></section></article><footer>&copy; us</footer></body></html>"""
    assert main_text(html) == f"The <bridge>\n{LONG}\nShort one here.\nEnd."


@pytest.mark.parametrize("around", [
    '<div class="sidebar"><p>{0}</p></div>', '<div role="navigation">{0}</div>', "<footer>{0}</footer>", "<form><p>{0}</p></form>",
    '<ol class="commentlist comments"><li>{0}</li></ol>', "<!-- {0} -->", "<noscript>{0}</noscript>", '<div id="newsletter-box">{0}</div>'])
def test_page_that_marks_no_article(around):
    beside = around.format(LONG.upper())
    html = f"<body>{beside}<div class='page has-sidebar'><h1>Bridge</h1><p>{LONG}</p>{beside}<p>End.</p></div>{beside}</body>"
    assert main_text(html) == f"Bridge\n{LONG}\nEnd."


def test_lone_lines_far_from_the_dense_text_go():
    html = f"<div>Welcome</div><nav>{MENU}</nav><div><h2>Bridge</h2><p>{LONG}</p></div><nav>{MENU}</nav><div>Printed today</div>"
    assert main_text(html) == f"Bridge\n{LONG}"


def test_frames_named_like_something_else_are_kept():
    assert main_text(f"<form id=aspnet><div class='page-header banner'><h1>A</h1><p>{LONG}</p></div></form>") == f"A\n{LONG}"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p>  </p>") == main_text("<script>x") == ""
    assert main_text("plain  text & more") == "plain text & more"
    assert main_text("<p>1 < 2 &am</p><p clas") == "1 < 2 &am"


def test_time_grows_with_the_length_of_broken_pages():
    for part in ("<", "<a ", "<!--", "<p a='", "<script>", "<div class=ad><h1>", "<li>x", "</div><b>", "<nav>"):
        started = time.perf_counter()
        main_text(part * 40_000 + "x")
        assert time.perf_counter() - started < 10, part


def test_rows_and_columns_stay(spark):
    pages = spark.createDataFrame([(1, None, "u", 5), (2, "<p>a</p>", None, 5), (2, "<p>a</p>", None, 5)], "page_id long, html string, text string, n_chars int")
    out = extract(pages)
    assert out.columns == pages.columns
    assert sorted((r.page_id, r.text) for r in out.collect()) == [(1, ""), (2, "a"), (2, "a")]
    assert extract(pages.limit(0)).count() == 0
