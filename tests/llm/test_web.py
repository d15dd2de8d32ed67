"""WARC round trips and main-text extraction on small made-up pages."""

from __future__ import annotations

import hashlib
import heapq

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revbridge.llm.html_text import extract_text, page_text
from revbridge.llm.warc import merge_runs, read_captures, write_archives

PAGES = "page_id long, url string, html string, text string"


@given(st.lists(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9))).map(sorted), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == list(heapq.merge(*runs))


def test_archives_return_what_was_written(spark, scratch):
    large = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://b.example/x", large), (5, "http://a.example/\ny", large), (3, None, large), (2, "http://b.example/x", None),
            (4, "http://b.example/x", ""), (6, "http://b.example/w", "small"), (7, "http://b.example/w", "small"), (None, "u", large + "!")]
    pages = spark.createDataFrame([(*r, None) for r in rows], PAGES).withColumn("captured", F.timestamp_seconds(F.lit(1_700_000_000)))
    write_archives(pages, f"{scratch}/warc")
    got = read_captures(spark, f"{scratch}/warc").collect()
    assert [(r.url_key, r.captured) for r in got] == sorted((r.url_key, r.captured) for r in got)
    assert {r.page_id: (r.record_type, r.refers_to) for r in got} == {
        1: ("revisit", 5), 5: ("response", None), 3: ("revisit", 5), 2: ("response", None),
        4: ("response", None), 6: ("response", None), 7: ("response", None), None: ("response", None),
    }
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert {(r.payload_bytes, r.payload_digest) for r in got if r.page_id == page_id} == {(len(data), hashlib.sha1(data).hexdigest())}
    write_archives(pages.where("page_id > 99"), f"{scratch}/none")
    assert read_captures(spark, f"{scratch}/none").count() == 0


def _page(i: int, body: str) -> str:
    return (f'<html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><ul><li><a href="/{i}">Menu {i}</a></ul></nav>'
            f'<div class="cookie-notice">We use cookies</div>{body}<section id="comments"><p>Reader {i}</p></section>'
            f"<footer>&copy; Host {i}</footer></body></html>")


def test_article_text(spark):
    marked = '<article><h1>Title &amp; more</h1><p>One\n two<br>three<p>Four <b>five</b><div class="ad">Buy</div><form>Mail</form></article>'
    plain = [(i, "http://plain.example/a", _page(i, f'<p>Welcome</p><div id="story-{i}"><h2>Head {i}</h2><p>{"Long text " * 30}{i}</p></div>'), None)
             for i in range(12)]
    odd = [(100, "http://m.example/", _page(1, marked), None), (101, None, None, None), (102, "http://m.example/", "", None),
           (103, "http://m.example/", "<article><p>Cut off &lt;here <a hre", None), (104, "x", "<article><script>if (a</b) {}</script>ok", None)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(plain + odd, PAGES)).collect()}
    assert got[100] == "Title & more\nOne two three\nFour five"
    assert [got[i] for i in (101, 102, 103, 104)] == ["", "", "Cut off <here", "ok"]
    assert got[3] == "Head 3\n" + ("Long text " * 30) + "3"
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def _texts(spark, pages: list[str | None]) -> list[str]:
    rows = [(i, f"http://one.example/{i}", html, None) for i, html in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_template_outweighs_article_tags(spark):
    # Made-up host that marks teasers as articles and has its stories in a plain element.
    pages = [f'<article><p>Teaser {i}</p></article><div class="story"><p>{f"Story {i} goes on. " * 20}</p></div>' for i in range(6)]
    assert _texts(spark, pages) == [(f"Story {i} goes on. " * 20).strip() for i in range(6)]


def test_layout_classes_around_an_article_are_no_asides(spark):
    article = '<article><p>Kept</p><div class="sidebar">Left out</div></article><div class="sidebar">Left out</div>'
    wrapped = ['<body class="has-sidebar">{}', '<body class="no-sidebar">{}', '<body class="navbar-fixed">{}', '<div class="content with-sidebar">{}</div>',
               '<div class="sidebar-right">{}</div>', '<form id="page">{}</form>']
    for body in (article, article.replace("article", "main"), '<h1>Kept</h1><div class="sidebar">Left out</div>'):
        assert [page_text(page.format(body), None) for page in wrapped] == ["Kept"] * len(wrapped)
    comments = '<article>Kept</article><section id="comments"><article>Left out</article></section>'
    assert page_text(comments, None) == "Kept"


def test_repeated_texts_go_on_hosts_of_any_size(spark):
    for n in (4, 9, 10, 30):
        pages = [f"<p>Banner of the host</p><p>Text {i}</p>" for i in range(n)]
        odd = [None, "", "<p>Another page</p>", "<p>Banner of the host</p><p>Twice</p><p>Banner of the host</p>"]
        assert _texts(spark, pages + odd) == [f"Text {i}" for i in range(n)] + ["", "", "Another page", "Twice"]
    assert _texts(spark, ["<p>The same page</p>"] * 3) == ["The same page"] * 3


@pytest.mark.parametrize("n", [8, 30, 300])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_headings_of_every_article_stay_on_hosts_of_any_size(spark, n, tag):
    body = '<{0} class="story"><h1>Title {1}</h1><h2>Summary</h2><p>{2} {1}</p><h2>Sources</h2><p>Agency</p></{0}>'
    rows = [(i, f"http://{tag}.example/{i}", _page(i, body.format(tag, i, "Some text " * 20)), None) for i in range(n)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Title {i}\nSummary\n{'Some text ' * 20}{i}\nSources\nAgency" for i in range(n)}
