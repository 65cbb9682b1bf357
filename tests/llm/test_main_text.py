"""Main text of web pages.  All pages here are made up for the tests."""

import pytest

from tripyard.llm import main_text
from tripyard.llm.html_blocks import Page

PROSE = "A sentence that is long enough to count as prose stands here, with a comma."


def text(html):
    page = Page(html)
    return page.text(page.path[page.best()])


@pytest.mark.parametrize(("html", "expected"), [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("a < b", "a < b"),
    ("<p>one<br>two <b>three\n four</b><p>five", "one two three four\nfive"),
    ("<article><script>'</p>'</script><p>x<!-- <p>y --></p></article><footer>z</footer>", "x"),
    ("<article>x<span class='ad-box'>buy <span>now</span> here</span> y</article>", "x y"),
    ("<article>x<span class='ad'>buy</article>", "x"),
    ("<p title='a > b' hidden>gone</p><p title=\"it's\">stays</p>", "stays"),
    ("<p class='x>never closed</p><p>two</p>", "never closed\ntwo"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
    ("<article>&#8364; &eacute; &nbsp; &bogus;</article>", "€ é &bogus;"),
])
def test_blocks(html, expected):
    assert text(html) == expected


def test_what_is_no_article():
    html = f"""<html><head><title>t</title><style>p{{}}</style></head><body class="with-sidebar">
    <header>Site</header><div class="cookieNotice">{PROSE}</div><nav><a href=/>Home</a></nav>
    <div id="main-12"><h1>Title</h1><div class="share">Share this</div><p>{PROSE}</p><form><label>Name</label></form>
    <ul><li><a href=1>See one</a><li><a href=2>See two</a></ul><ul><li>First point<li><a href=3>Second</a> point</ul>
    <p>{PROSE}</p></div><div class="sidebar">{PROSE * 9}</div><section id="comments"><p>{PROSE * 9}</p></section>
    <div role="contentinfo">{PROSE}</div></body>"""
    assert text(html) == f"Title\n{PROSE}\nFirst point\nSecond point\n{PROSE}"


@pytest.mark.parametrize("part", [
    "<", "<!--", "<p ", "</", "<a b='", "<div>", "<ul><li>", "<span class=ad>", "<div class='a%s'>x", "<b>", "&"])
def test_broken_markup_takes_linear_time(part):
    """A quadratic reader would take minutes for these."""
    Page(part * 40_000).text_by(["html>body"])


def test_pages_of_a_host_agree(spark):
    """On the last page a notice outweighs the article; the other pages tell where the article is."""
    def page(article, note="Short note"):
        return f"<body><div class='post-7'><p>{article}</p></div><div class='box'><p>{note}</p></div>"

    rows = [(i, f"https://A.example/{i}?q", page(PROSE)) for i in range(9)]
    rows += [(9, "https://a.example", page("Brief.", PROSE * 5)), (10, "https://b.example", page("Brief.", PROSE)),
             (11, None, page(PROSE)), (11, None, page(PROSE)), (None, "https://a.example#x", None), (12, "odd", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as paths", "3 as count")
    found = main_text.extract_main_text(table).collect()
    by_id = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert [by_id[i] for i in (0, 9, 10, 11, 12, None)] == [PROSE, "Brief.", PROSE, PROSE, "", ""]
    assert main_text.extract_main_text(table.where("false")).count() == 0


def test_frequent_and_rare_hosts_give_the_same(spark, monkeypatch):
    from tripyard.llm import skew

    rows = [(i, f"http://{'big' if i % 2 else i}.example/", f"<article>{i}</article>") for i in range(60)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    for frequent in (1, 10, 10_000):
        monkeypatch.setattr(skew, "FREQUENT", frequent)
        assert {r.page_id: r.text for r in main_text.extract_main_text(table).collect()} == {i: str(i) for i in range(60)}
