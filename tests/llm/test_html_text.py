"""Page texts against hand-written pages, and line alignment against the textbook table."""

import random

import pytest
from marketpulse.llm import html_text

SCHEMA = "page_id long, url string, html string, text string"


def texts(spark, rows):
    frame = spark.createDataFrame([(i, url, page, "extra") for i, (url, page) in enumerate(rows)], SCHEMA)
    return {r.page_id: r.text for r in html_text.main_text(frame.repartition(3)).collect()}


# All pages here are made up for the tests.
@pytest.mark.parametrize("page, lines", [
    (None, []), ("", []), ("plain  text", ["plain text"]), ("<p>one<p>two", ["one", "two"]),
    ("<p>a &lt;b&gt; &amp; c&nbsp;d &am</p>", ["a <b> & c d &am"]), ("x<b>y</b>z<br>w 3 < 4", ["xyz w 3 < 4"]),
    ("<script>var t = '</p>';</script><style>p{}</style><title>t</title><p>text", ["text"]), ("<!-- <p>no</p> --><p>yes", ["yes"]),
    ('<div class="ad">buy<div>now</div></div><p>text', ["text"]), ('<p class="notice">cookies<p>text', ["text"]),
    ('<div class="no-sidebar"><p>text</div><div id="left-sidebar">links</div>', ["text"]), ("<p>text</p><script>never closed", ["text"]),
    ("<header>site</header><p>text</p><form>name <input></form><footer>(c)</footer>", ["text"]),
    ("<p title='a > b'>text</p><img class=ad src=x>more", ["text", "more"]), ("<nav><ul><li>home</ul>", []),
])
def test_lines_without_a_declared_article(page, lines):
    assert html_text.page_lines(page) == (lines, False)


def test_declared_article():
    page = """<p>before</p><article><header><h1>Title</h1></header><p>first<p>second <aside>box</aside>
        <article class="comment">reader</article><div class="comments"><p>reader</div><p>third</article><p>after"""
    assert html_text.page_lines(page) == (["Title", "first", "second", "third"], True)
    assert html_text.page_lines("<p>menu</p><article></article>") == ([], True)


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for size in [0, 1, 2, 5, 9, 30] * 20:
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, size))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        places, rest = html_text.shared_lines(a, b), iter(b)
        assert len(places) == table[-1][-1] and places == sorted(set(places))
        assert all(any(a[i] == y for y in rest) for i in places)


def test_lines_of_the_nearest_page_go(spark):
    def page(*lines):
        return "".join(f"<div>{line}</div>" for line in lines)

    site = [("http://a.org/news/1", page("Home", "Menu", "First story", "Imprint")),
            ("http://A.org/news/2/", page("Home", "Menu", "Second story", "A quote", "Imprint")),
            ("http://a.org/shop/1", page("Shop", "A quote", "Basket")),
            ("http://a.org/shop/2", page("Shop", "Shoes", "Basket")),
            ("http://a.org/shop/2/", page("Shop", "Shoes", "Basket")),
            ("http://b.org/news/1", page("Home", "Menu", "Other site")),
            (None, page("Home", "Menu")), ("no address", page("Home")), ("http://c.org/", None),
            ("http://d.org/1", page("Same", "page")), ("http://d.org/2", page("Same", "page")),
            ("http://e.org/1", "<article><p>Shared</article>"), ("http://e.org/2", "<article><p>Shared<p>more</article>")]
    want = ["First story", "Second story\nA quote", "A quote", "Shoes", "Shoes", "Home\nMenu\nOther site", "Home\nMenu", "Home", "",
            "Same\npage", "Same\npage", "Shared", "Shared\nmore"]
    assert texts(spark, site) == dict(enumerate(want))


def test_pages_with_an_article_are_compared_too(spark):
    def page(story):
        return f"<div>Menu</div><article><div>Print this page</div><p>A quote</p><div>{story}</div></article><div>Place {story}</div>"

    site = [("http://a.org/1", page("First story")), ("http://a.org/2", page("Second story"))]
    assert texts(spark, site) == {0: "A quote\nFirst story", 1: "A quote\nSecond story"}


def test_a_large_site_is_compared_across_ranges(spark):
    """One host fills all ranges; each page still meets a neighbour."""
    site = [(f"http://a.org/{i:04}", f"<div>Menu</div><div>Story {i}</div><div>Imprint</div>") for i in range(400)]
    assert texts(spark, site) == {i: f"Story {i}" for i in range(400)}


def test_no_pages(spark):
    assert html_text.main_text(spark.createDataFrame([], SCHEMA)).count() == 0
