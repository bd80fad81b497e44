"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from roster.llm.page_text import extract_text, main_text

ARTICLE = "<article><h1>Title</h1><p>One &amp;  two<br>three<p>Four <b>bold</b> a < b</article>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain", "plain"),
        (f"<nav>menu</nav>{ARTICLE}<footer>end</footer>", "Title\nOne & two\nthree\nFour bold a < b"),
        (f"<form><ul><li>open menu{ARTICLE}", "Title\nOne & two\nthree\nFour bold a < b"),
        ("<article>text<div class='user-comments'>no</div><aside>no</aside></article>", "text"),
        ("<div id=cookieNotice>no</div><div class='address'>yes</div>", "yes"),
        ("<article class='post has-comments'>yes</article>", "yes"),
        ("<main id=social>yes<div class='category-social'>yes</div><div class='wide share'>no</div></main>", "yes\nyes"),
        ("<!-- <p>no --><script>'<p>no</p>'</script><p title='a>b'>yes", "yes"),
        ("<p>open <" + "b " * 20_000, "open <" + ("b " * 20_000).strip()),
    ],
)
def test_single_pages(html, text):
    assert main_text(html, {}) == text


def test_fixed_slots_of_a_host_go(spark):
    html = "<body><div class=x1>Welcome to our site</div><div class=post><p>Text {}</p></div></body>"
    rows = [(k, "http://a.example/", html.format(k), k) for k in range(5)]
    rows += [(9, "http://b.example/", html.format(9), 9), (10, None, None, 0), (10, "", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    found = sorted((r.page_id, r.text) for r in extract_text(pages).collect())
    assert found == [*((k, f"Text {k}") for k in range(5)), (9, "Welcome to our site\nText 9"), (10, ""), (10, "")]
    assert extract_text(pages.filter("false")).count() == 0


def own_texts(spark, *htmls):
    """The texts of made-up pages of one host."""
    rows = [(k, "http://a.example/", html) for k, html in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in extract_text(pages).orderBy("page_id").collect()]


def test_templates_choose_the_text_within_and_beside_articles(spark):
    teasers = "<div class=post><p>Text {0}</p></div><article>Teaser {0}</article>"
    assert own_texts(spark, *map(teasers.format, range(5))) == [f"Text {k}\nTeaser {k}" for k in range(5)]
    fixed = "<article><p>Text {0}</p><p>Follow us</p><div class=writer>About us</div></article>"
    assert own_texts(spark, *map(fixed.format, range(5))) == [f"Text {k}" for k in range(5)]


def test_copies_and_rare_slots_stay(spark):
    assert own_texts(spark, *["<article><p>One</p><div>Two</div></article>"] * 4) == ["One\nTwo"] * 4
    pages = [f"<div class=outer><div class=post>Text {k}</div></div>" for k in range(5)]
    assert own_texts(spark, *pages, "<div class=outer><ul><li>Rare</ul></div>")[-1] == "Rare"


def test_templates_confirm_names(spark):
    pages = [f"<div class=post>Text {k}</div><div class=comments><ul><li>Reply {k}</ul></div>" for k in range(5)]
    found = own_texts(spark, *pages, "<div class=post>Text 5</div><div class=banner>A banner is a flag</div>")
    assert found == [*(f"Text {k}" for k in range(5)), "Text 5\nA banner is a flag"]
