"""Main text of web pages."""

import html
import os
import re

import pytest

from agelens.llm import queries
from agelens.llm.html_extract import extract_group, extract_text, template, tokens

# A made-up page with everything that is not part of the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Top</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="cookie-notice">We use cookies</div>
<div id=ad class='big'>Buy</div><main><article><h1>A &amp; B</h1><p>One <b>bold</b>
 word&nbsp;&lt;3<br>next<p title="a > b">Two<aside>See also</aside><form>Name <input></form><ul><li>x<li>y</ul>
<div class="comments"><p>First!</p></div></article></main><aside>Side</aside><footer>&copy; me</footer></body></html>"""


def test_article_only():
    assert extract_group([PAGE]) == ["A & B\nOne bold word <3 next\nTwo\nx\ny"]


def test_template_of_pages_without_an_article():
    page = "<body><div>Our site</div><div><p>Story {0}</p></div><div><p>Join us</p><ul><li>Now</ul></div><div>All rights kept</div></body>"
    got = extract_group([page.format(k) for k in range(4)])
    assert got == [f"Story {k}" for k in range(4)]
    assert extract_group(["", "no tags at all", "<p", "a < b <i>c</i>"]) == ["", "no tags at all", "<p", "a < b c"]


def test_template_classes_nest_and_keep_their_order():
    # Made-up pages: a list repeats on every page, its label with it; one notice changes its place, so it fits no slot.
    page = "<body>{0}<p>Shop</p><section><p>Item</p><p>{1}</p></section><section><p>Item</p><p>{1}b</p></section>{2}<p>End</p></body>"
    pages = [tokens(page.format("<ul><p>Sale</p></ul>" * (k % 2), k, "<ul><p>Sale</p></ul>" * (1 - k % 2))) for k in range(6)]
    shared = template(pages)
    assert {text for _, text in shared if text} == {"Shop", "Item", "End"}
    assert (("body",), None) in shared and (("body", "section"), None) in shared and (("body", "ul"), None) not in shared
    assert template(pages[:2]) == set() == template([])


def test_notices_within_the_article():
    # Made-up pages: a marked advert and a repeated notice stand among the paragraphs of each article.
    page = ('<body><article id="post-{0}"><h1>Title {0}</h1><p class="ad">Buy {0}<p>Story {0} is long enough</p><div><p>Join us</p></div>'
            '<ul><li class="share">Send<ul><li>x</li></ul>it<li>Point {0}</ul></article></body>')
    assert extract_group([page.format(k) for k in range(4)]) == [f"Title {k}\nStory {k} is long enough\nPoint {k}" for k in range(4)]
    copies = extract_group([page.format(1)] * 4)
    assert copies == ["Title 1\nStory 1 is long enough\nJoin us\nPoint 1"] * 4


def test_repeated_headings_stay():
    # Made-up recipes: every one has the same two headings, and most sites repeat a notice in a container of its own.
    body = "<header><h1>Recipe</h1></header><h2>Ingredients</h2><ul><li>{0} eggs</ul>{1}<section><h2>Method</h2><div><p>Boil for {0} minutes</p></div></section>"
    notice = "<div><p>Our book is out</p></div>"
    for around in ("<body><nav>Menu</nav><article>{}</article></body>", "<body><div>Our site</div><main>{}</main><div>Imprint</div></body>"):
        got = extract_group([around.format(body.format(k, notice)) for k in range(5)])
        assert got == [f"Recipe\nIngredients\n{k} eggs\nMethod\nBoil for {k} minutes" for k in range(5)]
    plain = "<body><div>Our site</div><div><h2>Ingredients</h2><ul><li>{0} eggs</ul><h2>Method</h2><p>Boil for {0} minutes</p></div>" + notice
    assert extract_group([plain.format(k) for k in range(5)]) == [f"Ingredients\n{k} eggs\nMethod\nBoil for {k} minutes" for k in range(5)]


def test_names_around_the_article():
    text = "<p>The whole story</p><div class='share'>Send it</div>"
    for page in ("<body class='single has-sidebar'><article>{}</article></body>", "<body class='sidebar'><main>{}</main></body>",
                 "<div class='content-with-sidebar'><article>{}</article></div>", "<div class='social'><article class='widget'>{}</article></div>",
                 "<article class='post share-enabled'>{}</article><div class='comments'><article>A long answer to the story</article></div>",
                 "<body class='has-sidebar'>{}<div class='sidebar'><article>Teaser</article></div></body>"):
        assert extract_group([page.format(text)]) == ["The whole story"]


def test_every_page_of_a_large_host_gets_a_template(spark):
    page = "<body><div>Our site</div><div><p>Story {0}</p></div></body>"
    for n in (101, 202, 301):
        frame = spark.createDataFrame([(k, f"http://a.example/{k}", page.format(k)) for k in range(n)], "page_id long, url string, html string")
        assert {r.page_id: r.main_text for r in extract_text(frame).collect()} == {k: f"Story {k}" for k in range(n)}


def test_storage_does_not_decide(spark):
    # Made-up pages of one host; a notice repeats on a part of them only, so groups of other pages would give other texts.
    page = "<body><div>Our site</div><div><p>Story {0}</p></div><div><p>Offer {1}</p></div></body>"
    rows = [(k, f"http://a.example/{k}", page.format(k, k % 40)) for k in range(450)] + [(900, "http://a.example/", page.format(0, 0))] * 450
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = [sorted((r.page_id, r.main_text) for r in extract_text(f).collect())
             for f in (frame.coalesce(1), frame.orderBy("html", "page_id").repartition(7))]
    assert texts[0] == texts[1] and len(texts[0]) == 900


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (2, "http://a.example/1", "", 2), (3, "http://a.example/1", PAGE, 3), (3, "http://a.example/1", PAGE, 3)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = sorted(extract_text(frame).collect(), key=lambda r: r.page_id)
    assert [r.main_text[:5] for r in got] == ["", "", "A & B", "A & B"] and [r.host for r in got] == [1, 2, 3, 3]
    assert extract_text(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_all_pages(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = queries.page_texts(spark, folder).collect()
    assert len(got) == len(pages)
    for row in got:
        article = re.search(r"<article>(.*?)</article>", pages[row.page_id], re.S)
        blocks = re.split(r"</?(?:h1|p)>", article[1]) if article else []
        plain = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in blocks]
        assert row.text == "\n".join(filter(None, plain)) and row.n_chars == len(row.text)
