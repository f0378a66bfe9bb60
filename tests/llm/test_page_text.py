"""Main texts of small made-up pages."""

from __future__ import annotations

import pytest

from tests.llm.conftest import sentence
from tillroll.llm.page_blocks import PageBlocks
from tillroll.llm.page_text import extract_main_text

SCHEMA = "page_id long, url string, html string, text string, main string"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> c<p>d &amp; e&nbsp;&copy;\n\t f</p>g", ["ab c", "d & e © f", "g"]),
        ("<title>t</title><body>x<br>y<hr>z<script>'<p>no</p>'</script><style>p{}</style><!-- <p>no</p> --> w", ["x y", "z w"]),
        ("<nav><ul><li>Menu<li>More</ul></nav><h1>Head</h1><form>Name<input></form><div class='side-bar sidebar'><div>no</div></div>yes", ["Head", "yes"]),
        ("<article><header><h1>Title</h1></header>text<footer>by me</footer><section id=comments><article>reply</article></section></article>", ["Title", "text"]),
        ("<header>Site</header><body class='with-sidebar'><div class='page has-sidebar'>text</div><p hidden>no</p><p class=ad>no<p>end", ["text", "end"]),
        ("<ul><li class=ad>no<li>one</ul><table><tr><td>a<td>b<tr><td>c</table>", ["one", "a", "b", "c"]),
        ("<head><title>t</title><p>a < b<a title=it's>c</a> <a href='x>y'>d</a>", ["a < bc d"]),
        ("<b>open <i>tags<p>next</b> block</p></div></p>&#x1F600;&bogus;", ["open tags", "next block", "😀&bogus;"]),
        ("<nav>never closed <p>a", []),
        ("plain text", ["plain text"]),
        ("", []),
    ],
)
def test_blocks_of_odd_markup(html, blocks):
    assert [block.text for block in PageBlocks(html).blocks] == blocks


def test_very_deep_and_long_pages_take_little_time():
    assert len(PageBlocks("<div>" * 50_000 + "x" + "<p>y" * 50_000).blocks) == 50_001
    assert len(PageBlocks("<a href=\"" * 20_000 + "<i>" * 20_000 + "end").blocks) <= 1


def _found(spark, pages):
    df = spark.createDataFrame([(key, url, html, "clash", "clash") for key, (url, html) in enumerate(pages)], SCHEMA).repartition(3)
    found = extract_main_text(df)
    assert found.columns == ["page_id", "url", "text"]
    return [r.text for r in sorted(found.collect(), key=lambda r: r.page_id)]


def test_template_leaves_out_what_every_page_repeats(spark):
    bodies = [sentence(key, 30) for key in range(12)]
    # No tag or name tells the text from the rest: only that all pages of the site share it.
    pages = [(f"http://A.example/{key}", f"<div>Top links<div><h2>Made up daily</h2><p>{body}</p><p>Thank you for reading.</p></div></div>") for key, body in enumerate(bodies)]
    other = [("http://b.example/", f"<div><p>{bodies[0]}</p><p>Thank you for reading.</p></div>"), (None, "<p>lonely</p>"), ("x", None), (None, "")]
    assert _found(spark, pages + other) == [*bodies, f"{bodies[0]}\n\nThank you for reading.", "lonely", "", ""]


def test_site_that_repeats_one_article_keeps_it(spark):
    page = f"<article><h1>News</h1><p>{sentence(1, 50)}</p></article>"
    assert _found(spark, [(f"http://c.example/{key}", page) for key in range(15)]) == [f"News\n\n{sentence(1, 50)}"] * 15


def test_template_finds_the_main_element(spark):
    pages = [
        (f"http://d.example/{key}", f"<body><div id=top>Shop {key}</div><div id=text><p>{sentence(key, 60)}</p></div><div id=end>{sentence(90 + key, 3)}</div></body>")
        for key in range(4)
    ]
    assert _found(spark, pages) == [sentence(key, 60) for key in range(4)]
    mixed = [*pages, ("http://d.example/9", "<body><div id=top>Shop</div><article>own</article><div id=end>x</div></body>")]
    assert _found(spark, mixed)[-1] == "own"


def test_broken_bytes_and_no_pages(spark):
    # Deliberately broken UTF-8, made up for the test.
    df = spark.sql("SELECT 1L AS page_id, 'http://a/' AS url, cast(x'3C703E61FF62' AS string) AS html")
    assert [r.text for r in extract_main_text(df).collect()] == ["a�b"]
    assert extract_main_text(df.where("page_id = 2")).collect() == []
